"""Assign trigrams to the shards of a model and serialize them for the shuffle.

Trigrams are partitioned by their last word, so their shorter suffixes are in the same shard. To
handle skew, a hot word is salted across several shards by the preceding word, and a hot pair is
salted further by the word before that. `ShardRouter` holds their exact counts.

A message is a single row of varint-encoded columns holding everything that one block of texts sends
to one shard.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martmill.llm.arrays import (
    to_byte_buffer,
    run_start_mask,
    from_byte_buffer,
    unaligned_int_view,
    lengths_to_offsets,
    lengths_to_segment_ids,
    apply_in_chunks,
    concat_ranges,
)
from martmill.llm.word_hashes import hash_words
from martmill.llm.words import iter_text_blocks

BLOCK_BYTES = 3 << 20
MESSAGE_SCHEMA = "shard long, size long, word binary, previous binary, earlier binary"

# The end-of-text token, also used to pad the context at the start of a text.
BOUNDARY_ID = 0

# A frequent word's id is its rank. A rare word's id is its hash, with this bit set. Context ids keep
# only the bits up to and including this one, so two rare words can very occasionally collide.
RARE_ID = 1 << 27
_CONTEXT_MASK = 2 * RARE_ID - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for the working arrays to stay in the CPU cache.
_HASH_BLOCK_BYTES = 1 << 17
# Three ids of this bit width fit in one int64.
_COUNT_TABLE_BITS = 21


class Trigrams(NamedTuple):
    """Token ids, each with the context ids of the two preceding tokens."""

    word: np.ndarray
    previous: np.ndarray
    earlier: np.ndarray

    def tallied(self) -> tuple["Trigrams", np.ndarray]:
        """Return trigrams and counts. Trigrams of frequent words are aggregated; the rest count 1."""
        word, previous, earlier = self
        bits = _COUNT_TABLE_BITS
        max_id = (1 << _COUNT_TABLE_BITS) - 1
        is_packable = (word | previous | earlier) <= max_id
        keys = ((word << bits | previous) << bits | earlier).compress(is_packable)
        keys, counts = np.unique(keys, return_counts=True)
        aggregated = keys >> 2 * bits, keys >> bits & max_id, keys & max_id
        remaining = np.flatnonzero(~is_packable)
        columns = (
            np.append(ids, column[remaining]) for ids, column in zip(aggregated, self)
        )
        return Trigrams(*columns), np.append(counts, np.ones_like(remaining))


@dataclass(frozen=True)
class ShardRouter:
    """Route trigrams using exact counts of frequent words (by id) and hot pairs (by `pair_keys`).

    `hashes` and `pairs` are sorted. A hot word or pair is split into parts of about `part_tokens`
    tokens.
    """

    shards: int
    part_tokens: int
    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    pair_counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def trigrams(self, texts: pa.Array) -> tuple[Trigrams, np.ndarray]:
        """Return one trigram per token, and the number of tokens in each text."""
        hashes, tokens_per_text = hash_tokens(texts)
        word = self._word_ids(hashes)
        previous = np.roll(word, 1)
        previous &= _CONTEXT_MASK
        earlier = np.roll(previous, 1)
        earlier[lengths_to_offsets(tokens_per_text)[:-1]] = BOUNDARY_ID
        return Trigrams(word, previous, earlier), tokens_per_text

    def count(self, word: np.ndarray) -> np.ndarray:
        """Return the count for each word or context id, or 0 if the word is rare."""
        return self.counts.take(word, mode="clip") * (word < RARE_ID)

    def pair_count(self, word: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """Return the count for each pair, or 0 if the pair is not hot."""
        return _lookup_or_default(
            pair_keys(word, previous), self.pairs, self.pair_counts, default=0
        )

    def shard(self, trigrams: Trigrams) -> np.ndarray:
        """Return the shard id of each trigram."""

        def route(
            word: np.ndarray, previous: np.ndarray, earlier: np.ndarray
        ) -> np.ndarray:
            word_parts = self.count(word) // self.part_tokens + 1
            shard_ids = _hash_to_bucket(word, self.shards) + _hash_to_bucket(
                previous, word_parts
            )
            both_hot = np.flatnonzero(np.maximum(word, previous) <= max_hot_id)
            pair_parts = (
                self.pair_count(word[both_hot], previous[both_hot]) // self.part_tokens
                + 1
            )
            shard_ids[both_hot] += _hash_to_bucket(earlier[both_hot], pair_parts)
            return shard_ids - shard_ids // self.shards * self.shards

        max_hot_id = self.last_crowded()
        return apply_in_chunks(route, *trigrams)

    def last_crowded(self) -> int:
        """Return the highest id of a hot word (count >= `part_tokens`), which may be in a hot pair."""
        return np.count_nonzero(self.counts[BOUNDARY_ID + 1 :] >= self.part_tokens)

    def residents(self) -> tuple[np.ndarray, Trigrams]:
        """Replicate each hot word and pair to every shard that may be queried for it."""
        hot_words = np.flatnonzero(self.counts >= self.part_tokens)
        word = np.append(hot_words, self.pairs >> 32)
        previous = np.append(
            np.full(len(hot_words), BOUNDARY_ID), self.pairs & _CONTEXT_MASK
        )
        salt = _hash_to_bucket(previous, self.count(word) // self.part_tokens + 1)
        fanout = (
            np.append(2 * self.counts[hot_words], self.pair_counts) // self.part_tokens
            + 1
        )
        fanout = np.minimum(fanout, self.shards)
        shard_ids = concat_ranges(_hash_to_bucket(word, self.shards) + salt, fanout)
        idx = lengths_to_segment_ids(fanout)
        return shard_ids % self.shards, Trigrams(
            word[idx], previous[idx], np.zeros_like(idx)
        )

    def _word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to word ids. Hashes are uniform, so their top bits approximate their position."""
        bits = len(self.hashes).bit_length() + 1
        bucket_starts = lengths_to_offsets(
            np.bincount(self.hashes >> 63 - bits, minlength=1 << bits)
        )
        bucket_starts, padded_hashes = bucket_starts.astype(np.int32), np.append(
            self.hashes, np.iinfo(np.int64).max
        )

        def lookup_ids(queries: np.ndarray) -> np.ndarray:
            positions = bucket_starts.take(queries >> 63 - bits).astype(np.intp)
            pending = np.flatnonzero(padded_hashes.take(positions) < queries)
            while len(pending):
                positions[pending] += 1
                pending = pending.compress(
                    padded_hashes[positions[pending]] < queries[pending]
                )
            found = np.flatnonzero(self.hashes.take(positions, mode="clip") == queries)
            ids = queries.copy()
            ids[found] = self.ids.take(positions[found], mode="clip")
            return ids

        return apply_in_chunks(lookup_ids, hashes)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts, and the number of tokens in each text.

    Each word maps to a positive hash with 62 variable bits, and each text ends with `BOUNDARY_ID`.
    """
    tokens = [np.empty(0, np.int64)]
    tokens_per_text = [np.empty(0, np.int64)]
    for block_slice in iter_text_blocks(texts, _HASH_BLOCK_BYTES):
        hashes, offsets = hash_words(pc.ascii_lower(texts[block_slice]))
        tokens.append(
            np.insert((hashes >> 1).view(np.int64) | RARE_ID, offsets[1:], BOUNDARY_ID)
        )
        tokens_per_text.append(np.diff(offsets) + 1)
    return np.concatenate(tokens), np.concatenate(tokens_per_text)


def pair_keys(word: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Pack each pair into an integer key, which is unique if the pair's last word is frequent."""
    return np.minimum(word, RARE_ID) << 32 | previous


def encode_messages(
    shard_ids: np.ndarray, columns: dict[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Encode non-negative integer columns as one message per shard, preserving row order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), stable=True
    )
    bounds = np.append(np.flatnonzero(run_start_mask(shard_ids[order])), len(shard_ids))
    headers = {
        "shard": pa.array(shard_ids[order[bounds[:-1]]]),
        "size": pa.array(np.diff(bounds)),
    }
    return headers | {
        name: encode_varints(values[order], bounds) for name, values in columns.items()
    }


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode values as varints (7 bits per byte), with one row per pair of consecutive bounds."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    buffer = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        buffer[positions] = values.astype(np.uint8) | 128
        pending = np.flatnonzero(values > 127)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    buffer[offsets[1:] - 1] &= 127
    return from_byte_buffer(buffer, offsets[bounds])


def decode_varints(column: pa.Array) -> np.ndarray:
    """Decode a binary column of varints into one flat integer array, in row order."""
    buffer, _ = to_byte_buffer(column)
    if buffer.max(initial=0) < 128:
        return buffer.astype(np.int64)

    def decode_chunk(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _decode_varints_at(
            unaligned_int_view(buffer[starts[0] : ends[-1]], 4).copy(),
            starts - starts[0],
        )

    offsets = np.flatnonzero(np.append(True, buffer < 128))
    return apply_in_chunks(decode_chunk, offsets[:-1], offsets[1:])


def _decode_varints_at(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the varints at byte offsets `starts`, given the 4-byte window at every offset."""
    packed = windows.take(starts)
    stop_bits = ~packed & 0x80808080
    packed &= stop_bits ^ stop_bits - 1
    packed = packed & 0x007F007F | packed >> 1 & 0x3F803F80
    values = (packed & 0x3FFF | packed >> 2 & 0x0FFFC000).astype(np.int64)
    if len(pending := np.flatnonzero(stop_bits == 0)):
        values[pending] |= _decode_varints_at(windows, starts[pending] + 4) << 28
    return values


def _hash_to_bucket(ids: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Hash each id to a bucket in `[0, num_buckets)`. `BOUNDARY_ID` always maps to bucket 0."""
    return (ids.view(np.uint64) * _HASH_MULTIPLIER >> 34).view(
        np.int64
    ) * num_buckets >> 30


def _lookup_or_default(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray, default
) -> np.ndarray:
    if not len(keys):
        return np.zeros_like(queries) + default
    positions = np.searchsorted(keys[:-1], queries)
    return np.where(keys[positions] == queries, values[positions], default)
