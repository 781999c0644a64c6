"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

N-grams are stored in reverse: the last word is a root, and each level adds the preceding word. A
level consists of two monotone sequences. `pointers` gives the range of each parent's children.
`ids` holds the children's word ids, with each range offset by the last value before it, so a word
is searched relative to its context. Every node has a quantised log probability, and nodes that can
be a context also have a backoff weight.

A shard is an Arrow file with one column per array, and is memory-mapped rather than loaded.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from martmill.llm.arrays import (
    run_start_mask,
    factorize,
    lengths_to_offsets,
    apply_in_chunks,
)
from martmill.llm.elias_fano import NOT_FOUND, EliasFano, pack_bits, read_bits

# Quantisation steps per unit of log10, covering the range -32 to 32.
QUANTISATION_STEPS = 64
_CODE_BITS = 12
_ZERO_CODE = 1 << (_CODE_BITS - 1)


class Level(NamedTuple):
    """The trie nodes for one n-gram order, sorted by parent and then by word."""

    pointers: EliasFano
    ids: EliasFano

    @classmethod
    def encode(cls, num_parents: int, parent: np.ndarray, word: np.ndarray) -> "Level":
        """Encode sorted `(parent, word)` nodes whose parent level has `num_parents` nodes."""
        deltas = np.where(run_start_mask(parent), word, np.diff(word, prepend=0))
        pointers = lengths_to_offsets(np.bincount(parent, minlength=num_parents))
        return cls(
            EliasFano.encode(pointers), EliasFano.encode(lengths_to_offsets(deltas))
        )

    def child(self, parent: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the child node for each `(parent, word)`, or `NOT_FOUND`. `parent` must be sorted."""
        run_starts = np.flatnonzero(run_start_mask(parent))
        begin, end = self.pointers.at(parent[run_starts]), self.pointers.at(
            parent[run_starts] + 1
        )
        # A leading zero shifts `ids` by one, so the value preceding a range is at index `begin`.
        base, begin, end = (
            np.repeat(values, np.diff(run_starts, append=len(parent)))
            for values in (self.ids.at(begin), begin + 1, end + 1)
        )
        return np.maximum(self.ids.find(base + word, begin, end) - 1, NOT_FOUND)


class NgramTrie(NamedTuple):
    """A trie of sorted `roots` with their cumulative `counts`, followed by the deeper `levels`.

    Below the roots, a word's id is its rank in `contexts`. `probabilities` has one array per depth,
    and `backoffs` has one for every depth except the last.
    """

    roots: np.ndarray
    counts: EliasFano
    contexts: np.ndarray
    levels: Sequence[Level]
    probabilities: Sequence[np.ndarray]
    backoffs: Sequence[np.ndarray]

    def look_up(
        self, word: np.ndarray, context_words: Sequence[np.ndarray], oov_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's count and its longest match's quantised log probability plus backoff.

        `context_words` holds the preceding words, nearest first. Non-root words get `oov_score`.
        """
        encoded = pa.array(word).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        order = np.argsort(unique_words)
        nodes = _find_indices(self.roots, unique_words[order])
        sorted_positions = np.empty_like(order)
        sorted_positions[order] = np.arange(len(order))
        inverse = sorted_positions.take(inverse)
        counts = (self.counts.at(nodes + 1) - self.counts.at(np.maximum(nodes, 0)))[
            inverse
        ]

        scores = np.where(
            nodes == NOT_FOUND, oov_score, self._steps(0, np.maximum(nodes, 0))
        )[inverse]
        matched = np.flatnonzero((nodes != NOT_FOUND)[inverse])
        matched_nodes = nodes[inverse[matched]]
        id_bits = self.contexts.size.bit_length()
        for depth, (level, level_words) in enumerate(
            zip(self.levels, context_words), 1
        ):
            unique_contexts, ranks = factorize(level_words[matched])
            context_ids = _find_indices(
                self.contexts, unique_contexts.astype(self.contexts.dtype)
            ).take(ranks)
            candidates = np.flatnonzero(context_ids != NOT_FOUND)
            child_keys, inverse = factorize(
                (matched_nodes << id_bits | context_ids)[candidates]
            )
            parents = child_keys >> id_bits
            nodes = apply_in_chunks(
                level.child, parents, child_keys & ((1 << id_bits) - 1)
            )
            found_keys = np.flatnonzero(nodes != NOT_FOUND)
            child_scores = np.empty_like(nodes)
            child_scores[found_keys] = apply_in_chunks(
                partial(self._steps, depth), nodes[found_keys], parents[found_keys]
            )
            found_tokens = np.flatnonzero((nodes != NOT_FOUND).take(inverse))
            matched = matched[candidates[found_tokens]]
            inverse = inverse[found_tokens].astype(np.intp)
            scores[matched], matched_nodes = child_scores[inverse], nodes[inverse]
        return counts, scores

    def _steps(
        self, depth: int, node: np.ndarray, parent: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each node's quantised log probability plus backoff (its parent's at maximum depth)."""
        backoff_depth, context_node = (
            (depth, node) if depth < len(self.backoffs) else (depth - 1, parent)
        )
        backoff = _read_quantised_logs(self.backoffs[backoff_depth], context_node)
        return _read_quantised_logs(self.probabilities[depth], node) + backoff

    def save(self, location: str) -> None:
        """Write the trie to a local path or any URI that Arrow supports."""
        sequences = [self.counts, *chain(*self.levels)]
        weights = [*self.probabilities, *self.backoffs]
        arrays = [self.roots, self.contexts, *weights, *chain(*sequences)]
        table = pa.table(
            {
                str(i): pa.LargeListArray.from_arrays([0, len(a)], a)
                for i, a in enumerate(arrays)
            },
            metadata={"order": str(len(self.probabilities))},
        )
        fs, path = FileSystem.from_uri(location)
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)

    @classmethod
    def open(cls, location: str) -> "NgramTrie":
        """Memory-map a saved trie, or read it into memory if it is on a remote filesystem."""
        fs, path = FileSystem.from_uri(location)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        with open_file(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        order = int(batch.schema.metadata[b"order"])
        num_fields = len(EliasFano._fields)
        roots, contexts, *arrays = (
            column.values.to_numpy() for column in batch.columns
        )
        weights = arrays[: 2 * order - 1]
        encoded = arrays[2 * order - 1 :]
        counts, *sequences = (
            EliasFano(*encoded[i : i + num_fields])
            for i in range(0, len(encoded), num_fields)
        )
        levels = list(map(Level, sequences[::2], sequences[1::2]))
        return cls(roots, counts, contexts, levels, weights[:order], weights[order:])


def quantise_logs(values: np.ndarray | float) -> np.ndarray:
    """Return the log10 of each value as an integer number of quantisation steps."""
    return (
        np.rint(np.log10(values) * QUANTISATION_STEPS)
        .clip(-_ZERO_CODE, _ZERO_CODE - 1)
        .astype(np.int64)
    )


def pack_quantised_logs(values: np.ndarray) -> np.ndarray:
    """Quantise the log10 of each value and bit-pack the results."""
    return pack_bits(quantise_logs(values) + _ZERO_CODE, _CODE_BITS)


def _read_quantised_logs(packed: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return read_bits(packed, _CODE_BITS, nodes) - _ZERO_CODE


def _find_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in a non-empty sorted array, or `NOT_FOUND`."""
    positions = np.searchsorted(sorted_values[:-1], queries)
    return np.where(sorted_values[positions] == queries, positions, NOT_FOUND)
