"""Compute text log probabilities under a trigram model that is too large for a single task.

Tokens are shuffled to the model's shards instead of broadcasting the model. Each block of texts
sends a request to every shard it needs. A task memory-maps the shard and responds with a partial
sum per text, and the responses are aggregated by block. Any task can serve any request, so Spark is
free to split a skewed shard's requests across tasks.

With many shards there is nearly one partial sum per token, so responses hold only small integers.
The sender already has the counts of frequent words, so shards return only those of rare words.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from martmill.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slices_by_size,
)
from martmill.llm.frames import map_batches, map_text_blocks, text_or_empty
from martmill.llm.ngram_model import NgramModel, SmoothingParams
from martmill.llm.ngram_routing import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    RARE_ID,
    Trigrams,
    encode_varints,
    decode_varints,
    encode_messages,
)
from martmill.llm.ngram_trie import QUANTISATION_STEPS, NgramTrie, quantise_logs
from martmill.operators.joins import broadcast_if_small
from martmill.operators.scratch import materialize_if_needed

_TOKEN_BATCH_SIZE = 1 << 17
_MANIFEST_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")
_RESPONSE_COLUMNS = ("texts", "steps", "rare_words", "rare_counts")


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each row, returning `doc_id, n_tokens, n_known, base_score, score`.

    `n_known` counts the tokens seen in training. `score` is the log10 probability of the whole text
    under the trigram model, with a quantisation error of at most 1/64 per token. `base_score` is the
    exact log10 probability under the unigram model. Requires `doc_id` and `text`; other columns are
    ignored. A null or empty text is scored as a single end token. Rows are scored independently,
    even if their ids are null or duplicated.
    """
    router, smoothing = model.routing, model.smoothing
    # Each block's ids are carried in a separate manifest row, which avoids a join back to `docs`.
    manifest_schema = (
        f"block long, doc_id array<{docs.select('doc_id').dtypes[0][1]}>, "
        "n_tokens array<int>, n_known array<int>, base_score array<double>"
    )

    def emit_requests(block: pa.RecordBatch) -> Iterator[dict]:
        trigrams, tokens_per_text = router.trigrams(block["text"])
        shard_ids = router.shard(trigrams)
        text_idx = lengths_to_segment_ids(tokens_per_text)
        block_id = block["row"][0].as_py()
        shard_text_keys, sizes = np.unique(
            shard_ids * len(block) + text_idx, return_counts=True
        )
        text_columns = encode_messages(
            shard_text_keys // len(block),
            {"texts": shard_text_keys % len(block), "sizes": sizes},
        )
        yield text_columns | encode_messages(shard_ids, trigrams._asdict()) | {
            "block": np.full(len(text_columns["shard"]), block_id)
        }
        is_frequent = trigrams.word < RARE_ID
        counts = router.count(trigrams.word[is_frequent])
        manifest = {
            "block": block_id,
            "doc_id": block["doc_id"].to_pylist(),
            "n_tokens": tokens_per_text,
        }
        manifest |= _sum_unigram_scores(
            text_idx[is_frequent], counts, len(block), smoothing
        )
        yield {"shard": [block_id % router.shards]} | {
            name: [value] for name, value in manifest.items()
        }

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cached_location, trie = None, None
        for batch in batches:
            manifests = batch.filter(batch["size"].is_null())
            yield {
                name: manifests[name] for name in ("shard", "block", *_MANIFEST_COLUMNS)
            }
            messages = batch.filter(batch["size"].is_valid())
            bounds = np.append(
                np.flatnonzero(run_start_mask(messages["shard"].to_numpy())),
                len(messages),
            )
            for shard_messages in (
                messages[start:end] for start, end in pairwise(bounds)
            ):
                if (
                    location := shard_messages["location"][0].as_py()
                ) != cached_location:
                    cached_location = location
                    trie = NgramTrie.open(location) if location else None
                for chunk_slice in slices_by_size(
                    shard_messages["size"].to_numpy(), _TOKEN_BATCH_SIZE
                ):
                    yield _score_messages(shard_messages[chunk_slice], trie, smoothing)

    texts = materialize_if_needed(docs).select(
        "doc_id",
        text_or_empty().alias("text"),
        monotonically_increasing_id().alias("row"),
    )
    request_schema = f"{MESSAGE_SCHEMA}, texts binary, sizes binary, {manifest_schema}"
    requests = (
        map_text_blocks(texts, emit_requests, request_schema, BLOCK_BYTES)
        .join(broadcast_if_small(model.files), "shard", "left")
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
    )
    output_schema = StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double"
    )
    output_schema = StructType([*texts.select("doc_id").schema, *output_schema])
    response_schema = ", ".join(
        [
            "shard long",
            manifest_schema,
            *(f"{name} binary" for name in _RESPONSE_COLUMNS),
        ]
    )
    return (
        map_batches(requests, serve_requests, response_schema)
        .groupBy("block")
        .applyInArrow(
            lambda responses: _aggregate_responses(responses, smoothing), output_schema
        )
    )


def _score_messages(
    messages: pa.RecordBatch, trie: NgramTrie | None, smoothing: SmoothingParams
) -> dict:
    """Compute the per-text partial scores for a batch of messages addressed to one shard."""
    word, *context_words = (decode_varints(messages[name]) for name in Trigrams._fields)
    oov_score = quantise_logs(smoothing.unigram(0))
    if trie:
        counts, scores = trie.look_up(word, context_words, oov_score)
    else:
        counts, scores = np.zeros_like(word), np.full(len(word), oov_score)
    text_starts = lengths_to_offsets(decode_varints(messages["sizes"]))[:-1]
    token_bounds = lengths_to_offsets(messages["size"].to_numpy())
    is_rare = word >= RARE_ID
    text_bounds = np.searchsorted(text_starts, token_bounds)
    scores, rare_per_text = (
        np.add.reduceat(values, text_starts, dtype=int) for values in (scores, is_rare)
    )
    return {
        **{name: messages[name] for name in ("shard", "block", "texts")},
        "steps": encode_varints(_zigzag_encode(scores), text_bounds),
        "rare_words": encode_varints(rare_per_text, text_bounds),
        "rare_counts": encode_varints(
            counts[is_rare], lengths_to_offsets(is_rare)[token_bounds]
        ),
    }


def _aggregate_responses(responses: pa.Table, smoothing: SmoothingParams) -> pa.Table:
    """Combine one block's manifest and shard responses into the final score of each text."""
    # Shuffle order is arbitrary, so sort to keep floating-point sums identical across task retries.
    responses = responses.sort_by("shard")
    columns = {name: pc.list_flatten(responses[name]) for name in _MANIFEST_COLUMNS}
    text_idx, scores, rare_per_text, rare_counts = (
        decode_varints(responses[name].combine_chunks().drop_null())
        for name in _RESPONSE_COLUMNS
    )
    rare_totals = _sum_unigram_scores(
        np.repeat(text_idx, rare_per_text),
        rare_counts,
        len(columns["doc_id"]),
        smoothing,
    )
    columns |= {
        name: columns[name].to_numpy() + sums for name, sums in rare_totals.items()
    }
    columns["n_tokens"] = columns["n_tokens"].cast(pa.int64())
    return pa.table(
        columns
        | {"score": np.bincount(text_idx, _zigzag_decode(scores)) / QUANTISATION_STEPS}
    ).combine_chunks()


def _sum_unigram_scores(
    text_idx: np.ndarray, counts: np.ndarray, num_texts: int, smoothing: SmoothingParams
) -> dict:
    """Sum `n_known` and `base_score` per text, given each token's text index and training count."""
    return {
        "n_known": np.bincount(text_idx[counts > 0], minlength=num_texts),
        "base_score": np.bincount(
            text_idx, np.log10(smoothing.unigram(counts)), num_texts
        ),
    }


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Move the sign to the lowest bit, so that values near zero encode as short varints."""
    return values << 1 ^ values >> 63


def _zigzag_decode(encoded: np.ndarray) -> np.ndarray:
    return encoded >> 1 ^ -(encoded & 1)
