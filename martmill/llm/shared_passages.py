"""Find all passages of a minimum word count that occur in more than one text.

A window is a fixed number of consecutive words. One row per window would be many times the size of
the corpus, so most windows are resolved per segment, a run of windows with the same anchor:

1. A segment whose anchor occurs in no other text has no shared windows.
2. A segment that occurs in multiple texts is fully shared.
3. The remaining segments are where texts diverge. Only these are compared window by window.

Segments and windows are keyed by two 64-bit hashes: their own and their anchor's. Each row carries
the minimum and maximum key hash of the texts it represents, which differ if there is more than one.
Join inputs are materialized so that adaptive query execution can split partitions skewed by a
common passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lit, struct, xxhash64

from martmill.llm.anchors import find_anchor_runs, hash_windows
from martmill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from martmill.llm.frames import map_text_blocks, materialize_to_scratch
from martmill.llm.spans import merge_spans
from martmill.llm.word_hashes import hash_words
from martmill.operators.joins import broadcast_if_small

# Small enough for the hash arrays to fit in the CPU cache.
_HASH_BLOCK_BYTES = 1 << 18
_SEGMENT_KEY_COLUMNS = ["anchor", "segment"]


def find_shared_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Return `key, shared` for texts sharing `window_size` consecutive words with another key.

    Requires `key` and `text` columns. `shared` holds the maximal `(start, end)` word spans covered
    by shared passages.
    """
    segments = materialize_to_scratch(_split_into_segments(texts, window_size))
    segments = materialize_to_scratch(
        _semi_join(
            segments, _find_shared_values(_with_key_hash_bounds(segments), "anchor")
        )
    )
    representative = F.min(struct("key", "start", "windows")).alias("example")
    distinct_segments = (
        _with_key_hash_bounds(segments)
        .groupBy(*_SEGMENT_KEY_COLUMNS)
        .agg(representative, *_key_hash_bounds_aggs())
    )
    distinct_segments = materialize_to_scratch(
        distinct_segments.select(*_SEGMENT_KEY_COLUMNS, "low", "high", "example.*")
    )

    in_single_text = col("low") == col("high")
    unresolved_segments = _semi_join(
        distinct_segments,
        distinct_segments.filter(in_single_text).select("anchor").distinct(),
    )
    windows = materialize_to_scratch(
        _explode_windows(texts, unresolved_segments, window_size)
    )
    # All windows in a segment overlap, so the first and last shared windows cover those in between.
    partially_shared = (
        _semi_join(
            windows.filter(in_single_text),
            _find_shared_values(windows, "anchor", "window"),
        )
        .groupBy(*_SEGMENT_KEY_COLUMNS)
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
    )
    fully_shared = distinct_segments.filter(~in_single_text).select(
        *_SEGMENT_KEY_COLUMNS, lit(0), col("windows") - 1
    )

    start = col("start") + col("first")
    end = col("start") + col("last") + window_size
    return (
        segments.join(
            broadcast_if_small(
                materialize_to_scratch(partially_shared.union(fully_shared))
            ),
            _SEGMENT_KEY_COLUMNS,
        )
        .groupBy("key")
        .agg(
            collect_set(struct(start.alias("start"), end.alias("end"))).alias("shared")
        )
        .withColumn("shared", merge_spans(col("shared")))
    )


def _with_key_hash_bounds(segments: DataFrame) -> DataFrame:
    return segments.withColumns({"low": xxhash64("key"), "high": xxhash64("key")})


def _key_hash_bounds_aggs() -> list[Column]:
    return [F.min("low").alias("low"), F.max("high").alias("high")]


def _find_shared_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of `columns` that occur in more than one text."""
    return (
        df.groupBy(*columns)
        .agg(*_key_hash_bounds_aggs())
        .filter("low < high")
        .select(*columns)
    )


def _semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` with `keys_df` on all columns of `keys_df`."""
    return df.join(
        broadcast_if_small(materialize_to_scratch(keys_df)), keys_df.columns, "semi"
    )


def _split_into_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per segment. Each segment has at most `window_size` windows."""

    def extract_segments(batch: pa.RecordBatch) -> Iterator[dict]:
        word_hashes, offsets = hash_words(batch["text"])
        word_counts = np.diff(offsets)
        long_enough = word_counts >= window_size
        if not long_enough.any():
            return
        word_hashes = word_hashes[np.repeat(long_enough, word_counts)]
        offsets = lengths_to_offsets(word_counts[long_enough])
        row_ids, starts, window_counts, anchors, _ = find_anchor_runs(
            word_hashes, offsets, window_size, (window_size + 1) // 2
        )
        # Together, the first and last windows cover every word in a segment.
        window_hashes = hash_windows(word_hashes, window_size).view(np.int64)
        first_window_idx = offsets[row_ids] + starts
        yield {
            "key": batch["key"].filter(long_enough).take(row_ids),
            "start": starts,
            "windows": window_counts,
            "anchor": anchors,
            "first": window_hashes[first_window_idx],
            "last": window_hashes[first_window_idx + window_counts - 1],
        }

    schema = "key binary, start int, windows int, anchor long, first long, last long"
    return map_text_blocks(texts, extract_segments, schema, _HASH_BLOCK_BYTES).select(
        "key",
        "start",
        "windows",
        "anchor",
        xxhash64("first", "last", "windows").alias("segment"),
    )


def _explode_windows(
    texts: DataFrame, segments: DataFrame, window_size: int
) -> DataFrame:
    """Return one row per window in `segments`, with its hash and position within the segment."""
    passthrough_cols = [*_SEGMENT_KEY_COLUMNS, "low", "high"]

    def extract_windows(batch: pa.RecordBatch) -> Iterator[dict]:
        word_hashes, offsets = hash_words(batch["text"])
        flat_segments = batch["segments"].flatten()
        row_ids = lengths_to_segment_ids(batch["segments"].value_lengths().to_numpy())
        starts = flat_segments.field("start").to_numpy()
        window_counts = flat_segments.field("windows").to_numpy()
        window_hashes = hash_windows(word_hashes, window_size).view(np.int64)
        yield {
            **{
                name: np.repeat(flat_segments.field(name).to_numpy(), window_counts)
                for name in passthrough_cols
            },
            "place": concat_ranges(0, window_counts),
            "window": window_hashes[
                concat_ranges(offsets[row_ids] + starts, window_counts)
            ],
        }

    segments_agg = collect_list(struct("start", "windows", *passthrough_cols)).alias(
        "segments"
    )
    texts_with_segments = texts.join(
        broadcast_if_small(
            materialize_to_scratch(segments.groupBy("key").agg(segments_agg))
        ),
        "key",
    )
    schema = "anchor long, segment long, low long, high long, place int, window long"
    return map_text_blocks(
        texts_with_segments, extract_windows, schema, _HASH_BLOCK_BYTES
    )
