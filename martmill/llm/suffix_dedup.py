"""Exact substring deduplication: remove every repeated passage of a minimum length.

A window is a substring of that length at a given offset in a text. A suffix array over the whole
corpus would not fit on one machine, so windows are sharded such that equal windows are co-located:

1. A window's anchor is its minimizer, the lowest hash among its shorter substrings, so equal windows
   have equal anchors. Adjacent windows usually share an anchor and are grouped into one segment.
2. A segment whose anchor occurs only once cannot contain a duplicate, so its text is never shuffled.
3. Identical segments are deduplicated and counted, then partitioned by anchor into shards of bounded
   size, where `burrows_wheeler` finds the repeated windows.
4. A skewed anchor with too many distinct segments for one shard, such as a boilerplate line in many
   different contexts, is processed recursively with longer anchors. The recursion ends at the latest
   when the anchor spans the whole window, at which point no skew remains.

Anchors only determine partitioning. Duplicates are detected by comparing the actual bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
)

from martmill.llm.anchors import find_anchor_runs
from martmill.llm.arrays import (
    to_byte_buffer,
    run_start_mask,
    lengths_to_offsets,
    slices_by_size,
    align_batches_by_key,
)
from martmill.llm.burrows_wheeler import MAX_SYMBOLS, find_repeated_windows
from martmill.llm.frames import (
    digest,
    document_key,
    materialize_to_scratch,
    text_or_empty,
)
from martmill.llm.shared_passages import find_shared_passages
from martmill.llm.spans import gaps_between, merge_spans
from martmill.llm.words import iter_row_blocks
from martmill.operators.joins import Lookup, broadcast_if_small, look_up
from martmill.operators.naming import unique_column_name
from martmill.operators.sizing import estimate_task_count

# Long texts are split into overlapping chunks of this many windows before hashing.
_WINDOWS_PER_CHUNK = 1 << 15
# Small enough for the hash arrays to stay in the CPU cache.
_HASH_BLOCK_BYTES = 1 << 15
# Initial anchors are a fifth of the window length; each recursion level divides the reach by 16.
_INITIAL_REACH_RATIO = 0.8
_REACH_DIVISOR = 16


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 19,
    report_words: int | None = None,
) -> DataFrame:
    """Remove all bytes covered by a `min_bytes`-long substring that occurs more than once.

    Every occurrence is removed, including the first and repeats within a single text. Matches never
    span texts and are computed on the original input. Adds `removed`, the maximal removed spans as
    `(start, end)` UTF-8 byte offsets, and `kept_bytes`, which is binary because a span boundary may
    fall inside a multi-byte character.

    A passage of many short words can still fall below `min_bytes`. If `report_words` is set, also
    adds `shared`: the maximal spans, as `(start, end)` word offsets, covered by n-grams of that many
    words that also occur in another document, whether or not they are removed. This comparison
    ignores whitespace differences and treats rows with the same id and text as one document.

    Requires `doc_id` and `text`, and returns one row per input row. Null text is treated as empty.
    Ids may be null or duplicated; a duplicate row counts as another occurrence of its text. Existing
    columns with the output names are overwritten. `shard_bytes` bounds per-task memory and does not
    affect the result.
    """
    if not (
        0 < min_bytes <= _WINDOWS_PER_CHUNK and 0 < shard_bytes <= MAX_SYMBOLS // 3
    ):
        raise ValueError(
            f"Out of range: min_bytes {min_bytes} or shard_bytes {shard_bytes}"
        )
    if report_words is not None and report_words < 1:
        raise ValueError(f"Out of range: report_words {report_words}")
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(
        document_key().alias("key"),
        text_bytes.alias("text"),
        lit(1).cast("long").alias("copies"),
    )
    repeated_runs = _find_repeated_runs(
        texts, min_bytes, math.ceil(min_bytes * _INITIAL_REACH_RATIO), shard_bytes
    )

    join_key = unique_column_name(docs, "key")
    byte_spans = transform(
        "runs", lambda run: run.withField("end", run.end + (min_bytes - 1))
    )
    removed_spans = materialize_to_scratch(
        repeated_runs.select(
            col("key").alias(join_key), merge_spans(byte_spans).alias("removed")
        )
    )
    retained_parts = transform(
        gaps_between(col("removed"), octet_length(text_or_empty())),
        lambda gap: substring(col("kept_bytes"), gap.start + 1, gap.end - gap.start),
    )
    keyed_docs = docs.drop("removed").withColumn(join_key, document_key())
    if report_words:
        shared_spans = materialize_to_scratch(
            find_shared_passages(texts.drop("copies"), report_words)
        ).toDF(join_key, "shared")
        keyed_docs = keyed_docs.drop("shared").join(
            broadcast_if_small(shared_spans), join_key, "left"
        )
        keyed_docs = keyed_docs.withColumn("shared", coalesce("shared", array()))
    return (
        keyed_docs.join(broadcast_if_small(removed_spans), join_key, "left")
        .withColumns(
            {"removed": coalesce("removed", array()), "kept_bytes": text_bytes}
        )
        .withColumn(
            "kept_bytes",
            array_join(retained_parts.cast("array<string>"), "").cast("binary"),
        )
        .drop(join_key)
    )


def _find_repeated_runs(
    texts: DataFrame, window_bytes: int, reach: int, shard_bytes: int
) -> DataFrame:
    """Return `key, runs`, the maximal spans of offsets at which repeated windows start.

    `texts` has columns `key, text, copies`. An anchor starts within the first `reach` bytes of its
    window.
    """
    segments = materialize_to_scratch(_find_shared_segments(texts, window_bytes, reach))
    num_partitions = estimate_task_count(segments)
    distinct_segments = materialize_to_scratch(
        segments.groupBy("anchor", "text")
        .agg(F.sum("copies").alias("copies"))
        .coalesce(num_partitions)
    )
    skewed_anchors = materialize_to_scratch(
        distinct_segments.groupBy("anchor")
        .agg(F.sum(length("text") + 1).alias("size"))
        .filter((col("size") > shard_bytes) & lit(reach > 1))
        .select("anchor")
        .coalesce(num_partitions)
    )
    unskewed_segments = distinct_segments.join(
        broadcast_if_small(skewed_anchors), "anchor", "anti"
    )
    segment_runs = _search_shards(
        unskewed_segments.repartition(num_partitions, "anchor"),
        window_bytes,
        shard_bytes,
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = distinct_segments.join(
            broadcast_if_small(skewed_anchors), "anchor", "semi"
        ).select(digest("text").alias("key"), "text", "copies")
        skewed_runs = _find_repeated_runs(
            materialize_to_scratch(skewed_segments),
            window_bytes,
            max(reach // _REACH_DIVISOR, 1),
            shard_bytes,
        )
        segment_runs = segment_runs.union(skewed_runs.select("key", inline("runs")))

    segment_offsets = segments.select(
        "key", col("start").alias("place"), digest("text").alias("segment")
    )
    runs_lookup = Lookup(
        materialize_to_scratch(segment_runs).withColumnRenamed("key", "segment"),
        ["segment"],
    )
    absolute_run = struct(
        *[(col("place") + col(bound)).alias(bound) for bound in ("start", "end")]
    )
    return (
        look_up(segment_offsets, runs_lookup)
        .groupBy("key")
        .agg(collect_set(absolute_run).alias("runs"))
        .withColumn("runs", merge_spans(col("runs")))
        .coalesce(num_partitions)
    )


def _find_shared_segments(texts: DataFrame, window_bytes: int, reach: int) -> DataFrame:
    """Return segments whose anchor occurs more than once, as `key, start, anchor, text, copies`."""

    def compute_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, _HASH_BLOCK_BYTES):
            buffer, offsets = to_byte_buffer(block["text"])
            row, start, num_windows, anchor, occurrences = find_anchor_runs(
                buffer, offsets, window_bytes, reach
            )
            yield pa.record_batch(
                {
                    "key": block["key"].take(row),
                    "start": block["start"].to_numpy()[row] + start,
                    "windows": num_windows,
                    "anchor": anchor,
                    "seen": block["copies"].to_numpy()[row] * occurrences,
                }
            )

    chunk_starts = sequence(
        lit(0), length("text") - window_bytes, lit(_WINDOWS_PER_CHUNK)
    )
    chunk_text = substring(
        "text", col("start") + 1, _WINDOWS_PER_CHUNK + window_bytes - 1
    )
    anchors = materialize_to_scratch(
        texts.filter(length("text") >= window_bytes)
        .withColumn("start", explode(chunk_starts))
        .withColumn("text", chunk_text)
        .mapInArrow(
            compute_anchors,
            "key binary, start long, windows long, anchor long, seen long",
        )
    )
    shared_anchors = (
        anchors.groupBy("anchor").agg(F.sum("seen").alias("seen")).filter("seen > 1")
    )
    shared_anchors = materialize_to_scratch(
        shared_anchors.select("anchor").coalesce(estimate_task_count(anchors))
    )
    candidate_segments = materialize_to_scratch(
        look_up(anchors.drop("seen"), Lookup(shared_anchors, ["anchor"]))
        .groupBy("key")
        .agg(collect_set(struct("start", "windows", "anchor")).alias("segments"))
        .coalesce(estimate_task_count(anchors))
    )
    segment_text = substring(
        "text", col("start") + 1, col("windows") + (window_bytes - 1)
    )
    return (
        texts.join(broadcast_if_small(candidate_segments), "key")
        .select("key", "text", "copies", inline("segments"))
        .select("key", "start", "anchor", segment_text.alias("text"), "copies")
        .coalesce(estimate_task_count(texts))
    )


def _search_shards(
    segments: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return runs of repeated windows by segment digest. Input must be partitioned by anchor."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_by_key(batches, "anchor"):
            group_offsets = np.append(
                np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), len(batch)
            )
            group_sizes = np.diff(
                lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)[
                    group_offsets
                ]
            )
            for group_slice in slices_by_size(group_sizes, shard_bytes):
                shard = batch[
                    group_offsets[group_slice.start] : group_offsets[group_slice.stop]
                ]
                row, start, end = find_repeated_windows(
                    *to_byte_buffer(shard["text"]),
                    shard["copies"].to_numpy(),
                    window_bytes,
                )
                yield pa.record_batch(
                    {"key": shard["key"].take(row), "start": start, "end": end}
                )

    return (
        segments.sortWithinPartitions("anchor")
        .withColumn("key", digest("text"))
        .mapInArrow(search_partition, "key binary, start long, end long")
    )
