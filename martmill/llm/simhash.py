"""Near-duplicate document detection with SimHash (Charikar, 2002).

Two documents share an edge if their 64-bit fingerprints are within a small Hamming distance, and
each connected component forms a group. Fingerprints are deduplicated first, so any number of exact
copies becomes a single node. Edges between distinct fingerprints come from `popcount_join`, which
has no false negatives.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number, struct, to_json
from xxhash import xxh64_intdigest

from martmill.llm.arrays import to_byte_buffer, lengths_to_segment_ids, concat_ranges
from martmill.llm.frames import document_key, materialize_to_scratch, with_text_columns
from martmill.llm.popcount_join import find_spanning_edges
from martmill.llm.words import split_words
from martmill.operators.components import connected_components
from martmill.operators.joins import Lookup, broadcast_if_small, look_up
from martmill.operators.naming import named, unique_column_name
from martmill.operators.scratch import materialize_if_needed
from martmill.operators.sizing import estimate_task_count

_HASH_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a bigint `fingerprint` column with each bit that is set in over half the shingle hashes.

    Shingles are ASCII-lowercased word n-grams, joined by spaces and hashed with XXH64 (seed 42).
    Repeated shingles count every time. A text with fewer than `shingle_words` words is a single
    shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return with_text_columns(
        docs, partial(_compute_fingerprints, width=shingle_words), "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Requires `doc_id` and `text`; other columns are ignored. Null and empty texts form one group.
    Rows with the same id are grouped independently by their text. `component_id` is null only if
    every id in the group is null.
    """
    fingerprints = materialize_to_scratch(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    component_ids = _min_per_component(fingerprints, "doc_id", max_distance).toDF(
        "fingerprint", "component_id"
    )
    return look_up(fingerprints, Lookup(component_ids, ["fingerprint"])).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per group from `find_near_duplicate_groups`.

    The row with the lowest id is kept, nulls last. Ties are broken by a hash of the text and then
    by the other columns, so the result does not depend on row order.
    """
    docs = materialize_if_needed(docs)
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", document_key().alias("key")
    )
    fingerprints = materialize_to_scratch(
        with_fingerprints(
            docs.select(sort_key.alias("claim"), "text"), shingle_words
        ).drop("text")
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    keys_to_keep = _min_per_component(fingerprints, "claim", max_distance).select(
        col("claim.key").alias(key_col)
    )
    tiebreaker = to_json(struct(*map(named, docs.drop("text").columns)))
    return (
        docs.withColumn(key_col, document_key())
        # Spark also applies this limit before the shuffle, so each task shuffles one row per key.
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
        )
        .filter(col(rank_col) == 1)
        .join(
            broadcast_if_small(materialize_to_scratch(keys_to_keep.distinct())),
            key_col,
            "semi",
        )
        .drop(key_col, rank_col)
    )


def _min_per_component(
    fingerprints: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum `value_col` in its connected component."""
    min_value = F.min(value_col).alias(value_col)
    num_partitions = estimate_task_count(fingerprints)
    nodes = materialize_to_scratch(
        fingerprints.groupBy("fingerprint").agg(min_value).coalesce(num_partitions)
    )
    edges = find_spanning_edges(nodes.select("fingerprint"), max_distance)
    components = broadcast_if_small(
        connected_components(edges).toDF("fingerprint", "component")
    )

    connected_nodes = materialize_to_scratch(
        nodes.join(components, "fingerprint").coalesce(num_partitions)
    )
    component_mins = (
        connected_nodes.groupBy("component")
        .agg(min_value)
        .coalesce(estimate_task_count(connected_nodes))
    )
    connected_with_min = look_up(
        connected_nodes.drop(value_col), Lookup(component_mins, ["component"])
    ).drop("component")
    return nodes.join(components, "fingerprint", "anti").unionByName(connected_with_min)


def _compute_fingerprints(texts: pa.Array, width: int) -> dict[str, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    delimited_words = pc.binary_join_element_wise(words.distinct, "", " ").take(
        words.ids
    )
    buffer, word_starts = to_byte_buffer(delimited_words)

    shingle_counts = np.maximum(words.per_text - (width - 1), words.per_text > 0)
    text_ids = lengths_to_segment_ids(shingle_counts)
    first_word_idx = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = word_starts[first_word_idx]
    ends = (
        word_starts[np.minimum(first_word_idx + width, words.offsets[1:][text_ids])] - 1
    )
    shingles = map(buffer.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(starts)
    )

    # Per-byte histograms take 8 passes, whereas counting each bit separately would take 64.
    bit_counts = [
        np.bincount(text_ids << 8 | byte_values, minlength=len(texts) << 8).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
