"""Approximate nearest neighbour search using stable random projections (Sun et al., "SRS", 2014).

Gaussian projections are 2-stable: for any two vectors, the ratio of their projected to their
original squared distance follows a chi-square distribution. A kd-tree yields candidates in order of
projected distance, and each is verified against the original vector. The search stops once any
vector as near as the current k-th best would, with the requested confidence, already have been seen.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each
task searches one shard for one block. Nothing is broadcast or fitted on a sample.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from martmill.llm.frames import with_row_hash
from martmill.llm.kd_tree import KdTree, squared_distances
from martmill.operators.scratch import materialize_if_needed
from martmill.operators.sizing import get_shuffle_partitions

_VERIFY_BATCH_SIZE = 256
# Projections of equal vectors can differ by rounding error, so keep the stopping radius above 0.
_ROUNDING_TOLERANCE = 1e-20
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    projections: int = 12,
    confidence: float = 0.98,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id, rank, vec_id, score`.

    `score` is the exact Euclidean distance. Each true neighbour is found with a probability of at
    least `confidence`. Ties are broken by lowest id, and rows with the query's own id are excluded.

    Both DataFrames require `vec_id` and `embedding`; other columns are ignored. A row is dropped if
    its id is null, or its vector is null, zero, or has a null or non-finite component. Only vectors
    of the same dimension are compared. Candidates with duplicate ids are all kept and are spread
    across the shards. Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if min(k, projections, shard_rows, block_rows) < 1 or not 0 < confidence < 1:
        raise ValueError("Counts must be positive, and the confidence between 0 and 1")
    vectors = materialize_if_needed(_filter_valid_vectors(vectors))
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries = materialize_if_needed(queries)
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    num_blocks = max(
        math.ceil(queries.count() / block_rows), math.ceil(num_partitions / num_shards)
    )
    chi2_threshold = chi_square_quantile(confidence, projections)
    vectors = with_row_hash(vectors, "hash", "vec_id")
    queries = queries.withColumn("hash", xxhash64("vec_id"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            _search_shard(shard, block, k, projections, chi2_threshold, seed)
            if shard and block
            else []
        )
        return pa.Table.from_batches(batches, _NEIGHBOURS_SCHEMA).combine_chunks()

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.withColumn(bucket_col, pmod("hash", num_buckets).cast("int"))
            .withColumn("dimensions", size("embedding"))
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .repartition(num_partitions, "shard", "block", "dimensions")
            .groupBy("shard", "block", "dimensions")
        )

    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        bucket_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
        .cogroup(
            bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
        .sortWithinPartitions("query_id", "rank")
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the quantile at `probability` of a chi-square with `dof` degrees of freedom."""

    def cdf(x: float) -> float:
        exponents = (dof / 2 + n for n in range(int(x) + 100))
        return sum(
            math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1))
            for a in exponents
        )

    low, high = 0.0, 4.0 * dof + 200
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return df.filter(col("vec_id").isNotNull() & is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    projections: int,
    chi2_threshold: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by("hash")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(shard)
    projection_matrix = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], projections)
    )
    tree = KdTree(vectors @ projection_matrix)

    for query_id, query in zip(block["vec_id"].to_numpy(), _to_embedding_matrix(block)):
        best_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        kth_distance = math.inf
        tolerance = _ROUNDING_TOLERANCE * query @ query
        candidate_batches = (
            (indices[start : start + _VERIFY_BATCH_SIZE], projected_sq_dists[start])
            for indices, projected_sq_dists in tree.nearest_first(
                query @ projection_matrix
            )
            for start in range(0, len(indices), _VERIFY_BATCH_SIZE)
        )
        for indices, min_projected_sq_dist in candidate_batches:
            if min_projected_sq_dist > chi2_threshold * (kth_distance**2 + tolerance):
                break
            distances = np.sqrt(squared_distances(vectors.take(indices, 0), query))
            is_candidate = (distances <= kth_distance) & (ids[indices] != query_id)
            if is_candidate.any():
                best_ids = np.concatenate([best_ids, ids[indices[is_candidate]]])
                scores = np.concatenate([scores, distances[is_candidate]])
                top_k = np.lexsort((best_ids, scores))[:k]
                best_ids, scores = best_ids[top_k], scores[top_k]
                kth_distance = scores[-1] if len(best_ids) == k else math.inf
        yield pa.record_batch(
            [np.full(len(best_ids), query_id), best_ids, scores], _NEIGHBOURS_SCHEMA
        )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)
