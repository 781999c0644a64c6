"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from martmill.llm import queries
from martmill.llm.kd_tree import KdTree
from martmill.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from tests.helpers import assert_same_rows, make_df
from tests.llm.helpers import read_table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(result_rows, vectors, query_ids, k=10):
    """Return recall@k against the exact neighbours, also validating every score and rank."""
    hits = 0
    for query_id in query_ids:
        distances = {
            i: math.dist(vectors[query_id], v)
            for i, v in vectors.items()
            if i != query_id
        }
        neighbours = sorted(row[1:] for row in result_rows if row.query_id == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (row[2], row[1]))
        assert all(
            score == pytest.approx(distances[i], rel=1e-12)
            for _, i, score in neighbours
        )
        expected_ids = sorted(distances, key=lambda i: (distances[i], i))[:k]
        hits += len({i for _, i, _ in neighbours} & set(expected_ids))
    return hits / k / len(query_ids)


def test_kd_tree_yields_all_points_in_distance_order():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(3_000, 3)), np.ones((300, 3))])
    for query in 2 * rng.normal(size=(20, 3)):
        indices, distances = map(
            np.concatenate, zip(*KdTree(points).nearest_first(query))
        )
        assert sorted(indices) == list(range(len(points)))
        assert distances == pytest.approx(np.sort(((points - query) ** 2).sum(axis=1)))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_job_meets_recall_target(spark, given_data):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(given_data, "embeddings")
    }
    rows = queries.embedding_neighbours(spark, given_data).collect()
    assert compute_recall(rows, vectors, [i for i in vectors if i % 100 == 0]) >= 0.95


def test_recall_stays_high_across_shards_and_drops_with_low_confidence(spark):
    points = np.random.default_rng(1).normal(size=(4_000, 24)).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTORS_SCHEMA)

    def measure_recall(**options):
        rows = find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 50 = 0"), **options
        ).collect()
        return compute_recall(rows, vectors, range(0, 4_000, 50))

    assert (
        measure_recall(shard_rows=1_500, block_rows=20)
        >= 0.98
        > measure_recall(confidence=0.2)
    )


def test_vectors_with_duplicate_ids_are_all_candidates(spark):
    rows = [
        (0, [1, 0]),
        *[(7, [1, step]) for step in range(1, 900)],
        (7, [1, 1]),
        (8, [1, 2]),
    ]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), k=4, shard_rows=100
    )
    assert_same_rows(
        result_df, [(0, 1, 7, 1.0), (0, 2, 7, 1.0), (0, 3, 7, 2.0), (0, 4, 8, 2.0)]
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1, 0]),
        (0, [9, 9]),
        (3, [1, 1]),
        (2, [1, -1]),
        (2, [1, -1]),
        (4, [1, 0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [math.nan, 0]),
        (None, [1, 0]),
    ]
    rows += [(10, [1, math.inf]), (11, [1, 0, 0])]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "score", "rank"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 4")
    )
    assert_same_rows(
        result_df, [(0, 1, 4, 0.0), (0, 2, 2, 1.0), (0, 3, 2, 1.0), (0, 4, 3, 1.0)]
    )
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)).isEmpty()
