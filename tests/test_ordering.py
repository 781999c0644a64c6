"""Test row numbers, ranks and running sums against plain Python, single-task and distributed."""

import random

import pytest
from pyspark.sql.functions import col, desc, lit

from martmill.operators.ordering import (
    get_next_id,
    with_row_number,
    with_rank,
    with_running_sum,
    top_n_with_rank,
)
from tests.helpers import (
    NO_COALESCE_CONF,
    assert_same_rows,
    collect_column,
    make_df,
    largest_task_share,
    get_physical_plan,
    session_settings,
)

SCHEMA = "id int, team string, score bigint"


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed toward one team and one score, with nulls in both columns."""
    rng = random.Random(3)
    teams = ["a", "a", "a", "b", "c", None]
    return [
        (i, rng.choice(teams), rng.choice([7, 7, None, *rng.sample(range(-50, 50), 3)]))
        for i in range(400)
    ]


def nulls_first_key(value):
    return value is not None, value or 0


def compute_expected_rank(score, scores):
    return 1 + sum(nulls_first_key(other) > nulls_first_key(score) for other in scores)


def test_row_numbers_are_consecutive_in_sort_order(spark, either_size, rows):
    result = with_row_number(
        make_df(spark, rows, SCHEMA), ["score", "id"], "n", first=10, drop=["team"]
    )
    sorted_rows = sorted(rows, key=lambda row: (nulls_first_key(row[2]), row[0]))
    assert_same_rows(
        result, [(n, i, score) for n, (i, _, score) in enumerate(sorted_rows, 10)]
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, distributed):
    duplicates_df = spark.range(0, 4000, 1, 32).select(lit("same").alias("x"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        result = with_row_number(duplicates_df, ["x"], "n")
    assert sorted(collect_column(result, "n")) == list(range(1, 4001))
    assert largest_task_share(result) < 0.3


def test_row_numbers_use_materialized_partitions_to_survive_executor_loss(
    spark, distributed
):
    result = with_row_number(spark.range(100), [desc("id")], "n")
    assert result.inputFiles()
    assert "rangepartitioning" not in get_physical_plan(result)


def test_next_id_follows_max_id(spark):
    assert get_next_id(spark.range(2**40, 2**40 + 3), "id") == 2**40 + 3
    assert get_next_id(spark.range(0), "id") == 1


@pytest.mark.parametrize("within", [[], ["team"]])
def test_rank_is_one_plus_count_of_higher_scores(spark, either_size, rows, within):
    def get_partition_scores(team):
        return [
            score for _, other_team, score in rows if not within or other_team == team
        ]

    result = with_rank(make_df(spark, rows, SCHEMA), col("score"), "rank", within)
    assert_same_rows(
        result,
        [
            (*row, compute_expected_rank(row[2], get_partition_scores(row[1])))
            for row in rows
        ],
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_sum_skips_nulls(spark, either_size, rows, within):
    rows = [(i, team, None if i < 120 else score) for i, team, score in rows]

    def compute_expected_sum(row_id, team):
        window_rows = [
            row for row in rows[: row_id + 1] if not within or row[1] == team
        ]
        scores = [score for _, _, score in window_rows if score is not None]
        return sum(scores) if scores else None

    result = with_running_sum(
        make_df(spark, rows, SCHEMA), "score", ["id"], "sum", within
    )
    assert_same_rows(result, [(*row, compute_expected_sum(*row[:2])) for row in rows])


def test_top_n_returns_global_ranks(spark):
    rows = [
        (1, "a", 5),
        (2, "a", 9),
        (3, "a", 5),
        (4, "a", None),
        (5, "a", 9),
        (6, "a", 5),
    ]
    top_df = top_n_with_rank(
        make_df(spark, rows, SCHEMA), col("score"), "rank", 4, ["id"]
    )
    assert top_df.select("id", "rank").collect() == [(2, 1), (5, 1), (1, 3), (3, 3)]


def test_empty_input_returns_empty_output(spark, either_size):
    empty_df = make_df(spark, [], SCHEMA)
    assert with_row_number(empty_df, ["id"], "n").isEmpty()
    assert with_rank(empty_df, col("score"), "rank").isEmpty()
