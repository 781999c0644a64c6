"""Tests that lookup joins match a nested loop join and spread hot keys across tasks."""

import pytest

from martmill.operators.joins import Lookup, look_up, build_membership_lookup
from martmill.operators.skew import find_hot_keys
from tests.helpers import (
    NO_COALESCE_CONF,
    assert_same_rows,
    collect_column,
    make_df,
    largest_task_share,
    get_physical_plan,
    session_settings,
)

SKEWED_KEYS = [1] * 300 + [None] * 200 + list(range(2, 100))
LOOKUP_ROWS = [
    (1, "hot"),
    (1, "hot again"),
    (2, "two"),
    (None, "null"),
    (2**40, "unused"),
]


def nested_loop_join(how, null_safe):
    for key in SKEWED_KEYS:
        matches = [
            name
            for right_key, name in LOOKUP_ROWS
            if right_key == key and (null_safe or key is not None)
        ]
        if how == "anti":
            yield from [] if matches else [(key,)]
        else:
            yield from [
                (key, name) for name in matches or ([None] if how == "left" else [])
            ]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_lookup_matches_nested_loop_join(spark, either_size, how, null_safe):
    df = make_df(spark, zip(SKEWED_KEYS), "key int")
    lookup_df = make_df(spark, LOOKUP_ROWS, "key bigint, name string")
    joined_df = look_up(df, Lookup(lookup_df, ["key"], null_safe), how=how)
    assert_same_rows(joined_df, nested_loop_join(how, null_safe))


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        look_up(spark.range(1), Lookup(spark.range(1), ["id"]), how="full")


def test_broadcasts_only_tables_within_threshold(spark):
    df = spark.range(100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" in get_physical_plan(
            look_up(df, Lookup(spark.range(100), ["id"]))
        )
        assert "Broadcast" not in get_physical_plan(
            look_up(df, Lookup(spark.range(50_000), ["id"]))
        )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_hot_key_is_spread_across_tasks(spark, distributed, payload):
    df = spark.range(0, 8000, 1, 64).selectExpr(
        "if(id % 2 = 0, 1, id) AS key", f"{payload} AS p"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, NO_COALESCE_CONF):
        assert largest_task_share(df.join(lookup_df, "key")) > 0.5
        assert largest_task_share(look_up(df, Lookup(lookup_df, ["key"]))) < 0.25


def test_salted_partitioning_is_deterministic(spark, distributed):
    df = spark.range(0, 2000, 1, 8).selectExpr("if(id % 2 = 0, 1, id) AS key", "id")
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = look_up(df, Lookup(spark.range(2000).toDF("key"), ["key"]))
        first_run, second_run = [
            joined_df.selectExpr("id", "spark_partition_id()").collect()
            for _ in range(2)
        ]
    assert_same_rows(second_run, first_run)


def test_hot_keys_are_detected_per_join_key(spark, distributed):
    df = spark.range(90_000).selectExpr("id AS even", "if(id % 3 = 0, 0, id) AS skewed")
    even_hot_keys, skewed_hot_keys = find_hot_keys(df, [["even"], ["skewed"]])
    salt_counts = collect_column(
        spark.range(3).select(skewed_hot_keys.parts("id").alias("parts")), "parts"
    )
    assert not even_hot_keys
    assert salt_counts[0] > 1 and salt_counts[1:] == [1, 1]


def test_membership_lookup_flags_rows_without_duplicating_them(spark, either_size):
    df = make_df(spark, zip(SKEWED_KEYS), "key int")
    members_df = make_df(spark, zip([1, 5, None]), "id int")
    lookup, is_member = build_membership_lookup(df, "key", members_df)
    flagged_df = look_up(df, lookup, how="left").select("key", is_member)
    assert_same_rows(flagged_df, [(key, key in (1, 5)) for key in SKEWED_KEYS])
