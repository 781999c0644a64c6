"""Tests for source mixing: source proportions, copy count distribution and output order."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martmill.llm import queries
from martmill.llm.mixing import mix_sources, compute_repetition_rates
from tests.helpers import (
    assert_same_rows,
    make_df,
    largest_task_share,
    get_physical_plan,
)
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_unchanged,
    read_document_rows,
    with_conflicting_columns,
)


def sources(spark, doc_counts):
    source_names = [name for name, count in doc_counts.items() for _ in range(count)]
    return make_df(
        spark,
        [(i, "text", "en", name, 4) for i, name in enumerate(source_names)],
        DOCUMENTS_SCHEMA,
    )


def test_computes_rates_from_weights_or_temperature(spark):
    docs = sources(spark, {"web": 900, None: 100})
    weighted_rates_df = compute_repetition_rates(
        docs, {"web": 1, None: 1, "absent": 5}, epochs=1.8
    )
    assert_same_rows(
        weighted_rates_df, [("web", 3600, 0.5, 1.0), (None, 400, 0.5, 9.0)]
    )
    temperature_rates_df = compute_repetition_rates(docs, temperature=2, size=lit(1))
    assert_same_rows(
        temperature_rates_df, [("web", 900, 0.75, 750 / 900), (None, 100, 0.25, 2.5)]
    )


def test_copy_counts_are_poisson_and_match_target_proportions(spark, either_size):
    docs = sources(spark, {"web": 16_000, None: 4_000, "unwanted": 4_000})
    rows = (
        mix_sources(docs, {"web": 2, None: 1})
        .select("doc_id", "source", "copy")
        .collect()
    )
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx({"web": 16_000, None: 8_000}, rel=0.03)

    copy_counts = Counter(row.doc_id for row in rows if row.source is None)
    histogram = Counter(copy_counts.values()) + Counter({0: 4_000 - len(copy_counts)})
    for count in range(7):
        poisson_pmf = math.exp(-2) * 2**count / math.factorial(count)
        assert histogram[count] / 4_000 == pytest.approx(poisson_pmf, abs=0.02)
    assert len(set(rows)) == len(rows)


def test_large_rate_does_not_underflow(spark):
    mixed_df = mix_sources(sources(spark, {"tiny": 2}), epochs=3_000)
    for _, count, max_copy in (
        mixed_df.groupBy("doc_id").agg(F.count("*"), F.max("copy")).collect()
    ):
        assert count == max_copy + 1 == pytest.approx(3_000, abs=250)
    assert largest_task_share(mixed_df) < 0.2


def test_heavily_duplicated_row_matches_target_proportion_without_skew(
    spark, either_size
):
    rows = [(None, "same", "en", "echo", 4)] * 4_000
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).union(sources(spark, {"web": 4_000}))
    mixed_df = mix_sources(docs, {"echo": 3, "web": 1})
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert source_counts == pytest.approx({"echo": 6_000, "web": 2_000}, rel=0.06)
    assert largest_task_share(mixed_df) < 0.2


def test_output_order_is_global_and_depends_only_on_seed(spark):
    docs = with_conflicting_columns(
        sources(spark, {"a": 300, "b": 100}), "copy", "shuffle_key"
    )
    rows = mix_sources(docs).collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert mix_sources(docs.repartition(5)).collect() == rows
    assert mix_sources(docs, seed=1).collect() != rows
    assert_extra_columns_unchanged(rows)


def test_job_returns_only_input_rows_and_uses_no_python_udfs(spark, corpus):
    mixed_df = queries.source_mix(spark, corpus)
    assert {row[:2] for row in mixed_df.collect()} <= set(read_document_rows(corpus))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed_df))


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(sources(spark, {"a": 1}), {"a": -1})
