"""Tests for the DataFrame utilities shared by the operators."""

from pyspark.sql.functions import xxhash64

from martmill.llm.frames import with_row_hash
from tests.helpers import assert_same_rows
from tests.llm.helpers import assert_extra_columns_unchanged, with_conflicting_columns


def test_row_hash_disambiguates_duplicates_and_keeps_plain_hash_for_unique_rows(
    spark, either_size
):
    keys_df = spark.range(0, 900, 1, 4).selectExpr(
        "CASE WHEN id % 3 > 0 THEN id END AS doc_id"
    )
    hashed_df = with_row_hash(
        with_conflicting_columns(keys_df, "_place"), "hash", "doc_id"
    )
    rows = hashed_df.withColumn("plain", xxhash64("doc_id")).collect()
    assert len({row.hash for row in rows}) == len(rows) == 900
    assert all((row.hash == row.plain) == (row.doc_id is not None) for row in rows)
    assert_same_rows(hashed_df.select("hash"), [(row.hash,) for row in rows])
    assert_extra_columns_unchanged(rows)
