"""Detection of duplicate files and sales. Loads and the fact table do not deduplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from martmill.operators.joins import Lookup, look_up
from martmill.operators.scratch import materialize

_SALE_KEY_COLUMNS = ("id", "sale_date", "sale_customer_id", "sale_product_id")


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return each duplicate file with its original, the identical file whose name sorts first.

    Files with no records are ignored, since they cannot produce duplicate rows. Content digests are
    shuffled instead of the content itself.
    """
    non_empty_df = files_df.filter(col("content").rlike(r"(?s)\n."))
    digests_df = materialize(
        non_empty_df.selectExpr("file_name", "sha2(content, 256) AS digest")
    )
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("file_name").alias("same_as"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined_df = look_up(digests_df, Lookup(originals_df, ["digest"]))
    return joined_df.filter("file_name != same_as").select(
        "file_name", "same_as", "copies"
    )


def find_duplicate_sales(raw_df: DataFrame) -> DataFrame:
    """Return each duplicated raw sale with its number of `copies` and the overcounted revenue.

    The sale key and amount are compared exactly. The other columns are shuffled as a 64-bit hash,
    which only has to distinguish amended versions of the same sale.
    """
    # xxhash64 skips nulls, so include a null mask in the hash input.
    null_flags = ", ".join(f"`{name}` IS NULL" for name in raw_df.columns)
    row_hash = xxhash64(*raw_df.columns, expr(f"array({null_flags})"))
    copies = count("*")
    amount = col("sale_total_price").cast("double")
    return (
        raw_df.groupBy(*_SALE_KEY_COLUMNS, "sale_total_price", row_hash)
        .agg(copies.alias("copies"), ((copies - 1) * amount).alias("repeated_revenue"))
        .filter(col("copies") > 1)
        .select(*_SALE_KEY_COLUMNS, "copies", "repeated_revenue")
    )
