"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the dataset directory. All
stages except the last preserve their input columns. Nulls, empty texts and duplicate rows are
handled as documented by the operators in `martmill.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from martmill.llm.frames import materialize_to_scratch
from martmill.llm.mixing import mix_sources
from martmill.llm.quality import score_quality
from martmill.llm.queries import build_packing_plan
from martmill.llm.secret_scan import redact_text, scan_secrets
from martmill.llm.simhash import drop_near_duplicates
from martmill.sources.dataset import table_path

_READ_COLUMNS = ("doc_id", "text", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts."""
    return _restore_input_columns(
        docs, score_quality(_rename_passthrough_columns(docs)).filter("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`. No rows are dropped, and clean rows are unchanged."""
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    scanned = scan_secrets(_rename_passthrough_columns(docs))
    return _restore_input_columns(
        docs, scanned.withColumn("text", redact_text()).withColumn("n_chars", n_chars)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources in proportion to the square root of their size. Upsampled rows keep their id."""
    return _restore_input_columns(
        docs, mix_sources(_rename_passthrough_columns(docs), temperature=2.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicates, a position in a 4,096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result to shared scratch storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename the columns that no stage reads so they cannot collide with operator columns."""
    column_names = [
        name if name in _READ_COLUMNS else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*column_names)


def _restore_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    """Restore the columns of `docs` on a result derived from `_rename_passthrough_columns(docs)`."""
    return result.select(_rename_passthrough_columns(docs).columns).toDF(*docs.columns)
