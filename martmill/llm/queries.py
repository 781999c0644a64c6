"""Predefined jobs over a dataset directory with `documents`, `labels` and `embeddings` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from martmill.llm.frames import text_or_empty
from martmill.llm.mixing import mix_sources
from martmill.llm.neighbours import find_nearest_neighbours
from martmill.llm.ngram_model import train_ngram_model
from martmill.llm.ngram_scoring import score_texts
from martmill.llm.packing import pack_pieces
from martmill.llm.quality import score_quality
from martmill.llm.secret_scan import BASE_RULES, scan_secrets
from martmill.llm.simhash import find_near_duplicate_groups
from martmill.llm.suffix_dedup import remove_repeated_passages
from martmill.llm.token_counts import UnigramVocabulary, with_token_counts
from martmill.llm.token_pieces import tokenize_into_pieces
from martmill.llm.toxicity import train_toxicity, with_toxicity
from martmill.sources.dataset import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
_NUM_FOLDS = 5


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(_read_documents(spark, data_dir), temperature=2.0)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using unigram tokenization with a 32,000-piece vocabulary."""
    path = _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    vocabulary = UnigramVocabulary.from_sentencepiece(path)
    return with_token_counts(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "source", "n_pretokens", "n_tokens"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated passages of at least 400 bytes.

    `n_shared_words` counts the words in passages of more than 50 words that also occur in another
    document, including passages below the byte threshold for removal.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return aggregate(
            spans_col,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )

    docs = _read_documents(spark, data_dir)
    return remove_repeated_passages(docs, min_bytes=400, report_words=51).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        sum_span_lengths("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        sum_span_lengths("shared").alias("n_shared_words"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return with_toxicity(
        docs, train_toxicity(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 4,096-token sequences."""
    return build_packing_plan(_read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute `packed_pieces` for any documents, replacing each piece's ids with a checksum."""
    path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    pieces = tokenize_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a trigram model trained on 80% of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(1)
    model = train_ngram_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text signals, filter decision and quality score."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(docs, keep_text=False).select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the three base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(fold)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
