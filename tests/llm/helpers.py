"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba de ki lo mu na pe ri so tu ven dor mil kas".split()
_STOP_WORDS = "the of and to in is that with".split()
# Names that the operators use for their output and temporary columns.
_CONFLICTING_COLUMN_NAMES = """
    _result _key _salt _row_hash _rank _blob _table _count _number key start end size count row
    shard version weight rate cell point pos col dotted.name
""".split()


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def documents(spark, rows):
    """Build a documents DataFrame from texts or (id, text) pairs."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return make_df(spark, records, DOCUMENTS_SCHEMA)


def make_edge_case_rows():
    """Return (id, text) pairs covering nulls, duplicates, special characters and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "two  WORDS"),
        (None, generate_text("no id", 90)),
        (None, None),
        (6, generate_text("twice", 90)),
        (6, generate_text("twice", 90)),
        (6, generate_text("same id", 90)),
        (
            -7,
            "ÉCOLE e\u0301 straße 日本語 😀\N{NO-BREAK SPACE}x\x00y \x1c \ufeff▁ İ "
            * 3,
        ),
        (2**62, generate_text("long", 30_000)),
        (8, "a" * 3_000),
        (9, "la " * 2_000),
    ]


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with an operator's own, plus a map-typed column."""
    extra_columns = {
        name: lit("theirs") for name in [*_CONFLICTING_COLUMN_NAMES, *names]
    }
    return df.withColumns(extra_columns).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )


def assert_extra_columns_unchanged(rows):
    assert rows and all(
        row[name] == "theirs" for row in rows for name in _CONFLICTING_COLUMN_NAMES
    )


def tokenize_lowercase(text):
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_document_rows(data_dir):
    return [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]
