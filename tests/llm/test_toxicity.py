"""Test deobfuscation and held-out toxicity accuracy. The insults are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martmill.llm import queries
from martmill.llm.deobfuscation import deobfuscate
from martmill.llm.toxicity import train_toxicity, with_toxicity
from tests.helpers import assert_same_rows, make_df
from tests.llm.helpers import (
    assert_extra_columns_unchanged,
    documents,
    read_document_rows,
    generate_text,
    read_table,
    with_conflicting_columns,
)

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "i d i o t": "idiot",
    "id iot": "idiot",
    "St up id!": "stupid",
    "I.D.I.O.T.": "idiot",
    "idiooooot!!": "idiot",
    "$tup!d": "stupid",
    "s 7 u p 1 d,": "stupid",
    "l0000s3r": "loser",
    "lo\N{ZERO WIDTH SPACE}ser": "loser",
    "ｌｏｓｅｒ": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [
        " ".join(rng.sample(["idiot", "stupid", "loser"], 2)) for _ in range(300)
    ]
    texts = [
        f"{generate_text(i, 60)} {insults[i] * (i % 4 == 0)} good 2024"
        for i in range(300)
    ]
    labels_df = make_df(
        spark, [(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int"
    )
    return train_toxicity(documents(spark, texts), labels_df)


def test_obfuscated_words_are_restored(model):
    restored = deobfuscate(
        pa.array([f"the {word} of" for word in OBFUSCATED_WORDS]), model.characters
    )
    assert restored.to_pylist() == [
        f"the {word} of " for word in OBFUSCATED_WORDS.values()
    ]


def test_fragments_are_not_joined_across_texts_or_punctuation(model):
    restored = deobfuscate(pa.array(["id", "", "iot", "id, iot"]), model.characters)
    assert restored.to_pylist() == ["id ", "", "iot ", "id iot "]
    assert deobfuscate(pa.array(["", " "]), model.characters).to_pylist() == ["", ""]


def test_deobfuscation_preserves_plain_words(model):
    texts = [generate_text("unseen", 500) + " Good, 2024!", "", "... ---"]
    expected = [
        texts[0].lower().translate(dict.fromkeys(map(ord, ".,!"))).split(),
        [],
        [],
    ]
    restored = deobfuscate(pa.array(texts), model.characters).to_pylist()
    assert [text.split() for text in restored] == expected


def test_obfuscated_insults_score_as_toxic_and_clean_text_does_not(spark, model):
    toxic_texts = [
        f"{generate_text(-i, 60)} {word} the {word} and {word}"
        for i, word in enumerate(OBFUSCATED_WORDS)
    ]
    toxic_texts.append(generate_text("long", 30_000) + " stupid idiot")
    docs = documents(
        spark,
        [
            *toxic_texts,
            generate_text("clean", 60),
            generate_text("long", 30_000),
            "",
            None,
        ],
    )
    scored_df = with_toxicity(
        with_conflicting_columns(docs, "toxicity"), model, keep_restored=True
    )
    rows = scored_df.orderBy("doc_id").collect()
    assert [row.toxicity > 0.5 for row in rows] == [True] * len(toxic_texts) + [
        False
    ] * 4
    assert rows[0].restored.endswith("idiot the idiot and idiot ")
    assert_extra_columns_unchanged(rows)


def test_every_row_is_scored(spark, corpus):
    rows = queries.toxicity_scores(spark, corpus).collect()
    expected_split = [
        (i, i is not None and zlib.crc32(b"%d" % i) % 5 == 0)
        for i, _ in read_document_rows(corpus)
    ]
    assert_same_rows([row[:2] for row in rows], expected_split)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, given_data, tmp_path
):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_table(given_data, "labels")
    }
    rows = queries.toxicity_scores(spark, given_data).collect()
    held_out = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    assert sum(
        row.predicted == labels_by_id[row.doc_id] for row in held_out
    ) >= 0.95 * len(held_out)

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    labels_df = spark.read.parquet(f"{given_data}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", F.abs(col("toxic") - is_held_out.cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{given_data}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), rows)
