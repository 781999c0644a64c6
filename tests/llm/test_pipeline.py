"""Integration tests for the five-stage corpus pipeline."""

from pyspark.sql.functions import col, when

import corpus_pipeline
from martmill.llm.frames import materialize_to_scratch
from tests.llm.helpers import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_applies_its_transformation(spark):
    clean_texts = {i: generate_text(i, 150) for i in range(40)}
    # The password is a dummy test value.
    text_with_secret = generate_text("leak", 150) + " password=madeup123"
    dirty_texts = {
        50: "too short",
        51: "$$$ ".join(clean_texts[0].split()),
        52: clean_texts[3].title(),
        53: text_with_secret,
    }
    docs = documents(spark, [*(clean_texts | dirty_texts).items()])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_to_scratch(stage(spark, docs, ""))
        outputs[name] = docs.collect()

    assert {row.doc_id for row in outputs["quality_rules"]} == {*clean_texts, 52, 53}
    assert {row.doc_id for row in outputs["simhash_near_dedup"]} == {*clean_texts, 53}
    redacted_texts = clean_texts | {53: generate_text("leak", 150) + " [SECRET]"}
    assert {row.doc_id: row.text for row in outputs["secret_scans"]} == redacted_texts
    assert all(row.n_chars == len(row.text) for row in outputs["secret_scans"])
    assert set(outputs["source_mixing"]) < set(outputs["secret_scans"])
    mixed_ids, packed_ids = (
        sorted(row.doc_id for row in outputs[name]) for name in list(outputs)[-2:]
    )
    assert mixed_ids == packed_ids and len(set(mixed_ids)) < len(mixed_ids)


def test_stages_handle_edge_cases_and_preserve_columns(spark):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "source", when(col("doc_id") > 5, "web")
    )
    docs = materialize_to_scratch(
        with_conflicting_columns(docs, "quality", "kept", "secrets", "copy", "other_1")
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs, "")
        assert result_df.dtypes == docs.dtypes
        rows = result_df.collect()
        assert_extra_columns_unchanged(rows)
        assert all(
            row.quality == row.secrets == row["copy"] == "theirs" for row in rows
        )
    assert pack_stage(spark, docs, "").filter("piece = 0").count() == len(
        make_edge_case_rows()
    )


def test_end_to_end_run_produces_packed_sequences(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus)
    assert (
        packed_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert packed_df.filter("offset + length > 4096").isEmpty()
