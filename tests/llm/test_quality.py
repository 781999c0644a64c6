"""Tests for quality signals against a Python reference and the label model against ground truth."""

from collections import Counter

import numpy as np
import pytest

from martmill.llm import queries
from martmill.llm.quality import LabelingRule, fit_label_model, score_quality
from tests.helpers import assert_same_rows, make_df
from tests.llm.helpers import (
    WORD_PATTERN,
    assert_extra_columns_unchanged,
    documents,
    read_document_rows,
    generate_text,
    read_table,
    with_conflicting_columns,
)


def reference_quality_signals(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 20 or 100 * repeated_word_count > 30 * len(words),
    )


def test_signals_match_brute_force(spark, corpus):
    rows = queries.quality_verdicts(spark, corpus).collect()
    expected = [
        (doc_id, *reference_quality_signals(text or ""))
        for doc_id, text in read_document_rows(corpus)
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert all(row.kept == (not row.base_failed and row.quality >= 0.5) for row in rows)


def test_predictions_agree_with_held_out_labels(spark, given_data):
    labels = {row["doc_id"]: row["quality"] for row in read_table(given_data, "labels")}
    predictions = (
        queries.quality_verdicts(spark, given_data).filter("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_label_model_recovers_simulated_rule_accuracies(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.97, 0.9, 0.85, 0.75, 0.6]
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    votes_df = make_df(
        spark, votes.tolist(), ", ".join(f"{name} int" for name in "abcde")
    )
    model = fit_label_model(
        votes_df, {name: LabelingRule(f"{name} < 0", f"{name} > 0") for name in "abcde"}
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.03)
    assert model.class_shares[1] == pytest.approx(0.7, abs=0.03)


def test_filters_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean_texts = [generate_text(seed, 120) for seed in range(60)]
    unknown_language_texts = [
        " ".join(w + "ek" for w in generate_text(-i, 120).split()) for i in range(1, 15)
    ]
    low_quality_texts = [
        " | ".join(generate_text(seed, 120).split()) for seed in range(100, 106)
    ]
    low_quality_texts += [
        "!! ".join(generate_text(seed, 120).upper().split()) for seed in range(200, 206)
    ]
    low_quality_texts += [
        "$$$ ".join(generate_text(seed, 120).split()) for seed in range(300, 306)
    ]
    docs = documents(spark, clean_texts + unknown_language_texts + low_quality_texts)
    rows = (
        score_quality(with_conflicting_columns(docs, "kept", "N_Words"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True] * 74 + [False] * 18
    assert_extra_columns_unchanged(rows)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [generate_text(seed, 25 + seed) for seed in range(200)])
    assert score_quality(docs).filter("NOT kept").isEmpty()
