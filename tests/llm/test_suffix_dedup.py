"""Test repeated-passage removal against brute-force sliding-window counts in Python."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martmill.llm import queries
from martmill.llm.burrows_wheeler import (
    TERMINATOR,
    RunLengthBWT,
    build_lcp_array,
    build_suffix_array,
)
from martmill.llm.suffix_dedup import remove_repeated_passages
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_extra_columns_unchanged,
    documents,
    read_document_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(texts, window_size):
    """Yield the removed spans and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]

    def hash_windows(text):
        return (
            hash(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
        )

    window_counts = Counter(window for text in texts for window in hash_windows(text))
    for text in texts:
        spans = []
        for start in (
            i
            for i, window in enumerate(hash_windows(text))
            if window_counts[window] > 1
        ):
            span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((span_start, start + window_size))
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        yield spans, b"".join(
            text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


def brute_force_shared_spans(rows, window_size):
    """For each (id, text) row, yield the word spans whose windows also occur in another document."""

    def hash_windows(text):
        words = tuple((text or "").encode().split())
        return [
            hash(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    doc_frequency = Counter(
        window for _, text in set(rows) for window in set(hash_windows(text))
    )
    for _, text in rows:
        spans = []
        for start in (
            i
            for i, window in enumerate(hash_windows(text))
            if doc_frequency[window] > 1
        ):
            span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((span_start, start + window_size))
        yield spans


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=25), min_size=1),
    st.integers(1, 9),
)
def test_suffix_and_lcp_arrays_match_sorted_suffixes(strings, limit):
    terminated = [
        [*string, index - len(strings)] for index, string in enumerate(strings)
    ]
    suffixes = [string[i:] for string in terminated for i in range(len(string))]
    symbols = np.array([max(suffix[0], TERMINATOR) for suffix in suffixes], np.int16)

    suffix_array = build_suffix_array(symbols)
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[i] for i in suffix_array] == sorted_suffixes
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert build_lcp_array(RunLengthBWT(symbols, suffix_array), limit).tolist() == [
        0,
        *expected_lcp,
    ]


def test_suffix_dedup_matches_brute_force(spark, corpus):
    rows = read_document_rows(corpus)
    dedup_results = brute_force_dedup([text for _, text in rows], 400)
    shared_word_counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force_shared_spans(rows, 51)
    ]
    expected = [
        (
            i,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_shared_words,
        )
        for (i, text), (spans, kept_bytes), n_shared_words in zip(
            rows, dedup_results, shared_word_counts
        )
        for size in [len((text or "").encode())]
    ]
    assert_same_rows(queries.suffix_dedup(spark, corpus), expected)


def test_skewed_anchors_are_split_without_missing_repeats(spark, distributed):
    rng = random.Random(1)

    def generate_noise():
        return "".join(rng.choices("abé", k=rng.randint(0, 30)))

    passages = [generate_text("shared", 30)[:size] for size in (34, 38, 39, 70)]
    texts = [
        generate_noise() + rng.choice(passages) + generate_noise() for _ in range(300)
    ]
    result_df = remove_repeated_passages(
        documents(spark, texts), min_bytes=40, shard_bytes=300
    )
    rows = result_df.orderBy("doc_id").select("removed", "kept_bytes").collect()
    assert rows == list(brute_force_dedup(texts, 40))


def test_matches_require_min_bytes_and_never_cross_document_boundaries(spark):
    texts = ["xxABCDEyy", "zABCDEz", "qABCD", "Eq", "abababa", "1234é", "1234è"]
    docs = with_conflicting_columns(documents(spark, texts), "removed", "kept_bytes")
    rows = remove_repeated_passages(docs, min_bytes=5).orderBy("doc_id").collect()
    expected = [b"xxyy", b"zz", b"qABCD", b"Eq", b"", b"\xa9", b"\xa8"]
    assert [row.kept_bytes for row in rows] == expected
    assert_extra_columns_unchanged(rows)


def test_rejects_invalid_min_bytes(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), min_bytes=0)


def test_passage_over_50_words_is_reported_even_if_too_short_to_remove(spark, tmp_path):
    at_limit, over_limit = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in [("a", 50), ("b", 51)]
    )
    unshared = over_limit.replace("b", "c")
    texts = [
        f"one {over_limit} two",
        "three " + over_limit.replace(" ", " \n"),
        f"four {at_limit}",
        f"{at_limit} five",
        f"{unshared} six {unshared}",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.suffix_dedup(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_shared_words for row in rows] == [51, 51, 0, 0, 0]
    assert [row.n_removed for row in rows] == [0] * 5


@pytest.mark.parametrize("length", [1, 12])
def test_finds_shared_spans_in_near_duplicates_and_periodic_text(
    spark, distributed, length
):
    rng = random.Random(2)
    original = generate_text("original", 60).split()
    edited = [
        [w if rng.random() < 0.9 else f"x{i}" for w in original] for i in range(20)
    ]
    periodic = [
        rng.choices("abc", k=rng.randint(1, 3)) * rng.randint(2, 30) for _ in range(30)
    ]
    noise = [rng.choices("ab", k=rng.randint(0, 50)) for _ in range(60)]
    texts = list(enumerate(" ".join(words) for words in edited + periodic + noise))
    docs = with_conflicting_columns(documents(spark, texts), "shared")
    rows = (
        remove_repeated_passages(docs, report_words=length).orderBy("doc_id").collect()
    )
    assert [row.shared for row in rows] == list(brute_force_shared_spans(texts, length))
    assert_extra_columns_unchanged(rows)


def test_rejects_invalid_report_words(spark):
    with pytest.raises(ValueError, match="report_words"):
        remove_repeated_passages(documents(spark, []), report_words=0)
