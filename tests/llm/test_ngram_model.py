"""Tests for Elias-Fano encoding and the sharded n-gram model against pure Python references."""

import math
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_intdigest

from martmill.llm import queries
from martmill.llm.elias_fano import NOT_FOUND, EliasFano
from martmill.llm.ngram_model import NgramModel, train_ngram_model
from martmill.llm.ngram_routing import (
    BOUNDARY_ID,
    RARE_ID,
    ShardRouter,
    Trigrams,
    decode_varints,
    encode_messages,
)
from martmill.llm.ngram_scoring import score_texts
from martmill.llm.word_hashes import hash_words
from tests.llm.helpers import (
    documents,
    read_document_rows,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
)

END_TOKEN = None


def trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *tokenize_lowercase(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramModel:
    def __init__(self, texts):
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        self.counts = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        self.contexts = Counter(
            ngram[start:2] for ngram in ngrams for start in range(2)
        )
        self.tokens = len(ngrams)
        self.words = {ngram[2] for ngram in ngrams}

    def unigram(self, word):
        return (self.counts[(word,)] + 0.5) / (
            self.tokens + 0.5 * (len(self.words) + 1)
        )

    def probability(self, u, v, w):
        context_count = self.contexts[(v,)]
        weight = (
            1 + (context_count if context_count >= 32 or v is END_TOKEN else 0) / 300
        ) / 100
        mass = self.unigram(w) + self.counts[v, w] / 300 + self.counts[u, v, w] * weight
        return mass / (1 + context_count / 300 + self.contexts[u, v] * weight)

    def check(self, rows, input_rows):
        """Assert that `rows` match the reference scores for the (id, text) pairs in `input_rows`."""
        expected = [
            (
                repr(doc_id),
                len(ngrams),
                sum(w in self.words for _, _, w in ngrams),
                sum(math.log10(self.unigram(w)) for _, _, w in ngrams),
                sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
            )
            for doc_id, text in input_rows
            for ngrams in [trigrams(text)]
        ]
        actual = [
            (repr(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score) for r in rows
        ]
        for actual_row, expected_row in zip(
            sorted(actual), sorted(expected), strict=True
        ):
            assert actual_row[:4] == (
                *expected_row[:3],
                pytest.approx(expected_row[3], rel=1e-9),
            )
            assert actual_row[4] == pytest.approx(
                expected_row[4], abs=expected_row[1] / 64
            )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**50), max_size=200).map(sorted),
    st.data(),
)
def test_elias_fano_access_and_search_match_list(values, data):
    encoded = EliasFano.encode(np.array(values, np.int64))
    assert encoded.at(np.arange(len(values))).tolist() == values
    begin, end = sorted(data.draw(st.integers(0, len(values))) for _ in "ab")
    targets = [*values, *range(42), 2**51]
    expected = [
        values.index(x, begin) if x in values[begin:end] else NOT_FOUND for x in targets
    ]
    assert encoded.find(np.array(targets), begin, end).tolist() == expected


def test_elias_fano_uses_few_bits_per_value_for_dense_sequence():
    values = np.cumsum(np.random.default_rng(0).integers(0, 16, 100_000))
    assert 8 * sum(array.nbytes for array in EliasFano.encode(values)) < 8.5 * len(
        values
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 300), st.integers(0, 2**63 - 1))))
def test_messages_round_trip_values_in_shard_order(rows):
    shard_ids, values = np.array(rows, np.int64).reshape(-1, 2).T
    expected = [value for _, value in sorted(rows, key=lambda row: row[0])]
    assert (
        decode_varints(
            encode_messages(shard_ids, {"values": values})["values"]
        ).tolist()
        == expected
    )


def test_large_messages_round_trip_values_of_every_bit_width():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, 50_000) >> rng.integers(0, 64, 50_000)
    assert np.array_equal(
        decode_varints(
            encode_messages(np.zeros_like(values), {"values": values})["values"]
        ),
        values,
    )


@pytest.mark.parametrize("run", [62, 63, 64, 65, 500])
def test_elias_fano_finds_values_in_buckets_of_any_size(run):
    values = np.append(2 * np.arange(run), [2**40, 2**41])
    encoded = EliasFano.encode(values)
    assert encoded.find(values, 0, len(values)).tolist() == list(range(len(values)))
    assert set(encoded.find(values + 1, 0, len(values))) == {NOT_FOUND}


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(max_size=60) | st.text(" \t\r\x08\x0e\x00aé😀").map(str.encode))
)
def test_hash_words_matches_xxh3_for_any_word_length(texts):
    texts = [
        *texts,
        b"",
        b" ".join(bytes(range(255 - size, 255)) for size in range(40)),
    ]
    hashes, offsets = hash_words(pa.array([b"left out", *texts])[1:])
    assert hashes.tolist() == [
        xxh3_64_intdigest(word) for text in texts for word in text.split()
    ]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]


def test_only_long_words_fall_back_to_scalar_hashing(monkeypatch):
    words = [b"word%d" % i for i in range(40_000)] + [b"x" * 17]
    hashed_words = []
    hashes = [xxh3_64_intdigest(word) >> 1 | RARE_ID for word in words] + [BOUNDARY_ID]
    ids_by_hash = {word_hash: i for i, word_hash in enumerate(sorted(hashes[-5_000:]))}
    router = ShardRouter(
        1,
        100,
        np.array(list(ids_by_hash)),
        np.arange(len(ids_by_hash)),
        np.full(len(ids_by_hash), 32),
    )

    def hash_spy(word):
        hashed_words.append(word)
        return xxh3_64_intdigest(word)

    for name, module in list(sys.modules.items()):
        if name.startswith("martmill.") and hasattr(module, "xxh3_64_intdigest"):
            monkeypatch.setattr(module, "xxh3_64_intdigest", hash_spy)
    ngrams, _ = router.trigrams(pa.array([b" ".join(words).decode().upper()]))
    assert ngrams.word.tolist() == [
        ids_by_hash.get(word_hash, word_hash) for word_hash in hashes
    ]
    assert hashed_words == words[-1:]


def test_trigram_aggregation_preserves_occurrence_counts():
    ids = np.random.default_rng(0).choice(
        [0, 1, 2**21 - 1, 2**21, RARE_ID | 5], (3, 2_000)
    )
    ngrams, counts = Trigrams(*ids).tallied()
    assert Counter(zip(*np.repeat(ngrams, counts, axis=1))) == Counter(zip(*ids))
    assert np.count_nonzero(np.max(ngrams, axis=0) < 2**21) == 27


def test_conditional_probabilities_sum_to_one():
    model = ReferenceNgramModel([generate_text(seed, 200) for seed in range(20)] + [""])
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "the"),
        ("of", "the"),
        ("new", "the"),
        ("the", "new"),
    ]:
        total = sum(model.probability(*context, word) for word in [*model.words, "new"])
        assert total == pytest.approx(1)


def test_job_matches_reference_model(spark, corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1

    input_rows = read_document_rows(corpus)
    rows = queries.ngram_scores(spark, corpus).collect()
    model = ReferenceNgramModel(
        [text for doc_id, text in input_rows if not is_held_out(doc_id)]
    )
    model.check(rows, input_rows)
    assert all(
        (r.held_out, r.train_tokens) == (is_held_out(r.doc_id), model.tokens)
        for r in rows
    )


def test_model_beats_unigram_baseline_on_held_out_texts(spark, given_data):
    rows = queries.ngram_scores(spark, given_data).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in rows) > 0.8 * len(rows)


def test_sharding_skewed_words_and_bigrams_preserves_scores(spark, folder, distributed):
    texts = [
        generate_text(seed, 60).replace(" ", " of the ", 25) for seed in range(150)
    ] + ["", None]
    train_df = documents(spark, texts[::2])
    docs = with_conflicting_columns(documents(spark, texts), "n_tokens", "score")
    train_ngram_model(train_df, folder, shard_tokens=200)
    single_shard_model = train_ngram_model(train_df)
    sharded_model = NgramModel.load(folder)
    assert sharded_model.files.count() > 30 and len(sharded_model.routing.pairs)

    rows = score_texts(docs, sharded_model).orderBy("doc_id").collect()
    ReferenceNgramModel(texts[::2]).check(rows, enumerate(texts))
    single_shard_rows = (
        score_texts(docs, single_shard_model).orderBy("doc_id").collect()
    )
    assert [row.score for row in rows] == [row.score for row in single_shard_rows]
