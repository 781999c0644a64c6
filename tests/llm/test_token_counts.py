"""Test token counts against SentencePiece's unigram encoder and hand-written cases."""

import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from martmill.llm import queries
from martmill.llm.token_counts import UnigramVocabulary, with_token_counts
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    assert_extra_columns_unchanged,
    documents,
    read_document_rows,
    with_conflicting_columns,
)


def make_unigram_model(log_probabilities):
    """Build a serialized SentencePiece unigram model with byte fallback and no normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    keep_extra_spaces = b"\x20\x00"
    return b"".join(
        [
            encode_piece("<unk>", 0, unknown_type),
            *(encode_piece(f"<0x{i:02X}>", 0, byte_type) for i in range(256)),
        ]
        + [
            encode_piece(text.replace(" ", "▁"), p, normal_type)
            for text, p in log_probabilities.items()
        ]
        + [
            encode_field(2, unigram_with_byte_fallback),
            encode_field(3, keep_extra_spaces),
        ]
    )


def viterbi_token_count(text, vocabulary):
    text = " " + text.replace("▁", " ") if text else ""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] + vocabulary.log_probabilities[piece], best[start][1] + 1)
            for start in range(max(end - 16, 0), end)
            if (piece := text[start:end]) in vocabulary.log_probabilities
        ]
        if text[end - 1] not in vocabulary.log_probabilities:
            n_bytes = len(text[end - 1].encode())
            candidates.append(
                (best[-1][0] + vocabulary.unknown_score, best[-1][1] + n_bytes)
            )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return UnigramVocabulary.from_sentencepiece(f"{tokenizer_dir}/piece_bpe_32k.model")


def test_counts_match_reference_viterbi(spark, corpus, vocabulary):
    expected = [
        (i, viterbi_token_count(text, vocabulary))
        for i, text in read_document_rows(corpus)
    ]
    assert_same_rows(
        queries.token_counts(spark, corpus).select("doc_id", "n_tokens"), expected
    )


def test_counts_match_sentencepiece_unigram_model(
    spark, given_data, vocabulary, tmp_path
):
    # Round scores to multiples of 1/8 so they sum exactly in SentencePiece's float32 arithmetic.
    scores = {
        piece: round(p * 8) / 8 for piece, p in vocabulary.log_probabilities.items()
    }
    (path := tmp_path / "unigram.model").write_bytes(make_unigram_model(scores))
    encoder = SentencePieceProcessor(model_file=str(path))
    rows = read_document_rows(given_data)
    loaded_vocabulary = UnigramVocabulary.from_sentencepiece(str(path))
    counts_df = with_token_counts(documents(spark, rows), loaded_vocabulary).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(counts_df, [(i, len(encoder.encode(text))) for i, text in rows])


def test_counts_approximate_source_bpe_model(spark, given_data, tokenizer_dir):
    encoder = SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    expected_total = sum(
        len(encoder.encode(text)) for _, text in read_document_rows(given_data)
    )
    actual_total = np.sum(
        queries.token_counts(spark, given_data).select("n_tokens").collect()
    )
    assert actual_total == pytest.approx(expected_total, rel=0.05)


def test_prefers_most_likely_segmentation_over_shortest(spark):
    pieces = {" ": -1, "a": -1, "b": -1, "ab": -5, "ba": -2, "bb": -1}
    docs = documents(spark, ["ab", "ba", "bb bba", "é", None, ""])
    docs = with_conflicting_columns(docs, "n_tokens")
    rows = (
        with_token_counts(docs, UnigramVocabulary(pieces)).orderBy("doc_id").collect()
    )
    assert [row.n_tokens for row in rows] == [3, 2, 5, 3, 0, 0]
    assert [row.n_pretokens for row in rows] == [2, 2, 4, 2, 0, 0]
    assert_extra_columns_unchanged(rows)
