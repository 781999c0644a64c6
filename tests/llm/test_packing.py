"""Tests for tokenization against the reference tokenizer and packing against its lower bound."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from martmill.llm import queries
from martmill.llm.bin_genetics import Island
from martmill.llm.packing import EvolutionConfig, build_sequences, pack_pieces
from martmill.llm.token_pieces import tokenize_into_pieces
from tests.helpers import assert_same_rows, make_df
from tests.llm.helpers import (
    assert_extra_columns_unchanged,
    documents,
    read_document_rows,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def encode_texts(tokenizer_path, texts):
    texts = [text or "" for text in texts]
    return [
        [*e.ids, 1]
        for e in Tokenizer.from_file(tokenizer_path).encode_batch(texts, False, False)
    ]


def count_sequences(rows, capacity):
    """Count the packed sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def make_triplet_lengths(num_bins):
    """Generate three lengths per bin that sum to 1,000, an optimum that greedy packing misses."""
    rng, lengths = random.Random(0), []
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(251, (1_000 - first) // 2)
        lengths += [first, second, 1_000 - first - second]
    return lengths


def test_job_matches_tokenizer_and_uses_minimum_sequence_count(
    spark, corpus, tokenizer_dir
):
    input_rows = read_document_rows(corpus)
    encoded_docs = encode_texts(
        f"{tokenizer_dir}/word_bpe_49k.json", [text for _, text in input_rows]
    )
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(piece),
            zlib.crc32(np.array(piece, "<u4").tobytes()),
        )
        for (doc_id, _), token_ids in zip(input_rows, encoded_docs)
        for start in range(0, len(token_ids), 4096)
        for piece in [token_ids[start : start + 4096]]
    ]
    rows = queries.packed_pieces(spark, corpus).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert count_sequences(rows, 4096) == -(-sum(map(len, encoded_docs)) // 4096)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_every_document(spark, tokenizer_dir, name):
    rng = random.Random(2)
    tokenizer_path = f"{tokenizer_dir}/{name}"
    fragments = [
        "It",
        "'S",
        "'",
        "a",
        "É",
        "ß",
        "Σ",
        "İ",
        "\u0301",
        ".",
        "!?",
        "7",
        " ",
        "\n",
        "\xa0",
    ]
    fragments += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "\x1c",
        "😀",
        " ",
        "Word",
        "\u0959",
        "$$",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "length")
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, 64, end_id=1),
        64,
        EvolutionConfig(pool_pieces=200),
    )
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in build_sequences(packed_df).collect()
    }

    restored_ids = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        restored_ids[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert restored_ids == encode_texts(tokenizer_path, texts)


def test_genetic_packing_beats_best_fit_decreasing_regardless_of_row_order(
    spark, either_size
):
    lengths = make_triplet_lengths(40)
    greedy_bin_count = (
        Island(np.array(lengths), 1_000, seed=[0]).founder(noise=0).max() + 1
    )
    pieces_df = make_df(
        spark, [(i, 0, length) for i, length in enumerate(lengths)], PIECES_SCHEMA
    )
    pieces_df = with_conflicting_columns(pieces_df, "offset", "pool")
    rows = (
        pack_pieces(pieces_df, 1_000, EvolutionConfig(generations=300))
        .orderBy("doc_id")
        .collect()
    )
    assert count_sequences(rows, 1_000) <= 43 < greedy_bin_count
    repacked_df = pack_pieces(
        pieces_df.repartition(3), 1_000, EvolutionConfig(generations=300)
    )
    assert repacked_df.orderBy("doc_id").collect() == rows
    assert_extra_columns_unchanged(rows)


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(spark, [(1, 0, 11), (2, 0, None), (3, 0, 10)], PIECES_SCHEMA), 10
        )
