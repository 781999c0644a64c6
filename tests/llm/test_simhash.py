"""Test SimHash fingerprints, edges and groups against an all-pairs comparison in Python."""

import random
from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from martmill.llm import queries
from martmill.llm.popcount_join import find_spanning_edges
from martmill.llm.simhash import drop_near_duplicates
from tests.helpers import assert_same_rows, make_df
from tests.llm.helpers import (
    assert_extra_columns_unchanged,
    documents,
    read_document_rows,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
)


def fingerprint(text):
    words = tokenize_lowercase(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = ["01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)]
    return int("".join(majority_bits) or "0", 2)


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_similar_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_groups_match_brute_force(spark, corpus):
    rows = [(i, fingerprint(text)) for i, text in read_document_rows(corpus)]
    fingerprints = {bits for _, bits in rows}
    components = connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, 2)
    )
    doc_ids = defaultdict(list)
    for i, bits in rows:
        doc_ids[components[bits]] += [] if i is None else [i]
    expected = [
        (i, f"{bits:016x}", min(doc_ids[components[bits]], default=None))
        for i, bits in rows
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize(
    "distance, cell_rows", [(0, 50_000), (2, 50_000), (2, 16), (3, 50_000)]
)
def test_range_join_components_match_brute_force(
    spark, distributed, distance, cell_rows
):
    rng, fingerprints = random.Random(distance), set()
    for center, size in [
        (0, 30),
        (2**64 - 1, 30),
        *((rng.getrandbits(64), 400) for _ in "ab"),
    ]:
        for _ in range(size):
            flipped_bits = rng.sample(
                range(0, 64, rng.choice([1, 3])), rng.randint(1, 5)
            )
            fingerprints.add((center ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    fingerprints_df = make_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, distance, cell_rows).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_size):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 50)
    near_duplicate = text + " end"
    assert (
        0
        < len(
            brute_force_similar_pairs(
                [fingerprint(text), fingerprint(near_duplicate)], 2
            )
        )
        - 2
    )
    rows = [
        (5, near_duplicate),
        (None, text),
        (9, text.upper()),
        (7, other_text),
        (7, other_text),
        (7, generate_text(3, 50)),
    ]
    rows += [(None, generate_text(4, 50)), (12, None), (11, "")] + [
        (100 + i, text) for i in range(40)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint", "claim")

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert_same_rows(
        [row[:2] for row in deduplicated], [rows[i] for i in (0, 3, 5, 6, 8)]
    )
    assert_extra_columns_unchanged(deduplicated)
