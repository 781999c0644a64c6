"""Test connected components and identity resolution against set merging in Python."""

import random
from collections import defaultdict

from martmill.analytics.identity import resolve_customer_identities
from martmill.operators.components import connected_components
from tests.helpers import assert_same_rows, make_df, make_raw_df

EDGE_SCHEMA = "source bigint, target bigint"


def compute_expected_components(edges):
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def test_finds_components_in_chain_star_and_random_graphs(spark, either_size):
    rng = random.Random(5)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(2**62, -node) for node in range(1, 60)]
    random_edges = [tuple(rng.sample(range(1000, 1120), 2)) for _ in range(70)]
    edges = chain_edges + star_edges + random_edges + random_edges[:5]

    nodes_by_label = defaultdict(set)
    for node, label in connected_components(
        make_df(spark, [*edges, (5, 5)], EDGE_SCHEMA)
    ).collect():
        nodes_by_label[label].add(node)
    assert set(map(frozenset, nodes_by_label.values())) == compute_expected_components(
        edges
    )
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_empty_graph_has_no_components(spark, either_size):
    assert connected_components(make_df(spark, [], EDGE_SCHEMA)).isEmpty()


def test_customers_are_grouped_by_shared_email(spark, either_size):
    # All email addresses are synthetic.
    customer_emails = [
        (7, "a@mail.example"),
        (3, " A@Mail.example "),
        (3, "b@mail.example"),
        (2**40, "b@mail.example"),
        (2**40, "b@mail.example"),
        (10, "\N{NO-BREAK SPACE}a@mail.example"),
        (11, "é@mail.example"),
        (12, "É@mail.example"),
        (13, " "),
        (14, ""),
        (15, None),
        (None, "é@mail.example"),
        (None, "É@mail.example"),
    ]
    raw_df = make_raw_df(
        spark,
        *[
            {"sale_customer_id": i, "customer_email": email}
            for i, email in customer_emails
        ]
    )
    linked_rows = [(3, 3, 3), (7, 3, 3), (2**40, 3, 3)]
    assert_same_rows(
        resolve_customer_identities(raw_df),
        linked_rows + [(i, i, 1) for i in range(10, 16)],
    )
