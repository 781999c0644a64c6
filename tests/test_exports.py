"""Tests for document and graph exports of the marts, read back without Spark where possible."""

import json
from pathlib import Path
from martmill.publishing import graph
from martmill.publishing.marts import CUSTOMER_SALES
from martmill.sources.dataset import read_warehouse


def test_graph_export_has_no_dangling_edges(spark, odd_data, folder):
    mart_graph = graph.build_mart_graph(read_warehouse(spark, odd_data))
    nodes = {
        (row.label, row.node_key)
        for row in graph.export_nodes(mart_graph, folder).collect()
    }
    edges = graph.export_edges(mart_graph, folder).collect()

    assert {(edge.to_label, edge.to_key) for edge in edges} <= nodes
    source_nodes = sorted((edge.from_label, edge.from_key) for edge in edges)
    assert source_nodes == sorted(
        n for n in nodes if n[0] not in ("Category", "Year", "Country")
    )
    assert folder.read("nodes_customer").columns == [
        "node_key",
        *CUSTOMER_SALES.schema.names,
    ]
