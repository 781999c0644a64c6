"""Export the marts as a property graph of mart rows, categories, years and locations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martmill.functions.text import composite_key
from martmill.operators.concurrency import map_concurrently
from martmill.operators.scratch import materialize
from martmill.operators.sets import union_all
from martmill.publishing import marts
from martmill.publishing.publish import for_each_mart
from martmill.sources.folder import Folder
from martmill.warehouse.model import Warehouse

EDGES_TABLE = "edges"


@dataclass(frozen=True)
class NodeType:
    """A node type keyed by its `identity` columns. If `mart` is set, each mart row is a node."""

    label: str
    identity: tuple[str, ...]
    mart: marts.Mart | None = None


@dataclass(frozen=True)
class EdgeType:
    """A directed edge type, where `columns` is the foreign key from `source` to `target`."""

    source: NodeType
    relation: str
    target: NodeType
    columns: tuple[str, ...]


def _node_type_from_mart(label: str, mart: marts.Mart) -> NodeType:
    return NodeType(label, mart.grain, mart)


PRODUCT = _node_type_from_mart("Product", marts.PRODUCT_SALES)
CUSTOMER = _node_type_from_mart("Customer", marts.CUSTOMER_SALES)
MONTH = _node_type_from_mart("Month", marts.TIME_SALES)
STORE = _node_type_from_mart("Store", marts.STORE_SALES)
SUPPLIER = _node_type_from_mart("Supplier", marts.SUPPLIER_SALES)
QUALITY = _node_type_from_mart("Quality", marts.PRODUCT_QUALITY)
CATEGORY = NodeType("Category", ("category_name",))
YEAR = NodeType("Year", ("year",))
CITY = NodeType("City", ("city", "country"))
COUNTRY = NodeType("Country", ("country",))

MART_NODES = (PRODUCT, CUSTOMER, MONTH, STORE, SUPPLIER, QUALITY)
# Topological order: each type must come after the types that have edges to it.
DERIVED_NODES = (CATEGORY, YEAR, CITY, COUNTRY)

EDGE_TYPES = (
    EdgeType(QUALITY, "VARIANT_OF", PRODUCT, ("product_name", "category_name")),
    EdgeType(PRODUCT, "IN_CATEGORY", CATEGORY, ("category_name",)),
    EdgeType(MONTH, "IN_YEAR", YEAR, ("year",)),
    EdgeType(STORE, "IN_CITY", CITY, ("city", "country")),
    EdgeType(CITY, "IN_COUNTRY", COUNTRY, ("country",)),
    EdgeType(CUSTOMER, "IN_COUNTRY", COUNTRY, ("country",)),
    EdgeType(SUPPLIER, "IN_COUNTRY", COUNTRY, ("supplier_country",)),
)

# Maps each label to a DataFrame of node properties, one row per node.
Graph = Mapping[str, DataFrame]


def build_mart_graph(warehouse: Warehouse) -> Graph:
    """Compute the marts and derive the category, year, city and country nodes from them."""
    mart_dfs = dict(
        for_each_mart(warehouse, lambda mart, df: (mart.name, materialize(df)))
    )
    graph = {node_type.label: mart_dfs[node_type.mart.name] for node_type in MART_NODES}
    for node_type in DERIVED_NODES:
        graph[node_type.label] = union_all(
            graph[edge.source.label].select(*edge.columns).toDF(*node_type.identity)
            for edge in EDGE_TYPES
            if edge.target is node_type
        ).distinct()
    return graph


def export_nodes(graph: Graph, folder: Folder) -> DataFrame:
    """Write one table per label, with `node_key` and all properties.

    Returns `label, node_key, revenue` for all nodes, read back from the output.
    """

    def export_node_type(node_type: NodeType) -> DataFrame:
        nodes_df = graph[node_type.label].select(
            composite_key(*node_type.identity).alias("node_key"), "*"
        )
        revenue = (
            col(node_type.mart.amount) if node_type.mart else lit(None).cast("double")
        )
        return folder.save(f"nodes_{node_type.label.lower()}", nodes_df).select(
            lit(node_type.label).alias("label"), "node_key", revenue.alias("revenue")
        )

    return union_all(
        map_concurrently(folder.spark, export_node_type, MART_NODES + DERIVED_NODES)
    )


def export_edges(graph: Graph, folder: Folder) -> DataFrame:
    """Write all edges as one table and return it.

    Each source row already contains its target's key, so no join is needed.
    """
    edges_df = union_all(
        graph[edge.source.label].select(
            lit(edge.source.label).alias("from_label"),
            composite_key(*edge.source.identity).alias("from_key"),
            lit(edge.relation).alias("relation"),
            lit(edge.target.label).alias("to_label"),
            composite_key(*edge.columns).alias("to_key"),
        )
        for edge in EDGE_TYPES
    )
    return folder.save(EDGES_TABLE, edges_df)
