"""Connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
In each pass, every node merges into the minimum of itself and its neighbors under a pseudo-random
ordering. This removes a constant fraction of the nodes in expectation, so chains of any length take a
logarithmic number of passes, each over a smaller table than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from martmill.operators.joins import Lookup, look_up
from martmill.operators.scratch import materialize
from martmill.operators.sizing import estimate_task_count

# The first pass moves a star graph's minimum node to its center; the second collapses the whole star.
_PASSES_PER_ORDERING = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges `(source, target)`, both non-null bigint.

    Returns `node, component` for every node with an edge to another node. Each component is labeled
    with the id of one of its nodes.
    """
    edges = materialize(_normalize_edges(edges))
    merge_maps = []
    while not edges.isEmpty():
        num_partitions = estimate_task_count(edges)
        merge_targets = _choose_merge_targets(
            edges, seed=len(merge_maps) // _PASSES_PER_ORDERING
        )
        merge_maps.append(materialize(merge_targets.coalesce(num_partitions)))
        edges = materialize(
            _contract_edges(edges, merge_maps[-1]).coalesce(num_partitions)
        )

    labels = (merge_maps.pop() if merge_maps else edges).toDF("node", "component")
    for merge_map in reversed(merge_maps):
        label_lookup = Lookup(labels.withColumnRenamed("node", "into"), ["into"])
        relabeled = look_up(merge_map, label_lookup, how="left").select(
            "node", coalesce("component", "into").alias("component")
        )
        labels = materialize(relabeled.coalesce(estimate_task_count(merge_map)))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(col("source") != col("target")).select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return canonical_edges.distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("order"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("source", "target")).alias("node"),
        least(sort_key("source"), sort_key("target")).alias("lower"),
    )
    return candidates.groupBy("node").agg(
        min_by("lower.node", "lower.order").alias("into")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    endpoint_lookups = [
        Lookup(merge_map.toDF(endpoint, f"new_{endpoint}"), [endpoint])
        for endpoint in ("source", "target")
    ]
    remapped_edges = look_up(edges, *endpoint_lookups).select(
        "new_source", "new_target"
    )
    return _normalize_edges(remapped_edges.toDF("source", "target"))
