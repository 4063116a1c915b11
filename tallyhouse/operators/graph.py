"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import cols
from tallyhouse.sources.scratch import stage

from .joins import lookup_join

EDGES_PER_TASK = 100_000


def _contract_graph(
    edges: DataFrame, seed: int, tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Map each node to the lowest-hash node among itself and its neighbours. Return the mapping and contracted edges."""
    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    representative = f"min_by(neighbour, xxhash64({seed}, neighbour))"
    node_mapping = stage(
        neighbours.groupBy("node").agg(*cols(grouped_as=representative)).coalesce(tasks)
    )
    for endpoint in "ab":
        edges = (
            lookup_join(edges, node_mapping, {endpoint: "node"})
            .drop(endpoint)
            .withColumnRenamed("grouped_as", endpoint)
        )
    contracted_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return node_mapping, stage(contracted_edges.distinct().coalesce(tasks))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, given edges between the bigint nodes `a` and `b`.

    A component is labelled with the id of one of its nodes. Each iteration shrinks the graph by a constant factor on
    average, regardless of its diameter, and a high-degree node costs only a partial aggregation. Contraction repeats,
    with progressively fewer tasks, until no edges remain; the labels are then propagated back through the mappings.
    """
    edges = stage(edges.select("a", "b"))
    node_mappings = []
    while (edge_count := edges.count()) or not node_mappings:
        node_mapping, edges = _contract_graph(
            edges, seed=len(node_mappings), tasks=edge_count // EDGES_PER_TASK + 1
        )
        node_mappings.append(node_mapping)
    labels = node_mappings.pop().withColumnRenamed("grouped_as", "component")
    for node_mapping in reversed(node_mappings):
        expanded = lookup_join(node_mapping, labels, {"grouped_as": "node"})
        labels = expanded.selectExpr(
            "node", "coalesce(component, grouped_as) AS component"
        )
    return stage(labels)
