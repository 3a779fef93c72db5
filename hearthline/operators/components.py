"""Connected components by randomized contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Every
node is relabeled with the lowest-ranked node among itself and its neighbors, which removes a
constant fraction of the nodes even from a long chain. The number of steps is therefore
logarithmic, and a fully contracted component costs nothing in later steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthline.operators.joins import join_lookup
from hearthline.workspace import Materialized, materialize_to_parquet


def connected_components(edges: DataFrame) -> Materialized:
    """Assign a component ``label`` to each ``node`` that has an edge to another node.

    Two nodes have the same label if and only if a path connects them. The label is one of the
    nodes in their component.

    Args:
        edges: Undirected edges with the non-null columns ``node`` and ``neighbor``.
    """
    label_mappings = []
    remaining_edges = _normalize_edges(edges)
    while remaining_edges.rows or not label_mappings:
        mapping = _label_by_min_neighbor(
            remaining_edges.frame, step=len(label_mappings)
        )
        label_mappings.append(mapping)
        contracted = remaining_edges.frame
        for _ in range(2):
            relabeled = join_lookup(contracted, mapping, ["node"], "inner")
            contracted = relabeled.selectExpr("neighbor AS node", "label AS neighbor")
        with remaining_edges:
            remaining_edges = _normalize_edges(contracted)
    remaining_edges.release()

    # Compose the mappings in reverse, smallest first, so that each large one is joined only once.
    labels = label_mappings.pop()
    for earlier_mapping in reversed(label_mappings):
        composed = join_lookup(
            earlier_mapping.frame.toDF("origin", "node"), labels, ["node"]
        )
        with earlier_mapping, labels:
            labels = materialize_to_parquet(
                composed.selectExpr("origin AS node", "coalesce(label, node) AS label"),
                "labels",
            )
    return labels


def _normalize_edges(edges: DataFrame) -> Materialized:
    canonical_edges = edges.filter("node != neighbor").selectExpr(
        "least(node, neighbor) AS node", "greatest(node, neighbor) AS neighbor"
    )
    return materialize_to_parquet(canonical_edges.distinct(), "edges")


def _label_by_min_neighbor(edges: DataFrame, step: int) -> Materialized:
    # The first step ranks by ID, which immediately contracts stars centered on their lowest ID.
    # Each later hash seed is used twice, because a star with an arbitrary hub takes two steps.
    def rank_sql(node: str) -> str:
        return node if step == 0 else f"xxhash64({node}, {(step + 1) // 2})"

    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbor, neighbor, node) AS (node, neighbor)"
    )
    min_neighbors = symmetric_edges.groupBy("node").agg(
        expr(f"min_by(neighbor, {rank_sql('neighbor')}) AS lowest")
    )
    label = f"IF({rank_sql('lowest')} < {rank_sql('node')}, lowest, node) AS label"
    return materialize_to_parquet(min_neighbors.selectExpr("node", label), "renaming")
