"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gasalloc.execution import CheckpointedTable, pin, materialize_to_parquet
from gasalloc.operators.skew import skew_join

_NAME_ORDERED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, ignoring self-loops.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each pass maps every node to the
    lowest-ranked of itself and its neighbours, then drops the resulting self-loops. The graph shrinks
    by a constant factor on average, so even a long chain takes a logarithmic number of passes.
    Edges of high-degree nodes are aggregated map-side, and neighbour pairs are never generated.
    The label is an arbitrary node of the component.
    """
    edges = materialize_to_parquet(_normalize_edges(edges), "edges")
    contractions: list[CheckpointedTable] = []
    while not contractions or not edges.isEmpty():
        node_mapping = pin(_choose_representatives(edges, len(contractions)))
        contractions.append(node_mapping)
        edges = materialize_to_parquet(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", node_mapping), "b", node_mapping
                )
            ),
            "edges",
        )

    # Propagate labels back from the smallest graph so that each level's nodes are joined only once.
    labels = contractions.pop().rows
    for node_mapping in reversed(contractions):
        labels = _relabel_nodes(node_mapping.rows, "moved_to", pin(labels))
    return labels.withColumnRenamed("moved_to", "component")


def _choose_representatives(edges: DataFrame, pass_index: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours.

    Early passes rank by name, which contracts a star centred on its smallest node in one pass. Later
    passes rank by hash, since a chain of ascending names would shrink by only one node per pass.
    """
    rank_template = (
        "{0}" if pass_index < _NAME_ORDERED_PASSES else f"xxhash64({{0}}, {pass_index})"
    )
    node_rank, neighbour_rank = (
        f"struct({rank_template.format(name)} AS lot, {name} AS node)"
        for name in ("node", "other")
    )
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    return neighbours.groupBy("node").agg(
        expr(f"min(least({node_rank}, {neighbour_rank})).node AS moved_to")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, node_mapping: CheckpointedTable
) -> DataFrame:
    """Apply ``node_mapping`` to one column of a two-column table, leaving unmapped nodes unchanged."""
    [other_column] = (name for name in df.columns if name != column)
    joined = skew_join(
        df.selectExpr(f"{column} AS node", f"{other_column} AS other"),
        node_mapping,
        ["node"],
        "left",
    )
    return joined.selectExpr(
        f"other AS {other_column}", f"coalesce(moved_to, node) AS {column}"
    )
