"""Find the connected components of each group's similarity graph without enumerating all pairs.

Each task turns a tile of members into a spanning forest. Comparisons only target unvisited members, so a
cluster of near-duplicates costs one comparison per member. A small group is a single tile. A larger group is
split into blocks, with a few anchor nodes replicated to every block, which merges most members into one
component. Only the unmatched nodes outside that component are then compared against every block, so no
connection is missed and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number, xxhash64

from gasalloc.execution import CheckpointedTable, pin, materialize_to_parquet
from gasalloc.llm.tasks import map_batches
from gasalloc.llm.words import find_run_bounds
from gasalloc.operators.components import connected_components
from gasalloc.operators.skew import skew_join

# Takes a table of members and returns a function that tests which candidate rows are similar to a given row.
Comparison = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]

_NUM_ANCHORS = 8


def find_spanning_edges(
    members: DataFrame, groups: CheckpointedTable, compare: Comparison
) -> DataFrame:
    """Return edges (``a``, ``b``) that form the same connected components as all similar pairs within groups.

    ``members`` has a ``group``, a binary ``node`` and any columns ``compare`` reads. ``groups`` lists each
    ``group`` to search, with its ``size`` and the number of ``blocks`` to split it into.
    """
    blocked_members = skew_join(members, groups, ["group"]).withColumn(
        "block", expr("pmod(xxhash64(node), blocks)")
    )
    with_anchors = blocked_members.withColumn(
        "anchor", expr(f"blocks > 1 AND pmod(xxhash64(node, 1), size) < {_NUM_ANCHORS}")
    )
    tiles = with_anchors.withColumn(
        "tile", expr("explode(if(anchor, sequence(0, blocks - 1), array(block)))")
    )
    edges = materialize_to_parquet(
        _link_within_tiles(tiles.select(*members.columns, "tile", "anchor"), compare),
        "links",
    )

    large_groups = groups.rows.where("blocks > 1")
    if not large_groups.isEmpty():
        large_group_edges = skew_join(
            edges, pin(large_groups.select("group")), ["group"], "left_semi"
        )
        largest_tree_roots = (
            large_group_edges.groupBy("group", "b")
            .count()
            .groupBy("group")
            .agg(expr("max(struct(count, b)).b AS b"))
        )
        matched_nodes = skew_join(
            large_group_edges, pin(largest_tree_roots), ["group", "b"]
        ).selectExpr("group", "explode(array(a, b)) AS node")
        flagged_members = blocked_members.where("blocks > 1").join(
            matched_nodes.distinct().withColumn("settled", lit(True)),
            ["group", "node"],
            "left",
        )
        edges = edges.unionByName(
            _link_unmatched_nodes(
                materialize_to_parquet(flagged_members, "members"),
                members.columns,
                compare,
            )
        )
    return edges.select("a", "b")


def build_star_edges(members: DataFrame, key_column: str) -> DataFrame:
    """Connect all nodes with the same ``key_column`` value by linking each to a virtual hub node for that value."""
    return members.selectExpr("node AS a", f"binary(string({key_column})) AS b")


def split_by_prefix_filter(item_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``node`` a ``component`` shared with all nodes whose ``items`` could meet the Jaccard threshold.

    Uses prefix filtering (Xiao et al., 2008), which has no false negatives. The overlap of two sets is limited to
    their rarest common item and the more frequent ones, so that item must be among the rarest in both. Sets
    that share only frequent items are therefore separated without a comparison; most get no output row.
    """
    numerator, denominator = threshold.as_integer_ratio()
    node_items = materialize_to_parquet(
        item_sets.selectExpr(
            "node", "bigint(size(items)) AS size", "explode(items) AS item"
        ),
        "items",
    )
    shared_items = pin(node_items.groupBy("item").count().where("count > 1"))
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "item"))
        .cast("long")
    )
    ranked_items = skew_join(node_items, shared_items, ["item"]).withColumn(
        "most_shared", max_overlap
    )
    prefixes = materialize_to_parquet(
        ranked_items.where(f"most_shared * {denominator} >= size * {numerator}"),
        "prefixes",
    )
    # The overlap must cover a larger fraction of the smaller set in a pair, so its prefix is shorter.
    short_prefix_items = (
        prefixes.where(
            f"most_shared * {denominator + numerator} >= size * {2 * numerator}"
        )
        .select("item")
        .distinct()
    )
    return connected_components(
        build_star_edges(
            skew_join(prefixes, pin(short_prefix_items), ["item"], "left_semi"), "item"
        )
    )


def _link_unmatched_nodes(
    members: DataFrame, columns: list[str], compare: Comparison
) -> DataFrame:
    """Find the remaining edges using a grid of tiles per group: unmatched nodes as rows, all blocks as columns."""
    grid_heights = members.groupBy("group").agg(
        expr("ceil(count_if(settled IS NULL) * max(blocks / size)) AS height")
    )
    grid_members = skew_join(members, pin(grid_heights.where("height > 0")), ["group"])
    column_tiles = grid_members.withColumn(
        "tile", expr("explode(sequence(block, block + (height - 1) * blocks, blocks))")
    )
    unmatched_nodes = grid_members.where("settled IS NULL").withColumn(
        "first", expr("pmod(xxhash64(node, 2), height) * blocks")
    )
    row_tiles = unmatched_nodes.withColumn(
        "tile", expr("explode(sequence(first, first + blocks - 1))")
    ).drop("first")
    return _link_within_tiles(
        column_tiles.unionByName(row_tiles).select(
            *columns, "tile", lit(False).alias("anchor")
        ),
        compare,
    )


def _link_within_tiles(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Link each node ``a`` to its root ``b``, the first node of its component within a tile. Anchors sort first."""
    # Assign a group's tiles to partitions round-robin, so that no task gets two while another gets none.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_tiles = tiles.repartitionById(
        n_partitions, expr(f"int(pmod(hash(group) + tile, {n_partitions}))")
    )
    keyed_tiles = partitioned_tiles.withColumn("tile", xxhash64("group", "tile"))
    sorted_tiles = keyed_tiles.sortWithinPartitions(
        "tile", desc("anchor"), "node"
    ).drop("anchor")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            roots = _find_component_roots(
                find_run_bounds(table["tile"].to_numpy()), compare(table)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            edges = (
                table.select(["group", "node"])
                .take(non_roots)
                .append_column("b", table["node"].take(roots[non_roots]))
            )
            yield from edges.rename_columns(["group", "a", "b"]).to_batches()

    return map_batches(
        sorted_tiles,
        find_edges,
        f"group {tiles.schema['group'].dataType.simpleString()}, a binary, b binary",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no tile is split across them."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_tile_start = find_run_bounds(batch["tile"].to_numpy())[-2]
        if last_tile_start or (buffer and buffer[-1]["tile"][-1] != batch["tile"][0]):
            yield pa.Table.from_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_component_roots(
    tile_bounds: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return, for each row, the index of the first row in its connected component."""
    roots = np.arange(tile_bounds[-1])
    for start, end in pairwise(tile_bounds.tolist()):
        unvisited = np.arange(start, end)
        while len(unvisited) > 1:
            root, unvisited = int(unvisited[0]), unvisited[1:]
            frontier = [root]
            while frontier and len(unvisited):
                is_neighbour = is_similar(frontier.pop(), unvisited)
                neighbours = unvisited[is_neighbour]
                unvisited = unvisited[~is_neighbour]
                roots[neighbours] = root
                frontier += neighbours.tolist()
    return roots
