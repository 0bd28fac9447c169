"""Find forest roots and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from gaugeline.functions.sql import aggregate_by, union_all
from gaugeline.operators.lookup import join_lookup, fits_broadcast
from gaugeline.storage.scratch import Scratch, MaterializedRows

# Broadcast joins need no shuffle, so several hops are chained per materialization.
_BROADCAST_HOPS = 5


def find_roots(edges: DataFrame, scratch: Scratch) -> MaterializedRows:
    """Add `root` and `depth` to a forest given as one (`node`, `parent`) row per non-root node.

    Uses pointer jumping: each node is repointed to the furthest known ancestor of its furthest known
    ancestor, which at least doubles the distance covered. Converged nodes are not rewritten.
    """
    ancestors = scratch.store(
        edges.selectExpr("node", "parent", "parent AS root", "1 AS depth")
    )
    active_df = ancestors.rows
    active_count = ancestors.count
    converged_dfs = []
    while active_count:
        next_hops = replace(
            ancestors,
            rows=ancestors.rows.selectExpr(
                "node AS root", "root AS further", "depth AS steps"
            ),
        )
        for _ in range(_BROADCAST_HOPS if fits_broadcast(next_hops) else 1):
            active_df = join_lookup(active_df, next_hops, ["root"], "left").selectExpr(
                "node",
                "parent",
                "coalesce(further, root) AS root",
                "depth + coalesce(steps, 0) AS depth",
                "further IS NOT NULL AS moved",
            )
        checkpoint = scratch.store(active_df, moved="count_if(moved)")
        converged_dfs.append(checkpoint.rows.where("NOT moved").drop("moved"))
        active_df = checkpoint.rows.where("moved").drop("moved")
        active_count = checkpoint.measured["moved"]
        ancestors = replace(
            ancestors,
            rows=union_all(
                [*converged_dfs, active_df] if active_count else converged_dfs
            ),
        )
    return ancestors


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each node of an undirected, two-column edge list with the minimum node in its component.

    Returns `node` and `component` for every node except each component's minimum. Each iteration links
    every node to its smallest neighbour and contracts the resulting trees, which at least halves the
    graph every two iterations. Neighbours are only aggregated, never collected into adjacency lists.
    """

    def normalize_edges(edges_df: DataFrame) -> MaterializedRows:
        ordered_df = edges_df.toDF("a", "b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        return scratch.store(ordered_df.where("high != low").distinct())

    remaining_edges = normalize_edges(edges)
    root_mappings = []
    while remaining_edges.count:
        parent_edges = aggregate_by(
            remaining_edges.rows, ["high"], parent="min(low)"
        ).withColumnRenamed("high", "node")
        forest = find_roots(parent_edges, scratch)
        root_mappings.append(forest.rows.selectExpr("node", "root AS parent"))
        edges_df = remaining_edges.rows
        for endpoint in ("high", "low"):
            roots = replace(
                forest,
                rows=forest.rows.selectExpr(
                    f"node AS {endpoint}", f"root AS {endpoint}_root"
                ),
            )
            edges_df = join_lookup(edges_df, roots, [endpoint], "left")
        remaining_edges = normalize_edges(
            edges_df.selectExpr("coalesce(high_root, high)", "coalesce(low_root, low)")
        )

    if len(root_mappings) > 1:
        return find_roots(union_all(root_mappings), scratch).rows.selectExpr(
            "node", "root AS component"
        )
    return (root_mappings[0] if root_mappings else remaining_edges.rows).toDF(
        "node", "component"
    )
