"""Iterative graph algorithms that cannot be expressed as a fixed number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.operators.joins import join_skewed
from unitledger.operators.merge import union_all
from unitledger.operators.picks import aggregate_by_key
from unitledger.sources.scratch import materialize

_POINTER_JUMPS_PER_PASS = 3


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each node's (root, depth) from (node, parent) rows. Both are null if the path enters a cycle.

    Roots have a null parent, and every non-null parent must itself be a node. Pointer jumping extends
    unresolved paths by their targets' paths, so the distance covered quadruples with each pass.
    If a pass resolves no paths, all remaining paths lead into cycles.
    """
    paths = materialize(
        pointers.selectExpr(
            "node",
            "coalesce(parent, node) AS target",
            "int(parent IS NOT NULL) AS depth",
            "parent IS NULL AS done",
        )
    )
    resolved_paths = []
    prev_pending_count = None
    pending_count = paths.where("NOT done").count()
    while pending_count not in (0, prev_pending_count):
        next_hops = union_all([*resolved_paths, paths]).selectExpr(
            "node AS target",
            "target AS next_target",
            "depth AS next_depth",
            "done AS next_done",
        )
        resolved_paths.append(paths.where("done"))
        paths = paths.where("NOT done")
        for _ in range(_POINTER_JUMPS_PER_PASS):
            paths = paths.join(next_hops, "target").selectExpr(
                "node",
                "next_target AS target",
                "bigint(depth) + next_depth AS depth",
                "next_done AS done",
            )
        paths = materialize(paths)
        prev_pending_count = pending_count
        pending_count = paths.where("NOT done").count()
    return union_all([*resolved_paths, paths]).selectExpr(
        "node", "IF(done, target, NULL) AS root", "int(IF(done, depth, NULL)) AS depth"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected edges (one, other), where component is the smallest reachable node.

    Only nodes with an edge to another node are returned. Each pass points every node at its smallest
    neighbour and contracts the resulting trees to their roots. This at least halves the node count
    every two passes, regardless of the graph's diameter.
    """
    edges = materialize(_orient_edges(edges))
    components = edges.selectExpr("low AS node", "low AS component").limit(0)
    roots_by_pass = []
    while not edges.isEmpty():
        parent_candidates = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, parent)"
        )
        roots = follow_pointers(
            aggregate_by_key(parent_candidates, ["node"], "min(parent) AS parent")
        )
        roots_by_pass.append(roots)
        contracted = edges.join(
            roots.selectExpr("node AS high", "root AS one"), "high"
        ).join(roots.selectExpr("node AS low", "root AS other"), "low")
        edges = materialize(_orient_edges(contracted))
    for roots in reversed(roots_by_pass):
        components = roots.join(
            components.withColumnRenamed("node", "root"), "root", "left"
        ).selectExpr("node", "coalesce(component, root) AS component")
    return components


def with_connected_group(df: DataFrame, node: str, link: str) -> DataFrame:
    """Add a ``group`` column holding the smallest ``node`` reachable through rows that share a ``link`` value."""
    shared_links = aggregate_by_key(
        df, [link], f"min({node}) AS lowest", f"max({node}) AS highest"
    ).where("lowest < highest")
    edges = join_skewed(df, shared_links, [link], "inner").selectExpr(
        f"{node} AS one", "lowest AS other"
    )
    groups = connected_components(edges).selectExpr(
        f"node AS {node}", "component AS group"
    )
    return join_skewed(df, groups, [node]).selectExpr(
        *df.columns, f"coalesce(group, {node}) AS group"
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("one <> other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
        .distinct()
    )
