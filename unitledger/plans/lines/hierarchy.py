"""Parent-child relationships between order lines: bundles, linked lines and their services."""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.operators.graphs import follow_pointers
from unitledger.sources.tables import Tables

# Warranty lines carry no revenue of their own and are never extracted.
IS_REVENUE_BEARING = (
    "(ordered_item IS NOT NULL AND NOT contains(ordered_item, 'WARRANTY'))"
)

# Only service references of type ORDER point to an order line; other types hold IDs from external systems.
SERVICED_LINE_ID = "IF(service_ref_type = 'ORDER', service_ref_line_id, NULL)"


def get_child_lines(t: Tables, parents: DataFrame) -> DataFrame:
    """Return (parent_line_id, child_line_id, order_number, relation) for the top-level lines in ``parents``.

    Children are bundle members, linked lines, and services on the parent or on a member.
    A line references at most five parents this way, so the pairs are generated by exploding each child's references.
    """
    serviced_lines = t.order_lines.where(
        "top_model_line_id IS NOT NULL OR link_to_line_id IS NOT NULL"
    ).selectExpr(
        "order_number",
        "line_id AS served_line_id",
        "top_model_line_id AS served_model_id",
        f"IF({IS_REVENUE_BEARING}, link_to_line_id, NULL) AS served_link_id",
    )
    parent_ids_expr = "array(top_model_line_id, link_to_line_id, served_line_id, served_model_id, served_link_id)"
    relation_expr = """CASE parent_line_id
        WHEN top_model_line_id THEN 'MODEL'
        WHEN link_to_line_id THEN 'LINK'
        WHEN served_line_id THEN 'SERVICE'
        ELSE 'MEMBER_SERVICE'
    END"""
    pairs = (
        t.order_lines.where(IS_REVENUE_BEARING)
        .selectExpr(
            "order_number",
            "line_id",
            "top_model_line_id",
            "link_to_line_id",
            f"{SERVICED_LINE_ID} AS served_line_id",
        )
        .where(
            "coalesce(top_model_line_id, link_to_line_id, served_line_id) IS NOT NULL"
        )
        .join(serviced_lines, ["order_number", "served_line_id"], "left")
        .selectExpr(
            "*", f"explode(array_distinct({parent_ids_expr})) AS parent_line_id"
        )
        .where("parent_line_id <> line_id")
    )
    top_level_lines = parents.where("link_to_line_id IS NULL").selectExpr(
        "order_number", "line_id AS parent_line_id"
    )
    return pairs.join(
        top_level_lines, ["order_number", "parent_line_id"], "left_semi"
    ).selectExpr(
        "parent_line_id",
        "line_id AS child_line_id",
        "order_number",
        f"{relation_expr} AS relation",
    )


def get_family_lines(t: Tables, parents: DataFrame) -> DataFrame:
    """Return (parent_line_id, line_id) rows pairing each line in ``parents`` with itself and with its children."""
    children = get_child_lines(t, parents).selectExpr(
        "parent_line_id", "child_line_id AS line_id"
    )
    return parents.selectExpr("line_id AS parent_line_id", "line_id").unionByName(
        children
    )


def find_family_roots(t: Tables) -> DataFrame:
    """Find each line's root at any depth, flagging cycles and lines ``get_child_lines`` misses under that root."""
    lines = t.order_lines
    parent_expr = f"coalesce(link_to_line_id, {SERVICED_LINE_ID}, top_model_line_id)"
    parent_lookup = lines.selectExpr(
        "order_number", "line_id AS pointer", "line_id AS found"
    )
    edges = (
        lines.selectExpr(
            "line_id", "order_number", f"coalesce({parent_expr}, line_id) AS pointer"
        )
        .join(parent_lookup, ["order_number", "pointer"], "left")
        .selectExpr("line_id AS node", "nullif(found, line_id) AS parent")
    )
    roots = follow_pointers(edges).selectExpr(
        "node AS line_id", "root AS root_line_id", "depth"
    )
    children = get_child_lines(t, lines).selectExpr(
        "child_line_id AS line_id", "parent_line_id AS root_line_id", "relation"
    )
    return (
        roots.join(
            lines.selectExpr("line_id", f"{IS_REVENUE_BEARING} AS carries_revenue"),
            "line_id",
        )
        .join(children, ["line_id", "root_line_id"], "left")
        .selectExpr(
            "line_id",
            "root_line_id",
            "depth",
            "root_line_id IS NULL AS in_circle",
            "(depth > 0 AND carries_revenue AND relation IS NULL) IS TRUE AS missed",
        )
    )
