"""Link co-term lines, each of which resells a whole purchase order (PO) of service units.

A PO variant is one of the case-sensitive ``po_number`` values that share an upper-cased ``po_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.joins import join_skewed, occurring_in
from unitledger.operators.merge import union_all
from unitledger.operators.numbering import with_running_totals
from unitledger.operators.picks import select_distinct_keys, aggregate_by_key
from unitledger.plans import masters
from unitledger.plans.channel.pool import IS_ACCEPTED
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables

# Matches the item numbers of service contracts in opening stock.
_IS_SERVICE_ITEM = "startswith(item_number, 'SV-1') OR startswith(item_number, 'SV') AND contains(item_number, 'Z')"


def get_service_units(tables: Tables, lines: DataFrame, pool: DataFrame) -> DataFrame:
    """Return the service units on the reported POs, excluding PO variants consumed by an earlier run."""
    service_items = masters.products(
        tables, "item_id", "true AS service_item", where=_IS_SERVICE_ITEM
    )
    units = pool.join(service_items, "item_id", "left").where(
        "IF(source = 'H', service_item, coterm_flag = 'Y')"
    )
    consumed_po_numbers = select_distinct_keys(
        tables.resale_lines.where(f"{IS_ACCEPTED} AND quantity > 0"),
        "link_ref AS po_number",
    )
    return join_skewed(
        occurring_in(units, lines, "po_key"),
        consumed_po_numbers,
        ["po_number"],
        "left_anti",
    )


def link_coterms(
    lines: DataFrame, service_units: DataFrame, unit_links: DataFrame
) -> DataFrame:
    """Return links for pending co-term lines. ``link_ref`` is the PO variant used by the units of ``source``.

    At least one of the PO's ``service_units`` must remain unsold after the earlier ``unit_links``.
    A sale consumes its PO variant for all holders. Each iteration resolves every PO's lines up to and including
    the first linked sale, so it takes one iteration per variant, usually one in total.
    """
    has_candidates = "cardinality(opening) > 0 OR cardinality(shipped) > 0"
    pending_lines = _with_in_stock_po_variants(lines, service_units, unit_links)
    links = []
    while True:
        proposed_links = pending_lines.selectExpr(
            "*", "IF(cardinality(opening) = 1, 'H', 'R') AS source"
        ).selectExpr("*", "get(IF(source = 'H', opening, shipped), 0) AS link_ref")
        first_sales = aggregate_by_key(
            proposed_links.where("is_sale AND link_ref IS NOT NULL"),
            ["po_key"],
            "min(turn) AS sold_at",
            "min_by(link_ref, turn) AS consumed",
        )
        links_with_first_sale = materialize(
            join_skewed(proposed_links, first_sales, ["po_key"])
        )
        links.append(
            links_with_first_sale.where(
                "link_ref IS NOT NULL AND (sold_at IS NULL OR turn <= sold_at)"
            )
        )
        pending_lines = (
            links_with_first_sale.where("turn > sold_at")
            .withColumns(
                {
                    source: F.expr(f"array_remove({source}, consumed)")
                    for source in ("opening", "shipped")
                }
            )
            .select(pending_lines.columns)
            .where(has_candidates)
        )
        if pending_lines.isEmpty():
            return union_all(links).selectExpr(
                "resale_line_id", "source", "link_ref", "string(NULL) AS link_doc"
            )


def _with_in_stock_po_variants(
    lines: DataFrame, service_units: DataFrame, unit_links: DataFrame
) -> DataFrame:
    """Collect, per source, the PO variants in stock at each line's ``turn``. Lines with none are dropped.

    Lines are interleaved with each variant's stock changes. A variant's changes sum to zero,
    so a single global running total gives the stock level for every line.
    """
    variant_keys = ["holder", "po_key", "po_number"]
    stock_changes = _build_stock_changes(service_units, unit_links)
    requests = lines.selectExpr(
        "resale_line_id",
        "po_key",
        "turn",
        "is_sale",
        "stack(2, 'H', opening_holder, 'R', shipped_holder) AS (source, holder)",
    )
    requests = join_skewed(
        requests,
        select_distinct_keys(service_units, *variant_keys),
        ["holder", "po_key"],
        "inner",
    ).selectExpr("*", "1 AS era")
    stock_levels = with_running_totals(
        union_all([stock_changes, requests]),
        [*variant_keys, "era", "turn"],
        {"unsold": "change"},
    )

    # A PO number can collide with a unit reference, in which case selling that unit also consumes the PO.
    sales = unit_links.where("is_sale").withColumnRenamed("link_ref", "po_number")
    candidates = join_skewed(
        stock_levels.where("resale_line_id IS NOT NULL AND unsold > 0"),
        aggregate_by_key(sales, ["po_number"], "min(turn) AS consumed_at"),
        ["po_number"],
    ).where("(consumed_at < turn) IS NOT TRUE")
    return aggregate_by_key(
        candidates,
        ["resale_line_id", "po_key", "turn", "is_sale"],
        "sort_array(collect_set(po_number) FILTER (WHERE source = 'H')) AS opening",
        "sort_array(collect_set(po_number) FILTER (WHERE source = 'R')) AS shipped",
    )


def _build_stock_changes(units: DataFrame, unit_links: DataFrame) -> DataFrame:
    """Emit a +1 change at the start and a -1 change at the end of each interval in which a unit is unsold.

    ``era`` is 0 for changes before all lines, 1 for those ordered by ``turn`` and 2 for those after all lines.
    A unit is returned at most once, so it has at most two intervals: before its first sale and after its return.
    """
    unit_events = aggregate_by_key(
        unit_links.withColumnRenamed("link_ref", "unit_ref"),
        ["unit_ref"],
        "min(turn) FILTER (WHERE is_sale) AS first_sale",
        "max(turn) FILTER (WHERE is_sale) AS last_sale",
        "min(turn) FILTER (WHERE is_return) AS returned_at",
    )
    intervals_sql = """stack(2,
        NOT sold, NULL, first_sale,
        returned_at IS NOT NULL, returned_at, IF(last_sale > returned_at, last_sale, NULL)
    ) AS (happens, since, until)"""
    boundaries_sql = "stack(2, IF(since IS NULL, 0, 1), since, 1, IF(until IS NULL, 2, 1), until, -1) AS (era, turn, change)"
    return (
        join_skewed(units, unit_events, ["unit_ref"])
        .selectExpr("*", intervals_sql)
        .where("happens")
        .selectExpr("holder", "po_key", "po_number", boundaries_sql)
    )
