"""Link resale lines to individual units, by serial number or by purchase order (PO) in FIFO order.

Sales and returns apply to a ``unit_ref``. Pool rows that share one, such as a stock move posted twice,
change state together.

Sales never affect which units can be returned, so returns are allocated first and sales second,
with each returned unit released at the ``turn`` of its return. This matters for scalability:
a return can match any unit of its product, but a sale competes only with sales that share its serial
number or PO prefix, which partitions most of the lines into many small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.operators.allocation import Allocation
from unitledger.operators.concurrency import run_concurrently
from unitledger.operators.joins import join_skewed, join_prefixes, occurring_in
from unitledger.operators.merge import union_all
from unitledger.operators.picks import select_distinct_keys, aggregate_by_key
from unitledger.sources.scratch import materialize

SALE_TIERS = ("H_PO", "R_PO", "H_PREFIX", "R_PREFIX")
RETURN_TIERS = ("H_PO", "R_PO", "H_ANY", "R_ANY")

_SERIAL_GROUP = "concat(stock, ' serial ', serial_key)"


def link_units(lines: DataFrame, pool: DataFrame) -> DataFrame:
    """Return the pending ``lines`` that match a unit in ``pool``, with their link and, for PO matches, the tier."""
    # A party's accounts share its opening stock, so their lines for a product compete for the same units.
    lines = lines.selectExpr(
        "*",
        "concat(coalesce(opening_holder, shipped_holder), ' item ', item_id) AS stock",
    )
    lines = lines.where(
        "stock IS NOT NULL AND (method = 'PO' OR method = 'SERIAL' AND serial_key IS NOT NULL)"
    )
    stock_keys = select_distinct_keys(
        lines,
        "explode(array(opening_holder, shipped_holder)) AS holder",
        "item_id",
        "stock",
        "method",
    )
    sales = lines.where("is_sale")
    returns = lines.where("NOT is_sale")
    units, sale_groups = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            join_skewed(pool, stock_keys, ["holder", "item_id"], "inner")
        ),
        lambda: materialize(_build_sale_groups(sales.where("method = 'PO'"))),
    )

    def link_returns() -> DataFrame:
        requests = _build_requests(returns.selectExpr("*", "stock AS group"), "any")
        return _build_links(
            returns,
            Allocation(requests, _build_return_offers(returns, units)),
            RETURN_TIERS,
        )

    def build_sale_allocation() -> Allocation:
        requests = _build_requests(
            sales.join(sale_groups, ["stock", "po_key"], "left"), "begins"
        )
        return Allocation(requests, _build_sale_offers(sales, sale_groups, units))

    return_links, sale_allocation = run_concurrently(
        lines.sparkSession, link_returns, build_sale_allocation
    )
    releases = return_links.where("is_return").selectExpr("turn", "link_ref AS unit")
    return return_links.union(
        _build_links(sales, sale_allocation, SALE_TIERS, releases)
    )


def _queue_key_sql(holder_col: str, rule: str) -> str:
    """Build the SQL for a queue key from the holder, product and match rule (any unit, serial number or PO)."""
    match_key = {"any": "''", "serial": "serial_key"}.get(rule, "po_key")
    return f"concat({holder_col}, ' item ', item_id, ' {rule} ', {match_key})"


def _build_requests(lines: DataFrame, fallback_rule: str) -> DataFrame:
    def queue_array_sql(*rules: str) -> str:
        queue_keys = [
            _queue_key_sql(holder_col, rule)
            for rule in rules
            for holder_col in ("opening_holder", "shipped_holder")
        ]
        return f"array({', '.join(queue_keys)})"

    return lines.selectExpr(
        f"IF(method = 'SERIAL', {_SERIAL_GROUP}, group) AS group",
        "turn",
        "resale_line_id AS request",
        f"IF(method = 'SERIAL', {queue_array_sql('serial')}, {queue_array_sql('is', fallback_rule)}) AS queues",
        "is_sale OR is_return AS takes",
    ).where("group IS NOT NULL")


def _build_return_offers(lines: DataFrame, units: DataFrame) -> DataFrame:
    returnable = units.where("NOT returned").selectExpr("*", "true AS free")
    po_units = returnable.where("method = 'PO'").selectExpr("*", "stock AS group")
    return _deduplicate_offers(
        _match_reported_serials(returnable, lines),
        occurring_in(po_units, lines, "stock", "po_key").selectExpr(
            "*", f"{_queue_key_sql('holder', 'is')} AS queue"
        ),
        occurring_in(po_units, lines, "stock").selectExpr(
            "*", f"{_queue_key_sql('holder', 'any')} AS queue"
        ),
    )


def _build_sale_groups(lines: DataFrame) -> DataFrame:
    """Assign each sale's PO to an allocation group, keyed by the shortest reported PO that is a prefix of it."""
    po_keys = select_distinct_keys(lines, "stock", "po_key")
    prefix_matches = join_prefixes(
        po_keys,
        "po_key",
        po_keys.withColumnRenamed("po_key", "prefix"),
        "prefix",
        ["stock"],
    )
    return aggregate_by_key(
        prefix_matches,
        ["stock", "po_key"],
        "concat(stock, ' order ', min(prefix)) AS group",
    )


def _build_sale_offers(
    lines: DataFrame, sale_groups: DataFrame, units: DataFrame
) -> DataFrame:
    sellable = units.where("NOT credited").selectExpr("*", "NOT sold AS free")
    po_units = sellable.where("method = 'PO'").withColumnRenamed("po_key", "unit_po")
    queue_sql = f"IF(unit_po = po_key, {_queue_key_sql('holder', 'is')}, {_queue_key_sql('holder', 'begins')}) AS queue"
    return _deduplicate_offers(
        _match_reported_serials(sellable, lines),
        join_prefixes(po_units, "unit_po", sale_groups, "po_key", ["stock"]).selectExpr(
            "*", queue_sql
        ),
    )


def _match_reported_serials(units: DataFrame, lines: DataFrame) -> DataFrame:
    return occurring_in(
        units.where("method = 'SERIAL'"), lines, "stock", "serial_key"
    ).selectExpr(
        "*",
        f"{_SERIAL_GROUP} AS group",
        f"{_queue_key_sql('holder', 'serial')} AS queue",
    )


def _deduplicate_offers(*offers: DataFrame) -> DataFrame:
    """Keep one offer per unit and queue, ranked by its oldest pool row.

    Also count the serial matches, since a serial number must identify exactly one row.
    """
    return aggregate_by_key(
        union_all(offers).withColumnRenamed("unit_ref", "unit"),
        ["group", "queue", "unit", "free"],
        "min(struct(unit_date IS NULL AS undated, unit_date, source_id, doc)) AS place",
        "count_if(method = 'SERIAL') AS lookalikes",
    )


def _build_links(
    lines: DataFrame,
    allocation: Allocation,
    tiers: tuple,
    releases: DataFrame | None = None,
) -> DataFrame:
    assignments = allocation.serve(releases).withColumnRenamed(
        "request", "resale_line_id"
    )
    matched_offers = assignments.join(allocation.offers, ["queue", "unit"])
    return materialize(
        lines.join(matched_offers, "resale_line_id").selectExpr(
            "resale_line_id",
            "turn",
            "is_sale",
            "is_return",
            f"IF(method = 'PO', array{tiers}[choice], NULL) AS tier",
            "unit AS link_ref",
            "place.doc AS link_doc",
        )
    )
