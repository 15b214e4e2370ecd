"""Link resale lines to the units they consumed.

Lines are processed in ``turn`` order, each against the state left by earlier lines: a sale marks its unit sold,
and a return (negative quantity) marks it returned and unsold again. A line with a zero or null quantity is
matched like a return but changes no state. Opening stock takes priority over shipped units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.operators.concurrency import run_concurrently
from unitledger.operators.joins import join_skewed, occurring_in
from unitledger.operators.picks import aggregate_by_key
from unitledger.plans import masters
from unitledger.plans.channel import pool
from unitledger.plans.channel.link_coterm import link_coterms, get_service_units
from unitledger.plans.channel.link_units import link_units
from unitledger.plans.lines.costing import TOKEN_KIT
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables

_PROCESSING_ORDER = """struct(
    resale_batch_id,
    serial_number IS NULL AS no_serial, serial_number,
    po_number IS NULL AS no_po, po_number,
    resale_line_id
)"""

_OUTCOME_MESSAGE = """CASE
    WHEN outcome = 'LINKED' THEN NULL
    WHEN outcome = 'CLEARED' THEN 'The unit was returned'
    WHEN method = 'SERIAL' THEN 'No single available unit has this serial number'
    WHEN method = 'PO' THEN 'No unit is available for this purchase order'
    ELSE 'No unconsumed service units belong to this purchase order'
END"""


def get_pending_lines(tables: Tables, resale_lines: DataFrame) -> DataFrame:
    """Return processed lines that have no link, with their processing order (``turn``) and link ``method``."""
    serialized_items = masters.products(
        tables,
        "item_id",
        "true AS serialized",
        where=f"item_type = 'PTO' AND NOT startswith(item_number, '{TOKEN_KIT}') OR serial_control <> 1",
    )
    lines = resale_lines.where("status = 'PROCESSED' AND link_ref IS NULL").join(
        serialized_items, "item_id", "left"
    )
    return pool.with_holders(lines, tables).selectExpr(
        "resale_line_id",
        "resale_batch_id",
        "opening_holder",
        "shipped_holder",
        "item_id",
        "upper(serial_number) AS serial_key",
        "upper(po_number) AS po_key",
        "(quantity > 0) IS TRUE AS is_sale",
        "(quantity < 0) IS TRUE AS is_return",
        f"{_PROCESSING_ORDER} AS turn",
        "CASE WHEN item_number = 'COTERM' THEN 'COTERM' WHEN serialized THEN 'SERIAL' ELSE 'PO' END AS method",
    )


def link_by_method(tables: Tables, resale_lines: DataFrame, method: str) -> DataFrame:
    """Return every pending line for ``method`` with its link, which is null if no unit matches.

    The filter is applied after linking, so lines of other methods still affect the result.
    """
    return _link_pending_lines(tables, resale_lines, coterms=method == "COTERM").where(
        f"method = '{method}'"
    )


def compute_link_changes(tables: Tables, resale_lines: DataFrame) -> DataFrame:
    """Compute new link columns and an ``outcome`` for pending ``resale_lines`` and for the sales they unlink.

    A pending line is LINKED or REJECTED. A sale is CLEARED when a later return links to its unit.
    """
    link_results = materialize(_link_pending_lines(tables, resale_lines))
    return_links = link_results.where(
        "is_return AND link_ref IS NOT NULL AND method <> 'COTERM'"
    )
    latest_returns = aggregate_by_key(
        return_links, ["link_ref"], "max(turn) AS returned_at"
    )
    outcome_sql = """CASE
        WHEN link_ref IS NULL THEN 'REJECTED'
        WHEN is_sale AND turn < returned_at THEN 'CLEARED'
        ELSE 'LINKED'
    END"""
    pending_outcomes = join_skewed(
        link_results, latest_returns, ["link_ref"]
    ).selectExpr("*", f"{outcome_sql} AS outcome")
    cleared_sales = join_skewed(
        tables.resale_lines.where("quantity > 0"),
        latest_returns,
        ["link_ref"],
        "left_semi",
    ).selectExpr("resale_line_id", "resale_batch_id", "'CLEARED' AS outcome")
    return pending_outcomes.unionByName(
        cleared_sales, allowMissingColumns=True
    ).selectExpr(
        "resale_line_id",
        "resale_batch_id",
        "IF(outcome = 'LINKED', link_ref, NULL) AS link_ref",
        "IF(outcome = 'LINKED', link_doc, NULL) AS link_doc",
        f"{_OUTCOME_MESSAGE} AS link_message",
        "outcome",
        "method IS NOT NULL AS was_pending",
    )


def _link_pending_lines(
    tables: Tables, resale_lines: DataFrame, coterms: bool = True
) -> DataFrame:
    """Return the pending lines with their links. Co-terms are linked last, since no other line depends on them."""
    pending_lines = get_pending_lines(tables, resale_lines)
    holders = pending_lines.selectExpr(
        "explode(array(opening_holder, shipped_holder)) AS holder"
    )
    candidate_units = pool.with_credited_flag(
        pool.with_resale_state(
            occurring_in(pool.build_unit_pool(tables), holders, "holder"), tables
        ),
        tables,
    )
    lines, units = run_concurrently(
        tables.spark,
        lambda: materialize(pending_lines),
        lambda: materialize(candidate_units),
    )
    if coterms:
        coterm_lines = lines.where("method = 'COTERM'")
        links, service_units = run_concurrently(
            tables.spark,
            lambda: link_units(lines, units),
            lambda: materialize(get_service_units(tables, coterm_lines, units)),
        )
        links = links.unionByName(
            link_coterms(coterm_lines, service_units, links), allowMissingColumns=True
        )
    else:
        links = link_units(lines, units)
    return lines.join(
        links.drop("turn", "is_sale", "is_return"), "resale_line_id", "left"
    )
