"""The pool of units that distributors hold or have held.

Source R is a unit that was shipped to an account. Source H is opening stock, which predates
the order history and is held at the party level. ``holder`` identifies either kind of owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.operators.joins import flag_matches, join_skewed
from unitledger.operators.picks import select_distinct_keys, aggregate_by_key
from unitledger.plans import masters
from unitledger.sources.tables import Tables

IS_CHANNEL_UNIT = "status = 'CLOSED' AND parent_flag = 'Y' AND channel_flag = 'P'"
IS_ACCEPTED = "status IN ('PROCESSED', 'CLOSED')"

# The unit reference for each source, as stored in a resale line's ``link_ref``.
SHIPPED_REF = "string(batch_id)"
OPENING_REF = "concat(stock_ref, '-H')"

_OPENING_HOLDER = "concat('party ', party_id)"
_SHIPPED_HOLDER = "concat('account ', account_id)"


def build_unit_pool(tables: Tables) -> DataFrame:
    """Return all units a resale line can link to, with upper-cased join keys ``serial_key`` and ``po_key``."""
    opening_stock = tables.stock_moves.where(
        "source_code = 'MA' AND transfer_type = 'IN' AND reason_code = 'ENDINVCONV' AND stock_ref IS NOT NULL"
    ).selectExpr(
        "'H' AS source",
        "move_id AS source_id",
        f"{OPENING_REF} AS unit_ref",
        "invoice_number AS doc",
        "party_id",
        "item_id",
        "from_serial AS serial_number",
        "po_number",
        "date(moved_at) AS unit_date",
        f"{_OPENING_HOLDER} AS holder",
    )
    shipped_units = tables.order_units.where(IS_CHANNEL_UNIT).selectExpr(
        "'R' AS source",
        "unit_row_id AS source_id",
        f"{SHIPPED_REF} AS unit_ref",
        "string(order_number) AS doc",
        "account_id",
        "item_id",
        "serial_number",
        "po_number",
        "booked_date AS unit_date",
        f"{_SHIPPED_HOLDER} AS holder",
        "batch_id",
        "coterm_flag",
    )
    return opening_stock.unionByName(
        shipped_units, allowMissingColumns=True
    ).selectExpr(
        "*", "upper(serial_number) AS serial_key", "upper(po_number) AS po_key"
    )


def with_resale_state(units: DataFrame, tables: Tables) -> DataFrame:
    """Add ``sold`` and ``returned`` flags based on the accepted resale lines linked to each unit."""
    linked_lines = tables.resale_lines.where(
        f"{IS_ACCEPTED} AND link_ref IS NOT NULL"
    ).withColumnRenamed("link_ref", "unit_ref")
    quantity_bounds = aggregate_by_key(
        linked_lines, ["unit_ref"], "max(quantity) AS most", "min(quantity) AS least"
    )
    return join_skewed(units, quantity_bounds, ["unit_ref"]).selectExpr(
        *units.columns, "(most > 0) IS TRUE AS sold", "(least < 0) IS TRUE AS returned"
    )


def with_credited_flag(units: DataFrame, tables: Tables) -> DataFrame:
    """Add a ``credited`` flag for units the distributor returned, based on their credit memos' reason codes."""
    return_reasons = tables.small(
        masters.get_lookup_rows(tables, "CREDIT_REASON")
        .where("tag = 'Y'")
        .selectExpr("lookup_code AS reason_code")
    )
    return_memos = select_distinct_keys(
        tables.invoice_lines.where("trx_class = 'CM'").join(
            return_reasons, "reason_code", "left_semi"
        ),
        "invoice_id",
    )
    unit_credits = tables.order_units.where(
        "return_invoice_id IS NOT NULL OR rebate_invoice_id IS NOT NULL"
    ).selectExpr(
        "batch_id", "explode(array(return_invoice_id, rebate_invoice_id)) AS invoice_id"
    )
    credited_refs = select_distinct_keys(
        join_skewed(unit_credits, return_memos, ["invoice_id"], "left_semi"),
        f"{SHIPPED_REF} AS unit_ref",
    )
    return flag_matches(units, credited_refs, "credited")


def with_holders(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add the two holders whose units a line can link to: the party of its ``account_id`` and the account itself."""
    parties = masters.account(
        tables, "account_id", f"{_OPENING_HOLDER} AS opening_holder"
    )
    return lines.join(parties, "account_id", "left").selectExpr(
        "*", f"{_SHIPPED_HOLDER} AS shipped_holder"
    )


def get_first_resale_dates(tables: Tables) -> DataFrame:
    """Return the earliest ``resale_date`` among the accepted sales linked to each ``unit_ref``."""
    sales = tables.resale_lines.where(
        f"{IS_ACCEPTED} AND quantity > 0 AND link_ref IS NOT NULL"
    )
    return aggregate_by_key(
        sales.withColumnRenamed("link_ref", "unit_ref"),
        ["unit_ref"],
        "min(sale_date) AS resale_date",
    )
