"""The invoice table, which holds at most one invoice, one rebate and one return per unit row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.functions.money import MONEY_TYPE
from unitledger.operators.joins import join_skewed
from unitledger.operators.picks import aggregate_by_key
from unitledger.sources.store import Table
from unitledger.sources.tables import Tables
from unitledger.sources.workspace import SeededTable

# Columns copied from a unit row to its billing rows.
UNIT_DETAIL_COLUMNS = (
    "unit_row_id",
    "batch_id",
    "line_id",
    "serial_number",
    "contract_number",
    "rule_start",
    "rule_end",
)

INVOICE_LINE_KEY = "concat(invoice_id, '-', unit_row_id) AS invoice_line_key"

# Values that each row of a batch takes from a credit memo line. Zero-priced rows receive no credit.
MEMO_DETAIL_COLUMNS = (
    "invoice_line_id",
    "invoice_id",
    "amount AS memo_amount",
    "quantity AS memo_quantity",
)
REBATE_AMOUNT = "IF(ext_price = 0, 0, memo_amount)"
RETURN_AMOUNT = f"""CAST(CASE
    WHEN ext_price = 0 THEN 0
    WHEN non_serial_flag = 'Y' THEN memo_amount
    ELSE try_divide(memo_amount, abs(decimal(memo_quantity)))
END AS {MONEY_TYPE})"""

# The revenue system takes the sign of a credit from its amount, and expects a quantity of 1 for a single unit.
CREDIT_QUANTITY = "IF(non_serial_flag = 'Y', memo_quantity, 1)"

_FIRST_INVOICE_LINE = (
    "min(invoice_line_id) AS invoice_line_id",
    "min_by(billed_by, invoice_line_id) AS billed_by",
)
_BILLED_VALUES = "struct(invoice_id, amount, quantity, serial_number, contract_number, rule_start, rule_end)"


def stored_billing_rows(t: Tables) -> DataFrame:
    """Derive invoice table rows from the unit table's billing columns, which do not include credit amounts."""
    unpivot_expr = """stack(3,
        'INVOICE', invoice_id, billed_amount,
        'REBATE', rebate_invoice_id, NULL,
        'RETURN', return_invoice_id, NULL) AS (kind, document_id, amount)"""
    return (
        t.order_units.selectExpr(
            *UNIT_DETAIL_COLUMNS, "quantity", "'P' AS sent_flag", unpivot_expr
        )
        .where("document_id IS NOT NULL")
        .withColumnRenamed("document_id", "invoice_id")
        .selectExpr("*", INVOICE_LINE_KEY)
    )


INVOICE_ROWS = SeededTable(
    "invoice_rows",
    """kind string, unit_row_id bigint, batch_id bigint, line_id bigint, return_line_id bigint,
       invoice_id bigint, invoice_line_id bigint, invoice_line_key string, original_invoice_id bigint,
       amount decimal(18,2), quantity int, cost decimal(18,4), serial_number string,
       contract_number string, rule_start date, rule_end date, service_class string, invoice_date date,
       list_price decimal(18,2), cogs_account string, action string, sent_flag string""",
    ("kind", "unit_row_id"),
    "batch_id",
    seed=stored_billing_rows,
)

# Lines already processed by billing. Any job that adds to or changes a line's batches clears ``up_to_date``.
BILLED_LINES = Table(
    "billed_lines", "line_id bigint, up_to_date boolean", ("line_id",), "line_id"
)


def with_stored_credits(billing_rows: DataFrame, t: Tables) -> DataFrame:
    """Add the full credit records from earlier runs to the invoice table, replacing any matching placeholder rows."""
    memos = t.invoice_lines.selectExpr("invoice_line_id", "quantity AS memo_quantity")
    stored_credits = (
        t.stored_credits.join(memos, "invoice_line_id", "left")
        .join(
            t.order_units.select("unit_row_id", "batch_id", "non_serial_flag"),
            "unit_row_id",
            "left",
        )
        .selectExpr(
            "credit_kind AS kind",
            "unit_row_id",
            "batch_id",
            "line_id",
            "invoice_id",
            "invoice_line_id",
            "concat_ws('-', invoice_id, unit_row_id) AS invoice_line_key",
            "amount",
            f"IF(unit_row_id IS NULL, memo_quantity, {CREDIT_QUANTITY}) AS quantity",
            "'P' AS sent_flag",
        )
    )
    placeholder_keys = t.stored_credits.selectExpr(
        "credit_kind AS kind", "unit_row_id", "invoice_id", "true AS is_trace"
    )
    unmatched = billing_rows.selectExpr(
        "*", "invoice_line_id IS NULL AS is_trace"
    ).join(placeholder_keys, placeholder_keys.columns, "left_anti")
    return unmatched.drop("is_trace").unionByName(
        stored_credits, allowMissingColumns=True
    )


def get_changed_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` invoice rows that are new or whose billed values differ from ``existing``."""
    existing_values = existing.where("kind = 'INVOICE'").selectExpr(
        "unit_row_id", f"{_BILLED_VALUES} AS billed_values"
    )
    incoming_values = incoming.selectExpr("*", f"{_BILLED_VALUES} AS billed_values")
    return incoming_values.join(
        existing_values, existing_values.columns, "left_anti"
    ).select(incoming.columns)


def get_invoiced_lines(t: Tables, queue_entries: DataFrame) -> DataFrame:
    """Return the closed, invoiced top-level lines in ``queue_entries``, with their first invoice as ``billed_by``."""
    billable = queue_entries.where(
        """queue_flag = 'P' AND invoice_flag = 'R' AND status = 'CLOSED'
        AND coalesce(top_model_line_id, line_id) = line_id
        AND line_kind NOT IN ('CLASS', 'OPTION', 'CONFIG', 'INCLUDED')"""
    )
    invoiced = t.invoice_lines.where(
        "trx_class = 'INV' AND origin = 'ORDER ENTRY' AND line_type = 'LINE'"
    ).selectExpr(
        "order_line_id AS line_id",
        "item_id",
        "invoice_line_id",
        "invoice_id AS billed_by",
    )
    billable = t.kept(billable.select("line_id", "item_id"))
    matched_lines = t.pruned(invoiced, billable, "line_id").join(
        billable, ["line_id", "item_id"], "left_semi"
    )
    return aggregate_by_key(matched_lines, ["line_id"], *_FIRST_INVOICE_LINE)


def get_billed_batches(units: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the batches billed by the lines from ``get_invoiced_lines``.

    A line bills an entire batch if it has at least one shipped row in that batch.
    """
    shipped = units.where("status IS DISTINCT FROM 'BACKORDER'")
    return aggregate_by_key(
        join_skewed(shipped, lines, ["line_id"], "inner"),
        ["batch_id"],
        *_FIRST_INVOICE_LINE,
    )


def invoice_rows(units: DataFrame, batches: DataFrame) -> DataFrame:
    """Build an invoice row for every unit row in the batches from ``get_billed_batches``.

    A previously billed row keeps its invoice, and its ``action`` is UPDATE instead of INSERT.
    """
    return (
        join_skewed(units, batches, ["batch_id"], "inner")
        .selectExpr(
            *UNIT_DETAIL_COLUMNS,
            "order_number",
            "'INVOICE' AS kind",
            "IF(invoice_id IS NULL, 'INSERT', 'UPDATE') AS action",
            "IF(invoice_id <> billed_by, NULL, invoice_line_id) AS invoice_line_id",
            "coalesce(invoice_id, billed_by) AS invoice_id",
            "ext_price AS amount",
            "coalesce(closing_quantity, quantity) AS quantity",
            "'N' AS sent_flag",
        )
        .selectExpr("*", INVOICE_LINE_KEY)
    )
