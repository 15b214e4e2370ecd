"""Cash and delivery events. Each function takes the ``release_holds`` rows to process."""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.operators.joins import join_skewed
from unitledger.operators.picks import aggregate_by_key
from unitledger.sources.tables import Tables


def get_cash_applications(messages: DataFrame, holds: DataFrame) -> DataFrame:
    """Return the cash applications for invoices held for payment, joined to each invoice's first hold."""
    held_invoices = aggregate_by_key(
        holds.where("event_type = 'CASH'"),
        ["invoice_id"],
        "min(hold_id) AS hold_id",
        "min_by(order_number, hold_id) AS order_number",
    )
    applications = messages.where("kind = 'CASH' AND status = 'APP'").selectExpr(
        "message_id",
        "received_at",
        "receipt_id",
        "invoice_id",
        "amount AS release_amount",
    )
    return join_skewed(applications, held_invoices, ["invoice_id"], "inner")


def cash_events(t: Tables, holds: DataFrame) -> DataFrame:
    """Build one event per receipt from its first application. An application without a receipt gets its own event."""
    applications = get_cash_applications(t.inbound_feed, holds).selectExpr(
        "*", "IF(receipt_id IS NULL, message_id, NULL) AS lone_message_id"
    )
    detail_cols = [
        "message_id",
        "invoice_id",
        "hold_id",
        "order_number",
        "release_amount",
    ]
    first_applications = aggregate_by_key(
        applications,
        ["receipt_id", "lone_message_id"],
        *[f"min_by({name}, message_id) AS {name}" for name in detail_cols],
    )
    return first_applications.select("message_id", "receipt_id", *detail_cols[1:])


def delivery_events(t: Tables, holds: DataFrame) -> DataFrame:
    """Build a full-release event for every delivery hold on a closed line."""
    delivery_holds = (
        holds.where("event_type = 'DEL'")
        .select("hold_id", "line_id", "unit_row_id")
        .distinct()
    )
    return delivery_holds.join(
        t.order_lines.where("status = 'CLOSED'"), "line_id"
    ).selectExpr(
        "hold_id", "line_id", "unit_row_id", "order_number", "100 AS release_percent"
    )
