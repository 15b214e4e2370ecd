"""Grace-period changes: updates to the auto-start date of an unregistered contract."""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.functions.dates import parse_text_date
from unitledger.operators.picks import first_row_per_key, aggregate_by_key
from unitledger.sources.tables import Tables

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 10**6


def get_pending_updates(messages: DataFrame) -> DataFrame:
    """Return the auto-start updates that have not been applied. Supports streaming DataFrames."""
    return messages.where(
        "kind = 'AUTOSTART' AND coalesce(status, 'N') = 'N' AND contract_number IS NOT NULL"
    )


def compute_update_outcomes(t: Tables, updates: DataFrame) -> DataFrame:
    """Compute the ``outcome`` of each contract's latest update, with new grace days and revenue dates if CHANGED."""
    latest_updates = aggregate_by_key(
        updates,
        ["contract_number"],
        "max(message_id) AS message_id",
        "max_by(event_at, message_id) AS new_start",
    )
    contracts = first_row_per_key(
        t.install_base.where("contract_number IS NOT NULL"),
        ["contract_number"],
        "record_id",
        ["record_id", "start_date", "end_date", "registered_text", "auto_start_text"],
    )
    outcome_expr = """CASE
        WHEN record_id IS NULL THEN 'NOT_FOUND'
        WHEN new_start > CAST(registered AS timestamp_ntz) THEN 'REGISTERED'
        WHEN date(new_start) IN (auto_start, start_date) THEN 'UNCHANGED'
        ELSE 'CHANGED'
    END"""
    elapsed_micros = "CAST(timestampdiff(MICROSECOND, CAST(start_date AS timestamp_ntz), new_start) AS decimal(19,0))"
    return (
        latest_updates.join(contracts, "contract_number", "left")
        .withColumns(
            {
                "registered": parse_text_date("registered_text"),
                "auto_start": parse_text_date("auto_start_text"),
            }
        )
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr(
            "*",
            f"IF(outcome = 'CHANGED', int(round({elapsed_micros} / {_MICROSECONDS_PER_DAY})), NULL) AS grace_days",
        )
        .selectExpr(
            "contract_number",
            "message_id",
            "outcome",
            "IF(outcome IN ('NOT_FOUND', 'REGISTERED'), 'E', 'P') AS process_flag",
            "grace_days",
            "start_date + grace_days AS new_rule_start",
            "end_date + grace_days AS new_rule_end",
        )
    )


def with_sales_order(changes: DataFrame, t: Tables) -> DataFrame:
    """Add the lowest ``order_number`` the contract was sold on. It is null for warranties and converted contracts."""
    sold_lines = (
        t.install_base.join(
            changes.select("contract_number"), "contract_number", "left_semi"
        )
        .selectExpr("contract_number", "service_line_id AS line_id")
        .join(t.order_lines.select("line_id", "order_number"), "line_id")
    )
    return changes.join(
        aggregate_by_key(
            sold_lines, ["contract_number"], "min(order_number) AS order_number"
        ),
        "contract_number",
        "left",
    )
