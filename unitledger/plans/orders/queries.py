"""Run order extract steps against the tables in a data directory. Steps that write use a trial workspace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unitledger.functions.money import MONEY_TYPE
from unitledger.operators.merge import union_all, upsert_by_key
from unitledger.operators.picks import aggregate_by_key
from unitledger.plans.orders import jobs
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables
from unitledger.sources.workspace import ORDER_UNITS, Workspace

BACKLOG_WINDOW = (date(2025, 4, 1), date(2025, 6, 30))
BACKLOG_SIZE_LIMIT = 500
TARGET_AMOUNT_LIMIT = 5000


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate queued lines and their children, and set each to error with a message or back to ready."""
    return jobs.validate_lines(Workspace.trial(spark, data_dir)).selectExpr(
        "line_id",
        "order_number",
        "old_flag",
        "queue_flag AS new_flag",
        "message AS error_message",
    )


def bulk_order_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one extract request for each of the oldest backlog orders of the last quarter."""
    requests = jobs.dispatch_backlog(
        Workspace.trial(spark, data_dir), BACKLOG_SIZE_LIMIT, *BACKLOG_WINDOW
    )
    return requests.select(
        "order_number", "waiting_lines", "first_queued_at", "run_mode"
    )


def explode_order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid queued line and its children into one batch of rows per unit sold."""
    ws = Workspace.trial(spark, data_dir)
    return jobs.explode_lines(ws, jobs.validate_lines(ws)).select(
        "parent_line_id",
        "batch_no",
        "line_id",
        "parent_flag",
        "quantity",
        "ext_price",
        "ext_list_price",
        "unit_row_id",
        "batch_id",
    )


def unit_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new unit rows into a target with a low amount limit, and report the outcome per parent and line."""
    ws = Workspace.trial(spark, data_dir)
    new_units = jobs.explode_lines(ws, jobs.validate_lines(ws), TARGET_AMOUNT_LIMIT)
    loaded_units = ws.written(ORDER_UNITS).selectExpr(
        "unit_row_id", "'LOADED' AS outcome"
    )
    return aggregate_by_key(
        union_all(
            [
                new_units.join(loaded_units, "unit_row_id", "left"),
                ws.read(jobs.UNIT_REJECTS),
            ]
        ),
        ["parent_line_id", "line_id"],
        "count(*) AS unit_rows",
        "count_if(outcome = 'LOADED') AS loaded_rows",
        "min(outcome) AS outcome",
        "min(bad_column) AS bad_column",
    )


def line_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each closed line can be finalized or is waiting for its letter, contracts or invoice."""
    assessed = jobs.check_readiness(Workspace.trial(spark, data_dir))
    return assessed.selectExpr(
        "line_id", "service_line_id", "queue_flag AS new_flag", "waiting_for"
    )


def refresh_order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the unit rows of closed and cancelled lines with their final serial numbers, dates, prices and costs."""
    ws = Workspace.trial(spark, data_dir)
    closed_units = jobs.close_units(ws, jobs.check_readiness(ws))
    return closed_units.selectExpr(
        "unit_row_id",
        "batch_id",
        "status",
        "serial_number",
        "contract_number",
        "rule_start",
        "rule_end",
        "ship_date",
        "ext_price",
        f"CAST(cost_amount AS {MONEY_TYPE}) AS cost",
    )


def assign_license_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the licenses installed from each software line to its unit rows, one per row."""
    return jobs.assign_licenses(Workspace.trial(spark, data_dir))


def incomplete_batch_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put unit batches on hold if any of their rows is missing a product category or ledger segment."""
    return jobs.hold_incomplete_batches(
        Workspace.trial(spark, data_dir)
    ).withColumnRenamed("hold_mark", "mark")
