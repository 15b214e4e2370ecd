"""Queries that run each stream in a temporary workspace until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.functions.money import MONEY_TOTAL_TYPE
from unitledger.operators.picks import aggregate_by_key
from unitledger.plans.events.jobs import RELEASE_EVENTS, release_events
from unitledger.plans.events.registrations import DEFAULT_CUTOFF
from unitledger.sources.workspace import Workspace
from unitledger.streaming import jobs
from unitledger.streaming.runner import StreamSourceConfig


def registration_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release held revenue once per event as registration messages arrive, and return the release table."""
    ws = Workspace.trial(spark, data_dir)
    jobs.release_registrations(
        ws, StreamSourceConfig(data_dir), DEFAULT_CUTOFF
    ).awaitTermination()
    return ws.read(RELEASE_EVENTS).select(
        "data_source",
        "hold_id",
        "order_number",
        "contract_number",
        "serial_number",
        "registration_date",
        "rule_start",
        "rule_end",
        "child_count",
    )


def cash_receipt_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each cash receipt once as its applications arrive, and return one row per receipt."""
    ws = Workspace.trial(spark, data_dir)
    jobs.release_receipts(ws, StreamSourceConfig(data_dir)).awaitTermination()
    return ws.read(RELEASE_EVENTS).select(
        "receipt_id",
        "message_id",
        "received_at",
        "invoice_id",
        "hold_id",
        "release_amount",
    )


def late_hold_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release revenue by joining the hold and message streams, and return each REG or CASH hold's release status."""
    ws = Workspace.trial(spark, data_dir)
    jobs.release_matches(
        ws, StreamSourceConfig(data_dir), DEFAULT_CUTOFF
    ).awaitTermination()
    holds = ws.source.release_holds.select("hold_id", "event_type", "deferred_amount")
    holds = holds.where("event_type IN ('REG', 'CASH')").distinct()
    totals = aggregate_by_key(
        ws.read(RELEASE_EVENTS),
        ["hold_id"],
        "count(*) AS events",
        "sum(release_amount) AS cash",
    )
    return holds.join(totals, "hold_id", "left").selectExpr(
        *holds.columns,
        "IF(events IS NULL, 'WAITING', 'RELEASED') AS state",
        "coalesce(events, 0) AS events",
        f"CAST(coalesce(cash, 0) AS {MONEY_TOTAL_TYPE}) AS cash_released",
    )


def release_handover_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both event streams, then the batch event job, and return their shared release table with ``released_by``."""
    ws = Workspace.trial(spark, data_dir)
    jobs.release_registrations(
        ws, StreamSourceConfig(data_dir), DEFAULT_CUTOFF
    ).awaitTermination()
    jobs.release_receipts(ws, StreamSourceConfig(data_dir)).awaitTermination()
    release_events(ws, cutoff=DEFAULT_CUTOFF)
    return ws.read(RELEASE_EVENTS).select(
        "event_id",
        "released_by",
        "event_type",
        "data_source",
        "hold_id",
        "contract_number",
        "serial_number",
        "registration_date",
        "rule_start",
        "rule_end",
        "child_count",
        "receipt_id",
        "message_id",
        "invoice_id",
        "release_amount",
    )


def auto_start_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's latest pending auto-start from a stream of possibly out-of-order updates."""
    ws = Workspace.trial(spark, data_dir)
    jobs.track_auto_starts(ws, StreamSourceConfig(data_dir)).awaitTermination()
    return ws.read(jobs.LATEST_AUTO_STARTS)


def pos_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming distributor files, processing each line once, and return the totals per file."""
    ws = Workspace.trial(spark, data_dir)
    jobs.take_in_files(ws, StreamSourceConfig(data_dir)).awaitTermination()
    return ws.read(jobs.FILE_TOTALS)


def order_queue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and explode incoming queue entries, and return the outcome of each."""
    ws = Workspace.trial(spark, data_dir)
    jobs.consume_order_queue(ws, StreamSourceConfig(data_dir)).awaitTermination()
    return ws.read(jobs.QUEUE_OUTCOMES)
