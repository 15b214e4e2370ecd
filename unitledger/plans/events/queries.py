"""Queries that run the event steps against a data directory, each in its own trial workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unitledger.plans.events import jobs
from unitledger.plans.events.registrations import DEFAULT_CUTOFF
from unitledger.sources.workspace import Workspace


def release_events_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert registrations and cash receipts into release events, and return the release table."""
    ws = Workspace.trial(spark, data_dir)
    jobs.release_events(ws, cutoff=DEFAULT_CUTOFF)
    return ws.read(jobs.RELEASE_EVENTS).select(
        "event_id",
        "event_type",
        "data_source",
        "hold_id",
        "order_number",
        "contract_number",
        "serial_number",
        "registration_date",
        "rule_start",
        "rule_end",
        "child_count",
        "receipt_id",
        "release_amount",
        "processed_flag",
    )


def registration_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for held revenue whose service contract was registered, with revenue dates and child count."""
    return _select_event_details(
        jobs.stage_registrations(
            Workspace.trial(spark, data_dir), cutoff=DEFAULT_CUTOFF
        )
    )


def history_registration_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for converted contracts without an order, matched by the support package in the item number."""
    return _select_event_details(
        jobs.stage_converted_registrations(
            Workspace.trial(spark, data_dir), cutoff=DEFAULT_CUTOFF
        )
    )


def support_serial_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for held support revenue, matched by order line and serial number instead of by contract."""
    return _select_event_details(
        jobs.release_by_serial(Workspace.trial(spark, data_dir))
    )


def license_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for held software revenue, based on registered licenses on the same order."""
    return _select_event_details(
        jobs.release_licenses(Workspace.trial(spark, data_dir))
    )


def cash_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per cash receipt for revenue held until payment."""
    return _select_event_details(jobs.release_cash(Workspace.trial(spark, data_dir)))


def delivery_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that fully release the delivery holds on closed lines."""
    return _select_event_details(
        jobs.release_deliveries(Workspace.trial(spark, data_dir))
    )


def grace_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each contract's latest auto-start update: reject it, ignore it or shift the revenue dates."""
    return jobs.apply_auto_starts(Workspace.trial(spark, data_dir))


def grace_period_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each changed grace period to the revenue system with the contract's sales order."""
    ws = Workspace.trial(spark, data_dir)
    jobs.apply_auto_starts(ws)
    return jobs.send_grace_changes(ws).select(
        "contract_number", "order_number", "grace_days"
    )


def _select_event_details(events: DataFrame) -> DataFrame:
    return events.drop(
        "event_id",
        "event_key",
        "subject_id",
        "event_type",
        "data_source",
        "processed_flag",
        "released_by",
    )
