"""Report queries over a directory of tables. Queries that write output use a trial workspace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unitledger.plans.events.registrations import DEFAULT_CUTOFF
from unitledger.plans.pos import jobs as pos
from unitledger.plans.pos import parsing
from unitledger.plans.reports import contracts, delivery, jobs, revenue
from unitledger.sources.tables import Tables
from unitledger.sources.workspace import Workspace

REGISTRATION_WINDOW = (date(2025, 1, 1), date(2025, 6, 30))


def registration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contracts and warranties registered in ``REGISTRATION_WINDOW``, with their dates and child counts."""
    return jobs.report_registrations(
        Workspace.trial(spark, data_dir), *REGISTRATION_WINDOW
    )


def report_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the registration report and each distributor file's exceptions, then read back and return their lines."""
    ws = Workspace.trial(spark, data_dir)
    pos.split_lines(
        ws, parsing.parse_lines(ws.source, parsing.load_data_lines(ws.source.pos_rows))
    )
    pos.validate_rows(ws)
    jobs.deliver_reports(ws, *REGISTRATION_WINDOW)
    return delivery.read_delivered_lines(ws)


def contract_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered contracts of held service lines whose contract count differs from their quantity."""
    return jobs.record_contract_mismatches(Workspace.trial(spark, data_dir)).drop(
        "run_id"
    )


def contract_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active contract's service dates, registration date and revenue dates."""
    return contracts.get_active_contracts(Tables.load(spark, data_dir))


def line_contract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service line's revenue start, revenue end and auto-start dates from its contract."""
    return contracts.get_service_line_dates(Tables.load(spark, data_dir))


def bookings_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly USD bookings by sales region and product category, with subtotals and the channel share."""
    return revenue.aggregate_quarterly_bookings(Tables.load(spark, data_dir))


def deferred_revenue_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortize service unit prices over their revenue periods, grouped by month, category and currency."""
    return revenue.build_deferred_revenue_schedule(Tables.load(spark, data_dir))


def held_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the revenue released by the available events and the revenue still deferred, by hold type."""
    return revenue.summarize_held_revenue(Tables.load(spark, data_dir), DEFAULT_CUTOFF)


def order_invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each closed line's order amount against its unit rows and invoices, and classify any discrepancy."""
    return revenue.reconcile_lines(Tables.load(spark, data_dir))


def unit_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each shipped unit through invoice, resale, registration and return."""
    return revenue.get_unit_lifecycle_stages(Tables.load(spark, data_dir))


def line_quantity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each extracted line's quantity still matches its unit batch count."""
    return revenue.compare_line_quantities(Tables.load(spark, data_dir))
