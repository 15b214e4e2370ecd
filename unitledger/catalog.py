"""Registry of jobs, their output tables and named queries."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from unitledger.plans.billing import jobs as billing
from unitledger.plans.channel import jobs as channel
from unitledger.plans.events import jobs as events
from unitledger.plans.extract import jobs as extract
from unitledger.plans.orders import jobs as orders
from unitledger.plans.pos import jobs as pos
from unitledger.plans.reports import delivery
from unitledger.plans.reports import jobs as reports
from unitledger.sources import workspace
from unitledger.sources.store import Table
from unitledger.streaming import jobs as streams
from unitledger.streaming import releases

# Each job takes a workspace followed by its own options.
JOBS = {
    "extract": extract.extract,
    "extract-changes": extract.extract_changes,
    "organize": extract.organize_tables,
    "dispatch-backlog": orders.dispatch_backlog,
    "extract-requested": extract.extract_requested,
    "publish-feed": extract.publish_feed,
    "send-feed-changes": extract.send_feed_changes,
    "send-manual-invoices": extract.send_manual_invoices,
    "refresh-costs": orders.refresh_costs,
    "assign-licenses": orders.assign_licenses,
    "hold-incomplete": orders.hold_incomplete_batches,
    "backfill-classes": orders.backfill_classes,
    "release-events": events.release_events,
    "release-deliveries": events.release_deliveries,
    "release-licenses": events.release_licenses,
    "release-by-serial": events.release_by_serial,
    "apply-auto-starts": events.apply_auto_starts,
    "send-grace-changes": events.send_grace_changes,
    "upload": pos.upload,
    "upload-streamed": pos.upload_streamed,
    "decode-files": pos.decode_files,
    "revalidate": pos.revalidate_file,
    "report-exceptions": pos.report_exceptions,
    "link": channel.link_lines,
    "delink": channel.delink_batches,
    "predict-lags": channel.predict_lags,
    "deliver-reports": reports.deliver_reports,
    "report-registrations": reports.report_registrations,
    "find-mismatches": reports.record_contract_mismatches,
    "stream-registrations": streams.release_registrations,
    "stream-receipts": streams.release_receipts,
    "stream-releases": streams.release_matches,
    "stream-auto-starts": streams.track_auto_starts,
    "stream-files": streams.take_in_files,
    "stream-orders": streams.consume_order_queue,
}

_QUERY_MODULES = (
    "extract",
    "orders",
    "lines",
    "billing",
    "events",
    "pos",
    "channel",
    "reports",
)


def get_output_tables() -> dict[str, Table]:
    """Return all tables written by jobs, keyed by name."""
    modules = (
        workspace,
        extract,
        orders,
        billing,
        events,
        pos,
        channel,
        reports,
        delivery,
        streams,
        releases,
    )
    return {
        table.name: table
        for module in modules
        for table in vars(module).values()
        if isinstance(table, Table)
    }


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by name. Each takes a session and a data directory and does not modify its tables."""
    packages = [*(f"plans.{domain}" for domain in _QUERY_MODULES), "streaming"]
    return {
        name: function
        for module in (
            import_module(f"unitledger.{package}.queries") for package in packages
        )
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
