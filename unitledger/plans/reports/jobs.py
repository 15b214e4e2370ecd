"""Jobs that write reports to files and tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from unitledger.plans.pos.jobs import report_exceptions
from unitledger.plans.reports import contracts, delivery
from unitledger.sources import files
from unitledger.sources.store import Table
from unitledger.sources.workspace import Workspace, step

CONTRACT_MISMATCHES = Table(
    "contract_mismatches",
    """order_number bigint, old_contract string, record_id bigint, new_contract string, service_line_id bigint,
       quantity int, contract_count bigint, start_date date, end_date date, registered_text string,
       rule_start_text string, rule_end_text string, run_id bigint""",
)


def deliver_reports(
    ws: Workspace,
    first_day: date | None = None,
    last_day: date | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Deliver the registration report for a date range and the exception reports for staged distributor files.

    If given, ``file_name`` limits the exceptions to that file. Returns the manifest rows for the new files.
    """
    with ws.run("deliver_reports", first_day, last_day, file_name):
        report_registrations(ws, first_day, last_day)
        report_exceptions(ws, file_name)
    return ws.read(delivery.DELIVERED_REPORTS).where(f"run_id = {ws.run_id}")


@step
def report_registrations(
    ws: Workspace, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Write the registrations in a date range to a single sorted, ``~``-delimited file and return the rows."""
    report_df = ws.save(contracts.registrations(ws.tables, first_day, last_day))
    lines = report_df.select(
        files.format_delimited_line(report_df, "~").alias("line_text")
    )
    delivery.deliver_single_file(
        ws,
        "REGISTRATION",
        "~".join(contracts.REGISTRATION_HEADERS.values()),
        lines,
        ["line_text"],
    )
    return report_df


@step
def record_contract_mismatches(ws: Workspace) -> DataFrame:
    """Append the current contract mismatches with this run's ID and return them."""
    return ws.append(
        CONTRACT_MISMATCHES, ws.stamp(contracts.contract_mismatches(ws.tables))
    )
