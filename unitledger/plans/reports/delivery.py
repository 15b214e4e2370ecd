"""Write report files to ``<store>/reports`` and record them in a manifest table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.sources import files
from unitledger.sources.store import Table
from unitledger.sources.workspace import Workspace

DELIVERED_REPORTS = Table(
    "delivered_reports",
    "report string, source_file string, report_file string, run_id bigint",
)


def deliver_single_file(
    ws: Workspace,
    report: str,
    header: str,
    lines: DataFrame,
    sort_columns: Sequence[str],
) -> None:
    """Write all ``line_text`` values to a single timestamped file, even if there are no lines."""
    file_columns = {
        "report_file": F.lit(f"{report.lower()}_{files.format_current_timestamp()}.txt")
    }
    _deliver_reports(
        ws,
        report,
        header,
        lines.withColumns(file_columns),
        sort_columns,
        ws.spark.range(1, numPartitions=1).withColumns(file_columns),
    )


def deliver_per_source(
    ws: Workspace,
    report: str,
    header: str,
    lines: DataFrame,
    sort_columns: Sequence[str],
) -> None:
    """Write one report file per ``source_file``.

    Each file name includes the sanitized source name, plus a hash to avoid collisions between source names that
    differ only in special characters or case.
    """
    sanitized_name_expr = "left(regexp_replace(source_file, '[^A-Za-z0-9]+', '-'), 80)"
    file_name_expr = f"concat_ws('_', '{report.lower()}', {sanitized_name_expr}, left(sha2(source_file, 256), 16), '{files.format_current_timestamp()}.csv')"
    lines = lines.withColumn("report_file", F.expr(file_name_expr))
    _deliver_reports(
        ws,
        report,
        header,
        lines,
        sort_columns,
        lines.select("source_file", "report_file").distinct(),
    )


def read_delivered_lines(ws: Workspace) -> DataFrame:
    """Read the delivered files as (report, source_file, line_no, line_text), skipping headers."""
    lines = files.read_reports(ws.spark, ws.report_dir).where("line_no > 1")
    return lines.join(ws.read(DELIVERED_REPORTS), "report_file").select(
        "report", "source_file", "line_no", "line_text"
    )


def _deliver_reports(
    ws: Workspace,
    report: str,
    header: str,
    lines: DataFrame,
    sort_columns: Sequence[str],
    names: DataFrame,
) -> None:
    manifest = ws.append(
        DELIVERED_REPORTS, ws.stamp(names.withColumn("report", F.lit(report)))
    )
    files.write_reports(lines, sort_columns, manifest, header, ws.report_dir)
