"""Test job outputs after failures, reruns and partial runs."""

import csv
from datetime import date
from pathlib import Path

import pytest

from tests.support import replay
from tests.support.business import make_lookup_row, make_sample_tables
from tests.support.stops import snapshot_tables, run_with_commit_failures
from tests.support.tables import bag, connect, query_expected_rows, write_tables
from unitledger.operators.concurrency import run_concurrently
from unitledger.plans.channel import jobs as channel
from unitledger.plans.events import jobs as events
from unitledger.plans.orders import jobs as orders
from unitledger.plans.pos import jobs as pos
from unitledger.plans.reports import jobs as reports
from unitledger.sources.workspace import RESALE_LINES


def read_report_lines(ws, report_name: str) -> list[str]:
    (report_path,) = Path(ws.report_dir).glob(f"{report_name}_*")
    return report_path.read_bytes().decode().split("\n")[:-1]


def test_upload_recovers_from_commit_failures_and_is_idempotent(
    spark, workspace, tangled_dir, monkeypatch
):
    def run_twice():
        ws = workspace(tangled_dir, "unbroken")
        return (
            bag(pos.upload(ws)),
            snapshot_tables(ws, "delivered_reports"),
            bag(pos.upload(ws)),
            bag(ws.read(RESALE_LINES)),
        )

    def run_with_failures():
        return run_with_commit_failures(
            monkeypatch,
            "stopped",
            lambda: pos.upload(workspace(tangled_dir, "stopped")),
        )

    (summary, snapshot, rerun_summary, rerun_lines), failure_count = run_concurrently(
        spark, run_twice, run_with_failures
    )
    ws = workspace(tangled_dir, "stopped")
    assert failure_count > 6
    assert snapshot_tables(ws, "delivered_reports") == snapshot
    assert (rerun_summary, rerun_lines) == (summary, snapshot["resale_lines"])

    db = connect(tangled_dir)
    db.register(
        "new_lines", ws.written(RESALE_LINES).drop(*channel.LINK_COLUMNS).toArrow()
    )
    db.execute(
        "DELETE FROM resale_lines WHERE link_ref IS NULL; INSERT INTO resale_lines BY NAME FROM new_lines"
    )
    expected_link_count = sum(
        line["found"][0] is not None
        for line in replay.link_lines(db)
        if "found" in line
    )
    assert sum(row[-1] for row in summary) == expected_link_count > 0


def test_events_are_delivered_exactly_once_across_failures_and_incremental_runs(
    spark, workspace, tangled_dir, monkeypatch
):
    def run_incrementally():
        ws = workspace(tangled_dir, "parts")
        events.release_events(ws, cutoff=date(2025, 1, 5))
        first_run_count = ws.read(events.RELEASE_EVENTS).count()
        events.release_events(ws, cutoff=date(2025, 6, 15))
        return first_run_count

    def run_with_failures():
        run_with_commit_failures(
            monkeypatch,
            "stopped",
            lambda: events.release_events(
                workspace(tangled_dir, "stopped"), cutoff=date(2025, 6, 15)
            ),
        )

    first_run_count, _ = run_concurrently(spark, run_incrementally, run_with_failures)
    expected_count = query_expected_rows(tangled_dir, "released_event_details").total()
    assert 0 < first_run_count < expected_count
    for ws in (workspace(tangled_dir, "parts"), workspace(tangled_dir, "stopped")):
        assert sorted(
            row.event_id for row in ws.read(events.RELEASE_EVENTS).collect()
        ) == list(range(1, expected_count + 1))
        assert ws.read(events.STAGED_EVENTS).where("processed_flag <> 'P'").isEmpty()


def test_registration_report_writes_one_line_per_row(workspace, tangled_dir):
    ws = workspace(tangled_dir)
    rows = reports.report_registrations(ws).collect()

    def format_value(value) -> str:
        return (
            f"{value:%d-%b-%y}".upper()
            if isinstance(value, date)
            else str("" if value is None else value).replace("\n", "")
        )

    assert any(
        "\n" in row.customer and "~" in row.customer for row in rows if row.customer
    )
    header, *lines = read_report_lines(ws, "registration")
    assert header.startswith("Sold To Customer~") and lines == sorted(
        "~".join(map(format_value, row)) for row in rows
    )


def test_loaded_file_gets_new_batch_only_when_resubmitted(workspace, tmp_path):
    ws = workspace(write_tables(tmp_path / "data", **make_sample_tables()))
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_load_files(*file_names: str):
        for file_name in file_names:
            (inbox / file_name).write_text("header\ndata\n")
        return bag(
            pos.load_files(ws, str(inbox)).select(
                "file_name", "batch_number", "record_id"
            )
        )

    assert write_and_load_files("b.csv", "c.csv") == bag(
        [("b.csv", 1, 2), ("c.csv", 2, 4)]
    )
    assert write_and_load_files("a.csv", "c.csv") == bag(
        [("b.csv", 1, 2), ("a.csv", 3, 6), ("c.csv", 4, 8)]
    )
