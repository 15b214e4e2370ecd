"""Tests for streaming jobs with incremental, out-of-order input and crash recovery."""

import os
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.reads import recorded
from tests.support.stops import InjectedFailure
from tests.support.tables import arrow_schema, bag, connect, query_expected_rows
from unitledger.plans.events.jobs import RELEASE_EVENTS, release_events
from unitledger.plans.events.registrations import DEFAULT_CUTOFF
from unitledger.sources import filesystem
from unitledger.statements import build_statement
from unitledger.streaming import jobs
from unitledger.streaming.runner import StreamSourceConfig

STREAMS = {
    "registration_release_stream": (
        lambda *args: jobs.release_registrations(*args, DEFAULT_CUTOFF),
        "inbound_feed",
        RELEASE_EVENTS,
    ),
    "cash_receipt_stream": (jobs.release_receipts, "inbound_feed", RELEASE_EVENTS),
    "auto_start_latest_stream": (
        jobs.track_auto_starts,
        "inbound_feed",
        jobs.LATEST_AUTO_STARTS,
    ),
    "pos_file_stream": (jobs.take_in_files, "pos_rows", jobs.FILE_TOTALS),
    "order_queue_stream": (
        jobs.consume_order_queue,
        "order_lines",
        jobs.QUEUE_OUTCOMES,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_writes_no_duplicates_after_post_commit_crash(
    name, workspace, tangled_dir, tmp_path, monkeypatch
):
    start_stream, source, sink_table = STREAMS[name]
    rows = pq.read_table(f"{tangled_dir}/{source}.parquet")
    landing_dir = tmp_path / "landing" / f"{source}.parquet"
    landing_dir.mkdir(parents=True)
    source_config = StreamSourceConfig(str(landing_dir.parent))
    original_publish = filesystem.publish_text

    def publish_then_crash(*args) -> None:
        original_publish(*args)
        raise InjectedFailure

    pq.write_table(rows.slice(0, len(rows) // 2), landing_dir / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "publish_text", publish_then_crash)
        start_stream(workspace(tangled_dir), source_config).awaitTermination()
    pq.write_table(rows.slice(len(rows) // 2), landing_dir / "late.parquet")
    os.utime(landing_dir / "late.parquet", (10**9, 10**9))
    ws = workspace(tangled_dir)
    start_stream(ws, source_config).awaitTermination()

    expected = connect(tangled_dir).execute(build_statement(name))
    assert bag(
        ws.read(sink_table).select([column[0] for column in expected.description])
    ) == bag(expected.fetchall())
    assert max(bag(ws.tables.order_units.select("unit_row_id")).values()) == 1


def test_queue_stream_processes_order_lines_added_after_start(
    workspace, tangled_dir, tmp_path
):
    landing_dir = tmp_path / "data" / "order_lines.parquet"
    shutil.copytree(
        tangled_dir, landing_dir.parent, ignore=shutil.ignore_patterns(landing_dir.name)
    )
    landing_dir.mkdir()
    ws = workspace(str(landing_dir.parent))
    assert ws.tables.queue.isEmpty()

    stream = jobs.consume_order_queue(
        ws, StreamSourceConfig(str(landing_dir.parent), interval="1 second")
    )
    os.link(f"{tangled_dir}/{landing_dir.name}", landing_dir / "new.parquet")
    stream.processAllAvailable()
    stream.stop()

    assert bag(ws.read(jobs.QUEUE_OUTCOMES)) == query_expected_rows(
        tangled_dir, "order_queue_stream"
    )


def test_streams_add_no_events_after_batch_job(workspace, tangled_dir):
    ws = workspace(tangled_dir)
    release_events(ws, cutoff=DEFAULT_CUTOFF)
    batch_events = bag(ws.read(RELEASE_EVENTS))

    jobs.release_receipts(ws, StreamSourceConfig(tangled_dir)).awaitTermination()
    jobs.release_registrations(
        ws, StreamSourceConfig(tangled_dir), DEFAULT_CUTOFF
    ).awaitTermination()
    assert bag(ws.read(RELEASE_EVENTS)) == batch_events


@pytest.fixture
def land(tmp_path):
    """Provide a function that appends holds or messages to a landing directory and returns its source config."""

    def write_landing_files(**tables: pa.Table) -> StreamSourceConfig:
        for name in ("release_holds", "inbound_feed"):
            table_dir = tmp_path / "landing" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            if name in tables:
                pq.write_table(
                    tables[name], table_dir / f"{len(os.listdir(table_dir))}.parquet"
                )
        return StreamSourceConfig(str(tmp_path / "landing"))

    return write_landing_files


def test_early_and_late_holds_are_released_exactly_once_despite_crash(
    workspace, tangled_dir, land, monkeypatch
):
    holds = pq.read_table(f"{tangled_dir}/release_holds.parquet").sort_by(
        [("hold_id", "descending")]
    )
    messages = pq.read_table(f"{tangled_dir}/inbound_feed.parquet").sort_by(
        [("received_at", "descending")]
    )
    original_publish = filesystem.publish_text

    def run_stream(**tables: pa.Table):
        ws = workspace(tangled_dir)
        jobs.release_matches(ws, land(**tables), DEFAULT_CUTOFF).awaitTermination()
        return ws.read(RELEASE_EVENTS)

    def publish_then_crash(*args) -> None:
        original_publish(*args)
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "publish_text", publish_then_crash)
        run_stream(
            release_holds=holds[: len(holds) // 2],
            inbound_feed=messages[: len(messages) // 2],
        )
    partial_df = run_stream(inbound_feed=messages[len(messages) // 3 :])
    final_df = run_stream(release_holds=holds[len(holds) // 3 :])

    for event_type, name in (
        ("REG", "registration_release_stream"),
        ("CASH", "cash_receipt_stream"),
    ):
        expected = connect(tangled_dir).execute(build_statement(name))
        actual_df = final_df.where(f"event_type = '{event_type}'").select(
            [column[0] for column in expected.description]
        )
        assert bag(actual_df) == bag(expected.fetchall())
    assert sorted(row.event_id for row in final_df.collect()) == list(
        range(1, final_df.count() + 1)
    )
    assert bag(partial_df.select("event_id", "event_key")) < bag(
        final_df.select("event_id", "event_key")
    )
    assert bag(partial_df.select("event_id", "hold_id")) - bag(
        final_df.select("event_id", "hold_id")
    )


def test_micro_batch_does_not_read_earlier_releases(
    spark, workspace, tangled_dir, land, tmp_path
):
    ws = workspace(tangled_dir)
    receipt = {"kind": "CASH", "status": "APP", "received_at": datetime(2025, 1, 1)}

    def process_payments(invoice_ids: range) -> None:
        tables = {
            "release_holds": [
                {"hold_id": n, "event_type": "CASH", "invoice_id": n}
                for n in invoice_ids
            ],
            "inbound_feed": [
                {**receipt, "message_id": n, "receipt_id": n, "invoice_id": n}
                for n in invoice_ids
            ],
        }
        source_config = land(
            **{
                name: pa.Table.from_pylist(rows, arrow_schema(name))
                for name, rows in tables.items()
            }
        )
        jobs.release_matches(ws, source_config).awaitTermination()

    process_payments(range(5000))
    with recorded(spark, tmp_path) as reads:
        process_payments(range(5000, 5010))

    assert reads.files("release_events") > 0 == reads.rows("release_events")
    assert ws.read(RELEASE_EVENTS).count() == 5010
