"""Tests that micro-batches and single-order event runs prune most history and still return complete results."""

from datetime import date, datetime

import pytest

from tests.support.history import HISTORY, find_unpruned_scans
from tests.support.reads import recorded
from tests.support.tables import bag, connect, query_expected_rows, write_tables
from unitledger.plans.events.jobs import RELEASE_EVENTS, stage_registrations
from unitledger.plans.events.registrations import DEFAULT_CUTOFF
from unitledger.statements import build_statement
from unitledger.streaming import jobs
from unitledger.streaming.runner import StreamSourceConfig


@pytest.mark.parametrize(
    ("name", "start", "joined"),
    [
        (
            "registration_release_stream",
            lambda *args: jobs.release_registrations(*args, DEFAULT_CUTOFF),
            ["release_holds", "install_base", "order_lines", "order_units"],
        ),
        ("cash_receipt_stream", jobs.release_receipts, ["release_holds"]),
    ],
    ids=["registrations", "receipts"],
)
def test_release_stream_prunes_history(
    name, start, joined, spark, workspace, history_dir, tangled_dir, tmp_path
):
    ws = workspace(history_dir)
    with recorded(spark, tmp_path) as reads:
        start(ws, StreamSourceConfig(tangled_dir)).awaitTermination()

    db = connect(history_dir)
    expected = db.sql(build_statement(name))
    assert (
        bag(ws.read(RELEASE_EVENTS).select(expected.columns))
        == bag(expected.fetchall())
        != {}
    )
    assert find_unpruned_scans(reads, joined) == {}


def test_queue_stream_prunes_history(
    spark, workspace, history_dir, tangled_dir, tmp_path
):
    ws = workspace(history_dir)
    with recorded(spark, tmp_path) as reads:
        jobs.consume_order_queue(ws, StreamSourceConfig(tangled_dir)).awaitTermination()

    assert bag(ws.read(jobs.QUEUE_OUTCOMES)) == query_expected_rows(
        tangled_dir, "order_queue_stream"
    )
    joined_tables = ["order_lines", "stock_moves", "install_base"]
    assert find_unpruned_scans(reads, joined_tables) == {}
    # A new store scans the unit IDs once to find the maximum.
    assert reads.rows("order_units") < 1.2 * HISTORY


def test_single_order_event_run_prunes_history(spark, workspace, history_dir, tmp_path):
    db = connect(history_dir)
    sold = db.sql(build_statement("registration_events"))
    from_clause = "FROM release_holds SEMI JOIN sold USING (hold_id)"
    [(order_number,)] = db.execute(
        f"SELECT mode(order_number) {from_clause}"
    ).fetchall()

    with recorded(spark, tmp_path) as reads:
        staged_df = stage_registrations(
            workspace(history_dir), order_number, cutoff=DEFAULT_CUTOFF
        )

    expected = sold.filter(
        f"hold_id IN (SELECT hold_id FROM release_holds WHERE order_number = {order_number})"
    )
    assert bag(staged_df.select(sold.columns)) == bag(expected.fetchall()) != {}
    joined_tables = ["release_holds", "install_base", "order_lines", "order_units"]
    assert find_unpruned_scans(reads, joined_tables) == {}


def test_single_contract_run_uses_service_period_from_another_contract_on_same_line(
    workspace, tmp_path
):
    line = {"line_id": 1, "order_number": 1, "item_id": 1}
    new_contract = {"contract_number": "NEW"}
    coverage = {"service_line_id": 1, "service_item_id": 1, "cover_status": "ACTIVE"}
    data_dir = write_tables(
        tmp_path / "data",
        products=[{"item_id": 1, "product_category": "SUPPORT"}],
        order_lines=[{**line, "line_kind": "INCLUDED", "uom": "YR"}],
        order_units=[{**line, **new_contract, "unit_row_id": 1}],
        install_base=[
            {
                **coverage,
                "record_id": 1,
                "contract_number": "FIRST",
                "start_date": date(2025, 1, 1),
            },
            {
                **coverage,
                **new_contract,
                "record_id": 2,
                "registered_text": "01-FEB-25",
            },
        ],
        release_holds=[
            {**new_contract, "hold_id": 9, "event_type": "REG", "data_source": "ERP"}
        ],
        inbound_feed=[
            {
                **new_contract,
                "kind": "REGISTRATION",
                "status": "SUCCESS",
                "event_at": datetime(2025, 2, 1),
            }
        ],
    )

    staged_df = stage_registrations(workspace(data_dir), contract_number="NEW")

    assert bag(staged_df.select("hold_id", "service_class", "child_count")) == bag(
        [(9, "S_SUPPORT", 1)]
    )
