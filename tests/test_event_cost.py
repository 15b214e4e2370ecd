"""Test that event jobs for one order or contract prune historical data and match that subset of a full run."""

import pytest

from tests.support.history import find_unpruned_scans
from tests.support.reads import recorded
from tests.support.tables import bag, connect, write_tables
from unitledger.plans.events import jobs
from unitledger.statements import build_statement

EVENT_ORDER_SQL = "order_number"
HOLD_ORDER_SQL = (
    "(SELECT min(h.order_number) FROM release_holds h WHERE h.hold_id = events.hold_id)"
)


@pytest.mark.parametrize(
    ("name", "release", "order", "joined"),
    [
        (
            "cash_events",
            jobs.release_cash,
            EVENT_ORDER_SQL,
            ["release_holds", "inbound_feed"],
        ),
        (
            "delivery_events",
            jobs.release_deliveries,
            EVENT_ORDER_SQL,
            ["release_holds", "order_lines"],
        ),
        (
            "license_events",
            jobs.release_licenses,
            EVENT_ORDER_SQL,
            ["release_holds", "order_lines", "install_base"],
        ),
        (
            "support_serial_events",
            jobs.release_by_serial,
            HOLD_ORDER_SQL,
            ["order_lines", "install_base"],
        ),
    ],
    ids=["cash", "deliveries", "licenses", "serials"],
)
def test_single_order_release_prunes_history(
    name, release, order, joined, spark, workspace, history_dir, tmp_path
):
    db = connect(history_dir)
    db.execute(f"CREATE TABLE events AS {build_statement(name)}")
    [(order_number,)] = db.execute(f"SELECT mode({order}) FROM events").fetchall()

    with recorded(spark, tmp_path) as reads:
        released_df = release(workspace(history_dir), order_number)

    expected = db.sql(f"FROM events WHERE {order} = {order_number}")
    assert bag(released_df.select(expected.columns)) == bag(expected.fetchall()) != {}
    assert find_unpruned_scans(reads, joined) == {}


def test_single_contract_grace_change_prunes_history(
    spark, workspace, history_dir, tmp_path
):
    changes = connect(history_dir).sql(build_statement("grace_period_release"))
    [change] = changes.order("order_number, contract_number").limit(1).fetchall()
    ws = workspace(history_dir)

    with recorded(spark, tmp_path) as reads:
        jobs.apply_auto_starts(ws, change[0])
        sent_df = jobs.send_grace_changes(ws)

    assert bag(sent_df.select(changes.columns)) == bag([change])
    assert find_unpruned_scans(reads, ["install_base", "order_lines"]) == {}


def test_single_order_run_skips_receipts_and_invoices_first_matched_to_another_order(
    workspace, tmp_path
):
    holds = [(1, 10, 1), (2, 20, 2), (3, 30, 1), (4, 30, 2)]
    applications = [
        (1, 500, 10),
        (2, 500, 20),
        (3, 501, 30),
        (4, 502, 99),
        (5, 502, 20),
        (6, None, 20),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        release_holds=[
            {
                "event_type": "CASH",
                "hold_id": hold_id,
                "invoice_id": invoice_id,
                "order_number": order_number,
            }
            for hold_id, invoice_id, order_number in holds
        ],
        inbound_feed=[
            {
                "kind": "CASH",
                "status": "APP",
                "message_id": message_id,
                "receipt_id": receipt_id,
                "invoice_id": invoice_id,
            }
            for message_id, receipt_id, invoice_id in applications
        ],
    )

    def run_cash_release(order_number: int | None) -> list[int]:
        return sorted(
            row.message_id
            for row in jobs.release_cash(workspace(data_dir), order_number).collect()
        )

    assert [run_cash_release(7), run_cash_release(2), run_cash_release(None)] == [
        [],
        [5, 6],
        [1, 3],
    ]
