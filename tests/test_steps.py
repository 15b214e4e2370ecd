"""Tests for the side effects and optional arguments of individual job steps."""

from decimal import Decimal

import pytest

from tests.support.business import make_lookup_row, make_sample_tables
from tests.support.tables import (
    bag,
    connect,
    query_expected_rows,
    fetch_records,
    write_tables,
)
from unitledger import Tables
from unitledger.catalog import get_named_queries
from unitledger.plans.events import jobs as events
from unitledger.plans.events.registrations import DEFAULT_CUTOFF
from unitledger.plans.orders import jobs as orders
from unitledger.statements import build_statement


def with_claims(
    tables: dict[str, list[dict]], *batch_ids: int
) -> dict[str, list[dict]]:
    claim = tables["invoice_lines"][0] | {
        "trx_class": "CM",
        "claim_program": "SPR",
        "claim_doc": "1",
        "amount": Decimal(-5),
    }
    tables["invoice_lines"] += [
        claim
        | {"invoice_line_id": n, "order_line_id": None, "claim_unit_ref": str(batch_id)}
        for n, batch_id in enumerate(batch_ids, 100)
    ]
    tables["lookup_values"].append(make_lookup_row("CLAIM_TRX_TYPE", "T"))
    return tables


def test_new_batch_ids_skip_claimed_ids_of_any_size_and_are_never_reused(
    workspace, tmp_path
):
    last_id = 2 * 10**18
    tables = with_claims(make_sample_tables(), last_id + 2, last_id + 304, 2**63 - 1)
    tables["order_units"] = [
        {"unit_row_id": last_id, "batch_id": last_id, "line_id": 99}
    ]
    ws = workspace(write_tables(tmp_path / "data", **tables))

    def allocate_ids(order_number: int) -> tuple:
        units_df = orders.explode_lines(
            ws,
            orders.validate_lines(
                ws, ws.tables.queue.where(f"order_number = {order_number}")
            ),
        )
        return units_df.selectExpr(
            *[
                f"{agg}({column}) - {last_id}"
                for column in ("unit_row_id", "batch_id")
                for agg in ("min", "max")
            ]
        ).first()

    assert [allocate_ids(1), allocate_ids(2)] == [(1, 4, 3, 4), (5, 304, 305, 604)]


@pytest.mark.parametrize(
    ("job", "stated", "new_values"),
    [
        (
            orders.assign_licenses,
            "assign_license_numbers",
            {"contract_number": "license_number"},
        ),
    ],
)
def test_correction_writes_only_changed_rows(
    spark, workspace, tangled_dir, job, stated, new_values
):
    ws = workspace(tangled_dir)
    db = connect(tangled_dir)
    before = bag(db.execute("FROM order_units").fetchall())
    db.execute(f"""
        UPDATE order_units u SET {', '.join(f'{name} = s.{value}' for name, value in new_values.items())}
        FROM ({build_statement(stated)}) s WHERE s.unit_row_id = u.unit_row_id""")
    if job is not orders.backfill_classes:
        changed_ids = [
            row[0] for row in bag(db.execute("FROM order_units").fetchall()) - before
        ]
        db.execute(
            "UPDATE order_units SET sent_flag = 'N' WHERE unit_row_id IN ?",
            [changed_ids],
        )
    after = bag(db.execute("FROM order_units").fetchall())

    job(ws)
    assert bag(ws.tables.order_units.select(ws.source.order_units.columns)) == after
    assert (
        spark.read.parquet(f"{ws.store.root}/order_units/*").count()
        == (after - before).total()
        > 0
    )


def test_release_events_filters_by_order_or_contract(workspace, tangled_dir):
    db = connect(tangled_dir)
    order_by_hold_id = dict(
        db.execute("SELECT hold_id, order_number FROM release_holds").fetchall()
    )
    due_events = fetch_records(db, build_statement("released_event_details"))
    history_orders = {
        order_by_hold_id[event["hold_id"]]
        for event in due_events
        if event["data_source"] == "HISTORY"
    }
    order = min(
        {
            order_by_hold_id[event["hold_id"]]
            for event in due_events
            if event["data_source"] == "ERP"
        }
        & history_orders - {None}
    )
    contract = min(
        event["contract_number"]
        for event in due_events
        if event["data_source"] == "HISTORY"
    )

    def run_release(**filters):
        ws = workspace(tangled_dir, *filters)
        events.release_events(ws, cutoff=DEFAULT_CUTOFF, **filters)
        return bag(ws.read(events.RELEASE_EVENTS).select("hold_id"))

    order_events = [
        event
        for event in due_events
        if order_by_hold_id[event["hold_id"]] == order
        and event["data_source"] != "HISTORY"
    ]
    contract_events = [
        event
        for event in due_events
        if event["contract_number"] == contract or event["event_type"] == "CASH"
    ]
    assert run_release(order_number=order) == bag(
        (event["hold_id"],) for event in order_events
    )
    assert run_release(contract_number=contract) == bag(
        (event["hold_id"],) for event in contract_events
    )


def test_grace_change_with_null_days_is_sent_but_flagged_as_error(
    workspace, tangled_dir
):
    ws = workspace(tangled_dir)
    events.apply_auto_starts(ws)
    sent_df = events.send_grace_changes(ws)
    status_counts = bag(
        ws.read(events.GRACE_CHANGES).selectExpr(
            "grace_days IS NULL", "processed_flag", "message IS NULL"
        )
    )

    assert (
        status_counts.keys() == {(True, "E", False), (False, "P", True)}
        and status_counts.total() == sent_df.count()
    )


@pytest.mark.parametrize("name", ["ending_inventory"])
def test_view_matches_query_results(spark, tangled_dir, name):
    get_named_queries()[name](spark, tangled_dir)
    assert bag(spark.table(name)) == query_expected_rows(tangled_dir, name)


def test_missing_optional_table_loads_as_empty(spark, tmp_path):
    assert (
        Tables.load(spark, str(tmp_path))
        .line_details.select("adjustments.context")
        .collect()
        == []
    )
