"""Test business rule edge cases on small synthetic inputs with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.business import make_lookup_row, make_sample_tables
from tests.support.tables import write_tables
from unitledger.catalog import get_named_queries


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the sample tables with overrides and returns selected columns, sorted."""

    def run_query(
        query_name: str, columns: str, **overrides: list[dict]
    ) -> list[tuple]:
        data_dir = write_tables(tmp_path, **make_sample_tables() | overrides)
        return sorted(
            map(
                tuple,
                get_named_queries()[query_name](spark, data_dir)
                .select(columns.split())
                .collect(),
            )
        )

    return run_query


def make_rows_with_ids(id_column: str, defaults: dict, *rows: dict) -> list[dict]:
    return [{id_column: n, **defaults, **row} for n, row in enumerate(rows, 1)]


def make_channel_units(item_id: int, *units: dict) -> list[dict]:
    defaults = {
        "status": "CLOSED",
        "parent_flag": "Y",
        "channel_flag": "P",
        "account_id": 1,
        "item_id": item_id,
    }
    return [
        {"batch_id": unit["unit_row_id"], **unit}
        for unit in make_rows_with_ids("unit_row_id", defaults, *units)
    ]


def make_resale_lines(item_id: int, *lines: dict) -> list[dict]:
    """Build resale lines, one per batch, so that they are processed in the given order."""
    pending_lines = make_rows_with_ids(
        "resale_line_id",
        {"status": "PROCESSED", "account_id": 1, "item_id": item_id},
        *lines
    )
    return [
        {"resale_batch_id": line["resale_line_id"], **line} for line in pending_lines
    ]


def test_serial_can_be_resold_after_return_but_returned_only_once(run):
    lines = make_resale_lines(
        1,
        *[
            {"serial_number": "sn1", "quantity": quantity}
            for quantity in (1, 1, -1, 1, -1)
        ]
    )
    units = make_channel_units(1, {"serial_number": "SN1"})

    assert run(
        "pos_link_run",
        "resale_line_id outcome link_ref",
        resale_lines=lines,
        order_units=units,
    ) == [
        (1, "CLEARED", None),
        (2, "REJECTED", None),
        (3, "LINKED", "1"),
        (4, "LINKED", "1"),
        (5, "REJECTED", None),
    ]


def test_sales_match_by_purchase_order_and_returns_match_any_unit(run):
    units = make_channel_units(
        2,
        {"po_number": "PO12", "booked_date": date(2025, 1, 1)},
        {"po_number": "PO1", "booked_date": date(2025, 3, 1)},
        {"po_number": "OTHER", "booked_date": date(2025, 2, 1)},
    )
    sale = {"po_number": "po1", "quantity": 1}
    return_without_po = {"quantity": -1}
    lines = make_resale_lines(2, sale, sale, sale, return_without_po, sale)

    assert run(
        "pos_link_by_po",
        "resale_line_id tier link_ref",
        resale_lines=lines,
        order_units=units,
    ) == [
        (1, "R_PO", "2"),
        (2, "R_PREFIX", "1"),
        (3, None, None),
        (4, "R_ANY", "1"),
        (5, "R_PREFIX", "1"),
    ]


def test_link_marks_all_units_with_same_reference_across_products(run):
    units = make_channel_units(
        1,
        {"serial_number": "SN1", "batch_id": 7},
        {"item_id": 2, "po_number": "PO1", "batch_id": 7},
    )
    serial_line = {"serial_number": "SN1"}
    po_line = {"item_id": 2, "po_number": "PO1", "quantity": 1}
    lines = make_resale_lines(
        1,
        {**serial_line, "quantity": 1},
        po_line,
        {**serial_line, "quantity": -1},
        po_line,
    )

    assert run(
        "pos_link_by_po",
        "resale_line_id link_ref",
        resale_lines=lines,
        order_units=units,
    ) == [(2, None), (4, "7")]


def test_coterm_requires_unsold_unit_when_processed(run):
    units = make_channel_units(2, {"po_number": "PO1", "coterm_flag": "Y"})
    sale = {"po_number": "po1", "quantity": 1}
    coterm = {**sale, "item_number": "COTERM"}
    lines = make_resale_lines(2, sale, coterm, {**sale, "quantity": -1}, coterm, coterm)

    assert run(
        "pos_link_coterm",
        "resale_line_id link_ref",
        resale_lines=lines,
        order_units=units,
    ) == [
        (2, None),
        (4, "PO1"),
        (5, None),
    ]


def test_zero_price_falls_back_to_secondary_list_except_on_returns(run):
    prices = [
        {"price_list": "PROMO", "price": Decimal(0)},
        {"price_list": "STD", "price": Decimal(150)},
    ]
    line = {
        "line_category": "ORDER",
        "item_id": 1,
        "price_list": "PROMO",
        "pricing_date": date(2025, 1, 1),
    }
    seat_pricing = {"seat_priced_flag": "Y", "unit_list_price": Decimal(7)}
    priced = run(
        "line_list_price",
        "line_id list_price price_source",
        order_lines=make_rows_with_ids(
            "line_id",
            line,
            {},
            seat_pricing,
            {**seat_pricing, "line_category": "RETURN"},
            {"pricing_date": None},
        ),
        products=[{"item_id": 1, "prices": prices}],
        lookup_values=[
            make_lookup_row("SECONDARY_LIST", "1", attribute1="PROMO", attribute2="STD")
        ],
    )

    assert priced == [
        (1, 150, "SECONDARY"),
        (2, 7, "SEAT"),
        (3, 0, "LIST"),
        (4, None, None),
    ]


def test_currency_conversion_uses_only_booking_date_rate_and_rounds_once(run):
    line = {
        "booked_flag": "Y",
        "currency": "EUR",
        "ledger_currency": "USD",
        "quantity": 1,
        "unit_price": Decimal("0.01"),
    }
    rate = {
        "tag": "Corporate",
        "attribute1": "EUR",
        "attribute2": "USD",
        "rate": Decimal("0.499999"),
    }
    converted = run(
        "line_exchange_rates",
        "line_id usd_amount rate_missing",
        order_lines=make_rows_with_ids(
            "line_id",
            line,
            *[{"booked_at": datetime(2025, 1, day, 23)} for day in (1, 2)]
        ),
        lookup_values=[
            make_lookup_row("DAILY_RATE", "1", start_date=date(2025, 1, 1), **rate)
        ],
    )

    assert converted == [(1, 0, False), (2, Decimal("0.01"), True)]


def test_latest_auto_start_is_rejected_ignored_or_applied(run):
    coverage_records = make_rows_with_ids(
        "record_id",
        {"start_date": date(2025, 3, 10), "auto_start_text": "01-APR-25"},
        {"contract_number": "registered", "registered_text": "20-MAR-25"},
        {"contract_number": "same"},
        {"contract_number": "earlier"},
    )
    auto_starts = [
        ("earlier", datetime(2025, 9, 9)),
        ("earlier", datetime(2025, 3, 8, 12)),
        ("registered", datetime(2025, 3, 20, 1)),
        ("same", datetime(2025, 4, 1, 15)),
        ("unknown", datetime(2025, 4, 1)),
    ]
    messages = make_rows_with_ids(
        "message_id",
        {"kind": "AUTOSTART"},
        *[
            {"contract_number": contract, "event_at": event_at}
            for contract, event_at in auto_starts
        ]
    )

    assert run(
        "grace_period_changes",
        "contract_number outcome grace_days",
        install_base=coverage_records,
        inbound_feed=messages,
    ) == [
        ("earlier", "CHANGED", -2),
        ("registered", "REGISTERED", None),
        ("same", "UNCHANGED", None),
        ("unknown", "NOT_FOUND", None),
    ]


def test_monthly_credit_allocations_sum_to_exact_total(run):
    unit = {
        "ext_price": Decimal(-100),
        "rule_start": date(2025, 1, 31),
        "rule_end": date(2025, 3, 1),
    }

    assert run(
        "deferred_revenue_schedule",
        "month_start revenue deferred_after",
        order_units=make_channel_units(2, unit),
    ) == [
        (date(2025, 1, 1), Decimal("-3.33"), Decimal("-96.67")),
        (date(2025, 2, 1), Decimal("-93.34"), Decimal("-3.33")),
        (date(2025, 3, 1), Decimal("-3.33"), 0),
    ]
