"""Test that lines whose amounts overflow the unit table schema are quarantined without blocking other lines."""

from decimal import Decimal

from tests.support.business import make_lookup_row, make_sample_tables
from tests.support.tables import bag, write_tables
from unitledger.plans.orders import jobs as orders
from unitledger.sources.workspace import ORDER_QUEUE

MAX_PRICE = Decimal("99999999999999")


def make_bulk_order_tables() -> dict[str, list[dict]]:
    """Build sample tables with four lines of 1,000 units each, sold direct so that one batch holds a whole line."""
    tables = make_sample_tables()
    tables["lookup_values"].append(make_lookup_row("NON_SERIAL", "L"))
    for site in tables["customer_sites"]:
        site["sales_channel"] = "DIRECT"
    router_line, support_line, _ = tables["order_lines"]
    open_lines = [
        {**router_line, "line_id": n, "line_number": n, "status": "BOOKED"}
        for n in (30, 40)
    ]
    tables["order_lines"] = [
        {**line, "quantity": 1000} for line in (router_line, support_line, *open_lines)
    ]
    return tables


def test_close_units_quarantines_overflowing_line_and_closes_others(
    workspace, tmp_path
):
    tables = make_bulk_order_tables()
    tables["lookup_values"].append(make_lookup_row("SKIP_ORDER", "1"))
    tables["order_lines"][2] |= {"status": "CLOSED", "unit_price": MAX_PRICE}
    unit = {
        "order_number": 1,
        "parent_flag": "Y",
        "status": "BOOKED",
        "non_serial_flag": "Y",
        "ext_price": Decimal(7),
    }
    tables["order_units"] = [
        {**unit, "unit_row_id": n, "batch_id": n, "line_id": n} for n in (10, 30)
    ]
    ws = workspace(write_tables(tmp_path / "data", **tables))

    orders.close_units(ws, orders.check_readiness(ws))

    assert bag(ws.tables.order_units.select("status", "ext_price")) == bag(
        [("CLOSED", 100_000), ("BOOKED", 7)]
    )
    flags_df = ws.read(ORDER_QUEUE).select("line_id", "queue_flag", "invoice_flag")
    assert bag(flags_df) == bag([(10, "P", "R"), (30, "NR", None)])
    assert bag(ws.read(orders.UNIT_REJECTS).select("unit_row_id", "bad_column")) == bag(
        [(30, "ext_price")]
    )
