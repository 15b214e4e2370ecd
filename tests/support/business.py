"""Sample business data, small enough to calculate every expected result by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal


def make_lookup_row(lookup_type: str, code: str, **fields) -> dict:
    return {
        "lookup_type": lookup_type,
        "lookup_code": code,
        "enabled_flag": "Y",
        **fields,
    }


def make_sample_tables() -> dict[str, list[dict]]:
    """Build tables for a fictional distributor: two routers with support on order 1, and 300 more booked on order 2."""
    categories = {
        "product_line": "L",
        "product_family": "F",
        "product_class": "C",
        "product_group": "G",
    }
    product = {
        **categories,
        "sales_account": "41",
        "cost_account": "51",
        "prices": [{"price_list": "STD", "price": Decimal(150)}],
    }
    site = {
        "account_id": 1,
        "account_number": "A1",
        "party_id": 1,
        "party_name": "North",
        "sales_channel": "CHANNEL_PARTNER",
        "country": "US",
    }
    order_line = {
        "order_number": 1,
        "order_type": "Standard",
        "order_source": "Direct",
        "booked_flag": "Y",
        "account_id": 1,
        "bill_site_id": 1,
        "ship_site_id": 2,
        "po_number": "PO1",
        "stocking_flag": "Y",
        "line_number": 1,
        "line_category": "ORDER",
        "line_kind": "STANDARD",
        "status": "CLOSED",
        "item_id": 1,
        "ordered_item": "RT-1",
        "warehouse": "W",
        "quantity": 2,
        "unit_price": Decimal(100),
        "price_list": "STD",
        "pricing_date": date(2025, 5, 1),
    }
    support = {
        "item_id": 2,
        "ordered_item": "SV-1",
        "unit_price": Decimal(20),
        "service_start": date(2025, 5, 1),
    }
    coverage = {
        "item_id": 1,
        "service_line_id": 11,
        "contract_status": "ACTIVE",
        "cover_status": "ACTIVE",
        "start_date": date(2025, 5, 3),
    }
    invoice = {
        "invoice_number": "N",
        "trx_type": "T",
        "line_type": "LINE",
        "invoice_date": date(2025, 5, 3),
        "item_id": 1,
    }
    return {
        "products": [
            {
                **product,
                "item_id": 1,
                "item_number": "RT-1",
                "product_category": "HARDWARE",
                "serial_control": 5,
            },
            {
                **product,
                "item_id": 2,
                "item_number": "SV-1",
                "product_category": "SUPPORT",
                "contract_item_type": "SERVICE",
            },
        ],
        "customer_sites": [
            {**site, "site_use_id": 1, "site_use_code": "BILL_TO"},
            {**site, "site_use_id": 2, "site_use_code": "SHIP_TO"},
        ],
        "order_lines": [
            {
                **order_line,
                "line_id": 10,
                "queue_flag": "R",
                "shipped_at": datetime(2025, 5, 2, 9),
            },
            {
                **order_line,
                **support,
                "line_id": 11,
                "service_ref_type": "ORDER",
                "service_ref_line_id": 10,
            },
            {
                **order_line,
                "line_id": 20,
                "order_number": 2,
                "queue_flag": "R",
                "status": "BOOKED",
                "quantity": 300,
            },
        ],
        "install_base": [
            {
                **coverage,
                "record_id": n,
                "instance_id": n,
                "serial_number": f"SN{n}",
                "contract_number": f"C{n}",
            }
            for n in (1, 2)
        ],
        "invoice_lines": [
            {
                **invoice,
                "invoice_line_id": 1,
                "invoice_id": 70,
                "trx_class": "INV",
                "origin": "ORDER ENTRY",
                "order_line_id": 10,
                "amount": Decimal(200),
            }
        ],
        "lookup_values": [
            make_lookup_row("EXTRACT_TYPE", "STANDARD"),
            make_lookup_row(
                "ORDER_TYPE",
                "Standard",
                attribute1="1.2.3.4.5.6.7",
                attribute2="1.0.0.0.24.0.0",
            ),
            make_lookup_row("WAREHOUSE", "W", attribute1="1.0.0.0.14.0.0"),
            make_lookup_row("REGION", "US", meaning="AMERICAS", tag="110"),
            make_lookup_row(
                "GL_PERIOD",
                "JUN",
                tag="O",
                start_date=date(2025, 6, 1),
                end_date=date(2025, 6, 30),
            ),
            make_lookup_row("POS_PARTNER", "NORTH", meaning="SHORT", attribute1="A1"),
            *[
                make_lookup_row("SHORT", field, number1=n)
                for n, field in enumerate(
                    ["DATE_INVOICED", "ITEM_NUMBER", "SERIAL_NUMBER", "QUANTITY"], 1
                )
            ],
        ],
    }
