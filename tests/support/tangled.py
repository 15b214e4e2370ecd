"""Generate random synthetic input tables for the tests.

Values have low cardinality and any optional field may be null, so a few hundred rows cover edge cases
that are rare in real data: ties, ambiguous matches, cycles, shared batches and malformed text.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

LINES, SITES, BATCHES = 900, 24, 700

ITEM_NUMBERS = (
    "AB-10",
    "AB-110",
    "AB1-0",
    "AB-20-NFR",
    "TKN-5",
    "XTKN-6",
    "SV-10-AB-201-12",
    "SV2-Z1-AB-20-5",
    "SVX-1-A-205",
    "205-SV",
    "LIC_7",
    "COTERM",
    "ab-10",
    "C.D\\9",
)
SERIALS = (
    "SN01",
    "SN02",
    "sn02",
    "SN03",
    "SN03 ",
    "SN10",
    "SN-11",
    "SN2",
    "TN01",
    "Ü😀1",
)
PURCHASE_ORDERS = (
    "PO1",
    "po1",
    "Po1",
    "PO12",
    "PO123",
    "PO13",
    "PO2",
    "P",
    "PO_",
    "PO%",
)
TEXT_DATES = (
    "05-JAN-25",
    "05-jan-25",
    "29-Feb-24",
    "10-MAR-25",
    "29-FEB-25",
    "5-JAN-25",
    "05-JAN-2025",
    "05-JAN-25\n",
)
CATEGORIES = (
    "HARDWARE",
    "SUPPORT",
    "SUBSCRIPTION",
    "SOFTWARE",
    "PROFESSIONAL SERVICE",
    "SERVICE BUNDLE",
    "Support",
)
COVERAGE_STATUSES = ("ACTIVE", "ACTIVE", "SIGNED", "EXPIRED", "TERMINATED")
PRICE_LISTS = ("GLOBAL", "PARTNER", "PROMO")
FILE_NAMES = (
    "NORTH_1.csv",
    "north_2.csv",
    "NORTHUS.csv",
    "SOUTH.csv",
    "MULTI_POS_1.csv",
    "MULTIXPOS.csv",
    "Z_NORTH",
    "EASTZ",
)

# Raw distributor values for each field, in LAYOUT_1 column order. Many are deliberately malformed.
_RAW_DATES = ("01/05/2025", "1/5/25", " 05-Jan-25 ", "02/10/2025", "") * 6 + (
    "12/31/49",
    "1/1/50",
    "20250105",
    "02/30/2025",
    "2025-01-05",
    "1/5/025",
    "1/1/0000",
)
_RAW_AMOUNTS = ("10", '"$1,234.505"', "-0.005", "+3.1", "", " ") * 6 + (
    "$",
    "1.",
    ".5",
    "1e3",
    "1234567890123",
)
RAW_FIELD_VALUES = {
    "DATE_INVOICED": _RAW_DATES,
    "DATE_SHIPPED": _RAW_DATES,
    "INVOICE_NUMBER": ("77", " 78", '""', "a\\"),
    "DISTI_CUST_NUMBER": ("A0", "A1", "A2", "A3", "A5", "a1", ""),
    "PO_NUMBER": (*PURCHASE_ORDERS, ""),
    "ITEM_NUMBER": (
        *ITEM_NUMBERS,
        "AB 10",
        "AB110",
        "AB-20-nfr-us",
        "ab-10-US",
        " TKN 5",
        "LIC-7",
        "%AB%201%",
        "V1",
        "V2",
        "",
        "C.D-9",
        "-",
    ),
    "SERIAL_NUMBER": (
        *SERIALS,
        "",
        "",
        "",
        "U17",
        "U 18",
        "U_9",
        "%U1%",
        "OP-1",
        "Ü😀_",
        '"U11, U12 / U13"',
        "U1;U2",
        ";;;",
        "AB",
        " ",
        "U14[U15]",
    ),
    "QUANTITY": ("1", "1", "1", "-1", "2", "-3", "+1", " 1") * 3
    + ("0", "", "1.0", "1234567"),
    "SELLING_PRICE": _RAW_AMOUNTS,
    "EXT_POS_AMT": _RAW_AMOUNTS,
    "RESELLER_NAME": ("Güter GmbH", '"Labs, Inc."', '"The ""Shop"""') * 5
    + ('5" disk', '"open'),
    "END_CUST_NAME": ("商事 Ltd", " padded ", ""),
}

# Applied to all lines of odd-numbered orders; otherwise almost no line would pass validation.
_VALID_DEFAULTS = {
    "order_type": "Standard",
    "booked_flag": "Y",
    "bill_site_id": 2,
    "warehouse": "EAST",
    "price_list": "PARTNER",
    "pricing_date": date(2025, 1, 5),
    "uom": "EA",
}


class RandomDataGenerator(Random):
    def pick(self, *values, null: float = 0.05):
        return None if self.random() < null else self.choice(values)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.9 else self.choice([*alternatives, None])

    def money(self, scale: int = 2):
        return self.pick(
            Decimal(0),
            *[Decimal(self.randint(-200, 2000) * 25).scaleb(-scale) for _ in range(7)],
        )

    def day(self, null: float = 0.05):
        return self.pick(
            date(2025, 1, 5)
            + timedelta(
                self.choice([0, 0, 64, 161, 162, 177, self.randint(-400, 400)])
            ),
            null=null,
        )

    def moment(self, null: float = 0.05):
        day = self.day(null)
        return day and datetime(
            day.year, day.month, day.day, self.choice([0, 0, 11, 12, 23])
        )


def generate_random_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    holds = [_make_hold(rng, n) for n in range(900)]
    messages = [_make_message(rng, n) for n in range(1800)]
    tables = {
        "order_lines": [_make_order_line(rng, n) for n in range(LINES)],
        "order_units": [_make_unit(rng, n) for n in range(1400)],
        "invoice_lines": [_make_invoice_line(rng, n) for n in range(1600)],
        "stock_moves": [_make_stock_move(rng, n) for n in range(1200)],
        "install_base": [_make_coverage_record(rng, n) for n in range(1500)],
        "release_holds": holds + holds[:50],
        "inbound_feed": messages + messages[:200],
        "pos_rows": [_make_pos_row(rng, n) for n in range(900)],
        "resale_lines": [_make_resale_line(rng, n) for n in range(1500)],
        "products": [_make_product(rng, n) for n in range(len(ITEM_NUMBERS))],
        "customer_sites": [_make_site(rng, n) for n in range(SITES)],
        "lookup_values": _make_lookups(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | _make_auxiliary_tables(rng, tables["order_units"])


def _make_auxiliary_tables(
    rng: RandomDataGenerator, units: list[dict]
) -> dict[str, list[dict]]:
    spr_adjustment = {"context": "SPR", "opportunity": "OP1"}
    volume_adjustment = {"context": "VOLUME", "opportunity": "OP2"}
    returned_units = [unit for unit in units if unit["return_invoice_id"] is not None]
    return {
        "line_details": [
            {
                "line_id": n,
                "sort_order": rng.pick("0001", "00010020", "0000"),
                "adjustments": rng.pick(
                    [],
                    [spr_adjustment],
                    [spr_adjustment, spr_adjustment],
                    [volume_adjustment, spr_adjustment],
                ),
            }
            for n in range(0, LINES, 4)
        ],
        "stored_credits": [
            {
                **unit,
                "credit_row_id": n,
                "credit_kind": "RETURN",
                "invoice_line_id": n,
                "invoice_id": unit["return_invoice_id"],
            }
            for n, unit in enumerate(returned_units[::2])
        ],
        "opening_details": [
            {
                "move_id": n * 9000,
                "order_ref": rng.pick("OLD1"),
                "contract_number": rng.pick("K1"),
                "end_customer": rng.pick("X"),
            }
            for n in range(0, 1200, 2)
        ],
    }


def _order_number_for_line(line_id: int) -> int:
    return line_id // 6


def _item_id_for_line(line_id: int) -> int:
    return Random(line_id).randrange(len(ITEM_NUMBERS) + 1)


def _contract_number_for_line(rng: RandomDataGenerator, line_id: int) -> str | None:
    return rng.pick(f"C{line_id // 2}")


def _make_order_line(rng: RandomDataGenerator, n: int) -> dict:
    def pick_nearby_line_id(null: float):
        return rng.pick(
            n, n - 1, n - 1, n - 2, n + 1, _order_number_for_line(n) * 6, null=null
        )

    return {
        "line_id": n,
        "order_number": _order_number_for_line(n),
        "order_type": rng.choice(["Standard"] * 9 + ["Pilot", "Legacy", "Other"]),
        "order_source": rng.pick(
            "Direct",
            "Direct",
            "Co-Term with Quote",
            "Online Renewals" if n % 5 == 0 else "EDI",
            "Renew with Quote",
        ),
        "booked_flag": rng.choice("YYYYYYYYYN"),
        "booked_at": rng.moment(),
        "account_id": rng.mostly(rng.randrange(6), 99),
        "bill_site_id": rng.mostly(2 * rng.randrange(SITES // 2), 1),
        "ship_site_id": rng.mostly(2 * rng.randrange(SITES // 2) + 1, 0),
        "end_account_id": rng.pick(1, 2, 99),
        "currency": rng.pick("USD", "EUR", "GBP"),
        "ledger_currency": rng.pick("USD", "EUR"),
        "po_number": rng.pick(*PURCHASE_ORDERS),
        "stocking_flag": rng.pick("Y", "Y", "N", "?"),
        "payment_term": rng.pick("NET 30", "CASH", "?"),
        "line_number": n // 3,
        "line_category": rng.choice(["ORDER"] * 14 + ["RETURN"] * 5 + ["?"]),
        "line_type": rng.pick("Credit Only", "Credit Only", "Standard"),
        "line_kind": rng.pick(
            "STANDARD", "MODEL", "INCLUDED", "INCLUDED", "OPTION", "SERVICE"
        ),
        "status": rng.pick(
            *["CLOSED"] * 6, "BOOKED", "AWAITING_FULFILLMENT", "CANCELLED"
        ),
        "item_id": _item_id_for_line(n),
        "ordered_item": rng.mostly(
            ITEM_NUMBERS[_item_id_for_line(n) % len(ITEM_NUMBERS)],
            "AB-WARRANTY",
            "warranty",
        ),
        "warehouse": rng.mostly("EAST", "DEMO", "SHORT"),
        "uom": rng.pick("EA", "EA", "YR", "MTH"),
        "quantity": rng.pick(1, 1, 1, 2, 2, 3, 0, -1),
        "unit_price": rng.money(4),
        "unit_list_price": rng.money(),
        "price_list": rng.pick(*PRICE_LISTS),
        "pricing_date": rng.day(),
        "seat_priced_flag": rng.pick("Y", "N"),
        "ato_flag": rng.pick("Y", "N", "N", "N"),
        "auto_register_flag": rng.pick("Y", "N"),
        "special_price_number": rng.pick("SP1"),
        "top_model_line_id": pick_nearby_line_id(0.5),
        "link_to_line_id": pick_nearby_line_id(0.7),
        "service_ref_type": rng.pick("ORDER", "ORDER", "CUSTOMER_PRODUCT"),
        "service_ref_line_id": pick_nearby_line_id(0.5),
        "service_start": rng.day(0.3),
        "service_end": rng.day(0.2),
        "alt_start_text": rng.pick(*TEXT_DATES, null=0.4),
        "alt_end_text": rng.pick(*TEXT_DATES, null=0.4),
        "auto_start_text": rng.pick(*TEXT_DATES, null=0.4),
        "shipped_at": rng.moment(),
        "return_of_line_id": rng.pick(2 * rng.randrange(40), null=0.2),
        "return_serials": rng.pick(
            [], rng.sample([*SERIALS, None], 6), rng.choices(SERIALS, k=8), null=0.4
        ),
        "return_contract": rng.pick("K0", "K1", "K2", null=0.6),
        "queue_flag": rng.pick("R", "R", "R", "R", "NR", "E", "P", "P"),
        "invoice_flag": rng.pick("R", "R", "R", "P", null=0.3),
        "queued_at": rng.moment(),
    } | (_VALID_DEFAULTS if _order_number_for_line(n) % 2 else {})


def _make_unit(rng: RandomDataGenerator, n: int) -> dict:
    batch_id = rng.randrange(BATCHES)
    line_id = 2 * (
        (batch_id // 4 if batch_id < 120 else batch_id * LINES // 2 // BATCHES)
        + rng.choice([0, 0, 0, 1])
    )
    return {
        "unit_row_id": n * 9000,
        "batch_id": batch_id,
        "line_id": line_id,
        "order_number": _order_number_for_line(line_id),
        "parent_flag": rng.choice("YYN"),
        "account_id": rng.pick(0, 1, 2, 99),
        "item_id": rng.choice([_item_id_for_line(line_id)] * 9 + [0]),
        "po_number": rng.pick(*PURCHASE_ORDERS),
        "booked_date": rng.day(),
        "ship_date": rng.day(),
        "status": rng.pick(*["CLOSED"] * 6, "BOOKED", "BACKORDER"),
        "quantity": rng.pick(1, 1, 3),
        "unit_price": rng.money(),
        "list_price": rng.money(),
        "ext_price": rng.money(),
        "cost_amount": rng.money(4),
        "serial_number": rng.pick(*SERIALS),
        "contract_number": (
            rng.pick(*[f"K{k}" for k in range(9)])
            if batch_id < 120
            else _contract_number_for_line(rng, line_id)
        ),
        "rule_start": rng.day(),
        "rule_end": rng.day(),
        "channel_flag": rng.pick("P", "P", "P", "N"),
        "coterm_flag": rng.pick("Y", "N", "N", "N", "N", "N"),
        "non_serial_flag": rng.pick("Y", "N", "N"),
        "order_class": rng.pick("DROP SHIP", "OTHER", null=0.8),
        "line_source": rng.pick("AUTO REGISTERED", "OTHER", null=0.8),
        "grace_days": rng.pick(0, 30),
        "sent_flag": rng.pick("N", "P"),
        "invoice_id": rng.pick(line_id, null=0.5),
        "billed_amount": rng.money(),
        "return_invoice_id": rng.pick(rng.randrange(400), null=0.92),
        "rebate_invoice_id": rng.pick(rng.randrange(400), null=0.85),
    }


def _make_invoice_line(rng: RandomDataGenerator, n: int) -> dict:
    line_id = rng.randrange(LINES)
    origin = rng.pick("ORDER ENTRY", "ORDER ENTRY", "CLAIM", "MANUAL")
    return {
        "invoice_line_id": n,
        "invoice_id": rng.randrange(400),
        "invoice_number": f"N{n // 2}",
        "trx_class": "CM" if origin == "CLAIM" else rng.choice(["INV", "INV", "CM"]),
        "trx_type": rng.choice(
            ["SPR Claim CM", "SPR Claim CM", "Manual", "Expired", "Standard"]
        ),
        "origin": origin,
        "line_type": rng.choice(["LINE"] * 6 + ["TAX"]),
        "invoice_date": rng.day(0),
        "due_date": rng.day(),
        "account_id": rng.pick(0, 1, 99),
        "bill_site_id": rng.mostly(2 * rng.randrange(SITES // 2), 1),
        "ship_site_id": rng.pick(1, 2, 3),
        "currency": rng.pick("USD", "EUR"),
        "order_number": rng.mostly(_order_number_for_line(line_id), 0),
        "order_line_id": rng.pick(line_id),
        "item_id": rng.mostly(_item_id_for_line(line_id), 0),
        "quantity": rng.pick(1, -1, -1, -2, -3, 0, -2000000000 if n % 50 == 0 else 2),
        "unit_list_price": rng.pick(rng.money(), None),
        "amount": rng.money() or Decimal("0.01"),
        "revenue_account": rng.pick("1.2.3.4.5.6.7", "1.2"),
        "reason_code": rng.pick("DAMAGED", "PRICE", "?"),
        "credited_invoice_id": rng.pick(1, null=0.8),
        "claim_program": rng.pick("SPR", "SPR", "OTHER"),
        "claim_doc": rng.pick("17", "17", "INV1", "inv1", null=0.2),
        "claim_unit_ref": rng.pick(
            *[str(rng.randrange(BATCHES + 20))] * 6,
            "007",
            "+7",
            "9" * 19,
            "x",
            null=0.2,
        ),
        "queue_flag": rng.pick("N", "P", null=0.5),
    }


def _make_stock_move(rng: RandomDataGenerator, n: int) -> dict:
    line_id = rng.randrange(LINES)
    return {
        "move_id": n * 9000,
        "source_code": rng.pick("ORDER ENTRY", "ORDER ENTRY", "RMA", "MA"),
        "moved_at": rng.moment(0),
        "line_id": rng.pick(line_id),
        "item_id": rng.choice([_item_id_for_line(line_id)] * 9 + [0]),
        "warehouse": rng.mostly("EAST", "DEMO"),
        "quantity": rng.choice([1, 1, -1, -2, 0]),
        "unit_cost": rng.money(4),
        "from_serial": rng.pick(*SERIALS, f"OP{n % 90} "),
        "to_serial": rng.pick(*SERIALS),
        "party_id": rng.pick(0, 1, 99),
        "transfer_type": rng.mostly("IN", "OUT"),
        "reason_code": rng.mostly("ENDINVCONV", "ADJUSTMENT"),
        "stock_ref": rng.pick(str(rng.randrange(BATCHES))),
        "invoice_number": rng.pick("INV1", "17"),
        "po_number": rng.pick(*PURCHASE_ORDERS),
        "price_text": rng.pick(
            "10.50", "-3", "0.005", "1,000.00", "n/a", "+1", "7.", " 7"
        ),
    }


def _make_coverage_record(rng: RandomDataGenerator, n: int) -> dict:
    line_id = rng.randrange(LINES)
    return {
        "record_id": n,
        "instance_id": rng.randrange(4) * 50_000,
        "instance_status": rng.mostly("INSTALLED", "EXPIRED"),
        "item_id": rng.randrange(len(ITEM_NUMBERS)),
        "serial_number": (
            f"U{n}" if n < 20 else rng.pick(*SERIALS[:4], rng.choice(SERIALS))
        ),
        "sold_line_id": rng.pick(line_id),
        "license_number": rng.pick("L1", "L2", null=0.3),
        "contract_number": _contract_number_for_line(rng, line_id),
        "contract_status": rng.pick(*COVERAGE_STATUSES),
        "cover_status": rng.pick(*COVERAGE_STATUSES),
        "party_id": rng.pick(0, 1, 2, 99),
        "service_line_id": rng.pick(line_id, null=0.15),
        "service_item_id": rng.mostly(_item_id_for_line(line_id), 6, 9),
        "start_date": rng.day(),
        "end_date": rng.day(),
        "rule_start_text": rng.pick(*TEXT_DATES),
        "rule_end_text": rng.pick(*TEXT_DATES),
        "registered_text": rng.pick(*TEXT_DATES[:5]),
        "auto_start_text": rng.pick(*TEXT_DATES),
    }


def _make_hold(rng: RandomDataGenerator, n: int) -> dict:
    line_id = rng.randrange(LINES + 10)
    return {
        "hold_id": n,
        "event_type": rng.choice(["REG", "REG", "REG", "CASH", "DEL"]),
        "module_code": rng.pick("SC", "IB"),
        "data_source": rng.pick("ERP", "ERP", "HISTORY"),
        "order_number": rng.mostly(_order_number_for_line(line_id), 0),
        "line_id": rng.pick(line_id),
        "unit_row_id": rng.pick(n),
        "invoice_id": rng.pick(rng.randrange(100)),
        "contract_number": _contract_number_for_line(rng, line_id),
        "serial_number": rng.pick(*SERIALS[:4]),
        "service_type": rng.pick("S_SUPPORT", "E_SUPPORT", null=0.7),
        "support_type": rng.pick("BASIC", "PREMIUM"),
        "deferred_amount": rng.money(),
        "contingency_code": rng.mostly(10001, 7),
        "contingency_flag": rng.mostly("N", "Y"),
    }


def _make_message(rng: RandomDataGenerator, n: int) -> dict:
    statuses_by_kind = {
        "REGISTRATION": ["SUCCESS", "SUCCESS", "ERROR"],
        "WARRANTY": ["SUCCESS"],
        "AUTOSTART": ["N", None, "P"],
        "LETTER": ["Y", "N"],
        "CASH": ["APP", "APP", "ACC"],
    }
    kind = rng.choice(list(statuses_by_kind))
    return {
        "message_id": n,
        "kind": kind,
        "received_at": rng.moment(0),
        "event_at": rng.moment(),
        "status": rng.pick(*statuses_by_kind[kind]),
        "contract_number": _contract_number_for_line(rng, rng.randrange(LINES + 40)),
        "order_number": rng.pick(_order_number_for_line(rng.randrange(LINES))),
        "invoice_id": rng.pick(rng.randrange(110)),
        "receipt_id": rng.pick(rng.randrange(120), null=0.1),
        "amount": rng.money(),
    }


def _make_pos_row(rng: RandomDataGenerator, n: int) -> dict:
    """Build a raw point-of-sale row.

    Large batches reuse a few file names. Small batches get unique names so that some pass validation in full.
    """
    batch_number = n // 25 if n < 600 else n // 3
    file_name = (
        FILE_NAMES[batch_number % len(FILE_NAMES)]
        if n < 600
        else f"{['NORTH', 'MULTI_POS'][batch_number % 2]}_{batch_number}.csv"
    )
    fields = [rng.choice(values) for values in RAW_FIELD_VALUES.values()]
    return {
        "record_id": n,
        "batch_number": batch_number,
        "file_path": file_name if batch_number % 3 == 0 else f"/in/SOUTH/{file_name}",
        "line_no": n % 25 + 1,
        "line_text": rng.mostly(
            ",".join(fields), ",".join(fields[:7]), "  ", "", "\t", ",,"
        ),
        "loaded_at": rng.moment(0),
        "loaded_by": rng.pick("clerk"),
    }


def _make_resale_line(rng: RandomDataGenerator, n: int) -> dict:
    is_coterm = rng.random() < 0.1
    link_ref = (
        rng.pick("PO2", "po1")
        if is_coterm
        else rng.pick(str(rng.randrange(BATCHES)), f"{rng.randrange(BATCHES)}-H")
    )
    return {
        "resale_line_id": n,
        "resale_batch_id": rng.randrange(40),
        "status": rng.pick(*["PROCESSED"] * 6, "CLOSED", "OPEN"),
        "account_id": rng.pick(0, 1, 2, 99),
        "item_id": rng.pick(*range(len(ITEM_NUMBERS) + 1)),
        "item_number": "COTERM" if is_coterm else rng.pick("other"),
        "serial_number": rng.pick(*SERIALS, " "),
        "po_number": rng.pick(*PURCHASE_ORDERS),
        "quantity": rng.pick(1, 1, 1, 1, -1, -1, 0),
        "sale_date": rng.day(),
        "selling_price": rng.money(),
        "reseller_name": rng.pick("shop", " SHOP ", "güter", "GÜTER", " "),
        "end_customer": rng.pick(f"customer {rng.randrange(300)}"),
        "link_doc": rng.pick("17", null=0.8),
        "link_ref": rng.pick(link_ref, null=0.75),
        "link_message": rng.pick("earlier message", null=0.9),
    }


def _make_product(rng: RandomDataGenerator, n: int) -> dict:
    def make_price(price_list: str, null: float) -> dict:
        return {
            "price_list": price_list,
            "price": rng.money(),
            "start_date": rng.day(null),
            "end_date": rng.day(null),
        }

    return {
        "item_id": n,
        "item_number": ITEM_NUMBERS[n],
        "description": "made-up product",
        "item_type": "PTO" if n in (3, 4, 5) else rng.pick("FG", "SVC", "LIC"),
        "contract_item_type": "SERVICE" if n in (1, 6, 7, 8) else rng.pick("WARRANTY"),
        "serial_control": (5, 1, None)[n % 3],
        "product_line": rng.pick(
            "ACCESSORIES", "SAAS SOFTWARE", "NON-ALLOCATED ITEMS", "TRAINING", "DEVICES"
        ),
        "product_category": None if n == 13 else CATEGORIES[n % len(CATEGORIES)],
        "product_family": rng.pick("RADIO", "SWITCH", null=0.02),
        "product_class": rng.pick("CLASS", null=0.02),
        "product_group": rng.pick("GROUP", null=0.02),
        "fair_value_basis": rng.pick("BESP", "Besp or Vsoe", "VSOE"),
        "sales_account": rng.pick("41000"),
        "cost_account": rng.pick("51000"),
        "fifo_cost": rng.money(4),
        "prices": rng.pick(
            [
                make_price(name, null)
                for null in (0.4, 1.0)
                for name in rng.sample(PRICE_LISTS, 3)
            ]
        ),
    }


def _make_site(rng: RandomDataGenerator, n: int) -> dict:
    account_id = n // 4
    return {
        "site_use_id": n,
        "site_use_code": ("BILL_TO", "SHIP_TO")[n % 2],
        "primary_flag": rng.pick("Y", "N"),
        "account_id": account_id,
        "account_number": f"A{3 if account_id == 4 else account_id}",
        "party_id": account_id // 2,
        "party_name": ("Plain Ltd", 'Line\nFeed "Q" ~ Co', "Güter GmbH")[n % 3],
        "sales_channel": (
            "CHANNEL_PARTNER",
            "CHANNEL_PARTNER",
            "Channel_Partner",
            "CHANNEL_PARTNER",
            "DIRECT",
            None,
        )[account_id],
        "customer_class": rng.pick("LARGE", "SMALL"),
        "prepay_flag": rng.pick("Y", "y", "N"),
        "country": {6: "OLD", 8: None}.get(n, rng.choice(["US", "CA", "DE"])),
        "state": rng.pick("ST"),
        "city": rng.pick("City"),
        "postal_code": rng.pick("00100"),
        "territory": rng.pick("T1", "T2"),
        "sales_area": rng.pick("WEST", "EAST", "NONE"),
    }


def _make_lookups(rng: RandomDataGenerator) -> list[dict]:
    def make_row(lookup_type: str, code: str, **overrides) -> dict:
        return {
            "lookup_type": lookup_type,
            "lookup_code": code,
            "enabled_flag": "Y",
            **overrides,
        }

    expired = {"end_date": date(2025, 6, 30)}
    expires_today = {"end_date": date(2025, 7, 1)}
    not_yet_active = {"start_date": date(2025, 7, 2)}
    rates = [
        make_row(
            "DAILY_RATE",
            f"rate {n}",
            attribute1=rng.pick("EUR", "GBP", "USD"),
            attribute2=rng.pick("EUR", "USD"),
            tag=rng.pick("Corporate", "Corporate", "Spot"),
            start_date=rng.day(),
            rate=rng.pick(Decimal(rng.randint(1, 3_000_000)).scaleb(-6)),
        )
        for n in range(120)
    ]
    return [
        *rates,
        *[
            make_row("LAYOUT_1", field, number1=n + 1)
            for n, field in enumerate(RAW_FIELD_VALUES)
        ],
        *[
            make_row("LAYOUT_2", field, number1=rng.pick(n + 1, n + 1, 0, -1, 40))
            for n, field in enumerate(RAW_FIELD_VALUES)
            if n
        ],
        *[
            make_row("SKIP_ORDER", str(order), **(expired if order % 2 else {}))
            for order in range(0, _order_number_for_line(LINES), 9)
        ],
        *[
            make_row("REGION", country, meaning="NORTH", tag="110", number1=60)
            for country in ("US", "CA")
        ],
        make_row("REGION", "DE", meaning="EUROPE", tag="150"),
        make_row("REGION", "OLD", meaning="GONE", tag="190", number1=5, **expired),
        make_row(
            "ORDER_TYPE", "Standard", attribute1="1.2.3.4.5.6.7.8", attribute2="1..3"
        ),
        make_row("ORDER_TYPE", "Pilot", attribute1="1.2.3.4.5.6.7"),
        make_row("WAREHOUSE", "EAST", attribute1="2.0.0.0.1.0.0"),
        make_row("WAREHOUSE", "SHORT", attribute1="2.0"),
        make_row("WAREHOUSE", "DEMO"),
        make_row("DEFERRED_ACCOUNT", "SUPPORT", tag="242"),
        make_row("DEFERRED_ACCOUNT", "support", tag="243"),
        make_row("TERM", "NET 30", number1=30, **expired),
        make_row("TERM", "CASH"),
        make_row("IMPLIED_SUPPORT", "US_CA", number1=120),
        make_row("IMPLIED_SUPPORT", "OTHER", number1=180, **not_yet_active),
        make_row("IMPLIED_SUPPORT", "LAG", number1=45, **expires_today),
        make_row("EMBEDDED_GRACE", "Standard|WEST", number1=45),
        make_row("EMBEDDED_GRACE", "Standard|EAST"),
        make_row("SECONDARY_LIST", "1", attribute1="PARTNER", attribute2="GLOBAL"),
        make_row("SECONDARY_LIST", "2", attribute1="PARTNER", attribute2="PROMO"),
        make_row(
            "GL_PERIOD",
            "LONG",
            tag="O",
            start_date=date(2024, 12, 15),
            end_date=date(2025, 1, 5),
        ),
        make_row(
            "GL_PERIOD",
            "OVERLAP",
            tag="O",
            start_date=date(2025, 1, 5),
            end_date=date(2025, 2, 9),
        ),
        make_row(
            "GL_PERIOD",
            "CLOSED",
            tag="C",
            start_date=date(2025, 2, 1),
            end_date=date(2025, 2, 28),
        ),
        make_row("GL_PERIOD", "ENDLESS", tag="O", start_date=date(2025, 2, 1)),
        make_row("CREDIT_REASON", "DAMAGED", tag="Y", **expired),
        make_row("CREDIT_REASON", "PRICE", tag="N"),
        make_row("SUPPORT_PACKAGE", "201", meaning="BASIC"),
        make_row("SUPPORT_PACKAGE", "205", meaning="PREMIUM"),
        make_row("SUPPORT_PACKAGE", "20-", meaning="BASIC"),
        make_row("POS_PARTNER", "NORTH", meaning="LAYOUT_1", attribute1="A1"),
        make_row("POS_PARTNER", "NORTHUS", meaning="LAYOUT_2", attribute1="A2"),
        make_row("POS_PARTNER", "SOUTH", meaning="LAYOUT_2", attribute1="A5"),
        make_row("POS_PARTNER", "Z", meaning="LAYOUT_1", attribute1="A3"),
        make_row("POS_PARTNER", "MULTI_POS", meaning="LAYOUT_1"),
        make_row("ITEM_ALIAS", "1", attribute1="A1", attribute2="V1", meaning="AB-10"),
        make_row(
            "ITEM_ALIAS",
            "2",
            attribute1="A1",
            attribute2="V1",
            meaning="AB-110",
            **expired,
        ),
        make_row("ITEM_ALIAS", "3", attribute1="A1", attribute2="V2", meaning="AB-10"),
        make_row("ITEM_ALIAS", "4", attribute1="A1", attribute2="V2", meaning="AB-10"),
        make_row("EXTRACT_TYPE", "STANDARD"),
        make_row("EXTRACT_TYPE", "standard"),
        make_row("EXTRACT_TYPE", "PILOT"),
        make_row("EXTRACT_TYPE", "LEGACY", enabled_flag="N"),
        make_row("NON_SERIAL", "ACCESSORIES"),
        make_row("NON_SERIAL", "SAAS SOFTWARE"),
        make_row("NON_SERIAL", "TRAINING", enabled_flag=None),
        make_row("LETTER_ITEM_TYPE", "SVC"),
        make_row("LETTER_ITEM_TYPE", "LIC", **expired),
        make_row("UNSUPPORTED_SKU", "205-SV"),
        *[
            make_row(lookup_type, "Expired", **expired)
            for lookup_type in ("MANUAL_TRX_TYPE", "CLAIM_TRX_TYPE")
        ],
        make_row("MANUAL_TRX_TYPE", "Manual"),
        make_row("CLAIM_TRX_TYPE", "SPR Claim CM"),
        make_row("CREDIT_ONLY_LINE", "Credit Only"),
    ]
