"""Row-by-row reference implementations of the order-dependent jobs, in plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from duckdb import DuckDBPyConnection

from tests.support.tables import fetch_records
from unitledger.statements import build_statement


def _nulls_last_key(*values) -> tuple:
    return tuple((value is None, value) for value in values)


def _equals_ignore_case(left: str | None, right: str | None) -> bool:
    return left is not None and right is not None and left.upper() == right.upper()


def link_lines(db: DuckDBPyConnection) -> list[dict]:
    """Return all resale lines after linking. Pending lines also get ``method``, ``tier`` and the ``found`` link."""
    party_by_account = dict(
        db.execute(
            f"SELECT account_id, party_id FROM ({build_statement('accounts')})"
        ).fetchall()
    )
    serialized_items = {
        item_id
        for (item_id,) in db.execute(
            "SELECT item_id FROM products WHERE item_type = 'PTO' AND item_number NOT LIKE 'TKN%' OR serial_control <> 1"
        ).fetchall()
    }
    units_by_owner = defaultdict(list)
    units_by_ref = defaultdict(list)
    for unit in fetch_records(
        db,
        f"""
        SELECT p.*,
               CASE WHEN source = 'H' THEN item_number LIKE 'SV-1%' OR item_number LIKE 'SV%Z%'
                    ELSE coterm_flag = 'Y' END AS service
        FROM ({build_statement('channel_unit_pool')}) p
        LEFT JOIN products USING (item_id)
        LEFT JOIN order_units ON source = 'R' AND unit_row_id = source_id
        ORDER BY unit_date NULLS LAST, source_id""",
    ):
        units_by_ref[unit["unit_ref"]].append(unit)
        owner_id = unit["party_id"] if unit["source"] == "H" else unit["account_id"]
        if owner_id is not None:
            units_by_owner[unit["source"], owner_id].append(unit)

    lines = fetch_records(
        db,
        "SELECT * REPLACE (coalesce(quantity, 0) AS quantity), 'UNTOUCHED' AS outcome FROM resale_lines",
    )
    sales_by_ref = defaultdict(list)
    for line in lines:
        if line["quantity"] > 0 and line["link_ref"] is not None:
            sales_by_ref[line["link_ref"]].append(line)
    consumed_refs = {
        ref
        for ref, sales in sales_by_ref.items()
        if any(sale["status"] in ("PROCESSED", "CLOSED") for sale in sales)
    }

    pending_lines = [
        line
        for line in lines
        if line["status"] == "PROCESSED" and line["link_ref"] is None
    ]
    pending_lines.sort(
        key=lambda r: _nulls_last_key(
            r["resale_batch_id"],
            r["serial_number"],
            r["po_number"],
            r["resale_line_id"],
        )
    )
    for line in pending_lines:
        units = {
            "H": units_by_owner["H", party_by_account.get(line["account_id"])],
            "R": units_by_owner["R", line["account_id"]],
        }
        if line["item_number"] == "COTERM":
            tier, link_ref = _find_coterm(line, units, consumed_refs)
            line.update(method="COTERM", tier=tier, found=(link_ref, None))
        else:
            method, find_unit = (
                ("SERIAL", _find_by_serial)
                if line["item_id"] in serialized_items
                else ("PO", _find_by_po)
            )
            tier, unit = find_unit(
                line,
                {
                    source: _filter_available_units(line, units[source])
                    for source in "HR"
                },
            )
            line.update(
                method=method,
                tier=tier,
                found=(unit["unit_ref"], unit["doc"]) if unit else (None, None),
            )
            if unit and line["quantity"] > 0:
                for same_ref_unit in units_by_ref[unit["unit_ref"]]:
                    same_ref_unit["sold"] = True
            if unit and line["quantity"] < 0:
                for same_ref_unit in units_by_ref[unit["unit_ref"]]:
                    same_ref_unit.update(sold=False, returned=True)
                for sale in sales_by_ref.pop(unit["unit_ref"], []):
                    sale.update(link_ref=None, link_doc=None, outcome="CLEARED")
        line["link_ref"], line["link_doc"] = line["found"]
        line["outcome"] = "REJECTED" if line["link_ref"] is None else "LINKED"
        if line["link_ref"] is not None and line["quantity"] > 0:
            sales_by_ref[line["link_ref"]].append(line)
            consumed_refs.add(line["link_ref"])
    return lines


def _filter_available_units(line: dict, units: list[dict]) -> list[dict]:
    exclusion_flags = ("sold", "credited") if line["quantity"] > 0 else ("returned",)
    return [
        unit
        for unit in units
        if unit["item_id"] == line["item_id"]
        and not any(unit[flag] for flag in exclusion_flags)
    ]


def _find_by_serial(line: dict, units: dict[str, list[dict]]):
    for source in "HR":
        matches = [
            unit
            for unit in units[source]
            if _equals_ignore_case(unit["serial_number"], line["serial_number"])
        ]
        if len(matches) == 1:
            return source, matches[0]
    return None, None


def _find_by_po(line: dict, units: dict[str, list[dict]]):
    line_po = line["po_number"]
    match_rules = {
        "PO": lambda po: _equals_ignore_case(po, line_po),
        "PREFIX": lambda po: po is not None
        and line_po is not None
        and po.upper().startswith(line_po.upper()),
        "ANY": lambda po: True,
    }
    for rule in ("PO", "PREFIX" if line["quantity"] > 0 else "ANY"):
        for source in "HR":
            for unit in units[source]:
                if match_rules[rule](unit["po_number"]):
                    return f"{source}_{rule}", unit
    return None, None


def _find_coterm(line: dict, units: dict[str, list[dict]], consumed_refs: set[str]):
    for source in "HR":
        po_numbers = {
            unit["po_number"]
            for unit in units[source]
            if unit["service"]
            and not unit["sold"]
            and _equals_ignore_case(unit["po_number"], line["po_number"])
        }
        po_numbers -= consumed_refs
        if len(po_numbers) == 1 or po_numbers and source == "R":
            return source, min(po_numbers)
    return None, None


def compute_return_credits(db: DuckDBPyConnection) -> list[tuple]:
    """Return one tuple per credited unit row.

    Each is (unit_row_id, batch_id, return_line_id, matched_by, invoice_line_id, invoice_id, amount).
    """
    units_by_line = defaultdict(list)
    units_by_batch = defaultdict(list)
    for unit in fetch_records(db, "FROM order_units"):
        units_by_line[unit["line_id"]].append(unit)
        units_by_batch[unit["batch_id"]].append(unit)
    uncredited_batches = {
        batch
        for batch, units in units_by_batch.items()
        if all(unit["return_invoice_id"] is None for unit in units)
    }
    rma_receipts = set(
        db.execute(
            "SELECT line_id, from_serial FROM stock_moves WHERE source_code = 'RMA'"
        ).fetchall()
    )

    credits = []
    for line in fetch_records(
        db,
        f"""
        SELECT l.*, m.invoice_line_id, m.invoice_id, m.amount, abs(coalesce(m.quantity, 0)) AS units,
               l.line_type IN (SELECT lookup_code FROM ({build_statement('live_lookups')})
                               WHERE lookup_type = 'CREDIT_ONLY_LINE') AS credit_only
        FROM order_lines l
        JOIN invoice_lines m ON m.order_line_id = l.line_id AND m.line_type = 'LINE'
        WHERE line_category = 'RETURN' AND status = 'CLOSED' AND l.queue_flag = 'R'
          AND coalesce(invoice_flag, 'R') = 'R'
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY invoice_line_id) = 1
        ORDER BY line_id""",
    ):
        sold_units = units_by_line.get(line["return_of_line_id"], [])
        if line["return_serials"] and line["return_contract"] is None:
            serials = [
                s
                for s in line["return_serials"]
                if line["credit_only"] or (line["line_id"], s) in rma_receipts
            ]
            matched_by = "SERIAL"
            batches = _find_unambiguous_batches(sold_units, "serial_number", serials)
        elif not line["return_serials"] and line["return_contract"] is not None:
            matched_by = "CONTRACT"
            batches = _find_unambiguous_batches(
                sold_units, "contract_number", [line["return_contract"]]
            )
        else:
            matched_by = "QUANTITY"
            batches = set(
                sorted({unit["batch_id"] for unit in sold_units} & uncredited_batches)[
                    : line["units"]
                ]
            )
        for batch in batches & uncredited_batches:
            uncredited_batches.remove(batch)
            credit_fields = (
                line["line_id"],
                matched_by,
                line["invoice_line_id"],
                line["invoice_id"],
            )
            credits += [
                (unit["unit_row_id"], batch, *credit_fields, _credit_amount(unit, line))
                for unit in units_by_batch[batch]
            ]
    return credits


def _find_unambiguous_batches(
    units: list[dict], column: str, values: list[str | None]
) -> set[int]:
    matches = [
        [unit["batch_id"] for unit in units if unit[column] == value]
        for value in values
        if value is not None
    ]
    return {batches[0] for batches in matches if len(batches) == 1}


def _credit_amount(unit: dict, line: dict) -> Decimal | None:
    if unit["ext_price"] == 0:
        return Decimal(0)
    if unit["non_serial_flag"] == "Y":
        return line["amount"]
    return (
        (line["amount"] / line["units"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if line["units"]
        else None
    )
