"""Input pruning for event steps scoped to one order or a few contracts.

Each function follows join keys from the in-scope rows to every row that can affect their events, and prunes the
tables to those key ranges. Pruned tables may produce incorrect events for other orders, which must be filtered out.
If ``order_number`` is None, the tables are returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from unitledger.operators.picks import apply_optional_filters
from unitledger.operators.pruning import KeyRanges, looked_up
from unitledger.sources.scratch import materialize
from unitledger.sources.tables import Tables


def scope_for_cash(t: Tables, order_number: int | None) -> Tables:
    """Prune to the receipts for an order's held invoices, all their applications and the related invoice holds.

    A receipt is attributed to the first held invoice it pays, and an invoice to its first hold. Either may belong to
    another order.
    """
    if order_number is None:
        return t
    order_holds = apply_optional_filters(
        t.release_holds, event_type="CASH", order_number=order_number
    )
    cash_feed = t.inbound_feed.where("kind = 'CASH'")
    payments = materialize(looked_up(cash_feed, materialize(order_holds), "invoice_id"))
    applications = materialize(
        looked_up(cash_feed, payments, "receipt_id").unionByName(
            payments.where("receipt_id IS NULL")
        )
    )
    holds = KeyRanges.of(applications, "invoice_id").prune(
        t.release_holds, "invoice_id"
    )
    return t.replacing(inbound_feed=applications, release_holds=holds)


def scope_for_deliveries(t: Tables, order_number: int | None) -> Tables:
    """Prune to an order's lines and their holds, regardless of each hold's own order number."""
    if order_number is None:
        return t
    lines = apply_optional_filters(t.order_lines, order_number=order_number)
    holds = KeyRanges.of(lines, "line_id").prune(t.release_holds, "line_id")
    return t.replacing(order_lines=lines, release_holds=holds)


def scope_for_licenses(t: Tables, order_number: int | None) -> Tables:
    """Prune to an order's holds, its lines and the install-base instances sold on those lines."""
    if order_number is None:
        return t
    lines = apply_optional_filters(t.order_lines, order_number=order_number)
    return t.replacing(
        release_holds=apply_optional_filters(
            t.release_holds, order_number=order_number
        ),
        order_lines=lines,
        install_base=KeyRanges.of(lines, "line_id").prune(
            t.install_base, "sold_line_id"
        ),
    )


def scope_for_serials(t: Tables, order_number: int | None) -> Tables:
    """Prune to an order's holds, the lines they reference (on any order) and those lines' coverages."""
    if order_number is None:
        return t
    holds = apply_optional_filters(t.release_holds, order_number=order_number)
    line_ranges = KeyRanges.of(holds, "line_id")
    return t.replacing(
        release_holds=holds,
        order_lines=line_ranges.prune(t.order_lines, "line_id"),
        install_base=line_ranges.prune(t.install_base, "service_line_id"),
    )


def scope_for_grace_changes(t: Tables, changes: DataFrame) -> Tables:
    """Prune to the coverages and service lines of the contracts in the materialized ``changes``."""
    coverages = materialize(looked_up(t.install_base, changes, "contract_number"))
    lines = KeyRanges.of(coverages, "service_line_id").prune(t.order_lines, "line_id")
    return t.replacing(install_base=coverages, order_lines=lines)
