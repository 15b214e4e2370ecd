"""Join the hold and message streams, and write release events for the matches in each micro-batch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from unitledger.operators.joins import join_skewed
from unitledger.operators.merge import union_all
from unitledger.operators.picks import select_distinct_keys, first_row_per_key
from unitledger.operators.pruning import KeyRanges
from unitledger.plans.events import jobs as events
from unitledger.plans.events import registrations, settlements
from unitledger.sources.scratch import materialize
from unitledger.sources.store import Table
from unitledger.sources.workspace import Workspace

IS_CASH_APPLICATION = "kind = 'CASH' AND status = 'APP' AND receipt_id IS NOT NULL"

FIRST_CASH_HOLDS = Table(
    "first_cash_holds",
    "invoice_id bigint, hold_id bigint, order_number bigint, event_type string",
    ("invoice_id",),
    "invoice_id",
)

_CASH_APPLICATION_COLUMNS = [
    "received_at",
    "message_id",
    "invoice_id",
    "hold_id",
    "order_number",
    "release_amount",
]
_ARRIVAL_ORDER_KEY = "struct(received_at, message_id)"


def matched(holds: DataFrame, messages: DataFrame, cutoff: date | None) -> DataFrame:
    """Return a stream of matched registration holds, matched cash applications and all cash holds.

    A registration hold matches once its contract is registered, and a cash application once its invoice has a cash
    hold. The right-side join keys are deduplicated, so the join does not fan out when holds or messages share a key.
    """
    contract_key = "concat('contract ', contract_number) AS awaited"
    invoice_key = "concat('invoice ', invoice_id) AS awaited"
    cash_holds = holds.where("event_type = 'CASH' AND invoice_id IS NOT NULL").select(
        FIRST_CASH_HOLDS.schema.names
    )
    pending_dfs = [
        holds.where("event_type = 'REG'").selectExpr(
            contract_key,
            "event_type",
            "hold_id",
            "data_source",
            "contract_number",
            "service_type",
            "support_type",
        ),
        messages.where(IS_CASH_APPLICATION).selectExpr(
            invoice_key,
            "kind",
            "status",
            "message_id",
            "received_at",
            "receipt_id",
            "invoice_id",
            "amount",
        ),
    ]
    join_keys = (
        registrations.filter_successful_registrations(messages, cutoff)
        .selectExpr(contract_key)
        .union(cash_holds.selectExpr(invoice_key))
    )
    return union_all(
        [
            union_all(pending_dfs).join(
                select_distinct_keys(join_keys, "awaited"), "awaited"
            ),
            cash_holds,
        ]
    )


def release_matched_holds(ws: Workspace, batch: DataFrame) -> None:
    """Process one micro-batch of the stream returned by ``matched``."""
    batch = materialize(batch)
    registration_holds, cash_holds = (
        batch.where(f"event_type = '{event_type}'") for event_type in ("REG", "CASH")
    )
    applications = batch.where(IS_CASH_APPLICATION)
    if not registration_holds.isEmpty():
        release_contract_holds(
            ws,
            select_distinct_keys(registration_holds, "contract_number"),
            registration_holds,
        )
    if not cash_holds.isEmpty():
        _upsert_first_cash_holds(ws, cash_holds)
    if not applications.isEmpty():
        release_cash_applications(
            ws,
            applications,
            ws.read(FIRST_CASH_HOLDS, KeyRanges.of(applications, "invoice_id")),
        )


def release_contract_holds(
    ws: Workspace, contracts: DataFrame, holds: DataFrame | None = None
) -> None:
    """Release ``holds`` (all known holds by default) for the registered ``contracts``, which must be materialized."""
    tables = ws.tables.for_contracts(contracts)
    holds = tables.release_holds if holds is None else holds
    event_dfs = (
        build(tables, holds, contracts)
        for build in (events.contract_events, events.converted_contract_events)
    )
    events.release(ws, union_all(event_dfs), "STREAM")


def release_cash_applications(
    ws: Workspace, messages: DataFrame, holds: DataFrame
) -> None:
    """Write one release event for each receipt applied to a held invoice.

    If an earlier application arrives late, an event written by a stream is corrected and keeps its ID. Events written
    by the batch job are left unchanged.
    """
    applications = settlements.get_cash_applications(messages, holds)
    earliest_events = materialize(
        events.build_receipt_events(
            first_row_per_key(
                applications,
                ["receipt_id"],
                _ARRIVAL_ORDER_KEY,
                _CASH_APPLICATION_COLUMNS,
            )
        )
    )
    stream_events = events.read_releases_in_range(ws, earliest_events).where(
        "released_by = 'STREAM'"
    )
    existing_events = stream_events.selectExpr(
        "event_key", "event_id", "released_by", f"{_ARRIVAL_ORDER_KEY} AS seen"
    )
    _correct_release_events(
        ws,
        earliest_events.join(existing_events, "event_key").where(
            f"{_ARRIVAL_ORDER_KEY} < seen"
        ),
    )
    events.release(ws, earliest_events, "STREAM")


def _upsert_first_cash_holds(ws: Workspace, cash_holds: DataFrame) -> None:
    """Upsert the hold with the lowest ID per invoice, and reassign stream-released receipts to it when it changes."""
    first_holds = first_row_per_key(
        cash_holds, ["invoice_id"], "hold_id", ["hold_id", "order_number", "event_type"]
    )
    existing_holds = ws.read(
        FIRST_CASH_HOLDS, KeyRanges.of(cash_holds, "invoice_id")
    ).selectExpr("invoice_id", "hold_id AS was")
    upserted_holds = ws.upsert(
        FIRST_CASH_HOLDS,
        first_holds.join(existing_holds, "invoice_id", "left").where(
            "was IS NULL OR hold_id < was"
        ),
    )
    changed_holds = upserted_holds.where("was IS NOT NULL").select(
        "invoice_id", "hold_id", "order_number"
    )
    stream_events = KeyRanges.of(changed_holds, "invoice_id").prune(
        ws.read(events.RELEASE_EVENTS), "invoice_id"
    )
    stream_events = stream_events.where("released_by = 'STREAM'").drop(
        "hold_id", "order_number"
    )
    _correct_release_events(
        ws, join_skewed(stream_events, changed_holds, ["invoice_id"], "inner")
    )


def _correct_release_events(ws: Workspace, corrected_events: DataFrame) -> None:
    """Upsert corrected events as full rows, since filters on columns set by a partial update cannot prune the table."""
    if not corrected_events.isEmpty():
        ws.upsert(events.RELEASE_EVENTS, corrected_events)
