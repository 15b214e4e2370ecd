"""Idempotent job steps that deliver events and grace-period changes to the revenue system."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from unitledger.operators.concurrency import run_concurrently
from unitledger.operators.numbering import assign_sequential_ids
from unitledger.operators.picks import select_distinct_keys, apply_optional_filters
from unitledger.operators.pruning import KeyRanges
from unitledger.plans.events import grace, registrations, scopes, settlements
from unitledger.plans.events.registrations import EVENT_DATE_COLUMNS
from unitledger.sources.scratch import materialize
from unitledger.sources.store import Table
from unitledger.sources.tables import Tables
from unitledger.sources.workspace import MESSAGE_STATUS, Workspace, step

_EVENT_DDL = """event_id bigint, event_key string, event_type string, data_source string, hold_id bigint,
    order_number bigint, line_id bigint, unit_row_id bigint, contract_number string, serial_number string,
    service_class string, support_type string, registration_date date, rule_start date, rule_end date,
    child_count bigint, invoice_id bigint, receipt_id bigint, release_amount decimal(18,2),
    release_percent int, processed_flag string, message_id bigint, received_at timestamp_ntz, released_by string,
    subject_id bigint"""

STAGED_EVENTS = Table("staged_events", _EVENT_DDL, ("event_key",))
RELEASE_EVENTS = Table("release_events", _EVENT_DDL, ("event_id",), "subject_id")
GRACE_CHANGES = Table(
    "grace_changes",
    """contract_number string, message_id bigint, grace_days int, new_rule_start date, new_rule_end date,
       processed_flag string, message string""",
    ("message_id",),
)
GRACE_OUTBOX = Table(
    "grace_outbox",
    "contract_number string, order_number bigint, grace_days int, message_id bigint",
)

_OUTCOME_MESSAGES = """CASE outcome
    WHEN 'NOT_FOUND' THEN 'The contract does not exist'
    WHEN 'REGISTERED' THEN 'The contract was registered before the new start'
    WHEN 'UNCHANGED' THEN 'The start date is unchanged'
END"""


def contract_events(t: Tables, holds: DataFrame, contracts: DataFrame) -> DataFrame:
    """Build keyed events for registered ``contracts`` that were sold on an order."""
    events = registrations.build_contract_events(t, holds, contracts)
    return _with_event_keys(
        events,
        "REG",
        "ERP",
        "hold_id",
        "order_number",
        "service_class",
        "serial_number",
        *EVENT_DATE_COLUMNS,
    )


def converted_contract_events(
    t: Tables, holds: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Build keyed events for registered ``contracts`` that predate the order history."""
    events = registrations.build_converted_contract_events(t, holds, contracts)
    return _with_event_keys(events, "REG", "HISTORY", "hold_id", "record_id")


def build_receipt_events(applications: DataFrame) -> DataFrame:
    """Build keyed events for cash ``applications``. All applications of a receipt share one event key."""
    return _with_event_keys(
        applications,
        "CASH",
        None,
        "receipt_id",
        "IF(receipt_id IS NULL, message_id, NULL)",
    )


def release(ws: Workspace, events: DataFrame, released_by: str = "BATCH") -> DataFrame:
    """Assign IDs to the events not yet in the release table, append them and return them.

    Batch and streaming jobs both write through this function, so neither duplicates the other's events.
    Deduplication reads only the existing releases for the same holds or receipts.
    """
    if ws.is_written(RELEASE_EVENTS):
        events = materialize(events)
        events = events.join(
            read_releases_in_range(ws, events), "event_key", "left_anti"
        )
    with ws.store.transaction() as metadata:
        last_id = metadata.get("last_event_id", 0)
        observation = Observation()
        new_events = assign_sequential_ids(
            events.withColumn("released_by", F.lit(released_by)),
            ["event_key"],
            "event_id",
            last_id,
        )
        released = ws.append(
            RELEASE_EVENTS,
            new_events.observe(observation, F.count("*").alias("events")),
        )
        metadata["last_event_id"] = last_id + observation.get["events"]
    return released


def read_releases_in_range(ws: Workspace, events: DataFrame) -> DataFrame:
    """Read the release table, pruned to the ``subject_id`` ranges of the materialized ``events``."""
    return ws.read(RELEASE_EVENTS, KeyRanges.of(events, "subject_id"))


def release_events(
    ws: Workspace,
    order_number: int | None = None,
    contract_number: str | None = None,
    cutoff: date | None = None,
) -> None:
    """Release registration events up to the cutoff date, then cash events.

    Converted contracts have no order, so they are not staged when ``order_number`` is given.
    """
    with ws.run("release_events", order_number, contract_number, cutoff):
        stage_registrations(ws, order_number, contract_number, cutoff)
        if order_number is None:
            stage_converted_registrations(ws, contract_number, cutoff)
        release_staged(ws)
        release_cash(ws, order_number)


@step
def stage_registrations(
    ws: Workspace,
    order_number: int | None = None,
    contract_number: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Stage and return new events for registered contracts that were sold on an order."""
    return _stage_new_events(
        ws,
        contract_events,
        cutoff,
        order_number=order_number,
        contract_number=contract_number,
    )


@step
def stage_converted_registrations(
    ws: Workspace, contract_number: str | None = None, cutoff: date | None = None
) -> DataFrame:
    """Stage and return new events for registered contracts that predate the order history."""
    return _stage_new_events(
        ws, converted_contract_events, cutoff, contract_number=contract_number
    )


@step
def release_staged(ws: Workspace) -> DataFrame:
    """Copy pending staged events to the release table, mark them processed (P) and return the released rows."""
    pending = ws.read(STAGED_EVENTS).where("processed_flag = 'N'")
    flag_updates = pending.selectExpr("event_key", "'P' AS processed_flag")
    released, _ = run_concurrently(
        ws.spark,
        lambda: release(ws, pending),
        lambda: ws.update(STAGED_EVENTS, flag_updates),
    )
    return released


@step
def release_cash(ws: Workspace, order_number: int | None = None) -> DataFrame:
    """Release the receipts that have not been released yet, and return their events."""
    t = scopes.scope_for_cash(ws.tables, order_number)
    events = apply_optional_filters(
        settlements.cash_events(t, t.release_holds), order_number=order_number
    )
    return release(ws, build_receipt_events(events))


@step
def release_deliveries(ws: Workspace, order_number: int | None = None) -> DataFrame:
    """Release the revenue held for lines that have since closed, and return the new events."""
    t = scopes.scope_for_deliveries(ws.tables, order_number)
    events = settlements.delivery_events(t, t.release_holds)
    return release(ws, _with_event_keys(events, "DEL", None, "hold_id"))


@step
def release_licenses(ws: Workspace, order_number: int | None = None) -> DataFrame:
    """Release software revenue for registered licenses, and return the new events."""
    t = scopes.scope_for_licenses(ws.tables, order_number)
    events = registrations.license_events(t, t.release_holds)
    return release(
        ws,
        _with_event_keys(
            events,
            "REG",
            "ERP",
            "hold_id",
            "line_id",
            "registration_date",
            "rule_start",
        ),
    )


@step
def release_by_serial(ws: Workspace, order_number: int | None = None) -> DataFrame:
    """Release support revenue by order line and serial number instead of by contract, and return the new events."""
    t = scopes.scope_for_serials(ws.tables, order_number)
    events = registrations.build_serial_events(t, t.release_holds)
    return release(
        ws,
        _with_event_keys(
            events, "REG", "ERP", "hold_id", "contract_number", *EVENT_DATE_COLUMNS
        ),
    )


@step
def apply_auto_starts(ws: Workspace, contract_number: str | None = None) -> DataFrame:
    """Evaluate each contract's latest auto-start update, record the CHANGED ones and return all outcomes.

    A contract's earlier pending updates are superseded and get the same status as the latest one.
    """
    t = ws.tables
    pending = apply_optional_filters(
        grace.get_pending_updates(t.auto_start_messages),
        contract_number=contract_number,
    )
    coverages = apply_optional_filters(t.install_base, contract_number=contract_number)
    outcomes = ws.save(
        grace.compute_update_outcomes(t.replacing(install_base=coverages), pending)
    )
    ws.append(
        GRACE_CHANGES,
        outcomes.where("outcome = 'CHANGED'").selectExpr("*", "'N' AS processed_flag"),
    )
    statuses = outcomes.selectExpr(
        "contract_number", "process_flag AS status", f"{_OUTCOME_MESSAGES} AS message"
    )
    messages = pending.select("message_id", "contract_number").distinct()
    ws.append(MESSAGE_STATUS, ws.stamp(messages.join(statuses, "contract_number")))
    return outcomes


@step
def send_grace_changes(ws: Workspace) -> DataFrame:
    """Append pending grace-period changes to the revenue system's outbox, and return them.

    A change with null ``grace_days`` is still sent, but is flagged as an error (E) for manual review.
    """
    pending = (
        ws.read(GRACE_CHANGES)
        .where("processed_flag = 'N'")
        .select("contract_number", "grace_days", "message_id")
    )
    sent = ws.append(
        GRACE_OUTBOX,
        grace.with_sales_order(
            pending, scopes.scope_for_grace_changes(ws.tables, pending)
        ),
    )
    flag_updates = sent.selectExpr(
        "message_id",
        "IF(grace_days IS NULL, 'E', 'P') AS processed_flag",
        "IF(grace_days IS NULL, 'Sent without grace days: a start date is missing', NULL) AS message",
    )
    ws.update(GRACE_CHANGES, flag_updates)
    return sent


def _with_event_keys(
    events: DataFrame, event_type: str, data_source: str | None, *identity: str
) -> DataFrame:
    """Add event metadata and ``event_key``, the cross-run deduplication key built from the ``identity`` expressions.

    ``subject_id`` is the pruning key for release table lookups: the receipt ID (or message ID if null) for cash
    events, and the hold ID otherwise.
    """
    key_exprs = ", ".join(f"string({expr})" for expr in identity)
    return events.withColumns(
        {
            "event_type": F.lit(event_type),
            "data_source": F.lit(data_source).cast("string"),
            "event_key": F.expr(f"concat('{event_type}', to_json(array({key_exprs})))"),
            "subject_id": F.expr(
                "coalesce(receipt_id, message_id)"
                if event_type == "CASH"
                else "hold_id"
            ),
            "processed_flag": F.lit("N"),
        }
    )


def _stage_new_events(
    ws: Workspace,
    build_events: Callable[..., DataFrame],
    cutoff: date | None,
    **filters: object,
) -> DataFrame:
    """Stage the new events from ``build_events``. Order or contract filters prune the input to the matching holds."""
    t = ws.tables
    holds = apply_optional_filters(ws.source.release_holds, **filters)
    if any(value is not None for value in filters.values()):
        holds = materialize(holds)
        t = t.for_contracts(holds)
    events = build_events(
        t, holds, registrations.get_registered_contracts(t.inbound_feed, cutoff)
    )
    return ws.append(
        STAGED_EVENTS, events.join(ws.read(STAGED_EVENTS), "event_key", "left_anti")
    )
