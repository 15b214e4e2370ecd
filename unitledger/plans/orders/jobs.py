"""Pipeline steps that maintain the work queue and the unit table.

Steps that accept ``entries`` process that subset of ``ws.tables.queue``, defaulting to the whole queue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from unitledger.functions.money import MONEY_LIMIT
from unitledger.functions.text import parse_canonical_id
from unitledger.operators.concurrency import run_concurrently
from unitledger.operators.constraints import quarantine
from unitledger.operators.joins import occurring_in
from unitledger.operators.merge import union_all
from unitledger.operators.numbering import find_first_id_gap, get_max_ids
from unitledger.operators.picks import (
    select_distinct_keys,
    aggregate_by_key,
    apply_optional_filters,
)
from unitledger.plans.billing.invoices import BILLED_LINES, INVOICE_ROWS
from unitledger.plans.orders import explode, queue, readiness, refresh, serials
from unitledger.sources.scratch import materialize
from unitledger.sources.store import Table
from unitledger.sources.tallies import tally
from unitledger.sources.workspace import ORDER_QUEUE, ORDER_UNITS, Workspace, step

EXTRACT_REQUESTS = Table(
    "extract_requests",
    """order_number bigint, waiting_lines bigint, first_queued_at timestamp_ntz, run_mode string,
       status string, run_id bigint""",
    ("order_number", "run_id"),
)

# New rows are identified by line and ``batch_no``, existing rows by ``unit_row_id``.
UNIT_REJECTS = Table(
    "unit_rejects",
    """run_id bigint, order_number bigint, parent_line_id bigint, line_id bigint, batch_no int, unit_row_id bigint,
       outcome string, bad_column string, error string""",
)

# Maps each run metric to the order-line queue flag it counts.
QUEUE_FLAGS_BY_METRIC = {
    "lines_processed": "P",
    "lines_failed": "E",
    "lines_waiting": "NR",
}

_UNIT_ID_COLUMNS = ["unit_row_id", "batch_id"]


def write_queue(ws: Workspace, entries: DataFrame) -> DataFrame:
    """Upsert the flags and message of queue entries, stamped with the current run."""
    return ws.upsert(ORDER_QUEUE, ws.stamp(entries))


def find_unit_id_offsets(ws: Workspace, batches: int) -> tuple[int, int]:
    """Return the unit row id and batch id after which ids can be allocated for the given number of new ``batches``.

    Batch ids referenced by claims are skipped; otherwise such a claim would later be paid on whichever new unit
    received its id. The unit table is scanned only until ``record_unit_id_watermarks`` has been called once.
    """
    t = ws.tables
    with ws.store.transaction() as metadata:
        watermarks = metadata.get("last_unit_ids")
    last_row_id, last_batch_id = watermarks or get_max_ids(
        ws.read(ORDER_UNITS)
        .select(_UNIT_ID_COLUMNS)
        .union(ws.written(INVOICE_ROWS).select(_UNIT_ID_COLUMNS)),
        *_UNIT_ID_COLUMNS,
    )
    return last_row_id, find_first_id_gap(
        t.claims.select(parse_canonical_id("claim_unit_ref")), last_batch_id, batches
    )


def record_unit_id_watermarks(
    ws: Workspace, id_offsets: tuple[int, int], new_rows: DataFrame
) -> None:
    """Record the highest ids in ``id_offsets`` and ``new_rows``, in the transaction that wrote the rows."""
    with ws.store.transaction() as metadata:
        metadata["last_unit_ids"] = list(
            map(max, id_offsets, get_max_ids(new_rows, *_UNIT_ID_COLUMNS))
        )


@step
def validate_lines(ws: Workspace, entries: DataFrame | None = None) -> DataFrame:
    """Validate lines due for extraction, setting each to E with a message or back to R. Return the updated entries."""
    t = ws.tables
    return _transition_queue_entries(
        ws, queue.validate_entries(t, t.queue if entries is None else entries)
    )


@step
def explode_lines(
    ws: Workspace, validated: DataFrame, amount_limit: int = MONEY_LIMIT
) -> DataFrame:
    """Append and return the unit rows of the lines that passed ``validate_lines``.

    Open lines are marked as processed until they close. Closed lines stay ready, to be finalized next. If an amount
    reaches the limit, the whole line is quarantined: its rows go to ``UNIT_REJECTS`` and it is set to E for retry.
    """
    t = ws.tables
    valid_entries = validated.where("queue_flag = 'R'").select(
        "line_id", "order_number", "invoice_flag"
    )
    parents = materialize(explode.parent_lines(t, valid_entries))
    (templates, rejected), id_offsets = run_concurrently(
        ws.spark,
        lambda: explode.batch_templates(t, parents, amount_limit),
        lambda: find_unit_id_offsets(
            ws, parents.selectExpr("coalesce(sum(greatest(batches, 0)), 0)").first()[0]
        ),
    )

    def append_units() -> DataFrame:
        with tally(
            ws, explode.unit_rows(templates, *id_offsets), units_added="count(*)"
        ) as observed:
            units = ws.append(ORDER_UNITS, observed)
        record_unit_id_watermarks(ws, id_offsets, units)
        _mark_for_rebilling(ws, units)
        return units

    def update_queue() -> None:
        open_entries = valid_entries.join(
            parents.where("status <> 'CLOSED'"), "line_id", "left_semi"
        )
        _finalize_queue_entries(
            ws,
            open_entries.selectExpr("*", "true AS until_closed"),
            valid_entries,
            rejected,
            "E",
        )

    return run_concurrently(ws.spark, append_units, update_queue)[0]


@step
def check_readiness(ws: Workspace, entries: DataFrame | None = None) -> DataFrame:
    """Set closed lines to R, or to NR with their pending dependency. Return the updated entries."""
    t = ws.tables
    return _transition_queue_entries(
        ws, readiness.assess_entries(t, t.queue if entries is None else entries)
    )


@step
def close_units(ws: Workspace, assessed: DataFrame) -> DataFrame:
    """Finalize the lines that passed ``check_readiness`` and queue them for billing. Return the updated values.

    A line whose final amounts overflow the unit table keeps its units unchanged and is set to NR. Its rows go
    to ``UNIT_REJECTS``.
    """
    t = ws.tables
    ready_lines = materialize(readiness.ready_lines(t, assessed))
    valid_updates, rejected = quarantine(
        refresh.closing_values(t, ready_lines),
        refresh.CLOSING_CONSTRAINTS,
        "parent_line_id",
    )
    completed = ready_lines.selectExpr("line_id", "order_number", "'R' AS invoice_flag")
    closed_units, *_ = run_concurrently(
        ws.spark,
        lambda: ws.update(ORDER_UNITS, valid_updates, refresh.CLOSING_COLUMNS),
        lambda: _finalize_queue_entries(
            ws, completed, assessed.select(completed.columns), rejected, "NR"
        ),
        lambda: _mark_for_rebilling(ws, valid_updates),
    )
    return closed_units


@step
def refresh_costs(ws: Workspace, order_number: int | None = None) -> DataFrame:
    """Update the unit rows of finalized lines with the actual cost of the stock issued.

    Return the changed rows, which are flagged to be resent.
    """
    t = ws.tables
    costs = refresh.actual_costs(
        t, apply_optional_filters(t.queue, order_number=order_number)
    )
    changed = costs.where("changed").selectExpr("*", "'N' AS sent_flag")
    return ws.update(ORDER_UNITS, changed, ["cost_amount", "sent_flag"])


@step
def assign_licenses(ws: Workspace, order_number: int | None = None) -> DataFrame:
    """Store each software unit's license number as its contract number. Return all assignments, new and existing.

    Changed rows are flagged to be rebilled and resent.
    """
    t = ws.tables
    assignments = ws.save(
        serials.license_assignments(
            t, apply_optional_filters(t.order_lines, order_number=order_number)
        )
    )
    units = t.pruned(t.order_units, assignments, "unit_row_id")
    assigned_units = assignments.join(
        units.select("unit_row_id", "batch_id", "contract_number"), "unit_row_id"
    )
    changed = assigned_units.where(
        "license_number IS DISTINCT FROM contract_number"
    ).selectExpr(
        "unit_row_id",
        "batch_id",
        "license_number AS contract_number",
        "'N' AS sent_flag",
    )
    changed = ws.update(ORDER_UNITS, changed, ["contract_number", "sent_flag"])
    _mark_for_rebilling(
        ws,
        occurring_in(t.pruned(t.order_units, changed, "batch_id"), changed, "batch_id"),
    )
    return assignments


@step
def hold_incomplete_batches(ws: Workspace) -> DataFrame:
    """Hold batches that cannot be posted so they are not sent, and release corrected ones. Return all hold marks."""
    hold_marks = ws.save(refresh.incomplete_batches(ws.tables))
    update_hold_marks(ws, ws.tables.order_units, hold_marks)
    return hold_marks


def update_hold_marks(ws: Workspace, units: DataFrame, hold_marks: DataFrame) -> None:
    """Apply ``hold_marks`` from ``incomplete_batches`` and clear the hold mark on the remaining ``units``."""
    existing_marks = units.where("hold_mark IS NOT NULL").selectExpr(
        "unit_row_id", "hold_mark AS old_mark"
    )
    changed = hold_marks.join(existing_marks, "unit_row_id", "full").where(
        "hold_mark IS DISTINCT FROM old_mark"
    )
    ws.update(ORDER_UNITS, changed.select("unit_row_id", "hold_mark"))


@step
def backfill_classes(ws: Workspace) -> DataFrame:
    """Backfill missing order classes, line sources and the columns derived from them. Return the changed rows."""
    return ws.update(
        ORDER_UNITS,
        refresh.backfilled_classes(ws.tables).where("changed"),
        refresh.CLASS_COLUMNS,
    )


@step
def dispatch_backlog(
    ws: Workspace,
    size_limit: int | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Request a full extract for backlog orders with no pending or running request, and return the new requests.

    Orders with an active request count toward the limit, so repeated calls cannot accumulate work.
    """
    active_requests = ws.read(EXTRACT_REQUESTS).where(
        "status IN ('PENDING', 'RUNNING')"
    )
    orders = queue.backlog_orders(ws.tables, size_limit, first_day, last_day).join(
        active_requests, "order_number", "left_anti"
    )
    return ws.append(
        EXTRACT_REQUESTS,
        ws.stamp(orders.selectExpr("*", "'ALL' AS run_mode", "'PENDING' AS status")),
    )


def _transition_queue_entries(ws: Workspace, entries: DataFrame) -> DataFrame:
    """Upsert order-line queue entries, using their ``old_flag`` to record the net change in line count per flag."""
    delta_metrics = {
        name: f"count_if(queue_flag = '{flag}') - count_if(old_flag = '{flag}')"
        for name, flag in QUEUE_FLAGS_BY_METRIC.items()
    }
    with tally(ws, entries, **delta_metrics) as observed:
        return write_queue(ws, observed)


def _finalize_queue_entries(
    ws: Workspace,
    completed: DataFrame,
    attempted: DataFrame,
    rejected: DataFrame | None,
    failure_flag: str,
) -> None:
    """Move ``completed`` entries from R to P. ``attempted`` ones with rejects get ``failure_flag`` and the error."""
    entries = completed.selectExpr("*", "'P' AS queue_flag")
    if rejected is not None:
        with tally(
            ws, rejected, rows_failed="count_if(outcome = 'FAILED')"
        ) as observed:
            stored_rejects = ws.append(UNIT_REJECTS, ws.stamp(observed))
        message_sql = "concat(count(error), ' unit rows fail; line ', min(concat(line_id, ': ', error))) AS message"
        errors = aggregate_by_key(stored_rejects, ["parent_line_id"], message_sql).toDF(
            "line_id", "message"
        )
        failed = attempted.join(errors, "line_id").selectExpr(
            "*", f"'{failure_flag}' AS queue_flag"
        )
        entries = union_all([entries.join(errors, "line_id", "left_anti"), failed])
    _transition_queue_entries(ws, entries.selectExpr("*", "'R' AS old_flag"))


def _mark_for_rebilling(ws: Workspace, units: DataFrame) -> None:
    """Flag the lines of new or changed batches for the next billing run. ``units`` must contain whole batches."""
    if ws.is_written(BILLED_LINES):
        ws.update(
            BILLED_LINES,
            select_distinct_keys(units, "line_id").selectExpr(
                "line_id", "false AS up_to_date"
            ),
        )
