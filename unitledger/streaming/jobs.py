"""Streaming jobs for the inbound feed, distributor files and order queue.

No stream uses a watermark: a registration or receipt that is weeks late still releases revenue,
so state is never evicted. The final tables are the same regardless of micro-batch boundaries,
arrival order or restarts.
``release_matches`` handles holds that arrive after their message; the other two release streams match against
the holds known at processing time. All three share the batch job's release table and can alternate with it in any order.

Scans of holds, covers, order lines and unit rows are pruned by each micro-batch's keys, so cost scales with the
new data rather than the full history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from unitledger.operators.picks import aggregate_by_key
from unitledger.operators.pruning import KeyRanges, looked_up
from unitledger.plans.events import grace, registrations
from unitledger.plans.orders import jobs as orders
from unitledger.plans.pos import jobs as pos
from unitledger.plans.pos import parsing
from unitledger.sources.scratch import materialize
from unitledger.sources.store import Table
from unitledger.sources.workspace import Workspace
from unitledger.streaming import releases
from unitledger.streaming.runner import (
    StreamSourceConfig,
    read_input_stream,
    start_stream,
)

LATEST_AUTO_STARTS = Table(
    "latest_auto_starts",
    "contract_number string, message_id bigint, auto_start_at timestamp_ntz, update_count bigint",
    ("contract_number",),
)
FILE_TOTALS = Table(
    "pos_file_totals",
    """batch_number bigint, file_name string, data_lines bigint, malformed_lines bigint, unmapped_lines bigint,
       bad_lines bigint, accepted_lines bigint, net_quantity bigint""",
    ("batch_number", "file_name"),
)
QUEUE_OUTCOMES = Table(
    "queue_outcomes",
    "line_id bigint, outcome string, batches bigint, unit_rows bigint, amount decimal(28,2)",
    ("line_id",),
)


def release_registrations(
    ws: Workspace, arrivals: StreamSourceConfig, cutoff: date | None = None
) -> StreamingQuery:
    """Append each contract's events to the release table when its first successful registration arrives."""

    def process_batch(new_contracts: DataFrame) -> None:
        releases.release_contract_holds(ws, materialize(new_contracts))

    first_registrations = registrations.get_registered_contracts(
        read_input_stream(ws, arrivals, "inbound_feed"), cutoff
    )
    return start_stream(
        ws, arrivals, "registrations", first_registrations, process_batch
    )


def release_receipts(ws: Workspace, arrivals: StreamSourceConfig) -> StreamingQuery:
    """Maintain one release event per cash receipt, based on its earliest received application."""

    def process_batch(messages: DataFrame) -> None:
        messages = materialize(messages)
        holds = KeyRanges.of(messages, "invoice_id").prune(
            ws.source.release_holds, "invoice_id"
        )
        releases.release_cash_applications(ws, messages, holds)

    cash_applications = read_input_stream(ws, arrivals, "inbound_feed").where(
        releases.IS_CASH_APPLICATION
    )
    return start_stream(ws, arrivals, "receipts", cash_applications, process_batch)


def release_matches(
    ws: Workspace, arrivals: StreamSourceConfig, cutoff: date | None = None
) -> StreamingQuery:
    """Release registration and cash holds with a stream-stream join, so a hold or its message may arrive first."""
    holds, messages = (
        read_input_stream(ws, arrivals, name)
        for name in ("release_holds", "inbound_feed")
    )
    matches = releases.matched(holds, messages, cutoff)
    return start_stream(
        ws,
        arrivals,
        "matches",
        matches,
        lambda batch: releases.release_matched_holds(ws, batch),
        "append",
    )


def track_auto_starts(ws: Workspace, arrivals: StreamSourceConfig) -> StreamingQuery:
    """Maintain each contract's latest auto-start time (by message ID) and its deduplicated update count."""
    updates = grace.get_pending_updates(read_input_stream(ws, arrivals, "inbound_feed"))
    latest_starts = aggregate_by_key(
        updates.select("contract_number", "message_id", "event_at").dropDuplicates(
            ["message_id"]
        ),
        ["contract_number"],
        "max(message_id) AS message_id",
        "max_by(event_at, message_id) AS auto_start_at",
        "count(*) AS update_count",
    )
    return start_stream(
        ws,
        arrivals,
        "auto_starts",
        latest_starts,
        lambda batch: ws.upsert(LATEST_AUTO_STARTS, batch),
    )


def take_in_files(ws: Workspace, arrivals: StreamSourceConfig) -> StreamingQuery:
    """Parse incoming distributor lines, stage them for ``upload_streamed``, and maintain running totals per file."""

    def process_batch(raw_lines: DataFrame) -> None:
        parsed_lines = pos.parse_lines(
            ws, parsing.load_data_lines(raw_lines), pos.STREAMED_LINES
        )
        batch_totals = parsing.count_lines_by_file(parsed_lines)
        key_columns = list(FILE_TOTALS.key)
        existing_totals = ws.read(FILE_TOTALS).join(
            batch_totals, key_columns, "left_semi"
        )
        sum_exprs = [
            f"sum({name}) AS {name}"
            for name in batch_totals.columns
            if name not in key_columns
        ]
        ws.upsert(
            FILE_TOTALS,
            aggregate_by_key(
                batch_totals.unionByName(existing_totals), key_columns, *sum_exprs
            ),
        )

    return start_stream(
        ws,
        arrivals,
        "distributor_files",
        read_input_stream(ws, arrivals, "pos_rows"),
        process_batch,
    )


def consume_order_queue(ws: Workspace, arrivals: StreamSourceConfig) -> StreamingQuery:
    """Validate and explode incoming queue entries, and record the outcome of each."""

    def process_batch(new_entries: DataFrame) -> None:
        pending_lines = ws.tables.queue.where("queue_flag IN ('R', 'E')").select(
            "line_id", "order_number"
        )
        batch_lines = materialize(
            looked_up(pending_lines, materialize(new_entries), "line_id")
        )
        with ws.focused(batch_lines):
            validated = orders.validate_lines(
                ws, ws.tables.queue.join(batch_lines, "line_id", "left_semi")
            )
            units = orders.explode_lines(ws, validated).selectExpr(
                "parent_line_id AS line_id", "batch_no", "ext_price"
            )
        lines_and_units = validated.select("line_id", "queue_flag").unionByName(
            units, allowMissingColumns=True
        )
        outcome_expr = """CASE
            WHEN bool_or(queue_flag = 'E') THEN 'FAILED'
            WHEN count(batch_no) > 0 THEN 'EXPLODED'
            ELSE 'SKIPPED'
        END"""
        outcomes = aggregate_by_key(
            lines_and_units,
            ["line_id"],
            f"{outcome_expr} AS outcome",
            "coalesce(max(batch_no), 0) AS batches",
            "count(batch_no) AS unit_rows",
            "coalesce(sum(ext_price), 0) AS amount",
        )
        ws.upsert(QUEUE_OUTCOMES, outcomes)

    entries = (
        read_input_stream(ws, arrivals, "order_lines")
        .where("queue_flag IS NOT NULL")
        .select("line_id")
    )
    return start_stream(ws, arrivals, "order_queue", entries, process_batch)
