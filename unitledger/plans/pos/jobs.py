"""Distributor POS upload pipeline and its steps.

A load is one delivery of one file. The staging tables hold only the loads of the latest upload, so that old
failures cannot block a corrected file. The outcome of each load is recorded in ``LOAD_LOG``. The file stream stages
its lines in ``STREAMED_LINES``, which uploads never clear.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.concurrency import run_concurrently
from unitledger.operators.joins import flag_matches
from unitledger.operators.merge import union_all
from unitledger.operators.numbering import (
    get_max_ids,
    assign_sequential_ids,
    with_running_totals,
)
from unitledger.operators.picks import aggregate_by_key, apply_optional_filters
from unitledger.operators.pruning import KeyRanges
from unitledger.plans.channel import jobs as channel
from unitledger.plans.pos import interface, parsing, validation
from unitledger.plans.reports import delivery
from unitledger.sources import files
from unitledger.sources.scratch import materialize
from unitledger.sources.store import Table
from unitledger.sources.workspace import RESALE_LINES, Workspace, step

MODES = ("L", "AS", "V", "VI", "R", "ALL")

_LOAD_KEYS = ["batch_number", "file_name"]
_LINE_DDL = "record_id bigint, batch_number bigint, file_name string, loaded_by string"
_FIELD_DDL = """date_invoiced date, date_shipped date, invoice_number string, disti_cust_number string,
    po_number string, item_number string, serial_number string, quantity int, selling_price decimal(18,2),
    ext_pos_amt decimal(18,2), reseller_name string, end_cust_name string"""

LOADED_FILES = Table(
    "pos_loaded_files",
    "batch_number bigint, file_name string, file_path string, loaded_at timestamp_ntz, last_record_id bigint",
    tuple(_LOAD_KEYS),
)
_LOAD_COUNT_COLUMNS = (
    "data_lines",
    "rejected_lines",
    "unit_rows",
    "valid_rows",
    "error_rows",
    "unchecked_rows",
    "interfaced_rows",
)
LOAD_LOG = Table(
    "pos_load_log",
    f"batch_number bigint, file_name string, {', '.join(f'{name} bigint' for name in _LOAD_COUNT_COLUMNS)}, outcome string",
    tuple(_LOAD_KEYS),
)
STAGED_LOADS = Table("pos_staged_loads", "batch_number bigint, file_name string")
DECODED_LINES = Table(
    "pos_decoded_lines",
    f"{_LINE_DDL}, file_path string, line_no int, charset string, decodable boolean, line_text string",
)
LOADED_LINES = Table(
    "pos_loaded_lines",
    f"{_LINE_DDL}, line_no int, line_text string, well_formed boolean, fields array<string>",
)
REJECTED_LINES = Table(
    "pos_rejected_lines",
    f"{_LINE_DDL}, line_no int, line_text string, reject_reason string, message string",
    ("record_id",),
)
PARSED_LINES = Table(
    "pos_parsed_lines",
    f"{_LINE_DDL}, {_FIELD_DDL}, reject_reason string",
    ("record_id",),
    "record_id",
)
STREAMED_LINES = replace(PARSED_LINES, name="pos_streamed_lines")
UNIT_ROWS = Table(
    "pos_unit_rows",
    f"""{_LINE_DDL}, split_no int, {_FIELD_DDL}, account_number string, account_id bigint, party_id bigint,
    party_type string, ship_site_id bigint, bill_site_id bigint, item_id bigint, status string, reason string,
    message string""",
    ("record_id", "split_no"),
)
FILE_COUNTS = Table(
    "pos_file_counts",
    """run_id bigint, stage string, batch_number bigint, file_name string, accepted bigint, rejected bigint,
       total bigint""",
)
RESALE_BATCHES = Table(
    "resale_batches",
    """batch_number bigint, file_name string, account_id bigint, line_count bigint, net_quantity bigint,
       net_amount decimal(28,2), start_date date, end_date date, resale_batch_id bigint""",
    ("resale_batch_id",),
)

EXCEPTION_COLUMNS = (
    "record_id",
    "split_no",
    "batch_number",
    "file_name",
    "loaded_by",
    "invoice_number",
    "date_invoiced",
    "item_number",
    "serial_number",
    "quantity",
    "selling_price",
    "reseller_name",
    "end_cust_name",
    "reason",
)


def upload(
    ws: Workspace,
    path: str | None = None,
    mode: str = "ALL",
    one_by_one: bool = False,
    charset: str | DataFrame | None = None,
) -> DataFrame:
    """Process distributor files, or the ``pos_rows`` table if no path is given, into linked resale lines.

    Mode L only loads, and AS parses and splits. V validates, interfaces, links and reports; VI only
    interfaces and links; R only reports. A failed row blocks all loads with the same file name in this upload.
    With ``one_by_one`` it blocks only its own load, as if each load were uploaded separately. Returns a
    summary of all loads to date. Repeat the same call to resume an interrupted run.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown upload mode {mode!r}; expected one of {MODES}")
    scope_keys = interface.LOAD_SCOPE_KEYS if one_by_one else interface.FILE_SCOPE_KEYS
    with ws.run("upload", path, mode, one_by_one, charset):
        if mode in ("L", "ALL"):
            load_files(ws, path, charset)
        if mode in ("AS", "ALL"):
            with ws.store.transaction():
                split_lines(ws, parse_lines(ws, ws.read(LOADED_LINES)))
        if mode in ("V", "ALL"):
            validate_rows(ws)
        with ws.store.transaction():
            if mode in ("V", "VI", "ALL"):
                interface_files(ws, scope_keys)
            if mode != "R":
                _log_loads(ws, scope_keys)
        if mode in ("V", "VI", "ALL"):
            pending_batches = ws.read(RESALE_BATCHES).join(
                ws.read(channel.LINK_COUNTS), "resale_batch_id", "left_anti"
            )
            channel.link_lines(ws, pending_batches)
        if mode in ("V", "R", "ALL"):
            report_exceptions(ws)
    return build_upload_summary(ws)


def upload_streamed(ws: Workspace, one_by_one: bool = False) -> DataFrame:
    """Process the loads parsed by the file stream into linked resale lines, skipping finalized loads.

    Call this only once the files have fully arrived. Returns a summary of all loads to date.
    """
    with ws.run("upload_streamed", one_by_one):
        split_lines(ws, _stage_streamed(ws))
        return upload(ws, mode="V", one_by_one=one_by_one)


@step
def load_files(
    ws: Workspace, path: str | None = None, charset: str | DataFrame | None = None
) -> DataFrame:
    """Clear the upload's staging tables and load the data lines from the files at ``path``, or from ``pos_rows``.

    Returns the loaded lines. Resubmitted loads are skipped if they are already finalized.
    """
    raw = ws.source.pos_rows if path is None else decode_files(ws, path, charset)
    loads = aggregate_by_key(
        raw.drop("file_name").selectExpr("*", parsing.FILE_NAME),
        _LOAD_KEYS,
        "max(file_path) AS file_path",
        "max(loaded_at) AS loaded_at",
        "max(record_id) AS last_record_id",
    )
    finalized_loads = _get_finalized_loads(ws, loads)
    ws.clear(PARSED_LINES)
    ws.clear(UNIT_ROWS)
    loaded, _ = run_concurrently(
        ws.spark,
        lambda: ws.replace(
            LOADED_LINES, _exclude_loads(parsing.load_data_lines(raw), finalized_loads)
        ),
        lambda: ws.replace(
            STAGED_LOADS,
            ws.upsert(LOADED_FILES, _exclude_loads(loads, finalized_loads)),
        ),
    )
    ws.upsert(REJECTED_LINES, parsing.malformed_lines(loaded))
    return loaded


@step
def decode_files(
    ws: Workspace, path: str, charset: str | DataFrame | None = None
) -> DataFrame:
    """Decode and stage every line of the files at ``path``, recording undecodable lines as rejects.

    A file's encoding comes from its byte-order mark, falling back to ``charset`` and then UTF-8. Returns all lines.
    """
    lines = ws.replace(
        DECODED_LINES, _read_files(ws, path, charset).selectExpr("*", parsing.FILE_NAME)
    )
    message_expr = "format_string('Line %s of %s is not %s: %s', line_no, file_path, charset, hex(bad_bytes))"
    rejects = lines.where("NOT decodable").selectExpr(
        "*", "'UNDECODABLE' AS reject_reason", f"{message_expr} AS message"
    )
    ws.upsert(REJECTED_LINES, rejects)
    return lines


@step
def parse_lines(
    ws: Workspace, loaded: DataFrame, staging: Table = PARSED_LINES
) -> DataFrame:
    """Parse the ``loaded`` lines not yet in ``staging`` and record rejects. Returns the new lines, rejects included."""
    key_ranges = KeyRanges.of(loaded, "record_id") if ws.is_written(staging) else None
    new_lines = loaded.join(ws.read(staging, key_ranges), "record_id", "left_anti")
    parsed = ws.append(staging, parsing.parse_lines(ws.tables, new_lines))
    rejects = parsed.where("reject_reason IS NOT NULL").select(
        REJECTED_LINES.schema.names
    )
    run_concurrently(
        ws.spark,
        lambda: ws.upsert(REJECTED_LINES, rejects),
        lambda: _append_file_counts(
            ws, "PARSE", parsed, "reject_reason IS NULL", "reject_reason IS NOT NULL"
        ),
    )
    return parsed


@step
def split_lines(ws: Workspace, parsed: DataFrame) -> DataFrame:
    """Explode newly ``parsed`` lines into unit rows, then stage and return them with their multi-unit parent lines."""
    return ws.append(UNIT_ROWS, parsing.explode_unit_rows(parsed))


@step
def validate_rows(ws: Workspace) -> DataFrame:
    """Validate the unchecked staged rows, setting their partner, item and status. Returns the updated rows."""
    validated = validation.validate(ws.tables, ws.read(UNIT_ROWS).where("status = 'N'"))
    rows = ws.upsert(UNIT_ROWS, validated)
    _append_file_counts(ws, "VALIDATE", rows, "status = 'V'", "status = 'E'")
    return rows


@step
def revalidate_file(ws: Workspace, file_name: str | None = None) -> DataFrame:
    """Revalidate and return the failed rows of one file, or of all files, after reference data has been corrected."""
    failed = apply_optional_filters(ws.read(UNIT_ROWS), status="E", file_name=file_name)
    rows = ws.upsert(UNIT_ROWS, validation.revalidate(ws.tables, materialize(failed)))
    _append_file_counts(ws, "REVALIDATE", rows, "status = 'V'", "status = 'E'")
    return rows


@step
def interface_files(
    ws: Workspace, reach: Sequence[str] = interface.FILE_SCOPE_KEYS
) -> DataFrame:
    """Append resale batches and lines for valid rows of unblocked files, set status P, and return the batches."""
    t = ws.tables
    units = ws.read(UNIT_ROWS)
    last_batch_id, last_line_id = get_max_ids(
        t.resale_lines, "resale_batch_id", "resale_line_id"
    )
    headers = interface.build_batch_headers(units, reach)
    headers = ws.append(
        RESALE_BATCHES,
        assign_sequential_ids(
            headers, interface.BATCH_KEY, "resale_batch_id", last_batch_id
        ),
    )
    lines = assign_sequential_ids(
        interface.resale_lines(t, units, headers),
        UNIT_ROWS.key,
        "resale_line_id",
        after=last_line_id,
    )
    lines = ws.append(RESALE_LINES, lines)
    ws.update(UNIT_ROWS, lines.selectExpr(*UNIT_ROWS.key, "'P' AS status"))
    return headers


@step
def report_exceptions(
    ws: Workspace, file_name: str | None = None, status: str | None = "E"
) -> DataFrame:
    """Deliver the staged rows with the given status (failed by default) as one sorted report per distributor file.

    The reports are CSV with quoted text fields. Returns the reported rows.
    """
    rows = ws.save(
        apply_optional_filters(
            ws.read(UNIT_ROWS), file_name=file_name, status=status
        ).select(*EXCEPTION_COLUMNS)
    )
    lines = rows.withColumns(
        {
            "source_file": F.col("file_name"),
            "line_text": files.format_delimited_line(rows, ",", True),
        }
    )
    delivery.deliver_per_source(
        ws, "EXCEPTIONS", ",".join(EXCEPTION_COLUMNS), lines, UNIT_ROWS.key
    )
    return rows


def build_upload_summary(ws: Workspace) -> DataFrame:
    """Return each load's row counts by stage, outcome (INTERFACED, BLOCKED or EMPTY) and linked row count."""
    batch_link_counts = ws.read(RESALE_BATCHES).join(
        ws.read(channel.LINK_COUNTS), "resale_batch_id"
    )
    load_link_counts = aggregate_by_key(
        batch_link_counts, _LOAD_KEYS, "sum(linked) AS linked_rows"
    )
    return (
        ws.read(LOAD_LOG)
        .join(load_link_counts, _LOAD_KEYS, "left")
        .fillna({"linked_rows": 0})
    )


def build_load_history(ws: Workspace) -> DataFrame:
    """Number the loads of each file name, flagging those that correct a blocked load or follow an interfaced one."""
    window_spec = "PARTITION BY file_name ORDER BY batch_number"
    is_interfaced = "outcome = 'INTERFACED'"
    return ws.read(LOAD_LOG).selectExpr(
        *_LOAD_KEYS,
        f"row_number() OVER ({window_spec}) AS attempt",
        "valid_rows",
        "error_rows",
        "outcome",
        "interfaced_rows",
        f"{is_interfaced} AND lag(outcome) OVER ({window_spec}) <=> 'BLOCKED' AS corrected",
        f"count_if({is_interfaced}) OVER ({window_spec}) > int({is_interfaced}) AS interfaced_before",
    )


@step
def _stage_streamed(ws: Workspace) -> DataFrame:
    streamed = ws.read(STREAMED_LINES)
    staged = ws.replace(
        PARSED_LINES,
        _exclude_loads(
            streamed, _get_finalized_loads(ws, streamed.select(_LOAD_KEYS).distinct())
        ),
    )
    ws.replace(STAGED_LOADS, staged.select(_LOAD_KEYS).distinct())
    ws.clear(LOADED_LINES)
    ws.clear(UNIT_ROWS)
    return staged


def _get_finalized_loads(ws: Workspace, incoming_loads: DataFrame) -> DataFrame:
    """Return interfaced loads, plus blocked loads superseded by a new or interfaced load with the same file name."""
    load_log = ws.read(LOAD_LOG)
    interfaced = ws.read(RESALE_BATCHES).select(_LOAD_KEYS)
    successors = interfaced.union(
        _exclude_loads(incoming_loads, load_log).select(_LOAD_KEYS)
    )
    latest_batches = aggregate_by_key(
        successors, ["file_name"], "max(batch_number) AS latest"
    )
    superseded = (
        load_log.where("outcome = 'BLOCKED'")
        .join(latest_batches, "file_name")
        .where("batch_number < latest")
    )
    return interfaced.union(superseded.select(_LOAD_KEYS))


def _exclude_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    return df.join(loads, _LOAD_KEYS, "left_anti").select(df.columns)


@step
def _log_loads(ws: Workspace, reach: Sequence[str]) -> None:
    units = ws.read(UNIT_ROWS)
    undecodable = ws.read(DECODED_LINES).where("NOT decodable AND line_no > 1")
    count_specs = [
        (ws.read(STAGED_LOADS), {}),
        (
            undecodable.join(ws.read(STAGED_LOADS), _LOAD_KEYS, "left_semi"),
            {"data_lines": "1", "rejected_lines": "1"},
        ),
        (
            ws.read(PARSED_LINES),
            {"data_lines": "1", "rejected_lines": "reject_reason IS NOT NULL"},
        ),
        (
            units.where("split_no > 0"),
            {
                "unit_rows": "1",
                "valid_rows": "status IN ('V', 'P')",
                "error_rows": "status = 'E'",
                "unchecked_rows": "status = 'N'",
                "interfaced_rows": "status = 'P'",
            },
        ),
    ]
    count_dfs = [
        df.selectExpr(
            *_LOAD_KEYS,
            *[f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()],
        )
        for df, count_exprs in count_specs
    ]
    totals = aggregate_by_key(
        union_all(count_dfs),
        _LOAD_KEYS,
        *[f"coalesce(sum({name}), 0) AS {name}" for name in _LOAD_COUNT_COLUMNS],
    )
    outcome_expr = "CASE WHEN interfaced_rows > 0 THEN 'INTERFACED' WHEN blocked THEN 'BLOCKED' ELSE 'EMPTY' END"
    flagged_totals = flag_matches(
        totals, interface.get_blocked_files(units, reach), "blocked"
    )
    ws.upsert(
        LOAD_LOG,
        flagged_totals.selectExpr(*totals.columns, f"{outcome_expr} AS outcome"),
    )


def _read_files(ws: Workspace, path: str, charset: str | DataFrame | None) -> DataFrame:
    """Read the files into rows shaped like ``pos_rows``, with one batch per file.

    A file that is unchanged since an earlier load keeps its ids, so it is not ingested
    twice. A resent file has a new path or modification time and becomes a new batch.
    """
    loaded_files = ws.read(LOADED_FILES)
    used_ids = loaded_files.select("batch_number", "last_record_id").union(
        ws.source.pos_rows.select("batch_number", "record_id")
    )
    max_batch_number, max_record_id = get_max_ids(used_ids, *used_ids.columns)

    lines = files.read_numbered_lines(ws.spark, path, charset).withColumnRenamed(
        "modified_at", "loaded_at"
    )
    file_keys = ["file_path", "loaded_at"]
    loads = with_running_totals(
        aggregate_by_key(lines, file_keys, "count(*) AS lines").join(
            loaded_files, file_keys, "left"
        ),
        ["file_path"],
        {
            "new_files": "int(batch_number IS NULL)",
            "new_lines": "IF(batch_number IS NULL, lines, 0)",
        },
    ).selectExpr(
        "file_path",
        f"coalesce(batch_number, {max_batch_number} + new_files) AS batch_number",
        f"coalesce(last_record_id, {max_record_id} + new_lines) - lines AS records_before",
    )
    return lines.join(loads, "file_path").withColumns(
        {
            "record_id": F.expr("records_before + line_no"),
            "loaded_by": F.lit(ws.spark.sparkContext.sparkUser()),
        }
    )


def _append_file_counts(
    ws: Workspace, stage: str, df: DataFrame, accepted_expr: str, rejected_expr: str
) -> None:
    counts = aggregate_by_key(
        df,
        _LOAD_KEYS,
        f"count_if({accepted_expr}) AS accepted",
        f"count_if({rejected_expr}) AS rejected",
        "count(*) AS total",
    )
    ws.append(FILE_COUNTS, ws.stamp(counts.selectExpr("*", f"'{stage}' AS stage")))
