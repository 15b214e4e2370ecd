"""What a job works on: the read-only input tables, plus everything that jobs have written since."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from functools import cached_property, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.operators.merge import update_by_key
from unitledger.operators.pruning import KeyRanges
from unitledger.sources import scratch
from unitledger.sources.layouts import compute_partition_layout
from unitledger.sources.schemas import SCHEMAS
from unitledger.sources.store import Store, Table
from unitledger.sources.tables import Tables

# A table is rewritten once a read has to combine more writes, or list more folders, than this.
MAX_PENDING_WRITES = 12
MAX_FOLDERS = 500


@dataclass(frozen=True, kw_only=True)
class SeededTable(Table):
    """A maintained table whose first rows come from the input tables."""

    seed: Callable[[Tables], DataFrame]


# The closing columns hold what a row's line finally shipped and cost, where that supersedes what was booked.
ORDER_UNITS = SeededTable(
    "order_units",
    f"""{SCHEMAS["order_units"]}, ext_list_price decimal(18,2), closing_quantity int, closing_price decimal(18,2),
        closing_list_price decimal(18,2), hold_mark string""",
    ("unit_row_id",),
    "order_number",
    seed=lambda t: t.order_units.selectExpr(
        "*", "try_cast(list_price * quantity AS decimal(18,2)) AS ext_list_price"
    ),
)
RESALE_LINES = SeededTable(
    "resale_lines",
    SCHEMAS["resale_lines"],
    ("resale_line_id",),
    "resale_batch_id",
    seed=lambda t: t.resale_lines,
)

# Order lines, invoice lines and messages belong to other systems. These tables hold the
# processing state that jobs gave them, and override the flags that the input carries.
ORDER_QUEUE = Table(
    "order_queue",
    """line_id bigint, order_number bigint, queue_flag string, invoice_flag string, message string,
       until_closed boolean, run_id bigint""",
    ("line_id",),
    "order_number",
)
CLAIM_QUEUE = Table(
    "claim_queue",
    """invoice_line_id bigint, invoice_id bigint, queue_type string, queue_status string,
       queue_flag string, run_id bigint""",
    ("invoice_line_id",),
)
MESSAGE_STATUS = Table(
    "message_status",
    "message_id bigint, contract_number string, status string, message string, run_id bigint",
    ("message_id",),
)


class Workspace:
    """Input tables and a store. Every write returns the written rows, read back from their files."""

    def __init__(self, source: Tables, store_dir: str):
        self.spark = source.spark
        self.source = source
        self.store = Store(source.spark, store_dir)
        self.report_dir = f"{self.store.root}/reports"
        self.run_id = 0
        self._job: str | None = None
        self._receipts: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()

    @staticmethod
    def trial(spark: SparkSession, data_dir: str) -> Workspace:
        """A workspace over a folder of tables whose store starts empty and ends with the application."""
        return Workspace(Tables.load(spark, data_dir), scratch.new_scratch_path(spark))

    @property
    def tables(self) -> Tables:
        """The input tables with everything written so far applied, and nothing that is written later."""
        frozen = copy(self)
        frozen.store = self.store.snapshot()
        return _CurrentTables(frozen)

    @contextmanager
    def focused(self, orders: DataFrame) -> Iterator[None]:
        """Within the block, ``tables`` holds the queue and the unit rows of just the orders in a written table."""
        whole = self.source
        with scratch.scope(self.spark):
            self.source = whole.for_orders(orders)
            try:
                yield
            finally:
                self.source = whole

    def read(self, table: Table, near: KeyRanges | None = None) -> DataFrame:
        """The current rows of a maintained table, or those ``near`` some values of its ``ranged_by`` column."""
        return self.store.read(
            table,
            table.seed(self.source) if isinstance(table, SeededTable) else None,
            near,
        )

    def written(self, table: Table, near: KeyRanges | None = None) -> DataFrame:
        """The rows that jobs have written to a table, without those that are still only in its seed."""
        return self.store.read(table, near=near)

    def is_written(self, table: Table) -> bool:
        """Whether any job has written to the table."""
        return self.store.backlog(table) != (0, 0)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add rows."""
        return self._write(table, rows, "append")

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Add rows, replacing those with the same key."""
        return self._write(table, rows, "upsert")

    def update(
        self, table: Table, rows: DataFrame, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Set ``columns``, by default all that are given, on the rows with the same key."""
        return self._write(
            table,
            rows,
            "update",
            columns or [name for name in rows.columns if name not in table.key],
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole table."""
        return self._write(table, rows, "replace")

    def organize(
        self, table: Table, partitions: int | None = None, buckets: int | None = None
    ) -> None:
        """Rewrite a table with all its changes applied: partitioned and bucketed if it is ``ranged_by`` a column."""
        rows = self.read(table)
        if table.ranged_by:
            self.store.arrange(
                table,
                rows,
                compute_partition_layout(
                    rows, table.key, table.ranged_by, partitions, buckets
                ),
            )
        else:
            self.store.write(table, rows.hint("rebalance"), "replace")

    def clear(self, table: Table) -> None:
        """Put the table back to how it started."""
        self.store.clear(table)

    def save(self, rows: DataFrame) -> DataFrame:
        """Keep the result of a step that is not itself a change to a table."""
        return self._reopen(self.store.save(rows, "_results"))

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add the id of the current run."""
        return rows.withColumn("run_id", F.expr(f"{self.run_id}L"))

    @contextmanager
    def run(self, job: str, *arguments: object) -> Iterator[None]:
        """Make the steps of the block one run, with one run id. Runs may nest.

        When the last run of the store was this job with these arguments and did not finish,
        it is resumed: its committed steps hand back their results without running again.
        """
        if self._job is not None:
            yield
            return
        given = [
            value.semanticHash() if isinstance(value, DataFrame) else value
            for value in arguments
        ]
        self._job = repr((job, *given))
        try:
            yield
            with self.store.transaction() as notes:
                notes.pop("open_run", None)
        finally:
            self._job = None

    def perform(
        self, name: str, work: Callable[[], DataFrame | None]
    ) -> DataFrame | None:
        """Run one step in one transaction. ``work`` returns rows that it wrote, or nothing."""
        with self.store.transaction() as notes:
            if self._job is None or notes.get("open_run", {}).get("job") != self._job:
                notes["run_id"] = notes.get("run_id", 0) + 1
                notes["open_run"] = {"job": self._job, "results": {}}
            self.run_id = notes["run_id"]
            results = notes["open_run"]["results"]
            if name in results:
                return (
                    None if results[name] is None else self.store.reopen(results[name])
                )
            with scratch.scope(self.spark):
                result = work()
            results[name] = None if result is None else self._receipts[result]
            return result

    def _write(
        self, table: Table, rows: DataFrame, mode: str, columns: Sequence[str] = ()
    ) -> DataFrame:
        with self.store.transaction():
            receipt = self.store.write(table, rows, mode, columns)
            writes, folders = self.store.backlog(table)
            if writes > MAX_PENDING_WRITES or folders > MAX_FOLDERS:
                self.organize(table)
        return self._reopen(receipt)

    def _reopen(self, receipt: dict) -> DataFrame:
        rows = self.store.reopen(receipt)
        self._receipts[rows] = receipt
        return rows


def step(work: Callable[..., DataFrame | None]) -> Callable[..., DataFrame]:
    """Make a function of a workspace a step: atomic, and done once within a run."""

    @wraps(work)
    def perform(ws: Workspace, *args, **kwargs):
        return ws.perform(work.__name__, lambda: work(ws, *args, **kwargs))

    return perform


class _CurrentTables(Tables):
    def __init__(self, ws: Workspace):
        source = ws.source
        measured = source.masters_are_small, source.history_is_short
        super().__init__(
            ws.spark, lambda name: getattr(source, name), source.run_date, *measured
        )
        self._ws, self.focus = ws, source.focus

    @cached_property
    def order_units(self) -> DataFrame:
        rows = self._read(ORDER_UNITS)
        return (
            self.focus.order_ranges.look_up(rows, self.focus.orders, "order_number")
            if self.focus
            else rows
        )

    @cached_property
    def extracted_lines(self) -> DataFrame:
        """A line counts as extracted whatever order its unit rows name."""
        lines = self._ws.read(ORDER_UNITS).select("line_id")
        return self.focus.line_ranges.prune(lines, "line_id") if self.focus else lines

    @cached_property
    def resale_lines(self) -> DataFrame:
        return self._ws.read(RESALE_LINES)

    @cached_property
    def queue(self) -> DataFrame:
        """A flag that was set only ``until_closed`` turns back to R once the line closes or is cancelled."""
        if not self._ws.is_written(ORDER_QUEUE):
            return self._ws.source.queue
        entries = self._ws.source.queue.withColumn("until_closed", F.lit(False))
        flag = "IF(until_closed AND status IN ('CLOSED', 'CANCELLED'), 'R', queue_flag)"
        current = self._with_state(
            entries, ORDER_QUEUE, "queue_flag", "invoice_flag", "until_closed"
        )
        return current.withColumn("queue_flag", F.expr(flag)).drop("until_closed")

    @cached_property
    def claims(self) -> DataFrame:
        return self._with_state(self._ws.source.claims, CLAIM_QUEUE, "queue_flag")

    @cached_property
    def auto_start_messages(self) -> DataFrame:
        return self._with_state(
            self._ws.source.auto_start_messages, MESSAGE_STATUS, "status"
        )

    def _with_state(self, rows: DataFrame, state: Table, *columns: str) -> DataFrame:
        if not self._ws.is_written(state):
            return rows
        return update_by_key(rows, self._read(state), state.key, columns)

    def _read(self, table: Table) -> DataFrame:
        by_order = self.focus and table.ranged_by == "order_number"
        return self._ws.read(table, self.focus.order_ranges if by_order else None)
