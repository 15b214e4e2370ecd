"""Access to the input tables used by all query plans."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unitledger.operators.joins import join_skewed, occurring_in
from unitledger.operators.picks import select_distinct_keys, apply_optional_filters
from unitledger.operators.pruning import KeyRanges, looked_up
from unitledger.session import BUSINESS_TABLE_SETTINGS, configure
from unitledger.sources import filesystem
from unitledger.sources.schemas import MASTER_TABLES, OPTIONAL_TABLES, SCHEMAS
from unitledger.sources.scratch import materialize

# Fixed as-of date for effective dates and aging in the named queries, so their results are reproducible.
DEFAULT_RUN_DATE = date(2025, 7, 1)

# Master data is broadcast only if its total file size is within this limit.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# If the order line files are within this size, a full scan of the history is cheaper than computing pruning ranges.
SHORT_HISTORY_BYTES = 32 * 1024 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).where("false").selectExpr(*null_exprs)


class OrderScope(NamedTuple):
    """The orders in scope for a run, with their order number and line ID ranges."""

    orders: DataFrame
    order_ranges: KeyRanges
    line_ranges: KeyRanges


def _input_table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.open_table(name))


class Tables:
    """Lazily loaded input tables for a run date.

    ``open_table`` maps a table name to its DataFrame, so ``Tables(spark, spark.table)`` runs
    the same plans against a catalog.
    """

    order_lines = _input_table_property("order_lines")
    order_units = _input_table_property("order_units")
    invoice_lines = _input_table_property("invoice_lines")
    stock_moves = _input_table_property("stock_moves")
    install_base = _input_table_property("install_base")
    release_holds = _input_table_property("release_holds")
    inbound_feed = _input_table_property("inbound_feed")
    pos_rows = _input_table_property("pos_rows")
    resale_lines = _input_table_property("resale_lines")
    products = _input_table_property("products")
    customer_sites = _input_table_property("customer_sites")
    lookup_values = _input_table_property("lookup_values")
    line_details = _input_table_property("line_details")
    stored_credits = _input_table_property("stored_credits")
    opening_details = _input_table_property("opening_details")
    feed_settings = _input_table_property("feed_settings")

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        run_date: date = DEFAULT_RUN_DATE,
        masters_are_small: bool = False,
        history_is_short: bool = False,
    ):
        self.spark = configure(spark, BUSINESS_TABLE_SETTINGS)
        self.open_table = open_table
        self.run_date = run_date
        self.masters_are_small = masters_are_small
        self.history_is_short = history_is_short
        self.focus: OrderScope | None = None

    @staticmethod
    def load(
        spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
    ) -> Tables:
        """Load a directory of Parquet tables, using file sizes to decide on broadcasting and pruning."""

        def open_table(name: str) -> DataFrame:
            if name in OPTIONAL_TABLES and not filesystem.exists(
                spark, get_table_path(data_dir, name)
            ):
                return create_empty_df(spark, StructType.fromDDL(SCHEMAS[name]))
            return spark.read.schema(SCHEMAS[name]).parquet(
                get_table_path(data_dir, name)
            )

        master_bytes = sum(
            filesystem.get_size_in_bytes(spark, get_table_path(data_dir, name))
            for name in MASTER_TABLES
        )
        order_line_bytes = filesystem.get_size_in_bytes(
            spark, get_table_path(data_dir, "order_lines")
        )
        return Tables(
            spark,
            open_table,
            run_date,
            masters_are_small=master_bytes <= BROADCAST_LIMIT_BYTES,
            history_is_short=order_line_bytes <= SHORT_HISTORY_BYTES,
        )

    def reopened(self) -> Tables:
        """Return a fresh instance that picks up files added since the tables were first loaded."""
        return Tables(
            self.spark,
            self.open_table,
            self.run_date,
            self.masters_are_small,
            self.history_is_short,
        )

    def replacing(self, **tables: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        updated_tables = copy(self)
        vars(updated_tables).update(tables)
        return updated_tables

    def pruned(
        self, df: DataFrame, keys_df: DataFrame, key: str, *columns: str
    ) -> DataFrame:
        """Prune ``df`` to a superset of the rows where any of ``columns`` (default ``key``) matches a key in ``keys_df``.

        The caller must still join. ``keys_df`` is read several times, so materialize it with ``kept`` or prune it first.
        """
        if self.history_is_short:
            return df
        key_ranges, (column, *other_columns) = KeyRanges.of(keys_df, key), columns or [
            key
        ]
        if other_columns:
            return key_ranges.prune(df, *columns)
        return key_ranges.narrow(df, keys_df.selectExpr(f"{key} AS {column}"), column)

    def pruned_between(
        self, df: DataFrame, ranges_df: DataFrame, low: str, high: str, column: str
    ) -> DataFrame:
        """Like ``pruned``, but each row of ``ranges_df`` defines a key range from ``low`` to ``high``."""
        return (
            df
            if self.history_is_short
            else KeyRanges.spanning(ranges_df, low, high).prune(df, column)
        )

    def of_orders(
        self, df: DataFrame, order_number: int | DataFrame | None
    ) -> DataFrame:
        """Filter ``df`` to a single order or a DataFrame of orders. None applies no filter."""
        if isinstance(order_number, DataFrame) and not self.history_is_short:
            return looked_up(
                df,
                order_number.selectExpr("bigint(order_number) AS order_number"),
                "order_number",
            )
        return apply_optional_filters(df, order_number=order_number)

    def kept(self, keys_df: DataFrame) -> DataFrame:
        """Materialize pruning keys to avoid recomputing them, unless the history is too small to prune."""
        return keys_df if self.history_is_short else materialize(keys_df)

    def around(self, keys_df: DataFrame, key: str = "order_number") -> Tables:
        """Return a copy limited to the order lines matching ``keys_df`` on ``key``, and their coverage records.

        Families and service classes never span orders, and revenue periods never span lines. A step that needs
        them for one day's lines can therefore fetch those lines in a single pruned scan instead of one per lookup.
        """
        lookup_fn = occurring_in if self.history_is_short else looked_up
        lines_df = materialize(lookup_fn(self.order_lines, keys_df, key))
        service_lines_df = lines_df.selectExpr("line_id AS service_line_id")
        if self.focus:
            coverage_df = self.focus.line_ranges.prune(
                self.install_base, "service_line_id"
            )
        else:
            coverage_df = self.pruned(
                self.install_base, service_lines_df, "service_line_id"
            )
        coverage_df = coverage_df.join(service_lines_df, "service_line_id", "left_semi")
        return self.replacing(order_lines=lines_df, install_base=coverage_df)

    def for_orders(self, orders_df: DataFrame) -> Tables:
        """Return pruned input tables for extracting the orders in the materialized ``orders_df``.

        Their order lines are fetched once, up front, along with any bundle members in other orders.
        """
        order_ranges = KeyRanges.of(orders_df, "order_number")
        lines_df = materialize(
            order_ranges.look_up(self.order_lines, orders_df, "order_number")
        )
        bundle_members_df = looked_up(
            self.order_lines,
            lines_df.selectExpr("line_id AS top_model_line_id"),
            "top_model_line_id",
        )
        scoped_tables = copy(self)
        scoped_tables.order_lines = lines_df.unionByName(
            materialize(bundle_members_df.join(lines_df, "line_id", "left_anti"))
        )
        scoped_tables.focus = OrderScope(
            orders_df, order_ranges, KeyRanges.of(scoped_tables.order_lines, "line_id")
        )
        scoped_tables.queue, scoped_tables.claims = (
            lines_df.where("queue_flag IS NOT NULL"),
            self.claims,
        )
        scoped_tables.invoice_lines = scoped_tables.focus.line_ranges.prune(
            self.invoice_lines, "order_line_id"
        )
        scoped_tables.stock_moves = scoped_tables.focus.line_ranges.prune(
            self.stock_moves, "line_id"
        )
        scoped_tables.inbound_feed = order_ranges.prune(
            self.inbound_feed, "order_number"
        )
        return scoped_tables

    def for_contracts(self, contracts_df: DataFrame) -> Tables:
        """Return pruned input tables for releasing the contracts in the materialized ``contracts_df``.

        Their coverage records are fetched once, up front. These reference the service lines, whose unit rows mark them
        as extracted. A line's service class also depends on its entire order and its coverage under other contracts.
        """
        contract_ranges = KeyRanges.of(contracts_df, "contract_number")
        scoped_tables = copy(self)
        scoped_tables.release_holds = contract_ranges.prune(
            self.release_holds, "contract_number"
        )
        scoped_tables.inbound_feed = contract_ranges.prune(
            self.inbound_feed, "contract_number"
        )
        candidate_coverage_df = contract_ranges.prune(
            self.install_base, "contract_number"
        )
        coverage_df = materialize(
            occurring_in(candidate_coverage_df, contracts_df, "contract_number")
        )
        service_lines_df = coverage_df.selectExpr("service_line_id AS line_id")
        line_ranges = KeyRanges.of(service_lines_df, "line_id")
        line_coverage_df = line_ranges.prune(self.install_base, "service_line_id")
        other_coverage_df = join_skewed(
            line_coverage_df,
            select_distinct_keys(contracts_df, "contract_number"),
            ["contract_number"],
            "left_anti",
        )
        scoped_tables.install_base = coverage_df.unionByName(other_coverage_df)
        scoped_tables.order_units = line_ranges.prune(self.order_units, "line_id")
        service_order_lines_df = occurring_in(
            line_ranges.prune(self.order_lines, "line_id"), service_lines_df, "line_id"
        )
        scoped_tables.order_lines = KeyRanges.of(
            service_order_lines_df, "order_number"
        ).prune(self.order_lines, "order_number")
        return scoped_tables

    def small(self, master_df: DataFrame) -> DataFrame:
        """Broadcast a DataFrame derived only from master data, if the master data is known to be small enough."""
        return F.broadcast(master_df) if self.masters_are_small else master_df

    @cached_property
    def queue(self) -> DataFrame:
        """The order lines on the work queue, with their current flags."""
        return self.order_lines.where("queue_flag IS NOT NULL")

    @cached_property
    def extracted_lines(self) -> DataFrame:
        """The ``line_id`` of every unit row."""
        return self.order_units.select("line_id")

    @cached_property
    def claims(self) -> DataFrame:
        """The invoice lines that settle special-price claims, with their current queue flag."""
        return self.invoice_lines.where("claim_program = 'SPR'")

    @cached_property
    def auto_start_messages(self) -> DataFrame:
        """The messages that change a contract's auto-start date, with their current status."""
        return self.inbound_feed.where("kind = 'AUTOSTART'")
