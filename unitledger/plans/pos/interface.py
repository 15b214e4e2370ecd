"""Build resale batches and resale lines from valid distributor rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.money import sum_money
from unitledger.operators.joins import join_skewed
from unitledger.operators.picks import select_distinct_keys
from unitledger.plans import masters
from unitledger.sources.tables import Tables

BATCH_KEY = ["batch_number", "file_name", "account_id"]

# Scope blocked by a failed row: all staged loads with the same file name, or only the row's own load.
FILE_SCOPE_KEYS = ("file_name",)
LOAD_SCOPE_KEYS = ("batch_number", "file_name")


def get_blocked_files(
    units: DataFrame, scope_keys: Sequence[str] = FILE_SCOPE_KEYS
) -> DataFrame:
    """Return the distinct ``scope_keys`` of the files or loads that contain a failed row."""
    return select_distinct_keys(units.where("status = 'E'"), *scope_keys)


def build_batch_headers(
    units: DataFrame, scope_keys: Sequence[str] = FILE_SCOPE_KEYS
) -> DataFrame:
    """Aggregate valid rows into one resale batch header per load, file and distributor, excluding blocked batches."""
    headers = (
        units.where("status = 'V'")
        .groupBy(BATCH_KEY)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(quantity) AS net_quantity"),
            sum_money("quantity * selling_price").alias("net_amount"),
            F.expr("coalesce(min(date_invoiced), min(date_shipped)) AS start_date"),
            F.expr("coalesce(max(date_invoiced), max(date_shipped)) AS end_date"),
        )
    )
    return join_skewed(
        headers, get_blocked_files(units, scope_keys), scope_keys, "left_anti"
    ).select(headers.columns)


def resale_lines(t: Tables, units: DataFrame, headers: DataFrame) -> DataFrame:
    """Convert the valid rows of the batches in ``headers`` to unlinked resale lines, without assigning line ids."""
    return (
        units.where("status = 'V'")
        .drop("item_number")
        .join(headers.select(*BATCH_KEY, "resale_batch_id"), BATCH_KEY)
        .join(masters.products(t, "item_id", "item_number"), "item_id", "left")
        .selectExpr(
            "record_id",
            "split_no",
            "resale_batch_id",
            "'PROCESSED' AS status",
            "account_id",
            "item_id",
            "item_number",
            "serial_number",
            "po_number",
            "quantity",
            "coalesce(date_invoiced, date_shipped) AS sale_date",
            "selling_price",
            "reseller_name",
            "end_cust_name AS end_customer",
        )
    )
