"""Store large tables as partitioned, bucketed tables in the Spark catalog.

Tables are range-partitioned on their lookup column, so a run over a subset of orders lists and reads only the matching
partitions. They are bucketed by the table key, so changes can be joined without shuffling the table. The files are
external and never overwritten. A table missing from the session's catalog is registered on first use.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.operators.pruning import KeyRanges

# Target rows per file for the default layout, which has equal partition and bucket counts.
ROWS_PER_FILE = 1_000_000

_PARTITION_COLUMN = "key_range"


class PartitionLayout(NamedTuple):
    """Partitioning and bucketing spec for a table.

    Partition n holds ``bounds[n - 1] <= ranged_by < bounds[n]``. Nulls go to the last partition.
    """

    key: Sequence[str]
    buckets: int
    ranged_by: str
    bounds: Sequence[int]


def compute_partition_layout(
    df: DataFrame,
    key: Sequence[str],
    range_column: str,
    num_partitions: int | None = None,
    num_buckets: int | None = None,
) -> PartitionLayout:
    """Compute a layout with roughly equal row counts per partition."""
    default_count = isqrt(df.count() // ROWS_PER_FILE) + 1
    quantiles = [
        i / (num_partitions or default_count)
        for i in range(1, num_partitions or default_count)
    ]
    bounds = (
        df.select(F.percentile_approx(range_column, quantiles)).first()[0]
        if quantiles
        else None
    )
    return PartitionLayout(
        list(key), num_buckets or default_count, range_column, sorted(set(bounds or ()))
    )


def write_table(df: DataFrame, folder: str, layout: PartitionLayout) -> None:
    """Write a new table with one file per partition and bucket, so even a single hot range is spread across tasks."""
    (
        df.withColumn(
            _PARTITION_COLUMN,
            F.expr(_build_partition_expr(layout, 0, len(layout.bounds))),
        )
        .repartition(
            _PARTITION_COLUMN, F.pmod(F.hash(*layout.key), F.lit(layout.buckets))
        )
        .write.partitionBy(_PARTITION_COLUMN)
        .bucketBy(layout.buckets, *layout.key)
        .sortBy(layout.ranged_by)
        .saveAsTable(_get_catalog_table_name(folder), format="parquet", path=folder)
    )


def read_table(
    spark: SparkSession,
    folder: str,
    ddl: str,
    layout: PartitionLayout,
    key_ranges: KeyRanges | None = None,
) -> DataFrame:
    """Read a table, optionally pruned to the partitions that overlap ``key_ranges``."""
    table_name = _get_catalog_table_name(folder)
    if not spark.catalog.tableExists(table_name):
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({ddl}, {_PARTITION_COLUMN} int) USING parquet PARTITIONED BY ({_PARTITION_COLUMN})
            CLUSTERED BY ({", ".join(layout.key)}) SORTED BY ({layout.ranged_by}) INTO {layout.buckets} BUCKETS
            LOCATION {{folder}}""",
            folder=folder,
        )
    if spark.sql(f"SHOW PARTITIONS {table_name}").isEmpty():
        spark.catalog.recoverPartitions(table_name)
    df = spark.table(table_name)
    if key_ranges is not None:
        partition_ranges = [
            [bisect_right(layout.bounds, bound) for bound in key_range]
            for key_range in key_ranges.bounds
        ]
        df = df.where(
            " OR ".join(
                f"{_PARTITION_COLUMN} BETWEEN {first} AND {last}"
                for first, last in partition_ranges
            )
            or "false"
        )
    return df.drop(_PARTITION_COLUMN)


def _get_catalog_table_name(folder: str) -> str:
    return f"unitledger_{uuid5(NAMESPACE_URL, folder).hex}"


def _build_partition_expr(layout: PartitionLayout, low: int, high: int) -> str:
    if low == high:
        return str(low)
    mid = (low + high) // 2
    lower_expr = _build_partition_expr(layout, low, mid)
    upper_expr = _build_partition_expr(layout, mid + 1, high)
    return f"IF({layout.ranged_by} < {layout.bounds[mid]}L, {lower_expr}, {upper_expr})"
