"""Explode and join rows that represent numeric or string ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from unitledger.operators.joins import join_skewed
from unitledger.operators.numbering import with_running_totals
from unitledger.operators.picks import aggregate_by_key
from unitledger.sources.scratch import materialize

CHUNK_ROWS = 10_000


def explode_range(df: DataFrame, start: str, end: str, output_col: str) -> DataFrame:
    """Repeat each row for every integer between the SQL expressions ``start`` and ``end``, inclusive.

    Long ranges are split into chunks and repartitioned across the cluster before being exploded,
    so a single row can yield any number of rows. Empty ranges and ranges with a null bound yield none.
    """
    chunk_starts = f"IF({start} <= {end}, sequence(bigint({start}), bigint({end}), {CHUNK_ROWS}), NULL)"
    chunks = df.selectExpr("*", f"explode({chunk_starts}) AS _chunk")
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        chunks.repartition(n_partitions)
        .selectExpr(
            "*",
            f"explode(sequence(_chunk, least(_chunk + {CHUNK_ROWS - 1}, {end}))) AS {output_col}",
        )
        .drop("_chunk")
    )


def join_ranges(
    ranges: DataFrame,
    low_col: str,
    high_col: str,
    points: DataFrame,
    point_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join each distinct range to the points that have the same keys and fall within its inclusive bounds.

    Points are deduplicated. Values can be of any orderable type, including strings, which cannot be
    bucketed arithmetically. Sorting points and bounds together gives each point an ``ordinal`` and each
    range its first and last ordinal. This reduces the range join to an equi-join whose cost is proportional
    to the output size. Points below or above all ranges for their keys are filtered out before the sort.
    """
    ranges = materialize(ranges.where(f"{low_col} <= {high_col}"))
    bounds_by_key = aggregate_by_key(
        ranges, keys, f"min({low_col}) AS _lowest", f"max({high_col}) AS _highest"
    )
    candidates = join_skewed(points, bounds_by_key, keys, "inner").where(
        f"{point_col} BETWEEN _lowest AND _highest"
    )
    bounds = ranges.selectExpr(
        "*", f"stack(2, {low_col}, -1, {high_col}, 1) AS ({point_col}, _side)"
    )
    merged = (
        candidates.selectExpr(*keys, point_col, "0 AS _side")
        .distinct()
        .unionByName(bounds, allowMissingColumns=True)
    )
    numbered = materialize(
        with_running_totals(
            merged, [*keys, point_col, "_side"], {"ordinal": "int(_side = 0)"}
        )
    )
    ordinal_ranges = aggregate_by_key(
        numbered.where("_side <> 0"),
        ranges.columns,
        "min(ordinal) + 1 AS _first",
        "max(ordinal) AS _last",
    )
    # Force a sort-merge join: Spark estimates the exploded side at its pre-explode size and might broadcast it.
    return (
        explode_range(ordinal_ranges, "_first", "_last", "ordinal")
        .hint("merge")
        .join(numbered.where("_side = 0").select("ordinal", point_col), "ordinal")
        .select(*ranges.columns, point_col, "ordinal")
    )
