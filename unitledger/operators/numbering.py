"""Row numbers and running totals that never sort a whole table, or all rows of a key, in a single task.

Rows are range-partitioned into consecutive slices of the sort order. Each slice is numbered independently
and then offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.picks import aggregate_by_key
from unitledger.sources.scratch import materialize

# Each slice in ``rank_by_id`` spans 2**16 consecutive ids, so it holds at most that many rows per key.
ID_SLICE_BITS = 16


def get_max_ids(df: DataFrame, *columns: str) -> list[int]:
    """Return the maximum of each id column, floored at 0. New ids start after this value."""
    return list(
        df.selectExpr(*[f"greatest(max({name}), 0)" for name in columns]).first()
    )


def find_first_id_gap(used_ids: DataFrame, after: int, gap_size: int) -> int:
    """Return the smallest integer >= ``after`` that is followed by ``gap_size`` unused ids.

    ``used_ids`` must have a single column. Ids are grouped into buckets of width ``gap_size``. A large enough gap
    cannot fit between two ids in one bucket, so only each bucket's minimum and maximum are compared.
    """
    higher_ids = used_ids.toDF("id").where(f"id > {after}L")
    if higher_ids.where(f"id <= {after + gap_size}L").isEmpty():
        return after
    buckets = aggregate_by_key(
        higher_ids.selectExpr("id", f"id DIV {gap_size} AS span"),
        ["span"],
        "min(id) AS first_id",
        "max(id) AS last_id",
    )
    next_buckets = buckets.selectExpr("span - 1 AS span", "first_id AS next_id")
    gaps = buckets.join(next_buckets, "span", "left").where(
        f"next_id IS NULL OR next_id - last_id > {gap_size}"
    )
    return gaps.selectExpr("min(last_id)").first()[0]


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named SQL expression in ``value_exprs``."""
    sliced = _assign_range_slices(df, order_by)
    offsets = _build_slice_offsets(sliced, value_exprs)
    window = "PARTITION BY _slice ORDER BY _position ROWS UNBOUNDED PRECEDING"
    totals = [
        f"{offsets[name]} + coalesce(sum({expr}) OVER ({window}), 0) AS {name}"
        for name, expr in value_exprs.items()
    ]
    return sliced.selectExpr("* EXCEPT (_slice, _position)", *totals)


def assign_sequential_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``. The result is deterministic if ``order_by`` is unique."""
    sliced = _assign_range_slices(df, order_by)
    offset = _build_slice_offsets(sliced, {id_col: "1"})[id_col]
    return sliced.withColumn(id_col, F.expr(f"{after}L + {offset} + _position")).drop(
        "_slice", "_position"
    )


def rank_within_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Number the rows of each non-null key from 1, in ascending order with nulls last."""
    return _rank_across_slices(
        _assign_range_slices(df, [*keys, *order_by]), keys, "_position", rank_col
    ).drop("_position")


def rank_by_id(
    df: DataFrame, keys: Sequence[str], id_col: str, rank_col: str
) -> DataFrame:
    """Rank like ``rank_within_key``, ordering by an integer id that is unique per key. Lazy, and needs no sampling."""
    sliced = df.withColumn("_slice", F.expr(f"shiftright({id_col}, {ID_SLICE_BITS})"))
    return _rank_across_slices(sliced, keys, id_col, rank_col)


def _assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's slice id and its position within the slice.

    The result is materialized because the sampled partition bounds differ between runs.
    """
    sorted_df = df.orderBy(*[F.asc_nulls_last(column) for column in order_by])
    position = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) + 1"
    return materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _slice", f"{position} AS _position"
        )
    )


def _build_slice_offsets(
    sliced: DataFrame, value_exprs: Mapping[str, str]
) -> dict[str, str]:
    """Build SQL for each expression's sum over all preceding slices. Collects one row per slice to the driver."""
    totals = {}
    if len(sliced.inputFiles()) > 1:
        sum_exprs = [
            f"coalesce(sum({expr}), 0) AS {name}" for name, expr in value_exprs.items()
        ]
        totals = {
            row["_slice"]: row
            for row in aggregate_by_key(sliced, ["_slice"], *sum_exprs).collect()
        }
    offsets = {}
    for name in value_exprs:
        slice_totals = [
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        ]
        offsets[name] = (
            f"array({', '.join(f'{total}L' for total in accumulate(slice_totals, initial=0))})[_slice]"
        )
    return offsets


def _rank_across_slices(
    sliced: DataFrame, keys: Sequence[str], order_by: str, rank_col: str
) -> DataFrame:
    partition_by = ", ".join(keys)
    offsets = (
        aggregate_by_key(sliced, [*keys, "_slice"], "count(*) AS _rows")
        .selectExpr(
            *keys,
            "_slice",
            f"sum(_rows) OVER (PARTITION BY {partition_by} ORDER BY _slice) - _rows AS _carried",
        )
        .where("_carried > 0")
    )
    rank_in_slice = F.expr(
        f"row_number() OVER (PARTITION BY {partition_by}, _slice ORDER BY {order_by})"
    )
    return (
        sliced.withColumn(rank_col, rank_in_slice)
        .join(offsets, [*keys, "_slice"], "left")
        .withColumn(rank_col, F.expr(f"{rank_col} + coalesce(_carried, 0)"))
        .drop("_slice", "_carried")
    )
