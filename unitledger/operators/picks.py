"""Operators that reduce a DataFrame to one row per key.

These use aggregations rather than window functions: each task partially aggregates its rows before
the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute SQL aggregates such as ``count(*) AS lines``."""
    return df.groupBy(*keys).agg(*[F.expr(expr) for expr in agg_exprs])


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """For each key, return ``columns`` from the row with the smallest value of the SQL expression ``order_by``."""
    first_rows = aggregate_by_key(
        df, keys, f"min_by(struct({', '.join(columns)}), {order_by}) AS _first"
    )
    return first_rows.selectExpr(*keys, "_first.*")


def keep_unique_key_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` for keys that occur exactly once. Duplicate keys are ambiguous and are dropped entirely."""
    key_counts = aggregate_by_key(
        df, keys, "count(*) AS _rows", *[f"min({name}) AS {name}" for name in columns]
    )
    return key_counts.where("_rows = 1").drop("_rows")


def select_distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct values of the SQL expressions ``keys``, excluding nulls, which never match in a join."""
    keys_df = df.selectExpr(*keys)
    return keys_df.where(
        " AND ".join(f"{name} IS NOT NULL" for name in keys_df.columns)
    ).distinct()


def apply_optional_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Filter each named column by a value, a list of values, or a DataFrame's column of the same name.

    Filters set to None are skipped, so optional job parameters can be passed straight through.
    """
    for column, values in filters.items():
        if isinstance(values, DataFrame):
            df = df.join(values.select(column), column, "left_semi")
        elif values is not None:
            df = df.where(F.col(column).isin(values))
    return df
