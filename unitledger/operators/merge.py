"""Operators that combine DataFrames: join-based updates, upserts and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def update_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``columns`` overwritten from the matching row of ``updates``, including null values."""
    new_values = updates.selectExpr(
        *keys, "true AS _changed", *[f"{name} AS _new_{name}" for name in columns]
    )
    return target.join(new_values, list(keys), "left").selectExpr(
        *[
            f"IF(_changed, _new_{name}, {name}) AS {name}" if name in columns else name
            for name in target.columns
        ]
    )


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``source`` rows plus the ``target`` rows that have no matching key in ``source``."""
    unmatched = target.join(source.selectExpr(*keys), list(keys), "left_anti")
    return source.unionByName(unmatched)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
