"""Helpers for composing line attributes.

Each ``with_`` function adds columns to a DataFrame of lines and never adds or drops rows.
A plan requests the attributes it uses; their dependencies are resolved automatically and joined only once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from unitledger.sources.tables import Tables

Attribute = Callable[[DataFrame, Tables], DataFrame]


def enrich(lines: DataFrame, t: Tables, *attributes: Attribute) -> DataFrame:
    """Add attributes in order. List those that shuffle first, so they run while the rows are still narrow."""
    for add_attribute in attributes:
        lines = add_attribute(lines, t)
    return lines


def attribute(
    column: str, needs: tuple[Attribute, ...] = ()
) -> Callable[[Attribute], Attribute]:
    """Declare an attribute's dependencies. A DataFrame that already has ``column`` is returned unchanged."""

    def decorator(func: Attribute) -> Attribute:
        @wraps(func)
        def wrapper(lines: DataFrame, t: Tables) -> DataFrame:
            return (
                lines if column in lines.columns else func(enrich(lines, t, *needs), t)
            )

        return wrapper

    return decorator
