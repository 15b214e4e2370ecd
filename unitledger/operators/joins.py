"""Joins on skewed keys, and string predicates rewritten as equi-joins to avoid Cartesian products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.picks import select_distinct_keys, aggregate_by_key

_GRAM_LENGTH = 3
_UNLIMITED_PARTITIONS = 2**31 - 1


def join_skewed(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to the result of an aggregation or join on the same keys.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle.
    ``right`` is already partitioned by the join keys, so Spark would otherwise reuse that partitioning
    and process the hot key in a single task.
    """
    return rows.join(reset_partitioning(right), list(keys), how)


def reset_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the partitioning of ``rows`` from the planner, so a join shuffles or broadcasts it to suit the other side."""
    return rows.coalesce(_UNLIMITED_PARTITIONS)


def occurring_in(rows: DataFrame, others: DataFrame, *keys: str) -> DataFrame:
    """Semi-join ``rows`` to ``others`` on ``keys``. Either side may be skewed."""
    return join_skewed(rows, select_distinct_keys(others, *keys), keys, "left_semi")


def flag_matches(rows: DataFrame, distinct_keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking the rows that match ``distinct_keys`` on all of its columns."""
    flagged = join_skewed(
        rows,
        distinct_keys.selectExpr("*", f"true AS {flag_col}"),
        distinct_keys.columns,
    )
    return flagged.withColumn(flag_col, F.expr(f"{flag_col} IS NOT NULL"))


def join_prefixes(
    rows: DataFrame,
    text_col: str,
    prefixes: DataFrame,
    prefix_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Join ``rows`` to ``prefixes`` where the keys match and ``text_col`` starts with ``prefix_col``.

    Candidate prefixes are generated only for the lengths that occur in ``prefixes`` for the same keys.
    """
    lengths = aggregate_by_key(
        prefixes, keys, f"collect_set(length({prefix_col})) AS _lengths"
    )
    candidates = (
        join_skewed(rows, lengths, keys, "inner")
        .selectExpr("*", "explode(_lengths) AS _length")
        .where(f"_length <= length({text_col})")
        .withColumn(prefix_col, F.expr(f"left({text_col}, _length)"))
        .drop("_lengths", "_length")
    )
    return join_skewed(candidates, prefixes, [*keys, prefix_col], "inner")


def join_substrings(
    rows: DataFrame, text_col: str, substrings: DataFrame, substring_col: str
) -> DataFrame:
    """Join ``rows`` to ``substrings`` where ``text_col`` contains ``substring_col`` as a literal substring.

    A substring is compared in full only if its leading n-gram occurs in the text.
    """
    return (
        rows.selectExpr("*", f"explode(sequence(1, length({text_col}))) AS _start")
        .selectExpr(
            "*",
            f"explode(sequence(0, least(length({text_col}) - _start + 1, {_GRAM_LENGTH}))) AS _length",
        )
        .selectExpr("*", f"substr({text_col}, _start, _length) AS _gram")
        .join(
            substrings.selectExpr(
                "*", f"left({substring_col}, {_GRAM_LENGTH}) AS _gram"
            ),
            "_gram",
        )
        .where(f"_start > 0 AND _start = instr({text_col}, {substring_col})")
        .drop("_start", "_length", "_gram")
    )
