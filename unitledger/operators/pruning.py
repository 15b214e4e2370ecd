"""Scan pruning: read only the parts of a large table that can contain a given set of keys.

Joining to one day's keys still scans the full history, so the keys are first summarized as a few ranges. The range
predicates are pushed down to the scan, where Spark skips non-matching partitions, row groups and pages. The ranges
cover a superset of the keys, so pruning never affects the results. It works best when ids increase over time.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.joins import occurring_in
from unitledger.operators.picks import select_distinct_keys, aggregate_by_key

MAX_RANGES = 24

# Integer keys are broadcast as a bitmap to avoid shuffling the scanned table. Each bitmap word covers 64 consecutive
# keys, and empty words are omitted. Key sets that need more words than this fall back to a shuffle join.
MAX_BITMAP_WORDS = 1_000_000

# Maximum number of keys, or key spans, collected to the driver.
_MAX_SPANS = 1024

# When there are too many string keys to collect, they are bucketed by prefixes of at most this many bytes.
_PREFIX_BYTES = 24

Key = int | bytes


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, inclusive ranges covering the values of an integer key or the UTF-8 bytes of a string key."""

    bounds: tuple[tuple[Key, Key], ...]
    fits_bitmap: bool = field(default=False, compare=False)

    @staticmethod
    def of(rows: DataFrame, key: str) -> KeyRanges:
        """Build ranges covering the keys in ``rows``, excluding the widest gaps. Scans ``rows`` up to three times."""
        is_string = rows.selectExpr(key).dtypes[0][1] == "string"
        keys_df = select_distinct_keys(
            rows, f"{'binary' if is_string else 'bigint'}({key}) AS key"
        )
        spans = [
            (value, value) for (value,) in keys_df.orderBy("key").take(_MAX_SPANS + 1)
        ]
        size = len(spans)
        if size > _MAX_SPANS:
            if is_string:
                spans_df = keys_df.selectExpr("key AS low", "key AS high")
                bucket_expr = f"left(low, {_choose_prefix_length(keys_df)})"
            else:
                spans_df = _aggregate_by_bitmap_word(
                    rows, key, "min(key) AS low", "max(key) AS high"
                )
                bucket_expr = f"low DIV {(rows.selectExpr(f'max({key})').first()[0] - spans[0][0]) // _MAX_SPANS + 1}"
            spans_df = spans_df.selectExpr("low", "high", f"{bucket_expr} AS cell")
            buckets = aggregate_by_key(
                spans_df,
                ["cell"],
                "min(low) AS low",
                "max(high) AS high",
                "count(*) AS size",
            ).collect()
            spans, size = sorted((row.low, row.high) for row in buckets), sum(
                row.size for row in buckets
            )
        indices_by_gap = sorted(
            range(1, len(spans)),
            key=lambda i: _key_to_ordinal(spans[i - 1][1])
            - _key_to_ordinal(spans[i][0]),
        )
        split_points = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(spans)})
        bounds = tuple(
            (spans[start][0], spans[stop - 1][1])
            for start, stop in pairwise(split_points)
        )
        return KeyRanges(bounds, fits_bitmap=not is_string and size <= MAX_BITMAP_WORDS)

    @staticmethod
    def spanning(rows: DataFrame, low_col: str, high_col: str) -> KeyRanges:
        """Build ranges covering every row's interval from ``low_col`` to ``high_col``.

        Intervals that are empty or have a null bound are ignored.
        """
        spans = rows.where(f"{low_col} <= {high_col}")
        start_ranges = KeyRanges.of(spans, low_col).bounds
        if not start_ranges:
            return KeyRanges(())
        end_expr = f"{'bigint' if isinstance(start_ranges[0][0], int) else 'binary'}({high_col})"
        max_ends = spans.selectExpr(
            *[
                f"max({end_expr}) FILTER (WHERE {_range_predicate(low_col, *interval)})"
                for interval in start_ranges
            ]
        ).first()
        bounds: list[tuple[Key, Key]] = []
        for (start, _), end in zip(start_ranges, max_ends):
            if bounds and start <= bounds[-1][1]:
                bounds[-1] = (bounds[-1][0], max(end, bounds[-1][1]))
            else:
                bounds.append((start, end))
        return KeyRanges(tuple(bounds))

    def prune(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the rows where any of ``keys`` falls in a range. If there are no ranges, nothing is scanned."""
        return rows.where(
            " OR ".join(
                _range_predicate(key, *interval)
                for key in keys
                for interval in self.bounds
            )
            or "false"
        )

    def look_up(self, rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` occurs in ``wanted``, which must be the table these ranges were built from."""
        pruned = self.prune(rows, key)
        if not self.fits_bitmap:
            return occurring_in(pruned, wanted, key).select(rows.columns)
        bitmap = _aggregate_by_bitmap_word(
            wanted, key, "bit_or(shiftleft(1L, int(key & 63))) AS _bits"
        )
        is_bit_set = f"shiftright(bigint({key}), 6) = _word AND bit_get(_bits, int({key} & 63)) = 1"
        return pruned.join(F.broadcast(bitmap), F.expr(is_bit_set), "left_semi")

    def narrow(self, rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
        """Return a superset of the ``look_up`` result, filtered as far as possible without shuffling ``rows``."""
        return (
            self.look_up(rows, wanted, key)
            if self.fits_bitmap
            else self.prune(rows, key)
        )


def looked_up(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in the materialized table ``wanted``, using a pruned scan."""
    return KeyRanges.of(wanted, key).look_up(rows, wanted, key)


def _aggregate_by_bitmap_word(rows: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Compute SQL aggregates of ``key`` for each non-empty bitmap ``_word`` of 64 consecutive integers."""
    keys_df = rows.selectExpr(f"bigint({key}) AS key").where("key IS NOT NULL")
    return aggregate_by_key(
        keys_df.selectExpr("key", "shiftright(key, 6) AS _word"), ["_word"], *agg_exprs
    )


def _choose_prefix_length(keys_df: DataFrame) -> int:
    """Return the longest prefix length, in bytes, that yields at most ``_MAX_SPANS`` distinct prefixes."""
    prefixes = keys_df.selectExpr(
        "key", f"explode(sequence(0, {_PREFIX_BYTES})) AS bytes"
    )
    prefix_counts = aggregate_by_key(
        prefixes, ["bytes"], "count(DISTINCT left(key, bytes)) AS prefixes"
    )
    return (
        prefix_counts.where(f"prefixes <= {_MAX_SPANS}")
        .selectExpr("max(bytes)")
        .first()[0]
    )


def _key_to_ordinal(key: Key) -> int:
    """Map a key to an order-preserving integer, used to measure gaps between keys."""
    return (
        key
        if isinstance(key, int)
        else int.from_bytes(key[:_PREFIX_BYTES].ljust(_PREFIX_BYTES, b"\0"))
    )


def _range_predicate(key: str, low: Key, high: Key) -> str:
    return f"{key} >= {_to_sql_literal(low)} AND {key} <= {_to_sql_literal(high)}"


def _to_sql_literal(key: Key) -> str:
    return f"{key}L" if isinstance(key, int) else f"string(X'{key.hex()}')"
