"""Distributed suffix ranking over a collection of strings using prefix doubling.

The rank of a position is the minimum position whose suffix starts with the same h bytes. Each iteration pairs a
position's rank with the rank h bytes ahead, sorts the positions by rank pair and re-ranks them, which doubles h.
A position with a unique rank cannot match another in later iterations, so it is pruned.

Within a repeated passage, consecutive positions have consecutive ranks. Rows are therefore run-length encoded as
(position, rank, length), and the cost of an iteration scales with the number of passages rather than bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import (
    byte_slices,
    iter_text_chunks,
    expand_ranges,
    flatten_to_bytes,
)
from unitledger.llm.minimizers import compute_minimizer_runs
from unitledger.operators.joins import join_skewed
from unitledger.operators.picks import aggregate_by_key
from unitledger.sources.scratch import materialize_for_join, materialize

# The low bits of a position hold the byte offset within its string; the high bits hold the string ID.
OFFSET_BITS = 16
MAX_STRING_BYTES = (1 << OFFSET_BITS) - 1
STRING_START_SQL = f"shiftleft(shiftright(position, {OFFSET_BITS}), {OFFSET_BITS})"

# Prefix length and target positions per bucket for the initial ranking. Neither affects the result.
INITIAL_PREFIX_BYTES = 50
BUCKET_POSITIONS = 1 << 15

# Chunk size that keeps intermediate arrays in the CPU cache.
CACHED_BYTES = 1 << 18

_SKEWED_BUCKET_FACTOR = 8
_CELL_BITS = 10
_STRING_BITS_PER_TASK = 26

_RUN_COLS = ["position", "rank", "length"]
_CELL_KEY_COLS = ["cell", "gap"]


def generate_start_position() -> Column:
    """Generate a unique start position per string. Materialize it before use, as it depends on the partitioning."""
    row_index = f"monotonically_increasing_id() & {(1 << 33) - 1}"
    checked_index = f"IF({row_index} < {1 << _STRING_BITS_PER_TASK}, {row_index}, raise_error('Too many strings in one task'))"
    return F.expr(
        f"(spark_partition_id() * {1 << _STRING_BITS_PER_TASK}L + {checked_index}) * {1 << OFFSET_BITS}"
    )


def find_repeated_prefixes(
    strings: DataFrame,
    depth: int,
    first_bytes: int = INITIAL_PREFIX_BYTES,
    bucket_positions: int = BUCKET_POSITIONS,
) -> DataFrame:
    """Return the maximal runs (position, length) of positions whose ``depth``-byte prefix also occurs elsewhere.

    ``strings`` must be materialized, with a ``bytes`` column of at most ``MAX_STRING_BYTES`` per row and a
    ``position`` column from ``generate_start_position``.
    """
    prefix_length = min(depth, first_bytes)
    runs = _compute_initial_ranks(strings, prefix_length, bucket_positions)
    while prefix_length < depth:
        offset = min(prefix_length, depth - prefix_length)
        pairs = materialize(_paired(runs, offset))
        if pairs.isEmpty():
            return pairs.select("position", "length")
        runs = _rerank_pairs(pairs)
        prefix_length = prefix_length + offset
    return _map_in_position_order(
        runs,
        lambda pos, _, length: _coalesce_runs(pos, pos, length)[1:],
        ["position", "length"],
    )


def _paired(runs: DataFrame, offset: int) -> DataFrame:
    """Pair each rank with the rank ``offset`` bytes ahead, where both exist. ``gap`` is the second minus the first."""

    def pair_ranks(
        position: np.ndarray, rank: np.ndarray, length: np.ndarray
    ) -> list[np.ndarray]:
        position, rank, length = _coalesce_runs(position, rank, length)
        start = np.union1d(position, position - offset)
        stop = position + length
        shift = rank - position
        left_idx, right_idx = (
            np.searchsorted(position, pos, "right") - 1
            for pos in (start, start + offset)
        )
        length = np.minimum(stop[left_idx], stop[right_idx] - offset) - start
        pairs = (
            start,
            start + shift[left_idx],
            offset + shift[right_idx] - shift[left_idx],
            length,
        )
        return [values[(left_idx >= 0) & (length > 0)] for values in pairs]

    return _map_in_position_order(
        runs, pair_ranks, ["position", "rank", "gap", "length"]
    )


def _rerank_pairs(pairs: DataFrame) -> DataFrame:
    """Sort runs by rank pair and assign each shared pair its minimum position as the new rank.

    Runs are split into cells of consecutive ranks, which bounds the distinct intervals per cell regardless of their
    frequency. A sort-merge join with the per-cell aggregates replaces a window function so that Spark can split
    skewed keys.
    """
    cell_expr = f"explode(sequence(shiftright(rank, {_CELL_BITS}), shiftright(rank + length - 1, {_CELL_BITS}))) AS cell"
    cell_runs = pairs.selectExpr("*", cell_expr).selectExpr(
        *_CELL_KEY_COLS,
        "position - rank AS shift",
        f"greatest(rank, shiftleft(cell, {_CELL_BITS})) AS low",
        f"least(rank + length, shiftleft(cell + 1, {_CELL_BITS})) AS high",
    )
    return (
        join_skewed(
            cell_runs.hint("merge"),
            _find_shared_pairs(cell_runs),
            _CELL_KEY_COLS,
            "inner",
        )
        .where("low < first + length AND first < high")
        .selectExpr(
            "greatest(low, first) + shift AS position",
            "greatest(low, first) + lowest AS rank",
            "least(high, first + length) - greatest(low, first) AS length",
        )
    )


def _find_shared_pairs(cell_runs: DataFrame) -> DataFrame:
    """Return each cell's runs (first, length) of non-unique ranks, with their minimum shift as ``lowest``."""
    intervals = aggregate_by_key(
        cell_runs,
        [*_CELL_KEY_COLS, "low", "high"],
        "min(shift) AS shift",
        "count(*) AS copies",
    )
    intervals_by_cell = aggregate_by_key(
        intervals,
        _CELL_KEY_COLS,
        "collect_list(struct(low, high, shift, copies)) AS members",
    )
    cut_index_expr = "explode(sequence(int(array_position(cuts, low)), int(array_position(cuts, high)) - 1)) AS n"
    subintervals = (
        intervals_by_cell.selectExpr(
            "*", "sort_array(array_union(members.low, members.high)) AS cuts"
        )
        .selectExpr(*_CELL_KEY_COLS, "cuts", "inline(members)")
        .selectExpr("*", cut_index_expr)
        .selectExpr(
            *_CELL_KEY_COLS,
            "cuts[n - 1] AS first",
            "cuts[n] - cuts[n - 1] AS length",
            "shift",
            "copies",
        )
    )
    counts = aggregate_by_key(
        subintervals,
        [*_CELL_KEY_COLS, "first", "length"],
        "min(shift) AS lowest",
        "sum(copies) AS copies",
    )
    return _merge_adjacent_runs(counts.where("copies > 1"), [*_CELL_KEY_COLS, "lowest"])


def _merge_adjacent_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge contiguous runs (first, length) that have the same key."""
    running_total = f"sum(length) OVER (PARTITION BY {', '.join(keys)} ORDER BY first ROWS UNBOUNDED PRECEDING)"
    islands = runs.selectExpr("*", f"first + length - {running_total} AS chain")
    return aggregate_by_key(
        islands, [*keys, "chain"], "min(first) AS first", "sum(length) AS length"
    ).drop("chain")


def _map_in_position_order(
    runs: DataFrame, func: Callable[..., Sequence[np.ndarray]], columns: list[str]
) -> DataFrame:
    """Apply ``func`` to batches of runs sorted by position, never splitting a string across calls."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack([pending, [batch[name].to_numpy() for name in _RUN_COLS]])
            complete, pending = np.hsplit(
                rows, [np.searchsorted(rows[0], rows[0, -1] & ~MAX_STRING_BYTES)]
            )
            yield pa.record_batch(list(func(*complete)), columns)
        yield pa.record_batch(list(func(*pending)), columns)

    sorted_runs = runs.repartition(F.expr(STRING_START_SQL)).sortWithinPartitions(
        "position"
    )
    return sorted_runs.mapInArrow(
        map_batches, ", ".join(f"{name} long" for name in columns)
    )


def _coalesce_runs(
    position: np.ndarray, rank: np.ndarray, length: np.ndarray
) -> list[np.ndarray]:
    """Merge consecutive runs that are contiguous in both position and rank."""
    start_idx = np.flatnonzero(
        (position != np.roll(position + length, 1))
        | (rank != np.roll(rank + length, 1))
    )
    return [position[start_idx], rank[start_idx], np.add.reduceat(length, start_idx)]


def _compute_initial_ranks(
    strings: DataFrame, width: int, bucket_positions: int
) -> DataFrame:
    """Rank all positions by their ``width``-byte prefix.

    Equal prefixes have the same minimizer and therefore the same bucket. Adjacent positions usually share a minimizer
    too, and are shuffled together as one piece.
    """
    buckets = (
        strings.selectExpr("coalesce(sum(length(bytes)), 0)").first()[0]
        // bucket_positions
        + 1
    )
    split_fn = partial(_split_by_minimizer, width, buckets)
    bucket_sizes = strings.mapInArrow(
        partial(split_fn, False), "bucket long, windows long"
    )
    bucket_sizes = aggregate_by_key(bucket_sizes, ["bucket"], "sum(windows) AS windows")
    skewed_buckets = materialize_for_join(
        bucket_sizes.where(
            f"windows > {_SKEWED_BUCKET_FACTOR * bucket_positions}"
        ).select("bucket")
    )

    pieces = strings.mapInArrow(
        partial(split_fn, True), "bucket long, position long, bytes binary"
    )
    ranked = pieces.join(skewed_buckets, "bucket", "left_anti").groupBy("bucket")
    ranked = ranked.applyInArrow(
        lambda bucket: _rank_bucket(width, bucket),
        "position long, rank long, length long",
    )
    if skewed_buckets.isEmpty():
        return ranked
    return ranked.union(
        _rank_crowds(
            materialize(
                pieces.join(skewed_buckets, "bucket", "left_semi").drop("bucket")
            ),
            width,
        )
    )


def _rank_crowds(pieces: DataFrame, width: int) -> DataFrame:
    """Rank buckets too large for one task by deduplicating their pieces and distributing the prefixes across tasks."""
    distinct_pieces = materialize(
        aggregate_by_key(
            pieces, ["bytes"], "min(position) AS origin", "count(*) AS copies"
        )
    )
    prefixes = distinct_pieces.selectExpr(
        "*", f"explode(sequence(0, length(bytes) - {width})) AS first"
    ).selectExpr(
        "origin", "copies", "first", f"substr(bytes, first + 1, {width}) AS prefix"
    )
    prefix_ranks = aggregate_by_key(
        prefixes, ["prefix"], "min(origin + first) AS rank", "sum(copies) > 1 AS shared"
    )
    # Force a sort-merge join: Spark estimates the prefixes' size from the pre-explode rows and would broadcast them.
    ranked = join_skewed(
        prefixes.hint("merge"), prefix_ranks.where("shared"), ["prefix"], "inner"
    )
    runs = _merge_adjacent_runs(
        ranked.selectExpr("*", "rank - first AS shift", "1 AS length"),
        ["origin", "shift"],
    )
    return join_skewed(
        pieces, runs.join(distinct_pieces, "origin"), ["bytes"], "inner"
    ).selectExpr("position + first AS position", "first + shift AS rank", "length")


def _split_by_minimizer(
    width: int, buckets: int, with_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions = batch["position"].to_numpy()
        for chunk_start, strings in iter_text_chunks(batch["bytes"], CACHED_BYTES):
            runs = compute_minimizer_runs(strings, width)
            columns = {"windows": runs.windows}
            if with_bytes:
                data, offsets = flatten_to_bytes(strings)
                columns = {
                    "position": positions[chunk_start + runs.text] + runs.start,
                    "bytes": byte_slices(
                        data, offsets[runs.text] + runs.start, runs.windows + width - 1
                    ),
                }
            yield pa.record_batch({"bucket": runs.minimizer % buckets, **columns})


def _rank_bucket(width: int, pieces: pa.Table) -> pa.Table:
    encoded_pieces = pieces["bytes"].combine_chunks().dictionary_encode()
    data, offsets = flatten_to_bytes(encoded_pieces.dictionary)
    windows = np.diff(offsets) - width + 1
    prefixes = sliding_window_view(data, width)[expand_ranges(offsets[:-1], windows)]
    encoded_prefixes = pa.Array.from_buffers(
        pa.binary(width), len(prefixes), [None, pa.py_buffer(prefixes)]
    ).dictionary_encode()

    piece_ids = encoded_pieces.indices.to_numpy()
    prefix_ids = encoded_prefixes.indices.to_numpy()[
        expand_ranges((np.cumsum(windows) - windows)[piece_ids], windows[piece_ids])
    ]
    position = expand_ranges(pieces["position"].to_numpy(), windows[piece_ids])
    min_position = np.full(len(encoded_prefixes.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_position, prefix_ids, position)
    is_shared = np.bincount(prefix_ids)[prefix_ids] > 1
    return pa.table(
        _coalesce_runs(
            position[is_shared],
            min_position[prefix_ids[is_shared]],
            np.ones(is_shared.sum(), np.int64),
        ),
        _RUN_COLS,
    )
