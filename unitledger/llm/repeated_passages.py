"""Exact substring deduplication: remove every repeated passage that a suffix array over the corpus would find.

``prefix_doubling`` ranks suffixes until each is unique or the minimum passage length is reached. Most are pruned
before the first iteration, because a window whose minimizer occurs nowhere else must be unique.
Hashes are used only for pruning and partitioning. Every removed passage is verified byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.llm import prefix_doubling
from unitledger.llm.batches import (
    expand_ranges,
    flatten_to_bytes,
    split_ranges_by_weight,
)
from unitledger.llm.corpus import pack_row, document_key, unpack_row
from unitledger.llm.minimizers import compute_minimizer_runs
from unitledger.llm.prefix_doubling import (
    CACHED_BYTES,
    MAX_STRING_BYTES,
    STRING_START_SQL,
)
from unitledger.operators.joins import join_skewed
from unitledger.operators.picks import aggregate_by_key
from unitledger.session import configure
from unitledger.sources import scratch

MIN_BYTES = 200

# Matches an incomplete UTF-8 sequence at the start or end of a byte string.
_PARTIAL_UTF8_PATTERN = (
    r"^[\x80-\xBF]+|([\xC2-\xF4]|[\xE0-\xF4][\x80-\xBF]|[\xF0-\xF4][\x80-\xBF]{2})\z"
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    **tuning: int,
) -> DataFrame:
    """Add ``spans``, the maximal (start, stop) ranges of repeated UTF-8 bytes, and ``kept``, the remaining bytes.

    A byte is repeated if it belongs to a substring of length ``min_bytes`` that also occurs at another position in
    any document, including overlapping occurrences. All occurrences are removed, so no tie-breaking is needed. Null
    text is treated as empty, text shorter than ``min_bytes`` is unchanged, and long text is never truncated. IDs may
    be null or duplicated; duplicate rows match each other and are all retained with their content removed. Empty
    input produces empty output. ``tuning`` is passed to ``find_repeated_prefixes`` and does not affect the result.
    """
    remaining_bytes = F.array_join(_non_repeated_segments(), "").cast("binary")
    return unpack_row(
        _with_spans(docs, min_bytes, id_col, text_col, tuning).withColumn(
            "kept", remaining_bytes
        ),
        "spans",
        "kept",
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans``, along with any character split by a span boundary."""
    trimmed_segments = F.transform(_non_repeated_segments(), _trim_partial_characters)
    text = F.when(F.size("spans") > 0, F.array_join(trimmed_segments, "")).otherwise(
        F.col("row")[text_col]
    )
    rows = _with_spans(docs, min_bytes, id_col, text_col, {})
    return unpack_row(
        rows.withColumn("row", F.col("row").withField(f"`{text_col}`", text))
    )


def _with_spans(
    docs: DataFrame, min_bytes: int, id_col: str, text_col: str, tuning: dict[str, int]
) -> DataFrame:
    if not 0 < min_bytes <= MAX_STRING_BYTES // 2:
        raise ValueError(
            f"min_bytes must be between 1 and {MAX_STRING_BYTES // 2}, not {min_bytes}"
        )
    spark = configure(docs.sparkSession)
    utf8 = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = pack_row(docs, key=document_key(id_col, text_col), bytes=utf8)
    spans_path = scratch.new_scratch_path(spark)
    with _eager_shuffle_cleanup(spark), scratch.scope(spark):
        segments = _find_candidate_segments(
            rows.select("key", F.xxhash64("key").alias("tag"), "bytes"), min_bytes
        )
        runs = prefix_doubling.find_repeated_prefixes(
            segments.select("position", "bytes"), min_bytes, **tuning
        )
        spans = scratch.materialize_to_parquet(
            _merge_runs_into_spans(runs, segments, min_bytes), spans_path
        )
    return rows.join(spans, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return segments (key, start, bytes, position) that cover each potentially repeated window exactly once.

    ``tag`` is a compact hash of the key. A hash collision only produces extra candidate segments.
    """
    ranges_path = scratch.new_scratch_path(texts.sparkSession)
    with scratch.scope(texts.sparkSession):
        runs = texts.select("tag", "bytes").mapInArrow(
            partial(_extract_minimizers, window),
            "minimizer long, recurring boolean, tag long, start int, windows int",
        )
        runs = scratch.materialize(runs)
        shared_minimizers = aggregate_by_key(
            runs, ["minimizer"], "count(*) + count_if(recurring) > 1 AS shared"
        ).where("shared")
        candidate_runs = join_skewed(
            runs, shared_minimizers, ["minimizer"], "left_semi"
        )
        ranges_expr = (
            "sort_array(collect_set(shiftleft(bigint(start), 32) + windows)) AS ranges"
        )
        ranges = scratch.materialize_to_parquet(
            aggregate_by_key(candidate_runs, ["tag"], ranges_expr), ranges_path
        )
    key_type = texts.schema["key"].dataType.simpleString()
    segments = texts.join(ranges, "tag").mapInArrow(
        partial(_extract_segments, window), f"key {key_type}, start long, bytes binary"
    )
    return scratch.materialize(
        segments.withColumn("position", prefix_doubling.generate_start_position())
    )


def _merge_runs_into_spans(
    runs: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Merge each key's window runs into byte spans. Runs are disjoint, so sorting by start also sorts by stop."""
    segment_offsets = segments.selectExpr("key", "start", "position AS string_start")
    start_expr = "start + position - string_start"
    covered_ranges = aggregate_by_key(
        runs.selectExpr(
            "position", "length", f"{STRING_START_SQL} AS string_start"
        ).join(segment_offsets, "string_start"),
        ["key"],
        f"sort_array(collect_set(struct({start_expr} AS start, {start_expr} + length + {window - 1} AS stop))) AS covered",
    )
    span_starts = (
        "filter(covered, (span, n) -> n = 0 OR span.start > covered[n - 1].stop)"
    )
    span_stops = "filter(covered, (span, n) -> n = size(covered) - 1 OR span.stop < covered[n + 1].start)"
    merge_expr = "(one, other) -> struct(one.start AS start, other.stop AS stop)"
    return covered_ranges.selectExpr(
        "key", f"zip_with({span_starts}, {span_stops}, {merge_expr}) AS spans"
    )


def _non_repeated_segments() -> Column:
    """Return the byte segments outside the spans, cast to strings even though a boundary may split a character."""
    return F.expr("""zip_with(
        array_prepend(spans.stop, 0L),
        array_append(spans.start, bigint(length(bytes))),
        (start, stop) -> string(substr(bytes, start + 1, stop - start)))""")


def _trim_partial_characters(gap: Column) -> Column:
    """Trim incomplete UTF-8 sequences at the byte level, preserving replacement characters in the original text."""
    trimmed = F.regexp_replace(
        F.decode(gap.cast("binary"), "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
    )
    return F.encode(trimmed, "ISO-8859-1").cast("string")


def _extract_minimizers(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tags = batch["tag"].to_numpy()
        rows = np.arange(len(batch))
        windows = pc.binary_length(batch["bytes"]).to_numpy() - window + 1
        for row, start, strings in _iter_segment_chunks(
            batch["bytes"], rows, np.zeros_like(rows), windows, window
        ):
            runs = compute_minimizer_runs(strings, window)
            yield pa.record_batch(
                {
                    "minimizer": runs.minimizer,
                    "recurring": runs.recurring,
                    "tag": tags[row[runs.text]],
                    "start": (start[runs.text] + runs.start).astype(np.int32),
                    "windows": runs.windows.astype(np.int32),
                }
            )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract candidate segments, merging window ranges that are less than ``window`` bytes apart."""
    for batch in batches:
        rows = pc.list_parent_indices(batch["ranges"]).to_numpy()
        starts, windows = np.divmod(batch["ranges"].flatten().to_numpy(), 1 << 32)
        stops = np.maximum.accumulate((rows << 32) + starts + windows) - (rows << 32)
        stops = np.minimum(
            stops, pc.binary_length(batch["bytes"]).to_numpy()[rows] - window + 1
        )
        is_new_segment = (np.diff(rows, prepend=-1) != 0) | (
            starts - np.roll(stops, 1) >= window
        )
        windows = stops[np.roll(is_new_segment, -1)] - starts[is_new_segment]
        for row, start, strings in _iter_segment_chunks(
            batch["bytes"],
            rows[is_new_segment],
            starts[is_new_segment],
            windows,
            window,
        ):
            yield pa.record_batch(
                {"key": batch["key"].take(row), "start": start, "bytes": strings}
            )


def _iter_segment_chunks(
    texts: pa.Array,
    rows: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    window: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield (row, start, bytes) chunks for the window ranges, splitting long ranges into overlapping strings."""
    data, offsets = flatten_to_bytes(texts)
    max_windows = MAX_STRING_BYTES - window + 1
    num_splits = -(-np.maximum(windows, 0) // max_windows)
    split_offsets = expand_ranges(np.zeros_like(num_splits), num_splits) * max_windows
    rows = np.repeat(rows, num_splits)
    starts = np.repeat(starts, num_splits) + split_offsets
    lengths = (
        np.minimum(np.repeat(windows, num_splits) - split_offsets, max_windows)
        + window
        - 1
    )
    for lo, hi in split_ranges_by_weight(lengths, CACHED_BYTES):
        ranges = zip(offsets[rows[lo:hi]] + starts[lo:hi], lengths[lo:hi])
        strings = pa.array(
            [data[start : start + length].tobytes() for start, length in ranges],
            pa.binary(),
        )
        yield rows[lo:hi], starts[lo:hi], strings


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files without waiting for driver GC. This is safe because every step is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
