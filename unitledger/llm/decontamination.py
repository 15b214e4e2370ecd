"""Detect benchmark passages in training texts using a q-gram filter, verified by banded alignment.

By the q-gram lemma, a passage of ``m`` characters that occurs in a text with at most ``k`` edits shares at least
``m - q + 1 - k * q`` q-grams with it, all on ``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in
diagonal bands that overlap by ``k``. A passage is aligned only within bands where it reaches this threshold.
The filter has no false negatives.

The benchmark is indexed in blocks of bounded size, and each corpus scan handles up to ``BLOCKS_PER_SCAN`` blocks.
The corpus is not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unitledger.llm.batches import (
    iter_text_chunks,
    expand_ranges,
    group_batches_by_size,
    split_ranges_by_weight,
)
from unitledger.llm.corpus import drop_documents, select_keyed_texts, sanitize_text
from unitledger.operators.joins import join_skewed
from unitledger.operators.merge import union_all
from unitledger.operators.numbering import with_running_totals
from unitledger.session import configure
from unitledger.sources.scratch import materialize_for_join, materialize

# Target size of a benchmark block in characters. A block may exceed it by less than one item.
BLOCK_CHARS = 2_000_000

# Maximum number of benchmark blocks broadcast together. Does not affect results.
BLOCKS_PER_SCAN = 32

_HELD_BYTES = 64 << 20
_CHUNK_BYTES = 1 << 20
_HITS_AT_ONCE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 1 << 13
_ROW_BATCH_SIZE = 16
_BAND_STEP = 16
_BLANK, _GAP = ord(" "), 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeakRule:
    """Match criteria: a text leaks an item if it contains one of its passages within ``error_rate`` edits per character.

    Passages are ``passage_chars`` long (about a dozen words by default) and start at every character. A ``stride``
    above 1 searches only passages that start at its multiples or end the item, so it can miss an edited excerpt
    between them. A shorter item is treated as a single passage. ``q`` only affects performance.
    """

    passage_chars: int = 64
    stride: int = 1
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not (
            1 <= self.q <= 8
            and 1 <= self.stride <= self.passage_chars
            and 0 <= self.error_rate < 0.5
        ):
            raise ValueError(
                "A rule needs q from 1 to 8, a stride within a passage and an error rate below 0.5."
            )

    def edit_budget(self, item_chars: int) -> int:
        """Return the maximum edit distance per passage for an item of the given length."""
        return int(min(item_chars, self.passage_chars) * self.error_rate)

    def gram_length(self, item_chars: int) -> int:
        """Return the largest q, up to ``self.q``, for which the q-gram lemma guarantees a shared q-gram."""
        return min(
            self.q,
            min(item_chars, self.passage_chars) // (self.edit_budget(item_chars) + 1),
        )

    def passage_starts(self, item_chars: int) -> list[int]:
        """Return the passage start offsets for an item of the given length."""
        last_start = max(item_chars - self.passage_chars, 0)
        return [*range(0, last_start, self.stride), last_start]


class _NormalizedTexts:
    """Texts normalized to lowercase, single-spaced words and concatenated with a gap that no match can span."""

    def __init__(self, texts: Sequence[str], gap: int):
        raw_codes = np.frombuffer(
            "".join(f" {text} {' ' * gap}" for text in texts).encode("utf-32-le"),
            np.uint32,
        )
        char_map = np.bincount(raw_codes).astype(np.uint32)
        distinct_codes = np.flatnonzero(char_map)
        char_map[distinct_codes] = [
            ord(char.lower()[0]) if char.isalnum() else _BLANK
            for char in map(chr, distinct_codes)
        ]
        codes = char_map[raw_codes]
        self.raw_lengths = np.array([len(text) for text in texts], np.int64)
        raw_ends = np.cumsum(self.raw_lengths + 2 + gap)
        codes[raw_ends[:, None] - np.arange(1, gap + 1)] = _GAP
        non_blank = codes != _BLANK
        self.origin = np.flatnonzero(non_blank | np.roll(non_blank, 1))
        self.codes = codes[self.origin]
        self.starts = np.searchsorted(
            self.origin, raw_ends - self.raw_lengths - 2 - gap
        )
        self.lengths = np.searchsorted(self.origin, raw_ends - gap) - self.starts

    def gram_hashes(self, q: int, bits: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only inflate the counts, so they cause no false negatives."""
        low_bytes = np.append(self.codes.astype(np.uint8), np.zeros(8, np.uint8))
        hashes = np.ndarray(len(self.codes), "<u8", low_bytes, strides=1) & np.uint64(
            (1 << 8 * q) - 1
        )
        hashes *= _HASH_MULTIPLIER
        hashes >>= np.uint64(64 - bits)
        return hashes.view(np.int64)

    def raw_positions(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map normalized positions back to offsets in the original texts."""
        raw_offsets = (
            self.origin.take(positions, mode="clip")
            - self.origin[self.starts[text]]
            - 1
        )
        return raw_offsets.clip(0, self.raw_lengths[text])


def _distinct_passages(
    items: _NormalizedTexts, item: int, rule: LeakRule
) -> np.ndarray:
    """Return the first start offset and the occurrence count of each distinct passage in an item."""
    codes = items.codes[items.starts[item] :][: items.lengths[item]].tobytes()
    passages = {}
    for start in rule.passage_starts(int(items.lengths[item])):
        passages.setdefault(
            codes[4 * start : 4 * (start + rule.passage_chars)], [start, 0]
        )[1] += 1
    return np.array(list(passages.values()))


class _PassageIndex:
    """Inverted q-gram index over the distinct passages of items that use the same q."""

    def __init__(
        self, items: _NormalizedTexts, item_indices: list[int], q: int, rule: LeakRule
    ):
        self.codes, self.q = items.codes, q
        lengths = items.lengths[item_indices].tolist()
        passages = [_distinct_passages(items, item, rule) for item in item_indices]
        item_metadata = [
            item_indices,
            np.minimum(lengths, rule.passage_chars),
            list(map(rule.edit_budget, lengths)),
        ]
        self.item, self.length, self.budget = np.repeat(
            item_metadata, list(map(len, passages)), axis=1
        )
        offsets, self.copies = np.concatenate(passages).T
        self.start = items.starts[self.item] + offsets
        self.last_gram = self.start + self.length - q
        self.needed = self.length - q + 1 - self.budget * q
        self.overlap, self.longest, self.fewest = (
            self.budget.max(),
            self.length.max(),
            self.needed.min(),
        )

        first_new_gram = np.maximum(self.start, np.append(0, self.last_gram[:-1] + 1))
        positions = expand_ranges(first_new_gram, self.last_gram + 1 - first_new_gram)
        self.bits = min(len(positions).bit_length() + 4, 23)
        hashes = items.gram_hashes(q, self.bits)[positions]
        self.postings = positions[np.argsort(hashes)]
        self.sizes = np.bincount(hashes, minlength=1 << self.bits).astype(np.int32)
        self.first_posting = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.occurs = self.sizes > 0

    def matches(self, texts: _NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield batches of (item, passage start, copies, match start, match end, edits) within the edit budget."""
        hashes = texts.gram_hashes(self.q, self.bits)
        text_positions = np.flatnonzero(self.occurs[hashes])
        hashes = hashes[text_positions]
        sizes = self.sizes[hashes]
        for start, stop in split_ranges_by_weight(sizes, _HITS_AT_ONCE):
            chunk = slice(
                start,
                np.searchsorted(
                    text_positions,
                    text_positions[stop - 1] + self.longest + self.overlap,
                ),
            )
            item_positions = self.postings[
                expand_ranges(self.first_posting[hashes[chunk]], sizes[chunk])
            ]
            bands, passages = self._regions(
                np.repeat(text_positions[chunk], sizes[chunk]) - item_positions,
                item_positions,
            )
            for offset in range(0, len(bands), _ALIGNMENT_BATCH_SIZE):
                batch = slice(offset, offset + _ALIGNMENT_BATCH_SIZE)
                yield self._align(texts.codes, bands[batch], passages[batch])

    def _regions(
        self, diagonals: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (band, passage) pairs whose shared q-gram count meets the lemma's threshold."""
        width = len(self.codes)
        hits = diagonals // _BAND_STEP * width + item_positions
        hits = np.sort(
            np.concatenate([hits, hits[diagonals % _BAND_STEP < self.overlap] - width])
        )
        lookahead = hits[self.fewest - 1 :]
        bands, positions = np.divmod(
            hits[
                np.flatnonzero(
                    lookahead - hits[: len(lookahead)] <= self.longest - self.q
                )
            ],
            width,
        )

        start = np.searchsorted(self.last_gram, positions)
        stop = np.searchsorted(self.start, positions, "right")
        # Adjacent hits cover mostly the same passages, so skip those already covered by the previous hit.
        np.maximum(start[1:], stop[:-1], out=start[1:], where=bands[1:] == bands[:-1])
        bands = np.repeat(bands, stop - start)
        passages = expand_ranges(start, stop - start)

        first_hit = np.searchsorted(hits, bands * width + self.start[passages])
        hit_counts = (
            np.searchsorted(hits, bands * width + self.last_gram[passages], "right")
            - first_hit
        )
        is_candidate = hit_counts >= self.needed[passages]
        return bands[is_candidate], passages[is_candidate]

    def _align(
        self, text: np.ndarray, bands: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Run banded semi-global alignment of each passage against the text and keep matches within the edit budget.

        The minimum cost in a band never decreases between rows, so a candidate is pruned once it exceeds the budget.
        """
        band_width = _BAND_STEP + self.overlap
        text_start = bands * _BAND_STEP + self.start[passages]
        cost = np.zeros(
            (band_width, len(bands)), np.min_scalar_type(self.longest + band_width)
        )
        # Build up runs of insertions in power-of-two steps, enough to cover the largest edit budget.
        insertion_steps = [
            1 << power for power in range(int(self.overlap).bit_length())
        ]
        for offset in range(0, self.longest, _ROW_BATCH_SIZE):
            start = self.start[passages] + offset
            remaining = self.length[passages] - offset
            # Out-of-range indices on either side resolve to the trailing gap.
            window = text[
                (
                    text_start
                    + offset
                    + np.arange(_ROW_BATCH_SIZE + band_width)[:, None]
                ).clip(-1, len(text) - 1)
            ]
            min_remaining = remaining.min(initial=_ROW_BATCH_SIZE)
            for row in range(min(remaining.max(initial=0), _ROW_BATCH_SIZE)):
                mismatch = window[row : row + band_width] != self.codes.take(
                    start + row, mode="clip"
                )
                next_cost = cost + mismatch.view(np.uint8)
                np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
                for step in insertion_steps:
                    np.minimum(
                        next_cost[step:], next_cost[:-step] + step, out=next_cost[step:]
                    )
                cost = (
                    next_cost
                    if row < min_remaining
                    else np.where(row < remaining, next_cost, cost)
                )
            in_budget = cost.min(axis=0) <= self.budget[passages]
            cost, text_start, passages = (
                cost.compress(in_budget, axis=1),
                text_start[in_budget],
                passages[in_budget],
            )
        match_start = text_start + cost.argmin(axis=0)
        edits = cost.min(axis=0)
        item, start, copies, length = (
            values[passages]
            for values in (self.item, self.start, self.copies, self.length)
        )
        return np.column_stack(
            [item, start, copies, match_start, match_start + length, edits]
        )


class LeakFinder:
    """Searches chunks of texts for a block of benchmark items."""

    def __init__(self, items: Sequence[str], rule: LeakRule):
        self.gap = rule.edit_budget(rule.passage_chars) + 1
        normalized = _NormalizedTexts(items, self.gap)
        self.passages = np.array(
            [len(rule.passage_starts(length)) for length in normalized.lengths.tolist()]
        )
        items_by_q = defaultdict(list)
        for item, length in enumerate(normalized.lengths.tolist()):
            if length > 1:
                items_by_q[rule.gram_length(length)].append(item)
        self.indexes = [
            _PassageIndex(normalized, item_indices, q, rule)
            for q, item_indices in items_by_q.items()
        ]

    def leaks(self, texts: Sequence[str]) -> pa.Table:
        """Return one row per matching (text, item) pair: both indices, then start, end, edits and coverage."""
        normalized = _NormalizedTexts(texts, self.gap)

        def aggregate_by_passage(
            matches: list[np.ndarray], *partial_results: pa.Table
        ) -> pa.Table:
            item, passage, copies, start, end, edits = np.concatenate(
                [np.empty((0, 6), np.int64), *matches]
            ).T
            text = np.searchsorted(normalized.starts, end) - 1
            spans = {
                "start": normalized.raw_positions(text, start),
                "end": normalized.raw_positions(text, end),
            }
            keys = {"text": text, "item": item, "passage": passage}
            rows = pa.table({**keys, **spans, "edits": edits, "copies": copies})
            return _aggregate_matches(
                pa.concat_tables([rows, *partial_results]), list(keys), "max"
            )

        # Repetitive text can match a passage at many positions, so aggregate the matches incrementally.
        passages, pending = aggregate_by_passage([]), []
        for rows in (
            rows for index in self.indexes for rows in index.matches(normalized)
        ):
            pending.append(rows)
            if sum(map(len, pending)) > max(_HITS_AT_ONCE, len(passages)):
                passages = aggregate_by_passage(pending, passages)
                pending = []
        pairs = _aggregate_matches(
            aggregate_by_passage(pending, passages), ["text", "item"], "sum"
        )
        coverage = pairs["copies"].to_numpy() / self.passages[pairs["item"].to_numpy()]
        return pairs.drop_columns("copies").append_column(
            "coverage", pa.array(coverage)
        )


def _aggregate_matches(matches: pa.Table, keys: list[str], copies: str) -> pa.Table:
    """Aggregate matches by key to their overall span and minimum edits. ``copies`` names that column's aggregation."""
    aggregations = {"start": "min", "end": "max", "edits": "min", "copies": copies}
    aggregated = matches.group_by(keys, use_threads=False).aggregate(
        list(aggregations.items())
    )
    return aggregated.rename_columns(
        {f"{name}_{agg_func}": name for name, agg_func in aggregations.items()}
    )


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: LeakRule = LeakRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (item_id, text).

    The columns are doc_id, item_id, start and end (approximate span of the matches, in code points), edits (edit
    distance of the best passage) and coverage (the fraction of the item's passages that matched).

    Full texts are compared, ignoring case and differences in word separators. On either side, null texts and texts
    with no alphanumeric characters never match. There is no minimum item length, so a one-word item flags every text
    containing that word. Items are deduplicated, while duplicate documents each produce their own rows. Ids may be
    null. The result is empty if either input is empty.
    """
    configure(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    items = with_running_totals(
        items, ["item_id", "text"], {"chars": "length(text) + 1"}
    ).selectExpr(
        "item_id", "text", f"(chars - length(text) - 1) DIV {block_chars} AS block"
    )
    scan_expr = F.expr(f"block DIV {BLOCKS_PER_SCAN}")
    scan_ids = [
        scan_id for (scan_id,) in items.select(scan_expr).distinct().collect()
    ] or [0]
    return union_all(
        [
            _scan_for_leaks(texts, items.where(scan_expr == scan_id), rule)
            for scan_id in scan_ids
        ]
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Return one row per document: doc_id, contaminated, n_items, and the leak with the highest coverage.

    The leak columns come from ``find_benchmark_leaks`` and are null for clean documents. Ties go to the lowest item_id.
    """
    keyed_texts = select_keyed_texts(docs, id_col, text_col)
    ranked_leak = F.struct(
        (-F.col("coverage")).alias("rank"),
        "item_id",
        "start",
        "end",
        "edits",
        "coverage",
    )
    leaks = (
        find_benchmark_leaks(keyed_texts, benchmark, rule=rule)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min(ranked_leak).alias("worst"),
        )
    )
    report = join_skewed(keyed_texts.select("doc_id"), leaks, ["doc_id"]).selectExpr(
        "doc_id.id AS doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "worst.*",
    )
    return report.drop("rank")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_benchmark_leaks``, leaving all columns unchanged."""
    drop_keys = (
        find_benchmark_leaks(
            select_keyed_texts(docs, id_col, text_col), benchmark, rule=rule
        )
        .select("doc_id")
        .distinct()
    )
    return drop_documents(docs, materialize_for_join(drop_keys), id_col, text_col)


def _scan_for_leaks(texts: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    """Scan the texts once. Each task buffers batches of texts, then indexes and matches one block at a time."""
    item_table = items.toArrow()
    blocks = texts.sparkSession.sparkContext.broadcast(
        [
            item_table.filter(pc.equal(item_table["block"], block_id))
            for block_id in item_table["block"].unique()
        ]
    )
    buffer_bytes = _HELD_BYTES if len(blocks.value) > 1 else 0

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_finder = lru_cache(1)(
            lambda block_index: LeakFinder(
                blocks.value[block_index]["text"].to_pylist(), rule
            )
        )
        for buffered_batches in group_batches_by_size(batches, buffer_bytes):
            for (block_index, block), batch in product(
                enumerate(blocks.value), buffered_batches
            ):
                for offset, chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                    if leaks := get_finder(block_index).leaks(chunk.to_pylist()):
                        leaks = leaks.set_column(
                            0,
                            "doc_id",
                            batch["doc_id"].slice(offset).take(leaks["text"]),
                        )
                        yield from leaks.set_column(
                            1, "item_id", block["item_id"].take(leaks["item"])
                        ).to_batches()

    match_schema = StructType.fromDDL(
        "start long, end long, edits long, coverage double"
    )
    result = materialize(
        texts.mapInArrow(
            search_partition,
            StructType(
                [texts.schema["doc_id"], items.schema["item_id"], *match_schema]
            ),
        )
    )
    blocks.destroy()
    return result
