"""Map rare spellings to a more frequent canonical form at edit distance 1.

A single edit leaves one half of a word unchanged, so candidates are blocked on a shared first or second half. Each
candidate block is called a *cell*. Cells are hash-partitioned into shards, and each shard is searched with its own
``fm_index``. Oversized cells are split by halving the range that may contain the edit, which loses no matches.
Only substitutions and deletions are searched, since an insertion is equivalent to a deletion from the longer word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from unitledger.llm.batches import iter_text_chunks, extract_words_by_mask
from unitledger.llm.corpus import sanitize_text
from unitledger.llm.fm_index import LEFT, RIGHT, WordIndex
from unitledger.operators.graphs import follow_pointers
from unitledger.operators.joins import join_skewed
from unitledger.operators.merge import union_all
from unitledger.operators.picks import aggregate_by_key
from unitledger.session import configure
from unitledger.sources.scratch import materialize

MIN_LETTERS = 5
MIN_COUNT = 3
CANONICAL_FORM_RATIO = 2

# Target number of letters per index, and the size limit for splittable cells. Does not affect the results.
LETTERS_PER_SHARD = 1 << 18


def find_spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    ratio: float = CANONICAL_FORM_RATIO,
) -> DataFrame:
    """Run ``group_variants`` on all words with at least ``min_letters`` letters and ``min_count`` occurrences.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, of any length, with A-Z lowercased. Null and empty texts
    have no words, rows are not deduplicated, and all other columns are ignored.
    """
    configure(docs.sparkSession)
    counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        _count_words, "word string, n long"
    )
    counts = aggregate_by_key(
        counts.where(f"length(word) >= {min_letters}"), ["word"], "sum(n) AS n"
    )
    return group_variants(counts.where(f"n >= {min_count}"), ratio)


def group_variants(
    words: DataFrame,
    ratio: float = CANONICAL_FORM_RATIO,
    shard_letters: int = LETTERS_PER_SHARD,
) -> DataFrame:
    """Given (word, n) rows, return one row per word with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are neighbors if they differ by one inserted, deleted or substituted code point. A word's canonical form is
    its most frequent neighbor, with ties broken by code-point order, provided that neighbor occurs at least ``ratio``
    times as often. Its root is the last word in the chain of canonical forms. Counts for duplicate words are summed,
    and rows without a word or a positive count are ignored. Empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "ratio must be above 1, or two words could be each other's form"
        )
    words = materialize(
        aggregate_by_key(
            words.where("word <> '' AND n > 0"), ["word"], "bigint(sum(n)) AS n"
        )
    )
    neighbor_stats = aggregate_by_key(
        _search(_build_candidate_cells(words, shard_letters), shard_letters),
        ["word"],
        "sum(n_near) AS n_near",
        "min(struct(-best_n AS rarity, best AS word)) AS best",
    )
    forms = materialize(
        words.join(neighbor_stats, "word", "left").selectExpr(
            "word",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF(-best.rarity >= {ratio} * n, best.word, NULL) AS form",
            f"IF(-best.rarity >= {ratio} * n, -best.rarity, NULL) AS form_n",
        )
    )
    roots = follow_pointers(
        forms.selectExpr("word AS node", "form AS parent")
    ).withColumnRenamed("node", "word")
    return forms.join(roots, "word").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that encode A-Z, a-z or U+00C0 to U+00FF."""
    is_latin_lead_byte = data == 0xC3
    return (
        ((data | 0x20) - ord("a") < 26)
        | is_latin_lead_byte
        | np.roll(is_latin_lead_byte, 1)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            words, _ = extract_words_by_mask(pc.ascii_lower(texts), is_letter)
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _build_candidate_cells(words: DataFrame, max_cell_letters: int) -> DataFrame:
    """Assign words to cells and return the members of every cell that could contain a match.

    A cell groups the words of length ``sought`` that are identical outside positions ``first .. stop - 1``. It also
    includes words that are one letter shorter and have the same prefix and suffix.
    """
    midpoint_expr = "(first + stop) DIV 2"
    split_expr = (
        f"stack(2, first, {midpoint_expr}, {midpoint_expr}, stop) AS (first, stop)"
    )
    cell_expr = "xxhash64(sought, first, stop, left(word, int(first)), right(word, int(sought - stop))) AS cell"
    needs_split = f"sum(length(word)) > {max_cell_letters} AND max(stop - first) > 1"
    pending = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS sought"
    )
    pending = pending.selectExpr("*", "0L AS first", "bigint(sought) AS stop")
    completed = []
    while not completed or not pending.isEmpty():
        members = (
            pending.selectExpr("word", "n", "sought", split_expr)
            .where("first < stop")
            .selectExpr("*", cell_expr)
        )
        cells = aggregate_by_key(
            members,
            ["cell"],
            "count(*) > 1 AND bool_or(length(word) = sought) AS useful",
            f"{needs_split} AS crowded",
        )
        members = materialize(
            join_skewed(
                members, cells.where("useful").drop("useful"), ["cell"], "inner"
            )
        )
        completed.append(members.where("NOT crowded"))
        pending = members.where("crowded")
    return union_all(completed)


def _search(members: DataFrame, shard_letters: int) -> DataFrame:
    total_letters = members.selectExpr("coalesce(sum(length(word)), 0)").first()[0]
    n_shards = max(
        total_letters // shard_letters,
        members.sparkSession.sparkContext.defaultParallelism,
    )
    sharded = members.selectExpr(
        "word", "n", "sought", "first", "stop", f"pmod(cell, {n_shards}) AS shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        _find_neighbors_in_shard, "word string, n_near long, best string, best_n long"
    )


def _find_neighbors_in_shard(members: pa.Table) -> pa.Table:
    """Return the neighbor count and most frequent neighbor for each word with a match in this shard's cells."""
    words = members.group_by(["word", "n"], use_threads=False).aggregate([])
    words = words.sort_by([("n", "descending"), ("word", "ascending")])
    index = WordIndex(words["word"].to_numpy().tolist())
    word_idx = pc.index_in(members["word"], words["word"]).to_numpy()
    query_lengths, starts, stops = (
        members[name].to_numpy() for name in ("sought", "first", "stop")
    )

    neighbor_counts = np.zeros(len(words), np.int64)
    best_idx = np.full(len(words), len(words))
    for side, in_half in (
        (LEFT, starts < query_lengths // 2),
        (RIGHT, starts >= query_lengths // 2),
    ):
        is_query = in_half & (index.lengths[word_idx] == query_lengths)
        query_idx, match_idx = index.one_edit_away(
            word_idx[is_query], starts[is_query], stops[is_query], side
        )
        is_deletion = index.lengths[match_idx] < index.lengths[query_idx]
        for src, dst in (
            (query_idx, match_idx),
            (match_idx[is_deletion], query_idx[is_deletion]),
        ):
            np.add.at(neighbor_counts, src, 1)
            np.minimum.at(best_idx, src, dst)
    matched = np.flatnonzero(neighbor_counts)
    best = words.take(best_idx[matched])
    return pa.table(
        {
            "word": words["word"].take(matched),
            "n_near": neighbor_counts[matched],
            "best": best["word"],
            "best_n": best["n"],
        }
    )
