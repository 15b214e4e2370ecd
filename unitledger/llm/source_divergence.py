"""Compute vocabulary divergence between the sources of each language, and each source's most distinctive terms.

Uses the MapReduce *stripes* pattern with in-mapper combining. A stripe holds the document frequency and per-source
counts for one (lang, term) key. Each task aggregates its documents into a hash table of stripes and spills it to the
shuffle when full. Stripes with the same key are then combined in a streaming merge. A merged stripe has the term's
counts for all sources, so its contribution to every divergence can be computed without a self-join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from unitledger.llm.batches import iter_text_chunks, extract_words_by_mask
from unitledger.llm.corpus import sanitize_text
from unitledger.operators.picks import aggregate_by_key
from unitledger.session import configure
from unitledger.sources.scratch import materialize_for_join, materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200

# Number of per-source counts a task buffers before spilling, and compares per block. Neither affects the results.
SPILL_THRESHOLD = 1 << 20
COUNTS_PER_BLOCK = 1 << 18

_CHUNK_BYTES = 1 << 21
_STRIPE_SCHEMA = "lang string, term string, documents long, counts map<string, long>"
_RESULT_SCHEMA = "lang string, source string, part string, item string, value long"


def compute_source_divergences(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    spill_counts: int = SPILL_THRESHOLD,
    block_counts: int = COUNTS_PER_BLOCK,
) -> DataFrame:
    """Compare sources within each language and return rows of (lang, source, part, item, value, rank).

    Terms are runs of lowercased ASCII letters and non-ASCII characters. Only terms that occur in at least
    ``min_documents`` documents of a language are kept. A term's relative frequency p in a source or a whole language
    is measured in parts per billion, with add-one smoothing applied to both the counts and the result. Its score
    against a reference frequency q is ``(p - q) ** 2 // q``, in exact integer arithmetic.

    * Part ``pair``: the total score against each other source, which is given in ``item``.
    * Part ``term``: the source's ``top_terms`` overrepresented terms, scored against the language as a whole.

    Ranks start at 1 and are ordered by descending value, with ties broken by the item's byte order. Null text,
    language and source are treated as empty strings. Sources with no terms are still compared, and all pairs score 0
    if no terms are kept. Texts are not truncated, rows are not deduplicated, and other columns are ignored. Empty
    input produces empty output.
    """

    def compare_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare_block(
            pa.concat_batches(list(batches)).sort_by("term"), top_terms
        )

    configure(docs.sparkSession)
    columns = {"text": text_col, "lang": lang_col, "source": source_col}
    stripes = materialize(
        docs.select(
            *[sanitize_text(column).alias(name) for name, column in columns.items()]
        )
        .mapInArrow(partial(_combine_document_stripes, spill_counts), _STRIPE_SCHEMA)
        .repartition("term", "lang")
        .sortWithinPartitions("term", "lang")
        .mapInArrow(partial(_merge_sorted_stripes, min_documents), _STRIPE_SCHEMA)
    )
    scores = materialize(
        _group_into_blocks(stripes, block_counts).applyInArrow(
            compare_group, _RESULT_SCHEMA
        )
    )
    pairs = aggregate_by_key(
        scores.where("part = 'pair'"),
        ["lang", "source", "part", "item"],
        "sum(value) AS value",
    )
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    terms = (
        scores.where("part = 'term'")
        .selectExpr("*", rank_expr)
        .where(f"rank <= {top_terms}")
    )
    return pairs.selectExpr("*", rank_expr).union(terms)


def _group_into_blocks(stripes: DataFrame, block_counts: int) -> GroupedData:
    """Hash-partition each language's stripes into blocks, adding the language totals to each under the empty term."""
    entries = stripes.selectExpr(
        "lang", "term <> '' AS is_term", "posexplode(counts) AS (n, source, count)"
    )
    sources = aggregate_by_key(
        entries,
        ["lang", "source"],
        "sum(IF(is_term, count, 0)) AS count",
        "count_if(is_term AND n = 0) AS terms",
    )
    languages = aggregate_by_key(
        sources,
        ["lang"],
        "sum(terms) AS terms",
        "map_from_entries(collect_list(struct(source, count))) AS counts",
        f"sum(terms) * count(*) DIV {block_counts} + 1 AS blocks",
    )
    languages = materialize(languages)
    totals = languages.selectExpr(
        "lang",
        "'' AS term",
        "counts",
        "terms",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    bucketed = stripes.where("term <> ''").join(
        materialize_for_join(languages.select("lang", "blocks")), "lang"
    )
    bucketed = bucketed.selectExpr(
        "lang", "term", "counts", "0L AS terms", "pmod(xxhash64(term), blocks) AS block"
    )
    return bucketed.union(totals).groupBy("lang", "block")


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    return (data - ord("a") < 26) | (data >= 0x80)


def _combine_document_stripes(
    spill_counts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine stripes map-side: merge the buffer when full, and spill it if it is still at least half full."""
    buffer = []
    for batch in batches:
        for offset, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            buffer.append(_build_stripes(batch.slice(offset, len(texts))))
            if sum(len(stripes["counts"].items) for stripes in buffer) >= spill_counts:
                buffer = [_merge_stripes(buffer)]
                if len(buffer[0]["counts"].items) >= spill_counts // 2:
                    yield buffer.pop()
    if buffer:
        yield _merge_stripes(buffer)


def _build_stripes(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build stripes for a batch. Each document also emits an empty sentinel term, whose stripe lists all sources."""
    words, doc_idx = extract_words_by_mask(pc.ascii_lower(docs["text"]), _is_term_byte)
    terms = pa.concat_arrays([words, pa.repeat("", len(docs))]).dictionary_encode()
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) * len(docs) + np.append(
        doc_idx, np.arange(len(docs))
    )
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    term_idx, doc_idx = np.divmod(term_doc_keys, len(docs))
    langs, sources = (
        docs[name].dictionary_encode().take(doc_idx) for name in ("lang", "source")
    )
    terms = pa.DictionaryArray.from_arrays(term_idx, terms.dictionary)
    return _aggregate_stripes(
        langs, terms, np.ones_like(doc_idx), np.arange(len(doc_idx)), sources, counts
    )


def _merge_stripes(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    stripes = pa.concat_batches(batches)
    row_idx, sources, counts = _flatten_counts(stripes["counts"])
    langs, terms = (stripes[name].dictionary_encode() for name in ("lang", "term"))
    return _aggregate_stripes(
        langs,
        terms,
        stripes["documents"].to_numpy(),
        row_idx,
        sources.dictionary_encode(),
        counts,
    )


def _aggregate_stripes(
    langs: pa.DictionaryArray,
    terms: pa.DictionaryArray,
    doc_counts: np.ndarray,
    row_idx: np.ndarray,
    sources: pa.DictionaryArray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate to one stripe per key, in first-seen order. ``row_idx`` maps each of ``counts`` to its input row."""
    keys = (
        terms.indices.to_numpy().astype(np.int64) * len(langs.dictionary)
        + langs.indices.to_numpy()
    )
    keys = pa.array(keys).dictionary_encode()
    stripe_idx = keys.indices.to_numpy().astype(np.int64)
    term_idx, lang_idx = np.divmod(keys.dictionary.to_numpy(), len(langs.dictionary))
    cells, cell_idx = np.unique(
        stripe_idx[row_idx] * len(sources.dictionary) + sources.indices.to_numpy(),
        return_inverse=True,
    )
    cell_stripe_idx, source_idx = np.divmod(cells, len(sources.dictionary))
    offsets = np.searchsorted(cell_stripe_idx, np.arange(len(term_idx) + 1))
    counts = _sum_by_group(cell_idx, counts, len(cells))
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(lang_idx),
            "term": terms.dictionary.take(term_idx),
            "documents": _sum_by_group(stripe_idx, doc_counts, len(term_idx)),
            "counts": pa.MapArray.from_arrays(
                offsets, sources.dictionary.take(source_idx), counts
            ),
        }
    )


def _merge_sorted_stripes(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge stripes sorted by key and drop terms below ``min_documents``, keeping the empty sentinel term.

    Only the last stripe of a batch needs to be carried over to the next, so a key may have any number of spills.
    """

    def drop_rare_terms(stripes: pa.RecordBatch) -> pa.RecordBatch:
        is_frequent = pc.greater_equal(stripes["documents"], min_documents)
        return stripes.filter(pc.or_(is_frequent, pc.equal(stripes["term"], "")))

    carryover = []
    for batch in batches:
        stripes = _merge_stripes(
            [*[stripe.cast(batch.schema) for stripe in carryover], batch]
        )
        carryover = [stripes.take([len(stripes) - 1])]
        yield drop_rare_terms(stripes.slice(0, len(stripes) - 1))
    yield from map(drop_rare_terms, carryover)


def _compare_block(block: pa.RecordBatch, top_terms: int) -> Iterator[pa.RecordBatch]:
    """Yield each source's partial pairwise divergences and top terms. The block's first row must hold the totals."""
    _, sources, totals = _flatten_counts(block["counts"].slice(0, 1))
    vocab_size = block["terms"][0].as_py()
    terms = block["term"].slice(1)
    stripe_idx, entry_sources, entry_counts = _flatten_counts(block["counts"].slice(1))
    counts = np.zeros((len(terms), len(sources)), np.int64)
    counts[stripe_idx, pc.index_in(entry_sources, sources).to_numpy()] = entry_counts
    shares = _compute_smoothed_shares(counts, totals + vocab_size)
    lang_shares = _compute_smoothed_shares(
        counts.sum(axis=1), totals.sum() + vocab_size
    )
    for source_idx, source_shares in enumerate(shares.T):
        other_idx = np.delete(np.arange(len(sources)), source_idx)
        divergences = ((source_shares[:, None] - shares) ** 2 // shares).sum(axis=0)
        scores = (source_shares - lang_shares) ** 2 // lang_shares
        overrepresented_idx = np.flatnonzero(
            (counts[:, source_idx] > 0) & (source_shares > lang_shares)
        )
        top_idx = overrepresented_idx[
            np.argsort(-scores[overrepresented_idx], kind="stable")[:top_terms]
        ]
        parts = ["pair"] * len(other_idx) + ["term"] * len(top_idx)
        yield pa.record_batch(
            {
                "lang": pa.repeat(block["lang"][0], len(parts)),
                "source": pa.repeat(sources[source_idx], len(parts)),
                "part": pa.array(parts, pa.string()),
                "item": pa.concat_arrays(
                    [sources.take(other_idx), terms.take(top_idx)]
                ),
                "value": np.append(divergences[other_idx], scores[top_idx]),
            }
        )


def _compute_smoothed_shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Compute ``1 + 10 ** 9 * (count + 1) // total``, using long division to avoid 64-bit overflow."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _flatten_counts(counts: pa.MapArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Flatten the map entries into parallel arrays of stripe index, source and count."""
    offsets = counts.offsets.to_numpy()
    span = slice(offsets[0], offsets[-1])
    return (
        np.repeat(np.arange(len(counts)), np.diff(offsets)),
        counts.keys[span],
        counts.items[span].to_numpy(),
    )


def _sum_by_group(
    group_idx: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_idx, values)
    return sums
