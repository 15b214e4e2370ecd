"""A smoothed unigram word model, used as the baseline for language model scores.

Counts for the full vocabulary are stored in a table. The most frequent words are broadcast and scored map-side.
The remaining words are joined to the table, so frequent words cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import iter_text_chunks, map_texts, split_words
from unitledger.llm.corpus import sanitize_text, unpack_row
from unitledger.session import configure
from unitledger.sources.scratch import materialize

SMOOTHING = 0.5

# Limits on the number and byte length of broadcast words. Neither affects the results.
MAX_BROADCAST_WORDS = 1 << 18
MAX_BROADCAST_WORD_BYTES = 64

_PARTIAL_SCORE_SCHEMA = (
    "struct<frequent: long, log_counts: double, rare: array<string>>"
)


@dataclass(frozen=True)
class WordModel:
    """Unigram counts: ``counts`` holds (word, n) for all training words, and ``frequent`` is the broadcast subset.

    Each text also contributes one end token.
    """

    counts: DataFrame
    frequent: pa.Table
    texts: int
    tokens: int
    distinct_tokens: int


def train_word_model(
    docs: DataFrame, text_col: str = "text", broadcast_words: int = MAX_BROADCAST_WORDS
) -> WordModel:
    """Train the model by counting words, split on ASCII whitespace and with A-Z lowercased.

    A null text contributes only its end token.
    """
    configure(docs.sparkSession)
    counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        _count_words, "word string, n long"
    )
    counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
    magnitude = F.length(F.bin("n")).alias("magnitude")
    buckets = sorted(
        counts.groupBy(magnitude).agg(F.count("*"), F.sum("n")).collect(), reverse=True
    )
    magnitudes, vocab_sizes, token_counts = zip(*buckets) if buckets else ((), (), ())
    top_magnitudes = [
        bits
        for bits, total in zip(magnitudes, accumulate(vocab_sizes))
        if total <= broadcast_words
    ]
    frequent = counts.where(
        magnitude.isin(top_magnitudes)
        & (F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    )
    n_docs = docs.count()
    return WordModel(
        counts,
        frequent.toArrow(),
        n_docs,
        sum(token_counts) + n_docs,
        sum(vocab_sizes) + bool(n_docs),
    )


def score_documents(
    docs: DataFrame, model: WordModel, keep_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Return ``keep_cols``, n_tokens, n_known (tokens seen in training) and base_score (log10 probability) per row.

    The tokens are all words in the text plus one end token. Each has probability ``(c + 0.5) / (N + 0.5 * (V + 1))``,
    where c is its training count, N the total number of training tokens and V the vocabulary size.
    Null text is treated as empty, and duplicate rows are preserved.
    """
    frequent_bc = docs.sparkSession.sparkContext.broadcast(model.frequent)
    partial_score = map_texts(
        sanitize_text(text_col),
        lambda texts: _score_frequent_words(texts, frequent_bc.value),
        _PARTIAL_SCORE_SCHEMA,
    )
    df = docs.select(F.struct(*keep_cols).alias("row"), partial_score.alias("head"))
    df = materialize(
        df.select("row", "head.*", F.monotonically_increasing_id().alias("row_id"))
    )
    rare_scores = (
        df.select("row_id", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
    df = (
        df.withColumn("n_tokens", F.expr("frequent + size(rare) + 1"))
        .drop("rare")
        .join(rare_scores, "row_id", "left")
    )
    n_known_words = F.col("frequent") + F.zeroifnull("rare_known")
    score = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        + (F.col("n_tokens") - 1 - n_known_words) * log10(SMOOTHING)
        + log10(model.texts + SMOOTHING)
        - F.col("n_tokens")
        * log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    scored = df.withColumns(
        {"n_known": n_known_words + min(model.texts, 1), "base_score": score}
    )
    return unpack_row(scored, "n_tokens", "n_known", "base_score")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            words, _ = split_words(pc.ascii_lower(texts))
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _score_frequent_words(texts: pa.Array, frequent: pa.Table) -> pa.Array:
    words, text_indices = split_words(pc.ascii_lower(texts))
    vocab_indices = pc.index_in(words, frequent["word"])
    is_frequent = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
    log_counts = np.log10(frequent["n"].to_numpy() + SMOOTHING)[
        vocab_indices.drop_null().to_numpy()
    ]
    rare_offsets = np.searchsorted(
        text_indices[~is_frequent], np.arange(len(texts) + 1)
    )
    fields = {
        "frequent": pa.array(
            np.bincount(text_indices[is_frequent], minlength=len(texts))
        ),
        "log_counts": pa.array(
            np.bincount(text_indices[is_frequent], log_counts, len(texts)), pa.float64()
        ),
        "rare": pa.ListArray.from_arrays(rare_offsets, words.filter(~is_frequent)),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())
