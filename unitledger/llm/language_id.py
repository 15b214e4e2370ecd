"""Language identification with unigram models over a fixed public vocabulary of byte pieces.

Each language has a probability for every piece. The forward algorithm computes the likelihood of a text by summing
over all its segmentations, so no language is scored on a segmentation that favours another.
The probabilities are fitted by expectation maximisation (EM) over all labelled texts. The vocabulary never changes.

Pieces do not span words, so the likelihood factorises over words, and each distinct word is scored only once
per chunk. Training shuffles word counts; prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import (
    iter_text_chunks,
    flatten_to_bytes,
    map_texts,
    split_words,
)
from unitledger.llm.corpus import pack_row, sanitize_text, unpack_row
from unitledger.llm.vocabulary import read_ranks
from unitledger.session import configure
from unitledger.sources.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

# Bounds the size of the broadcast model, which holds one value per language and piece.
MAX_LANGUAGES = 500

# Longer words are processed in sections of this size, which exceeds any piece length. It does not affect results.
SECTION_BYTES = 256

_LETTER_PATTERN = r"\p{L}"
_UNSEEN_PROBABILITY_MASS = 1e-3
_LOG_ZERO = -1e30
_LATTICE_CELLS = 1 << 20

# ASCII digits, punctuation and control characters carry little language signal, so they act only as word separators.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


class PieceTrie:
    """Trie of the pieces that can occur in lower-case words.

    Edges are encoded as ``node * 256 + byte``. The edge at index ``n`` leads to node ``n + 1``.
    """

    def __init__(self, vocabulary: list[bytes]):
        self.pieces = [
            piece
            for piece in vocabulary
            if piece.translate(_LETTERS_ONLY_TABLE).lower() == piece
            and b" " not in piece[1:]
        ]
        children, piece_id_by_node = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            piece_id_by_node[node] = piece_id
        self.edges = pa.array(children, pa.int32())
        self.piece_at = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(children) + 1)],
            np.int32,
        )


class Lattice:
    """Segmentation lattice for a batch of words. States are byte boundaries, and arcs are pieces.

    Long words are split into sections that are processed together. An arc may end beyond its section, in overflow
    states that represent the first states of the next one. The entry-to-exit transfer matrices of the sections are
    then chained along the word, so every segmentation is counted.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = flatten_to_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        lengths = np.diff(offsets) + 1
        word_indices = np.repeat(np.arange(len(words)), lengths)
        offset_in_word = (
            np.arange(len(data)) - (np.cumsum(lengths) - lengths)[word_indices]
        )
        offset_in_section = (offset_in_word % SECTION_BYTES).astype(np.uint8)
        is_word_start = np.append(offset_in_word == 0, True)

        # Group arcs by section offset and length. Arcs in a group never update the same state or depend on a later group.
        arc_groups = {}
        positions = np.argsort(offset_in_section, kind="stable")
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(positions):
            nodes = (
                pc.index_in(nodes * 256 + data[positions + length], trie.edges)
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            length += 1
            piece_ids = trie.piece_at[nodes]
            starts, piece_ids = positions[piece_ids >= 0], piece_ids[piece_ids >= 0]
            unique_offsets, group_starts = np.unique(
                offset_in_section[starts], return_index=True
            )
            for offset, (start, stop) in zip(
                unique_offsets.tolist(), pairwise([*group_starts, len(starts)])
            ):
                arc_groups[offset, length] = (
                    starts[start:stop],
                    length,
                    piece_ids[start:stop],
                )
            can_extend = (nodes > 0) & ~is_word_start[positions + length]
            positions = positions[can_extend]
            nodes = nodes[can_extend]

        section_starts = np.flatnonzero(offset_in_section == 0)
        sizes = np.diff(section_starts, append=len(data))
        self.word = word_indices[section_starts]
        self.opens = is_word_start[section_starts]
        self.ends = is_word_start[section_starts + sizes]
        self.ways = np.arange(max(max(map(sum, arc_groups)) - SECTION_BYTES, 0) + 1)
        self.states = sizes + len(self.ways)
        self.first = np.cumsum(self.states) - self.states
        self.last = self.first + sizes
        source_states = np.arange(len(data)) + np.repeat(
            self.first - section_starts, sizes
        )
        self.arcs = [
            (source_states[starts], *arc)
            for starts, *arc in map(arc_groups.get, sorted(arc_groups))
        ]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and language, given a (pieces, languages) log probability matrix."""
        transfers = self._transfers(
            (log_probabilities[piece_ids] for *_, piece_ids in self.arcs),
            log_probabilities.shape[1],
        )
        return np.logaddexp.reduce(
            (_chain_section_transfers(transfers, self.ends) + transfers[:, :, 0])[
                self.ends
            ],
            axis=1,
        )

    def add_expected_counts(
        self,
        expected_counts: np.ndarray,
        log_probabilities: np.ndarray,
        languages: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Accumulate expected piece counts in place using forward-backward, given each word's language and count."""
        state_languages = np.repeat(languages[self.word], self.states)
        weights = [
            log_probabilities[piece_ids, state_languages[states]]
            for states, _, piece_ids in self.arcs
        ]
        entry_scores = exit_scores = np.zeros((len(self.word), 1))
        if not self.ends.all():
            transfers = self._transfers(weights)
            entry_scores = _chain_section_transfers(transfers, self.ends)
            exit_scores = _chain_section_transfers(
                transfers[::-1].swapaxes(1, 2), self.opens[::-1]
            )[::-1]
        log_alpha = self._forward(
            weights, entry_scores - entry_scores.max(axis=1, keepdims=True)
        )

        exit_states = self.last[:, None] + self.ways
        log_normalizer = np.logaddexp.reduce(
            log_alpha[exit_states] + exit_scores, axis=1
        )
        log_beta = np.full_like(log_alpha, _LOG_ZERO)
        log_beta[exit_states] = (
            exit_scores + (np.log(counts[self.word]) - log_normalizer)[:, None]
        )
        for (states, length, piece_ids), weight in zip(
            reversed(self.arcs), reversed(weights)
        ):
            suffix_scores = weight + log_beta[states + length]
            log_beta[states] = _log_add_exp(log_beta[states], suffix_scores)
            arc_counts = np.exp(log_alpha[states] + suffix_scores, dtype=np.float64)
            np.add.at(
                expected_counts.reshape(-1),
                piece_ids * expected_counts.shape[1] + state_languages[states],
                arc_counts,
            )

    def _forward(
        self, weights: Iterable[np.ndarray], entry_scores: np.ndarray
    ) -> np.ndarray:
        """Return the forward log probability of each state, given those of its section's entry states."""
        log_alpha = np.full(
            (self.states.sum(), *entry_scores.shape[2:]), _LOG_ZERO, np.float32
        )
        log_alpha[self.first[:, None] + self.ways] = entry_scores
        for (states, length, _), weight in zip(self.arcs, weights):
            log_alpha[states + length] = _log_add_exp(
                log_alpha[states + length], log_alpha[states] + weight
            )
        return log_alpha

    def _transfers(self, weights: Iterable[np.ndarray], *shape: int) -> np.ndarray:
        """Return each section's transfer matrix: the log probability from each entry state to each exit state."""
        entry_scores = np.full(
            (1, len(self.ways), len(self.ways), *shape), _LOG_ZERO, np.float32
        )
        entry_scores[0, self.ways, self.ways] = 0
        log_alpha = self._forward((weight[:, None] for weight in weights), entry_scores)
        return log_alpha[self.last[:, None] + self.ways].swapaxes(1, 2)


def _chain_section_transfers(
    transfers: np.ndarray, is_last_section: np.ndarray
) -> np.ndarray:
    """Return the log probability of each section's entry states, summed over paths through the word's earlier sections."""
    entry_scores = np.full(transfers[:, 0].shape, _LOG_ZERO)
    entry_scores[:, 0] = 0
    sections = np.flatnonzero(np.roll(is_last_section, 1) & ~is_last_section)
    while len(sections):
        entry_scores[sections + 1] = np.logaddexp.reduce(
            entry_scores[sections][:, :, None] + transfers[sections], axis=1
        )
        sections = sections[~is_last_section[sections + 1]] + 1
    return entry_scores


def _iter_lattices(
    words: pa.Array, trie: PieceTrie, max_bytes: int
) -> Iterator[tuple[np.ndarray, Lattice]]:
    """Yield (word indices, lattice) pairs of bounded size. Long words need more memory, so are batched separately."""
    is_long = pc.binary_length(words).to_numpy() >= SECTION_BYTES
    for indices, limit in (
        (np.flatnonzero(~is_long), max_bytes),
        (np.flatnonzero(is_long), max_bytes // 8),
    ):
        for start, chunk in iter_text_chunks(words.take(indices), limit):
            yield indices[start : start + len(chunk)], Lattice(chunk, trie)


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(a, b) + np.log(1 + np.exp(-np.abs(a - b)))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language piece log probabilities, with log priors from each language's share of the training documents."""

    languages: list[str]
    log_priors: np.ndarray
    trie: PieceTrie
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most probable language of each text and its posterior. Ties are broken alphabetically."""
        words, text_indices = _tokenize_words(texts)
        words = words.dictionary_encode()
        word_scores = np.empty((len(words.dictionary), len(self.languages)))
        for indices, lattice in _iter_lattices(
            words.dictionary, self.trie, _LATTICE_CELLS // len(self.languages)
        ):
            word_scores[indices] = lattice.log_likelihoods(self.log_probabilities)
        word_ids = words.indices.to_numpy()
        scores = self.log_priors + np.transpose(
            [
                np.bincount(text_indices, language_scores[word_ids], len(texts))
                for language_scores in word_scores.T
            ]
        )
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        predicted_languages = pa.array(self.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(posterior)], ["language", "posterior"]
        )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    vocabulary: str = DEFAULT_VOCABULARY,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model to the full text of every row with a language label. Rows are not deduplicated."""
    configure(docs.sparkSession)
    labelled_df = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).dropna()
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang_col} has more than {MAX_LANGUAGES} languages.")
    trie = PieceTrie(list(read_ranks(vocabulary)))
    log_probabilities = _estimate_smoothed_log_probs(
        np.zeros((len(trie.pieces), len(doc_counts)))
    )
    if doc_counts:
        language_index = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        word_counts_df = labelled_df.select(
            language_index.alias("lang"), "text"
        ).mapInArrow(_count_words, "lang long, word string, n long")
        word_counts_df = materialize(
            word_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            log_probabilities = _estimate_smoothed_log_probs(
                _compute_expected_counts(word_counts_df, trie, log_probabilities)
            )
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(list(doc_counts), log_priors, trie, log_probabilities)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its posterior ``score``, based only on each row's full text.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
    Words of any length are scored over all their segmentations.
    """
    text = sanitize_text(text_col)
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("posterior")
    )
    prediction = undetermined
    if model.languages:
        chunk_bytes = 32 * _LATTICE_CELLS // max(len(model.languages), 4)
        model_output = map_texts(
            text,
            model.predict,
            "struct<language: string, posterior: double>",
            chunk_bytes,
        )
        prediction = F.when(text.rlike(_LETTER_PATTERN), model_output).otherwise(
            undetermined
        )
    scored_df = pack_row(docs, best=prediction).selectExpr(
        "row", "best.language AS lang_pred", "best.posterior AS score"
    )
    return unpack_row(scored_df, "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``. All columns are unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(sanitize_text(text_col).rlike(_LETTER_PATTERN))
    scored_df = with_language(pack_row(docs, text=F.col(text_col)), model)
    return unpack_row(
        scored_df.where((F.col("score") > 0) & (F.col("score") >= min_score))
    )


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    letters = pa.py_buffer(data.tobytes().translate(_LETTERS_ONLY_TABLE))
    return split_words(
        pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets.astype(np.int32)), letters
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words, counts = _tokenize_words(texts)[0].value_counts().flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words)),
                        "word": words,
                        "n": counts,
                    }
                )


def _compute_expected_counts(
    word_counts_df: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run the E-step. Each task emits partial counts per language and piece, which Spark then sums."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(log_probabilities.shape)
        for batch in batches:
            languages = batch["lang"].to_numpy()
            counts = batch["n"].to_numpy()
            for indices, lattice in _iter_lattices(batch["word"], trie, _LATTICE_CELLS):
                lattice.add_expected_counts(
                    expected_counts,
                    log_probabilities,
                    languages[indices],
                    counts[indices],
                )
        cell_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": cell_indices, "uses": expected_counts.flat[cell_indices]}
        )

    cell_indices, cell_counts = (
        word_counts_df.mapInArrow(compute_partition_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    total_counts = np.zeros(log_probabilities.shape)
    total_counts.flat[cell_indices.to_numpy()] = cell_counts.to_numpy()
    return total_counts


def _estimate_smoothed_log_probs(expected_counts: np.ndarray) -> np.ndarray:
    """Run the M-step. Smoothing gives unseen pieces the same probability in every language, whatever its corpus size."""
    frequencies = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
    return np.log(
        (1 - _UNSEEN_PROBABILITY_MASS) * frequencies
        + _UNSEEN_PROBABILITY_MASS / len(expected_counts)
    ).astype(np.float32)
