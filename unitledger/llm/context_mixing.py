"""A bit-level language model based on online logistic context mixing.

1. Each predictor hashes the previous one to five bytes, plus the bits of the current byte seen so far, into a
   table of zero and one counts accumulated over all training texts.
2. A mixer computes a weighted sum of their logits. Its weights are gated: they are selected by the bit position
   within the byte and by how often the longest context was seen.
3. An adaptive probability map (APM) refines the mixed logit, given the preceding bits of the current byte.
4. During scoring, a second mixer is trained online on each text. It starts from the refined logit and adapts
   the weight of each predictor to that text. Its weights are gated by bit position.

The first mixer and the APM are trained by online gradient descent on parallel shards, and the results are averaged.
Each training bit is excluded from the counts that predict it (leave-one-out), so the weights reflect how well the
counts generalize to unseen text. The second mixer is reset for each text, so scores do not depend on row order.

Steps 1 to 3 depend only on a six-byte window. Training therefore aggregates exact counts of all distinct windows,
and logits for the most frequent windows are cached. Scoring computes the remaining ones once per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.batches import iter_text_chunks, flatten_to_bytes, map_texts
from unitledger.llm.corpus import sanitize_text
from unitledger.session import configure
from unitledger.sources.scratch import materialize

ORDERS = (1, 2, 3, 4, 5)
TABLE_BITS = 22

# The second mixer updates its weights after each block of this many bytes.
BLOCK_BYTES = 128

# Sentinel byte that never occurs in UTF-8. It terminates each text and is the initial context of the next one.
END = 0xFF

_CONTEXT_BYTES = max(ORDERS)
_NUM_INPUTS = 1 + len(ORDERS)
_CONFIDENCE_LEVELS = 8
_NUM_KNOTS = 25
_PRIOR_COUNT = np.float32(0.2)
_TRAINING_RATE = 0.1
_TEXT_RATE = 0.001
_LARGEST_TEXT_STEP = 0.02
_WINDOWS_PER_STEP = 1 << 10
_WINDOWS_PER_SHARD = 1 << 19
_CHUNK_BYTES, _TEXTS_AT_ONCE = 1 << 22, 48
_BIT_POSITIONS = np.arange(8)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lookup tables by byte value and bit position: the bit itself, and the preceding bits prefixed with a 1.
_BITS = np.arange(256)[:, None] >> 7 - _BIT_POSITIONS & 1
_PARTIAL_BYTES = (np.arange(256)[:, None] | 256) >> 8 - _BIT_POSITIONS


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return packed windows and text offsets. A window holds a byte or end marker above its five context bytes."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    terminated = np.insert(data, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate(
        [np.full(_CONTEXT_BYTES, END, np.uint8), terminated, np.zeros(8, np.uint8)]
    )
    windows = (
        np.ndarray(len(terminated), "<i8", padded, strides=1)
        & (1 << 8 * (_CONTEXT_BYTES + 1)) - 1
    )
    for position in range(_CONTEXT_BYTES):
        windows[offsets[:-1][np.diff(offsets) > position] + position] |= (
            1 << 8 * (_CONTEXT_BYTES - position)
        ) - 1
    return windows, offsets


def _mix_hash(keys: np.ndarray) -> np.ndarray:
    mixed = keys.view(np.uint64) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint64(32)) * _HASH_MULTIPLIER


def _hash_to_slots(keys: np.ndarray, table_size: int) -> np.ndarray:
    return (_mix_hash(keys) >> np.uint64(65 - table_size.bit_length())).view(np.int64)


def _counter_indices(windows: np.ndarray, table_size: int) -> np.ndarray:
    """Return the observed bit's counter index per order, window and bit position. XOR with 1 for the opposite bit."""
    contexts = [
        windows >> 8 * (_CONTEXT_BYTES - order) & (1 << 8 * order) - 1 | 1 << 8 * order
        for order in ORDERS
    ]
    return (
        _hash_to_slots(np.array(contexts), table_size)[:, :, None]
        ^ (2 * _PARTIAL_BYTES + _BITS)[windows >> 8 * _CONTEXT_BYTES]
    )


class _Prediction:
    """Forward pass (steps 1 to 3) for each bit in a batch of windows. Positive logits favor the observed bit."""

    def __init__(
        self,
        windows: np.ndarray,
        counts: np.ndarray,
        parameters: np.ndarray,
        left_out: int = 0,
    ):
        indices = _counter_indices(windows, len(counts))
        target_bytes = windows >> 8 * _CONTEXT_BYTES
        n_observed = counts[indices] - left_out
        n_opposite = counts[indices ^ 1]
        self.inputs = np.log((n_observed + _PRIOR_COUNT) / (n_opposite + _PRIOR_COUNT))
        confidence = np.minimum(
            np.log2(1 + n_observed[-1] + n_opposite[-1]), _CONFIDENCE_LEVELS - 1
        ).astype(np.int64)
        self.weights = (confidence * 8 + _BIT_POSITIONS) * len(ORDERS) + np.arange(
            len(ORDERS)
        )[:, None, None]
        mixed_logits = (parameters[self.weights] * self.inputs).sum(axis=0)

        self.sign = (2 * _BITS - 1).astype(np.float32)[target_bytes]
        knot_position = (mixed_logits * self.sign + _NUM_KNOTS // 2).clip(
            0, _NUM_KNOTS - 1.001
        )
        lower_knot = np.floor(knot_position)
        self.upper_share = knot_position - lower_knot
        self.knots = (
            len(parameters)
            - _PARTIAL_BYTES[target_bytes] * _NUM_KNOTS
            + lower_knot.astype(np.int64)
        )
        lower = parameters[self.knots]
        upper = parameters[self.knots + 1]
        self.logits = mixed_logits + self.sign * (
            lower + self.upper_share * (upper - lower)
        )

    def gradient(self, sample_weights: np.ndarray, size: int) -> np.ndarray:
        """Return the gradient of the log-likelihood with respect to the parameters."""
        error = sample_weights[:, None] * _error_probability(self.logits)
        return (
            np.bincount(self.weights.ravel(), (error * self.inputs).ravel(), size)
            + np.bincount(
                self.knots.ravel(),
                (error * self.sign * (1 - self.upper_share)).ravel(),
                size,
            )
            + np.bincount(
                self.knots.ravel() + 1,
                (error * self.sign * self.upper_share).ravel(),
                size,
            )
        )


def _error_probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(logits, 30)))


def _initial_parameters() -> np.ndarray:
    """Return the initial parameter vector: uniform mixer weights followed by zeroed APM knots."""
    weights = np.full(_CONFIDENCE_LEVELS * 8 * len(ORDERS), 1 / len(ORDERS))
    return np.append(weights, np.zeros(255 * _NUM_KNOTS)).astype(np.float32)


def compute_window_logits(
    windows: np.ndarray, counts: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return the second mixer's inputs, one row per window: eight refined logits, then eight logits per order.

    An extra all-zero row is appended to pad the last block of a text.
    """
    logits = np.zeros((len(windows) + 1, _NUM_INPUTS, 8), np.float32)
    for start in range(0, len(windows), _WINDOWS_PER_STEP):
        prediction = _Prediction(
            windows[start : start + _WINDOWS_PER_STEP], counts, parameters
        )
        logits[start : start + len(prediction.logits)] = np.stack(
            [prediction.logits, *prediction.inputs], axis=1
        )
    return logits.reshape(len(logits), -1)


class FrequentWindowCache:
    """A hash table of frequent windows whose logits are computed lazily, once per worker."""

    def __init__(self, windows: np.ndarray):
        self.windows, self.logits = windows, None


def code_lengths(texts: pa.Array, model: MixingModel) -> np.ndarray:
    """Return the code length in bits of each text, including its end marker."""
    windows, offsets = byte_windows(texts)
    cache = model.frequent.value
    if cache.logits is None:
        cache.logits = compute_window_logits(
            cache.windows, model.counts.value, model.parameters
        )
    row_indices = _hash_to_slots(windows, len(cache.windows))
    cache_misses = np.flatnonzero(cache.windows[row_indices] != windows)
    uncached_windows, uncached_rows = np.unique(
        windows[cache_misses], return_inverse=True
    )
    uncached_logits = compute_window_logits(
        uncached_windows, model.counts.value, model.parameters
    )
    row_indices[cache_misses] = uncached_rows - len(uncached_logits)
    row_indices = np.append(row_indices, -1)

    def get_inputs(positions: np.ndarray) -> np.ndarray:
        rows = row_indices.take(positions)
        inputs = cache.logits.take(rows, axis=0, mode="clip")
        is_uncached = rows < 0
        inputs[is_uncached] = uncached_logits.take(rows[is_uncached], axis=0)
        return inputs

    lengths = np.diff(offsets)
    nats = np.empty(len(texts))
    longest_first = np.argsort(-lengths)
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        batch_indices = longest_first[start : start + _TEXTS_AT_ONCE]
        nats[batch_indices] = _score_online(
            get_inputs, offsets[batch_indices], lengths[batch_indices]
        )
    return nats / log(2)


def _score_online(
    get_inputs: Callable[[np.ndarray], np.ndarray],
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Run step 4 on a batch of texts sorted by descending length. Each block is scored before the weight update."""
    gates = np.tile(np.eye(8, dtype=np.float32), (_NUM_INPUTS, 1))
    weights = np.tile(np.eye(*gates.shape, dtype=np.float32), (len(starts), 1, 1))
    nats = -8 * log(2) * (-lengths % BLOCK_BYTES)
    for offset in range(0, lengths[0], BLOCK_BYTES):
        n_active = np.count_nonzero(lengths > offset)
        positions = np.arange(offset, offset + BLOCK_BYTES)
        inputs = get_inputs(
            np.where(
                positions < lengths[:n_active, None],
                starts[:n_active, None] + positions,
                -1,
            )
        )
        odds_against = np.exp((inputs @ -weights[:n_active]).clip(-30, 30))
        inverse_probs = 1 + odds_against
        # A product of 16 factors cannot overflow and needs only one logarithm.
        nats[:n_active] += np.log(
            inverse_probs.reshape(n_active, 16, -1).prod(axis=1, dtype=np.float64)
        ).sum(axis=1)
        gradient = inputs.swapaxes(1, 2) @ (odds_against / inverse_probs)
        weights[:n_active] += (_TEXT_RATE * gates * gradient).clip(
            -_LARGEST_TEXT_STEP, _LARGEST_TEXT_STEP
        )
    return nats


@dataclass(frozen=True)
class MixingModel:
    """A trained model: the bit counts, the parameters of the first mixer and APM, and the ``FrequentWindowCache``."""

    counts: Broadcast
    parameters: np.ndarray
    frequent: Broadcast


def train_mixing_model(
    docs: DataFrame, text_col: str = "text", table_bits: int = TABLE_BITS
) -> MixingModel:
    """Train on every byte of every text, with A to Z lowercased. Null counts as empty; duplicate rows all count.

    The model takes ``21 * 2**table_bits`` bytes regardless of corpus size. A larger table has fewer hash collisions.
    """
    spark = configure(docs.sparkSession)
    windows = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        _count_windows, "window long, n long"
    )
    windows = materialize(windows.groupBy("window").agg(F.sum("n").alias("n")))
    table = _compute_bit_counts(windows, 2 << max(table_bits, 8))
    counts = spark.sparkContext.broadcast(table)
    parameters = _fit_parameters(windows, counts)
    frequent = _build_frequent_window_table(windows, len(table) // 16)
    pa.default_memory_pool().release_unused()
    return MixingModel(
        counts, parameters, spark.sparkContext.broadcast(FrequentWindowCache(frequent))
    )


def with_mixing_score(
    docs: DataFrame, model: MixingModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text, including its end marker) and ``bits_per_byte``.

    The end marker counts as a byte, so both are defined for empty text; null counts as empty. Rows are scored
    independently. A model trained on an empty corpus yields 8 bits per byte.
    """
    text = sanitize_text(text_col)
    bits = map_texts(text, partial(code_lengths, model=model), "double", _CHUNK_BYTES)
    scored = docs.withColumn("score", bits * -log10(2))
    return scored.withColumn(
        "bits_per_byte", F.col("score") / -log10(2) / (F.octet_length(text) + 1)
    )


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            windows, occurrences = np.unique(byte_windows(texts)[0], return_counts=True)
            yield pa.record_batch({"window": windows, "n": occurrences})


def _compute_bit_counts(windows: DataFrame, table_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(table_size, np.int64)
        for batch in batches:
            indices = _counter_indices(batch["window"].to_numpy(), table_size)
            np.add.at(
                table,
                indices.ravel(),
                np.broadcast_to(batch["n"].to_numpy()[:, None], indices.shape).ravel(),
            )
        for start in range(0, table_size, _WINDOWS_PER_SHARD):
            nonzero = start + np.flatnonzero(table[start : start + _WINDOWS_PER_SHARD])
            yield pa.record_batch(
                {"cell": nonzero.astype(np.int32), "n": table[nonzero]}
            )

    totals = (
        windows.mapInArrow(count_partition, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
    )
    counts = np.zeros(table_size, np.float32)
    for batch in totals.toArrow().to_batches():
        counts[batch["cell"].to_numpy()] = batch["n"].to_numpy()
    return counts


def _build_frequent_window_table(windows: DataFrame, table_size: int) -> np.ndarray:
    """Build a hash table that stores the most frequent window for each slot."""

    def with_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "slot", pa.array(_hash_to_slots(batch["window"].to_numpy(), table_size))
            )

    window_slots = windows.mapInArrow(with_slots, "window long, n long, slot long")
    slots, top_windows = (
        window_slots.groupBy("slot").agg(F.max_by("window", "n")).toArrow()
    )
    table = np.zeros(table_size, np.int64)
    table[slots.to_numpy()] = top_windows.to_numpy()
    return table


def _fit_parameters(windows: DataFrame, counts: Broadcast) -> np.ndarray:
    """Run one AdaGrad epoch over each shard of windows in pseudorandom order, then average the parameters."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.take(
            np.argsort(_mix_hash(shard["window"].to_numpy()))
        ).combine_chunks()
        parameters = _initial_parameters()
        squared_gradient_sum = np.full(len(parameters), 1e-6)
        for batch in shard.to_batches(_WINDOWS_PER_STEP):
            occurrences = batch["n"].to_numpy()
            prediction = _Prediction(
                batch["window"].to_numpy(), counts.value, parameters, left_out=1
            )
            gradient = prediction.gradient(
                occurrences / occurrences.sum(), len(parameters)
            )
            squared_gradient_sum += gradient**2
            parameters += _TRAINING_RATE * gradient / np.sqrt(squared_gradient_sum)
        return pa.table({"index": np.arange(len(parameters)), "value": parameters})

    n_shards = max(ceil(windows.count() / _WINDOWS_PER_SHARD), 1)
    shards = windows.withColumn(
        "shard", F.pmod(F.xxhash64("window"), F.lit(n_shards))
    ).groupBy("shard")
    indices, values = (
        shards.applyInArrow(fit_shard, "index long, value float")
        .groupBy("index")
        .avg("value")
        .toArrow()
    )
    parameters = _initial_parameters()
    parameters[indices.to_numpy()] = values.to_numpy()
    return parameters
