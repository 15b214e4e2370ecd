"""Shared executor-side helpers for processing Arrow text batches as size-bounded chunks and flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 8 * 1024 * 1024


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array | Sequence],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF, producing one ``return_type`` value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(batch: pa.Array) -> pa.Array:
        results = [func(chunk) for _, chunk in iter_text_chunks(batch, chunk_bytes)]
        return pa.concat_arrays(
            [pa.array(result, arrow_type) for result in results or [[]]]
        )

    return F.arrow_udf(map_batch, return_type)(texts)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_index, chunk)`` for consecutive chunks of about ``chunk_bytes``, never splitting a text."""
    for start, stop in split_ranges_by_weight(
        pc.binary_length(texts).to_numpy(), chunk_bytes
    ):
        yield start, texts.slice(start, stop - start)
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def group_batches_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into lists that exceed ``target_bytes`` by at most the size of their last batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def split_ranges_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Partition the indices into ranges that exceed ``target_weight`` by at most the weight of their last element."""
    range_ids = (np.cumsum(weights, dtype=np.int64) - weights) // target_weight
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(weights)]
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one flat byte array, plus their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with their parent text indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def byte_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return slices of ``data`` as a binary array. Slices may overlap."""
    return _to_binary_array(data[expand_ranges(starts, lengths)], lengths)


def find_masked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of bytes selected by ``mask``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def extract_words_by_mask(
    texts: pa.Array, mask_func: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Return the selected byte runs and their parent text indices. ``mask_func`` must select whole characters."""
    data, offsets = flatten_to_bytes(texts)
    mask = mask_func(data)
    starts, lengths = find_masked_runs(mask, offsets)
    words_per_text = np.diff(np.searchsorted(starts, offsets))
    return _to_binary_array(data[mask], lengths).view(pa.string()), np.repeat(
        np.arange(len(texts)), words_per_text
    )


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
