"""Minimizers: fingerprints of sliding byte windows, shared by identical windows and by most adjacent ones."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from unitledger.llm.batches import flatten_to_bytes

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# N-grams are ranked by a cheap hash of at most this many bytes. Only the selected n-grams are hashed in full.
_ORDERING_BYTES = 16


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer.

    ``recurring`` flags runs in which the minimizer occurs at more than one position.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimizer: np.ndarray
    recurring: np.ndarray


def compute_minimizer_runs(texts: pa.Array, window_size: int) -> MinimizerRuns:
    """Group all windows of ``window_size`` bytes into runs by their minimizer, the n-gram with the lowest hash."""
    data, offsets = flatten_to_bytes(texts)
    if len(data) < window_size:
        return MinimizerRuns(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))
    ngram_size = 1 << max(window_size // 3, 1).bit_length() - 1
    ordering_hashes = _hash_short_grams(data, min(ngram_size, _ORDERING_BYTES))[
        : len(data) - ngram_size + 1
    ]
    starts, positions = _find_leftmost_minima(
        ordering_hashes, window_size - ngram_size + 1, offsets
    )

    text_indices = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(data)),
            offsets[text_indices + 1] - window_size + 1,
        )
        - starts
    )
    starts, positions, text_indices, window_counts = (
        values[window_counts > 0]
        for values in (starts, positions, text_indices, window_counts)
    )
    minimizers = np.zeros(len(positions), np.uint64)
    for word in (
        sliding_window_view(data, ngram_size)[positions]
        .view(f"<u{min(ngram_size, 8)}")
        .T
    ):
        minimizers = _mix_hash(minimizers + word)
    minimizers = minimizers.view(np.int64)

    run_starts = np.flatnonzero(
        np.diff(text_indices, prepend=-1) | np.diff(minimizers, prepend=0)
    )
    return MinimizerRuns(
        text_indices[run_starts],
        (starts - offsets[text_indices])[run_starts],
        np.add.reduceat(window_counts, run_starts),
        minimizers[run_starts],
        np.diff(run_starts, append=len(starts)) > 1,
    )


def _find_leftmost_minima(
    values: np.ndarray, width: int, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window of each run and the position of its leftmost minimum.

    A run starts wherever that position changes, and at each of ``boundaries``.
    """
    minima, current_width = values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    is_run_start = np.append(True, minima[1:] != minima[:-1])
    is_run_start[boundaries[boundaries < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    windows = sliding_window_view(values, width)
    positions = starts + windows[starts].argmin(axis=1)
    lengths = np.diff(starts, append=len(is_run_start))
    has_ties = positions < starts + lengths - 1
    if not has_ties.any():
        return starts, positions
    # In runs with ties, an equal value replaces the minimum when it leaves the window, so check every window.
    starts = np.flatnonzero(is_run_start | np.repeat(has_ties, lengths))
    positions = starts + windows[starts].argmin(axis=1)
    has_changed = is_run_start[starts] | (np.diff(positions, prepend=-1) != 0)
    return starts[has_changed], positions[has_changed]


def _hash_short_grams(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash of the ``length`` bytes at every offset. ``length`` must be a power of two."""
    hashed_bytes = min(length, 4)
    hashes = np.ndarray(
        len(data) - hashed_bytes + 1, f"<u{hashed_bytes}", data, strides=(1,)
    ).astype(np.uint32)
    while hashed_bytes < length:
        hashes = _mix_hash(hashes[:-hashed_bytes]) + hashes[hashed_bytes:]
        hashed_bytes *= 2
    return _mix_hash(hashes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    bits = 8 * values.itemsize
    product = values * (_HASH_MULTIPLIER >> 64 - bits)
    product ^= product >> bits // 2
    return product
