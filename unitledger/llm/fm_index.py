"""Bidirectional FM-index over one vocabulary shard, used to find words at edit distance 1.

Each word is enclosed in delimiters. A pattern is represented by two suffix array intervals, one in the forward text
and one for the reversed pattern in the reversed text, so it can be extended by a character in either direction.
All searches in a shard are vectorized and advance together, one character per step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEFT, RIGHT = -1, 1

_DELIMITER = 0


class _Matches(NamedTuple):
    """Partial matches. ``row`` starts the interval for the search direction, and ``mirror`` the opposite interval."""

    search: np.ndarray
    row: np.ndarray
    mirror: np.ndarray
    size: np.ndarray
    erred: np.ndarray

    def where(self, mask: np.ndarray) -> _Matches:
        return _Matches(*[values[mask] for values in self])


def _concat_matches(parts: list[_Matches]) -> _Matches:
    return _Matches(*[np.concatenate(values) for values in zip(*parts)])


class _BurrowsWheelerTransform:
    """Burrows-Wheeler transform of a delimited text, stored as a wavelet matrix to stay compact for any alphabet."""

    def __init__(self, text: np.ndarray):
        self.suffixes = _build_suffix_array(text)
        symbols = np.roll(text[:-1], 1)[self.suffixes]
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self.levels.append((bit, np.concatenate([[0], np.cumsum(is_zero)])))
            symbols = np.concatenate([symbols[is_zero], symbols[~is_zero]])
        self.symbols = symbols
        self.rows = np.empty(len(symbols), np.int64)
        self.rows[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))

    def extend(
        self, matches: _Matches, symbols: np.ndarray | None = None
    ) -> tuple[_Matches, np.ndarray]:
        """Extend each match by its symbol, or by every possible one if omitted. Return the matches and symbols used."""
        match_idx = np.arange(len(matches.row))
        low = matches.row
        high = matches.row + matches.size
        mirror = matches.mirror
        for bit, zeros_before in self.levels:
            zero_low = zeros_before[low]
            zero_high = zeros_before[high]
            n_zeros = zero_high - zero_low
            to_zero, to_one = n_zeros > 0, n_zeros < high - low
            if symbols is not None:
                is_one = symbols[match_idx] >> bit & 1 == 1
                to_zero, to_one = to_zero & ~is_one, to_one & is_one
            branches = [
                (match_idx, match_idx),
                (zero_low, zeros_before[-1] + low - zero_low),
                (zero_high, zeros_before[-1] + high - zero_high),
                (mirror, mirror + n_zeros),
            ]
            to_zero, to_one = np.flatnonzero(to_zero), np.flatnonzero(to_one)
            match_idx, low, high, mirror = (
                np.concatenate([left[to_zero], right[to_one]])
                for left, right in branches
            )
        extended = _Matches(
            matches.search[match_idx],
            self.rows[low],
            mirror,
            high - low,
            matches.erred[match_idx],
        )
        return extended, self.symbols[low]


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort all suffixes except the last, comparing only up to the next delimiter since no pattern crosses one."""
    end = len(text) - 1
    next_pos = np.append(
        np.where(text[1:] == _DELIMITER, end, np.arange(1, end + 1)), end
    )
    keys = text
    while (next_pos < end).any():
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * (keys.max() + 1) + keys[next_pos]
        next_pos = next_pos[next_pos]
    return np.argsort(keys[:-1])


class WordIndex:
    """FM-index over a list of distinct, non-empty words. A word's ID is its position in that list."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(self.lengths)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0)[code_points]
        self.text = np.insert(symbols, np.append(0, ends), _DELIMITER)
        self.starts = ends - self.lengths + np.arange(1, len(words) + 1)
        self.towards = {
            LEFT: _BurrowsWheelerTransform(self.text),
            RIGHT: _BurrowsWheelerTransform(self.text[::-1]),
        }

    def one_edit_away(
        self, word_ids: np.ndarray, start: np.ndarray, stop: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (word ID, neighbor ID) pairs for one substitution or deletion at offsets ``start .. stop - 1``.

        The offsets must lie in the half of the word given by ``direction``. The other half is matched exactly, from
        the middle to its delimiter. The search then reverses and matches the remaining half with a budget of one edit.
        Only the first character in a run of identical characters may be deleted, which avoids duplicate pairs.
        """
        word_starts = self.starts[word_ids]
        lengths = self.lengths[word_ids]
        middle = word_starts + lengths // 2 - (direction == LEFT)
        matches = self._match_exactly(middle - direction, -direction)
        matches = matches._replace(row=matches.mirror, mirror=matches.row)
        completed = [matches.where(matches.erred)]
        step = 0
        while len(matches.search):
            pos = middle[matches.search] + direction * step
            offset = pos - word_starts[matches.search]
            can_edit = (
                ~matches.erred
                & (start[matches.search] <= offset)
                & (offset < stop[matches.search])
            )
            extended, symbols = self.towards[direction].extend(matches, self.text[pos])
            completed.append(extended.where((symbols == _DELIMITER) & extended.erred))
            substituted, new_symbols = self.towards[direction].extend(
                matches.where(can_edit)
            )
            differs = (new_symbols != _DELIMITER) & (
                new_symbols != self.text[middle[substituted.search] + direction * step]
            )
            deleted = matches.where(can_edit & (self.text[pos] != self.text[pos - 1]))
            edited = _concat_matches([substituted.where(differs), deleted])
            matches = _concat_matches(
                [
                    extended.where(symbols != _DELIMITER),
                    edited._replace(erred=~edited.erred),
                ]
            )
            step += 1
        full_matches = _concat_matches(completed)
        delimiter_pos = self.towards[LEFT].suffixes[
            full_matches.row if direction == LEFT else full_matches.mirror
        ]
        return word_ids[full_matches.search], np.searchsorted(
            self.starts, delimiter_pos
        )

    def _match_exactly(self, start_pos: np.ndarray, direction: int) -> _Matches:
        """Match the text from each start position up to and including the next delimiter in ``direction``."""
        zeros = np.zeros_like(start_pos)
        matches = _Matches(
            np.arange(len(start_pos)),
            zeros,
            zeros,
            zeros + len(self.text) - 1,
            zeros > 0,
        )
        completed = [matches.where(matches.erred)]
        step = 0
        while len(matches.search):
            matches, symbols = self.towards[direction].extend(
                matches, self.text[start_pos[matches.search] + direction * step]
            )
            completed.append(matches.where(symbols == _DELIMITER))
            matches = matches.where(symbols != _DELIMITER)
            step = step + 1
        return _concat_matches(completed)
