"""A sparse table for vectorised range minimum queries, with two lookups per range."""

from __future__ import annotations

import numpy as np


class RangeMinimum:
    """A sparse table whose level ``k`` holds the minimum of the ``2 ** k`` values from each index."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = np.tile(values, (max(len(values), 1).bit_length(), 1))
        for level in range(1, len(self._levels)):
            prev_level = self._levels[level - 1]
            half_width = 1 << level - 1
            self._levels[level, :-half_width] = np.minimum(
                prev_level[:-half_width], prev_level[half_width:]
            )

    def least(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range ``[start, stop)``."""
        level = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self._levels[level, starts], self._levels[level, stops - (1 << level)]
        )

    def reach_left(self, stops: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the smallest ``start`` such that no value in ``[start, stop)`` is below the threshold."""
        return self._search(stops, thresholds, -1)

    def reach_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the largest ``stop`` such that no value in ``[start, stop)`` is below the threshold."""
        return self._search(starts, thresholds, 1)

    def _search(
        self, positions: np.ndarray, thresholds: np.ndarray, direction: int
    ) -> np.ndarray:
        """Binary search: take each stride, longest first, if its minimum meets the threshold."""
        positions = positions.copy()
        size = self._levels.shape[1]
        for level in reversed(range(len(self._levels))):
            candidates = positions + (direction << level)
            (valid_idx,) = ((candidates >= 0) & (candidates <= size)).nonzero()
            valid_idx = valid_idx[
                self._levels[level, np.minimum(positions, candidates)[valid_idx]]
                >= thresholds[valid_idx]
            ]
            positions[valid_idx] = candidates[valid_idx]
        return positions
