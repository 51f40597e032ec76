"""Compute order statistics over many ranges of an array without sorting or materializing them."""

import numpy as np


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    return np.concatenate([[0], np.cumsum(values)])


class WaveletMatrix:
    """A wavelet matrix (Claude and Navarro, 2012) over integers with frequencies ``copies``.

    Each level stably partitions the values by one bit of their rank, so a range stays contiguous
    from one level to the next. Ranges are passed as arrays of start and end indices.
    """

    def __init__(self, values: np.ndarray, copies: np.ndarray):
        self._distinct, codes = np.unique(values, return_inverse=True)
        self._copies = prefix_sums(copies)
        self._levels = []
        for bit in reversed(range((len(self._distinct) - 1).bit_length())):
            is_zero_bit = (codes >> bit) & 1 == 0
            self._levels.append(
                (prefix_sums(is_zero_bit), prefix_sums(copies * is_zero_bit))
            )
            order = np.argsort(~is_zero_bit, kind="stable")
            codes, copies = codes[order], copies[order]

    def select(
        self, start: np.ndarray, end: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        """Return the value with the given zero-based rank in each range."""
        codes = np.zeros_like(rank)
        for zero_counts, zero_weights in self._levels:
            zeros_in_range = zero_weights[end] - zero_weights[start]
            is_one_bit = rank >= zeros_in_range
            start, end = (
                np.where(
                    is_one_bit,
                    zero_counts[-1] + index - zero_counts[index],
                    zero_counts[index],
                )
                for index in (start, end)
            )
            rank = rank - zeros_in_range * is_one_bit
            codes = 2 * codes + is_one_bit
        return self._distinct[codes]

    def centre_and_spread(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each range's size, twice its median and four times its median absolute deviation."""
        size = self._copies[end] - self._copies[start]
        median_ranks = (size - 1) // 2, size // 2
        twice_median = sum(self.select(start, end, rank) for rank in median_ranks)
        return (
            size,
            twice_median,
            sum(
                self._deviation(start, end, size, twice_median, rank)
                for rank in median_ranks
            ),
        )

    def _deviation(self, start, end, size, twice_median, rank) -> np.ndarray:
        """Return twice the ``rank``-th smallest absolute deviation from the median (zero-based).

        The values within that deviation have consecutive ranks, so binary search finds the first.
        """
        low, high = np.zeros_like(rank), size - rank - 1
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            boundary_ranks = mid, mid + rank[active] + 1
            search_right = (
                sum(
                    self.select(start[active], end[active], boundary)
                    for boundary in boundary_ranks
                )
                < twice_median[active]
            )
            low[active[search_right]], high[active[~search_right]] = (
                mid[search_right] + 1,
                mid[~search_right],
            )
        min_value, max_value = (
            self.select(start, end, position) for position in (low, low + rank)
        )
        return np.maximum(twice_median - 2 * min_value, 2 * max_value - twice_median)
