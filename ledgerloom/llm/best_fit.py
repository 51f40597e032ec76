"""Best-fit decreasing bin packing, using a segment tree over the bins' remaining capacity.

Items are placed, longest first, into the open bin with the least free space that fits them. Items
of equal length are interchangeable, as are bins with equal free space, so both are processed in
batches: one tree lookup places as many items as the returned bins can hold. The result is the same
as placing items one at a time, but time and memory depend only on the bin capacity.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Bin assignment for the items of one ``length`` with ranks in ``[first_rank, end_rank)``.

    Items fill consecutive bins from ``first_bin``, ``per_bin`` each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of open bins, indexed by free space in a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, bins: range) -> None:
        """Add a range of bins with the given free space. Full bins are ignored."""
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of bins with the least free space that fits ``length``, in O(log capacity)."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack items given their count per length. Bins are numbered from 0 as they are opened.

    Each length adds at most two bin ranges, and filling a range more than halves its free space, so
    there are fewer than ``2 * capacity * (log2(capacity) + 2)`` placements for any number of items.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    open_bins, num_bins = OpenBins(capacity), 0
    for length, count in sorted(counts.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            best_fit = open_bins.take_tightest(length)
            if best_fit is None:
                num_new = -((num_placed - count) // (capacity // length))
                best_fit = (capacity, range(num_bins, num_bins + num_new))
                num_bins = num_bins + num_new
            free_space, bins = best_fit
            # A bin remains the best fit until it can no longer hold another item.
            while bins and num_placed < count:
                per_bin = min(free_space // length, count - num_placed)
                filled = bins[: (count - num_placed) // per_bin]
                end_rank = num_placed + per_bin * len(filled)
                yield Placement(
                    length,
                    num_placed,
                    end_rank,
                    filled.start,
                    per_bin,
                    capacity - free_space,
                )
                open_bins.put(free_space - per_bin * length, filled)
                bins, num_placed = bins[len(filled) :], end_rank
            open_bins.put(free_space, bins)
