"""A binary indexed tree (Fenwick, 1994) with vectorized queries."""

import numpy as np


class FenwickTree:
    """Prefix sums over several counters per block.

    Node i stores the sum of the ``i & -i`` blocks ending at the i-th block.
    """

    def __init__(self, counts: np.ndarray):
        self._nodes = np.insert(counts.astype(np.int64), 0, 0, axis=0)
        self._steps = [1 << level for level in range(len(counts).bit_length())]
        for step in self._steps:
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def before(self, blocks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums for each block index."""
        prefix_sums = np.zeros((len(blocks), self._nodes.shape[1]), np.int64)
        while blocks.any():
            prefix_sums += self._nodes[blocks]
            blocks = blocks & (blocks - 1)
        return prefix_sums

    def descend(
        self, counter_idx: int, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block containing each zero-based rank of a counter, and the sums before it.

        Uses binary lifting: from largest to smallest, take each step that does not overshoot.
        """
        blocks = np.zeros(len(ranks), np.int64)
        prefix_sums = self.before(blocks)
        for step in reversed(self._steps):
            next_sums = prefix_sums + self._nodes.take(
                blocks + step, axis=0, mode="clip"
            )
            can_advance = (blocks + step < len(self._nodes)) & (
                next_sums[:, counter_idx] <= ranks
            )
            blocks[can_advance] += step
            prefix_sums[can_advance] = next_sums[can_advance]
        return blocks, prefix_sums
