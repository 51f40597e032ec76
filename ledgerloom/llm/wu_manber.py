"""Multi-pattern matching over word sequences (Wu and Manber, 1994).

Words are encoded as integers and serve as the algorithm's characters. The search is vectorized:
many cursors, each scanning its own chunk of text, advance together with a few array operations.
"""

import numpy as np

from ledgerloom.llm.texts import hash_sequences

BLOCK_WORDS = 2
WORDS_PER_CURSOR = 256


class WuManber:
    """Finds all occurrences of the patterns, each the ``length`` words at an offset in ``starts``.

    Overlapping patterns share one word array, so the tables need only a few integers per pattern.

    The shift table maps the hash of a window's last block to the distance the window can advance
    without skipping a match. When the shift is 0, the block's bucket holds the candidate patterns,
    sorted by a hash of the prefix before the block. Candidates whose prefix hash also matches are
    verified word by word.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self._words = words
        self._starts = starts.astype(np.int32)
        self._length = length
        self._block = min(BLOCK_WORDS, length)
        self._bits = min(24, max(16, (8 * len(starts) * length).bit_length()))

        self._shifts = np.full(
            1 << self._bits, min(255, length - self._block + 1), np.uint8
        )
        for shift in reversed(range(self._shifts[0])):
            self._shifts[self._suffix_hashes(words, starts - shift)] = shift
        keys = self._bucket_keys(words, starts)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match."""
        starts = self._possible_starts(words)
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        bucket_offsets = np.arange(sizes.sum()) - np.repeat(
            np.cumsum(sizes) - sizes, sizes
        )
        starts = np.repeat(starts, sizes)
        pattern_ids = self._by_key[np.repeat(bucket_starts, sizes) + bucket_offsets]
        for offset in range(self._length):
            is_match = (
                words[starts + offset]
                == self._words[self._starts[pattern_ids] + offset]
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _possible_starts(self, words: np.ndarray) -> np.ndarray:
        n_windows = len(words) - self._length + 1
        cursors = np.arange(0, n_windows, WORDS_PER_CURSOR)
        ends = np.minimum(cursors + WORDS_PER_CURSOR, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._suffix_hashes(words, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)

    def _suffix_hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the last block of the window at each start offset to a shift table index."""
        block_offsets = range(self._length - self._block, self._length)
        return (
            hash_sequences(words[starts + offset] for offset in block_offsets)
            >> 64 - self._bits
        )

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys with the suffix hash in the high bits and the prefix hash in the low bits."""
        prefix_hashes = hash_sequences(
            words[starts + offset] for offset in range(self._length - self._block)
        )
        return (
            self._suffix_hashes(words, starts) << 64 - self._bits
            | prefix_hashes >> self._bits
        )
