"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Values are replaced by their frequency rank, and each rank is split into chunks, least significant
first. Level 0 holds every value's first chunk, level 1 the second chunk of those that need one, and
so on. Each level has a continuation bitmap, and the number of set bits before a value is its index
in the next level. A rank directory returns that count in constant time, so random access reads a
few bytes per level without decoding any other value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Chunk width in bits for each level. Each width divides a byte evenly, and they sum to 32.
CHUNK_BITS = (8, 4, 4, 8, 8)

# A superblock has 65,536 bits, so counts within it fit in 16 bits.
_WORDS_PER_SUPERBLOCK = 1024


@dataclass(frozen=True)
class RankedBitmap:
    """A bitmap of 64-bit words, with cumulative popcounts per superblock and per word."""

    words: np.ndarray
    before_superblock: np.ndarray
    within_superblock: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "RankedBitmap":
        """Pack a boolean array into words and build the rank directories."""
        words = np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view(
            "<u8"
        )
        popcounts = np.bitwise_count(words).astype(np.int64)
        word_ranks = np.cumsum(popcounts) - popcounts
        superblock_ranks = word_ranks[::_WORDS_PER_SUPERBLOCK].astype("<i8")
        relative_ranks = (
            word_ranks
            - np.repeat(superblock_ranks, _WORDS_PER_SUPERBLOCK)[: len(words)]
        )
        return cls(words, superblock_ranks, relative_ranks.astype("<u2"))

    def probe(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each index and its rank (the number of set bits before it)."""
        word_idx = indices >> 6
        mask = np.uint64(1) << (indices & 63).astype(np.uint64)
        word = self.words[word_idx]
        word_rank = (
            self.before_superblock[word_idx // _WORDS_PER_SUPERBLOCK]
            + self.within_superblock[word_idx]
        )
        return word & mask != 0, word_rank + np.bitwise_count(
            word & (mask - np.uint64(1))
        )

    def ones(self) -> np.ndarray:
        """Return the indices of all set bits."""
        bits = np.unpackbits(self.words.view(np.uint8), bitorder="little")
        return np.flatnonzero(bits.view(bool))


@dataclass(frozen=True)
class Level:
    """One chunk of each value that reaches this level, plus the continuation bitmap."""

    bits: int
    chunks: np.ndarray
    continues: RankedBitmap

    @classmethod
    def of(cls, values: np.ndarray, bits: int) -> "Level":
        """Pack the low ``bits`` of each value, filling each byte from its least significant bit."""
        per_byte = 8 // bits
        low_bits = np.pad(
            values.astype(np.uint8) & (1 << bits) - 1, (0, -len(values) % per_byte)
        )
        chunks = np.bitwise_or.reduce(
            [low_bits[k::per_byte] << k * bits for k in range(per_byte)]
        )
        return cls(bits, chunks, RankedBitmap.of(values >> bits != 0))

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the chunks at the given indices of this level."""
        bit_offsets = indices * self.bits
        return self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.bits) - 1

    def first_chunks(self, count: int) -> np.ndarray:
        """Return the first ``count`` chunks of this level."""
        parts = [
            self.chunks >> shift & (1 << self.bits) - 1
            for shift in range(0, 8, self.bits)
        ]
        return np.stack(parts, axis=1).ravel()[:count].astype(np.uint32)


@dataclass(frozen=True)
class AddressableCodes:
    """An encoded sequence of ``length`` uint32 values; ``symbols`` is sorted most frequent first."""

    length: int
    symbols: np.ndarray
    levels: Sequence[Level]

    @classmethod
    def encode(cls, values: np.ndarray) -> "AddressableCodes":
        """Encode ``values``, building only as many levels as needed."""
        dict_encoded = pa.array(values, pa.uint32()).dictionary_encode()
        dict_indices = dict_encoded.indices.to_numpy()
        by_frequency = np.argsort(-np.bincount(dict_indices), kind="stable")
        remaining = np.argsort(by_frequency).astype(np.uint32)[dict_indices]
        levels = []
        while len(remaining):
            bits = CHUNK_BITS[len(levels)]
            levels.append(Level.of(remaining, bits))
            remaining >>= bits
            remaining = remaining[np.flatnonzero(remaining != 0)]
        return cls(
            len(values),
            dict_encoded.dictionary.to_numpy()[by_frequency].astype("<u4"),
            levels,
        )

    def at(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the values at arbitrary indices by following each through the levels."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self.length:
            raise IndexError(f"Places must lie between 0 and {self.length - 1}")
        ranks = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            ranks[pending] |= level.chunks_at(indices) << shift
            has_next, next_indices = level.continues.probe(indices)
            indices = next_indices[has_next]
            pending = pending[has_next]
            shift += level.bits
        return self.symbols[ranks]

    def decode(self) -> np.ndarray:
        """Decode all values. A full scan needs no rank queries, as levels preserve value order."""

        def decode_ranks(depth: int, count: int) -> np.ndarray:
            if not count:
                return np.zeros(0, np.uint32)
            level = self.levels[depth]
            ranks = level.first_chunks(count)
            continued_indices = level.continues.ones()
            ranks[continued_indices] |= (
                decode_ranks(depth + 1, len(continued_indices)) << level.bits
            )
            return ranks

        return self.symbols[decode_ranks(0, self.length)]

    def sections(self) -> list[np.ndarray]:
        """Return the symbols, followed by each level's chunks, bitmap and two rank directories."""
        arrays = [self.symbols]
        for level in self.levels:
            bitmap = level.continues
            arrays += [
                level.chunks,
                bitmap.words,
                bitmap.before_superblock,
                bitmap.within_superblock,
            ]
        return arrays

    @classmethod
    def from_sections(
        cls, length: int, sections: Sequence[np.ndarray]
    ) -> "AddressableCodes":
        """Rebuild the codes from their ``sections``, given as byte arrays, without copying."""
        levels = []
        for bits, start in zip(CHUNK_BITS, range(1, len(sections), 4)):
            chunks, words, superblock_ranks, relative_ranks = sections[
                start : start + 4
            ]
            bitmap = RankedBitmap(
                words.view("<u8"),
                superblock_ranks.view("<i8"),
                relative_ranks.view("<u2"),
            )
            levels.append(Level(bits, chunks, bitmap))
        return cls(length, sections[0].view("<u4"), levels)
