"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", ICML 2022)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.texts import Words, splitmix64, hash_sequences

_SHINGLES_PER_STEP = 1024


def shingle_set(text: str, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``size`` consecutive words, with A-Z lowercased.

    Words are split on ASCII whitespace. A shorter text yields one shingle, or none if it is empty.
    """
    words = text.encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def shingle_hashes(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's ``shingle_set`` as sorted 64-bit hashes."""
    words = Words.split(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.codes
    ]
    num_ngrams = max(0, len(word_hashes) - size + 1)
    ngram_hashes = hash_sequences(
        word_hashes[offset : offset + num_ngrams] for offset in range(size)
    )
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= size:
            doc_hashes = np.sort(ngram_hashes[start : end - size + 1])
            yield doc_hashes[
                np.concatenate([[True], doc_hashes[1:] != doc_hashes[:-1]])
            ]
        elif end > start:
            yield hash_sequences(word_hashes[start:end, None])
        else:
            yield word_hashes[:0]


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures of length ``bands * rows`` from two permutations.

    The first permutation mixes the shingle hashes, whose leading bits become positions on a ring of
    size ``2 ** circle_bits``. The second maps those positions to values. Signature element k is the
    set's minimum value after circularly shifting the second permutation by k, so all values for one
    shingle are contiguous in a single lookup table and no per-element hashing is needed.

    Two sets with Jaccard similarity s share a band with probability
    ``1 - (1 - s ** rows) ** bands``. With the defaults, the false negative rate is 3 per million
    pairs at s = 0.8 and less than one in 10^12 at s = 0.9.
    """

    bands: int = 32
    rows: int = 5
    circle_bits: int = 22
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of shingle hashes."""
        shifts = _circulant_shifts(self)
        positions = splitmix64(shingles ^ np.uint64(self.seed)) >> 64 - self.circle_bits
        min_values = np.full(shifts.shape[1], 1 << self.circle_bits, np.uint32)
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            chunk = positions[start : start + _SHINGLES_PER_STEP].view(np.int64)
            np.minimum(min_values, shifts[chunk].min(axis=0), out=min_values)
        return min_values

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature, along with its band index, into a 64-bit LSH key."""
        banded = signatures.reshape(len(signatures), self.bands, self.rows)
        columns = [np.arange(self.bands), *np.moveaxis(banded, 2, 0)]
        return hash_sequences(columns).view(np.int64)


@lru_cache(maxsize=1)
def _circulant_shifts(minhash: CirculantMinHash) -> np.ndarray:
    """Return a view whose row p holds the second permutation at p, p + 1, ..., wrapping around."""
    signature_length = minhash.bands * minhash.rows
    permutation = np.arange(1 << minhash.circle_bits, dtype=np.uint32)
    np.random.RandomState(minhash.seed).shuffle(permutation)
    return sliding_window_view(
        np.append(permutation, permutation[: signature_length - 1]), signature_length
    )
