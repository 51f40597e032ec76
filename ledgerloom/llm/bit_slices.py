"""Exact cross-products of integer columns, computed from their bit planes.

In a bit-sliced layout (O'Neil and Quass, SIGMOD 1997), each word holds the same bit of 64 rows. The
dot product of two columns is the number of rows with bit p set in one and bit q set in the other,
weighted by ``2 ** (p + q)`` and summed over p and q. Only integer counts are involved, so there is
no rounding error.
"""

import numpy as np

_WORD_BITS = 64


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Pack a non-negative matrix into words indexed by (64-row group, column, bit)."""
    num_rows, num_columns = values.shape
    by_column = np.zeros(
        (num_columns, -(-num_rows // _WORD_BITS) * _WORD_BITS), np.int64
    )
    by_column[:, :num_rows] = values.T
    bits = range(max(1, int(values.max(initial=0)).bit_length()))
    planes = [np.packbits(by_column & (1 << bit) != 0, axis=1) for bit in bits]
    return np.ascontiguousarray(np.stack(planes).view(np.uint64).T)


def weighted_popcounts(planes: np.ndarray) -> np.ndarray:
    """Return the dot product of every pair of columns as Python integers."""
    num_words, num_columns, num_bits = planes.shape
    num_rows = num_words * _WORD_BITS
    fits_int64 = num_rows * 4**num_bits < 2**63
    weights = np.array(
        [1 << bit for bit in range(num_bits)], np.int64 if fits_int64 else object
    )
    upper = np.zeros((num_columns, num_columns), weights.dtype)
    for column in range(num_columns):
        for bit, weight in enumerate(weights):
            popcounts = np.bitwise_count(
                planes[:, column:] & planes[:, column, bit, None, None]
            )
            counts = popcounts.sum(axis=0, dtype=np.min_scalar_type(num_rows))
            upper[column, column:] += weight * (counts @ weights)
    return (upper + np.triu(upper, 1).T).astype(object)


def compute_moment_matrix(values: np.ndarray) -> np.ndarray:
    """Return ``X.T @ X`` as Python integers, where X is ``values`` with a leading column of ones.

    The first row holds the row count followed by the column sums. Columns are shifted to a minimum
    of 0 before slicing, so the number of planes depends on their range rather than their magnitude.
    """
    column_mins = values.min(axis=0)
    shifted = np.insert(values - column_mins, 0, 1, axis=1)
    products = weighted_popcounts(to_bit_planes(shifted))
    shift = np.insert(column_mins, 0, 0).astype(object)
    products += np.outer(shift, products[0])
    return products + np.outer(products[:, 0], shift)
