"""Helpers for running Arrow UDFs over text batches and dictionary-encoding their words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgerloom.llm.workers import prepare_workers, release_memory

# Intermediate arrays are several times larger than the input, so cap batches at about this size.
BATCH_BYTES = 2_200_000


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def get_text_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer and boundary offsets without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most ``BATCH_BYTES`` of text. A larger text gets its own slice."""
    _, offsets = get_text_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right")) - 1
        yield slice(start, start := max(start + 1, end))


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., dict | Iterable[tuple]],
    fields: pa.StructType,
    *inputs: Column,
) -> DataFrame:
    """Add the columns in ``fields`` by applying ``compute`` to Arrow arrays of the ``inputs``.

    The first input must be a non-null text column. ``compute`` returns either a dict of arrays
    keyed by field name or one tuple per row. Each row is evaluated once regardless of downstream
    filters, and only the input columns are serialized to Python.
    """

    def to_struct_array(result: dict | Iterable[tuple]) -> pa.Array:
        if not isinstance(result, dict):
            return pa.array(list(result), fields)
        arrays = [pa.array(result[field.name]).cast(field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=list(fields))

    @arrow_udf(from_arrow_type(fields))
    def compute_udf(*arrays: pa.Array) -> pa.Array:
        chunks = [
            to_struct_array(compute(*(array[batch_slice] for array in arrays)))
            for batch_slice in iter_batch_slices(arrays[0])
        ]
        release_memory()
        return pa.concat_arrays([pa.array([], fields), *chunks])

    prepare_workers(rows.sparkSession)
    # The inline generator stops Spark from duplicating the UDF call into filters on its output.
    return rows.select(
        *columns_except(rows, fields.names), inline(F.array(compute_udf(*inputs)))
    )


def columns_except(rows: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except the given lowercase ``names``, escaping special characters."""
    excluded = set(names)
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in excluded
    ]


def pack_row_struct(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*columns_except(rows)).alias("row")


@dataclass(frozen=True)
class Words:
    """The words of a text batch, in order, dictionary-encoded as indices into ``vocabulary``."""

    codes: np.ndarray
    vocabulary: pa.Array
    owners: np.ndarray
    texts: int

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of strings per text, dropping empty strings."""
        flattened = word_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(flattened), 0)
        encoded = flattened.filter(is_non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            text_indices.to_numpy(),
            len(word_lists),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets per text: text ``i`` spans ``codes[bounds[i]:bounds[i + 1]]``."""
        return np.searchsorted(self.owners, np.arange(self.texts + 1))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        prefix_sums = np.cumsum(vocab_values.cast(pa.int64()).to_numpy()[self.codes])
        return np.diff(np.concatenate([[0], prefix_sums])[self.bounds])

    def distinct_counts(self) -> np.ndarray:
        """Return the number of distinct words in each text."""
        text_word_pairs = pc.unique(pa.array(self.owners << 32 | self.codes)).to_numpy()
        return np.bincount(text_word_pairs >> 32, minlength=self.texts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each row across the given integer columns."""
    hashes = np.ones(1, np.uint64)
    for column in columns:
        hashes = splitmix64(hashes + column.astype(np.uint64, copy=False))
    return hashes
