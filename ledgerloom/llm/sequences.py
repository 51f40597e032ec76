"""Chunking and unpacking of pre-tokenized data for best-fit packing, using column expressions.

``ids`` always holds little-endian unsigned 32-bit integers, the format used by token store
documents and encoded fill-in-the-middle examples. This allows a corpus to be repacked for a
different context length without retokenizing it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    flatten,
    floor,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    substr,
    transform,
    when,
)

_ID_BYTES = 4


def chunk_token_ids(docs: DataFrame, capacity: int) -> DataFrame:
    """Split pre-tokenized documents into the same chunks as ``packing.tokenize_and_chunk``.

    Expects ``doc_id`` and ``ids``, with the EOS token already appended. Null or empty ``ids``
    produce no chunks. Duplicate rows and rows with a null ``doc_id`` are processed like any other
    document. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def build_chunk(end: Column) -> Column:
        length = least(end, lit(capacity))
        start = end - length
        return struct(
            start.alias("start"),
            length.alias("length"),
            _slice_token_ids(start, length),
        )

    n_tokens = floor(F.length("ids") / _ID_BYTES)
    end_offsets = when(
        n_tokens > 0, sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))
    )
    # Slice before exploding, so that a long document is not copied once per chunk.
    chunks = posexplode(transform(end_offsets, build_chunk)).alias("piece", "cut")
    return docs.select("doc_id", chunks).select("doc_id", "piece", "cut.*")


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Invert ``packing.assemble_sequences``: return each chunk with its ids, without padding."""
    chunk_ids = _slice_token_ids(col("offset"), col("length"))
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", chunk_ids
    )


def position_ids() -> Column:
    """Return a packed sequence's position ids, restarting at 0 per chunk and excluding padding."""
    lengths = col("pieces.length").cast("array<int>")
    return flatten(transform(lengths, lambda length: sequence(lit(0), length - 1)))


def _slice_token_ids(start: Column, length: Column) -> Column:
    start_byte = (start * _ID_BYTES + 1).cast("int")
    n_bytes = (length * _ID_BYTES).cast("int")
    return substr("ids", start_byte, n_bytes).alias("ids")
