"""Sequence packing that only splits documents longer than a sequence (Ding et al., 2024).

The result matches best-fit decreasing run over the whole corpus rather than per partition. The
packing plan is built from a histogram of chunk lengths, and each chunk looks up its placement by
its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from ledgerloom.llm.best_fit import Placement, best_fit_decreasing
from ledgerloom.llm.texts import iter_batch_slices, pack_row_struct, sanitize_text
from ledgerloom.llm.tokenizer import TokenizerFile
from ledgerloom.llm.workers import prepare_workers, release_memory
from ledgerloom.skew import compute_bucket_offsets, top_k_per_key
from ledgerloom.workspace import stored

_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    end_id: int,
    pad_id: int | None = None,
) -> DataFrame:
    """Tokenize, chunk and pack documents, returning the output of ``assemble_sequences``.

    If ``pad_id`` is set, sequences are padded to ``capacity``; ``n_tokens`` excludes the padding.
    """
    chunks = tokenize_and_chunk(docs, tokenizer, capacity, end_id)
    sequences = assemble_sequences(assign_chunks_to_sequences(chunks, capacity))
    if pad_id is None:
        return sequences
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences.withColumn(
        "ids", rpad("ids", capacity * _TOKEN_ID_DTYPE.itemsize, padding)
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each document chunk.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one token.
    Only documents longer than ``capacity`` are split; the first chunk holds the remainder and the
    rest are full. ``ids`` contains little-endian unsigned 32-bit integers. Duplicate rows and rows
    with a null id are treated as regular documents. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for row_slice in iter_batch_slices(texts):
                yield _build_chunk_batch(
                    doc_ids[row_slice],
                    tokenizer.encode(texts[row_slice]),
                    capacity,
                    end_id,
                )
            release_memory()

    prepare_workers(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", sanitize_text()).mapInArrow(chunk_batches, schema)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a dense, zero-based ``sequence_id`` and an ``offset`` in that sequence.

    Chunks must have a ``doc_id``, a ``piece`` index and a ``length`` between 1 and ``capacity``.
    Chunks of equal length are ordered by a hash of ``doc_id`` and ``piece``, which randomizes the
    corpus order independently of partitioning. Duplicate rows are placed separately, and empty
    input gives empty output. Other columns are passed through unless an output overwrites them.

    The size of the collected counts and of the broadcast plan is bounded by the capacity.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # Materialize the tiebreaker so that a retried task orders duplicate rows the same way.
    tiebreaker = monotonically_increasing_id().alias("serial")
    sort_key = xxhash64("doc_id", "piece").alias("lot")
    rows = stored(
        chunks.select(pack_row_struct(chunks), "length", sort_key, tiebreaker)
    )
    length_counts = dict(rows.groupBy("length").count().collect())
    length_stats, plan = _build_placement_tables(
        chunks.sparkSession, length_counts, capacity
    )

    rank = col("rank")
    return (
        _rank_within_length(rows.join(broadcast(length_stats), "length"))
        .withColumn("stretch", expr("rank div stride"))
        .join(broadcast(plan), ["length", "stretch"])
        .filter((col("first_rank") <= rank) & (rank < col("end_rank")))
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_rank) div per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and chunk metadata (``pieces``).

    The chunk offsets provide the boundaries needed to build an attention mask.
    """
    metadata = struct("offset", "length", "doc_id", "piece").alias("about")
    sorted_chunks = sort_array(collect_list(struct(metadata, "ids")))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.about").alias("pieces"),
        )
    )


def compute_packing_efficiency(assigned_chunks: DataFrame, capacity: int) -> DataFrame:
    """Return a single row of packing efficiency metrics.

    ``fewest_possible`` is a lower bound on ``sequences``. ``fill`` is the fraction of the total
    capacity occupied by tokens, or null if there are no sequences.
    """
    tokens = col("tokens")
    sequences = col("sequences")
    return assigned_chunks.agg(
        count_if(col("piece") == 0).alias("documents"),
        count_if(col("piece") == 1).alias("cut_documents"),
        coalesce(F.sum("length"), lit(0)).alias("tokens"),
        count_if(col("offset") == 0).alias("sequences"),
    ).withColumns(
        {
            "fewest_possible": ceil(tokens / capacity),
            "fill": try_divide(tokens, sequences * capacity),
        }
    )


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.LargeListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = encoded.value_lengths().to_numpy() + 1
    token_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
    ).astype(_TOKEN_ID_DTYPE)
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    remaining_chunks = (
        np.cumsum(chunk_counts)[doc_indices] - np.arange(len(doc_indices)) - 1
    )
    chunk_ends = doc_lengths[doc_indices] - remaining_chunks * capacity
    chunk_lengths = np.minimum(chunk_ends, capacity)
    byte_offsets = np.insert(np.cumsum(chunk_lengths), 0, 0) * _TOKEN_ID_DTYPE.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": (chunk_counts[doc_indices] - remaining_chunks - 1).astype(
                np.int32
            ),
            "start": chunk_ends - chunk_lengths,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


def _build_placement_tables(
    spark: SparkSession, length_counts: Mapping[int, int], capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Build lookup tables of ``count`` and ``stride`` per length and of placements per rank bucket.

    To speed up the range join, each length's ranks are split into buckets (``stretch``) of width
    ``stride``, about one per placement. Each chunk then joins with about two placements, even if
    its length has thousands of them.
    """

    def to_dataframe(rows: list[tuple], columns: Sequence[str]) -> DataFrame:
        column_arrays = np.array(rows, np.int64).reshape(-1, len(columns)).T
        return spark.createDataFrame(pa.table(list(column_arrays), columns))

    placements = list(best_fit_decreasing(length_counts, capacity))
    placement_counts = Counter(placement.length for placement in placements)
    strides = {
        length: -(-count // placement_counts[length])
        for length, count in length_counts.items()
    }
    placement_rows = []
    for placement in placements:
        first_bucket, last_bucket = (
            rank // strides[placement.length]
            for rank in (placement.first_rank, placement.end_rank - 1)
        )
        placement_rows += (
            (bucket, *placement) for bucket in range(first_bucket, last_bucket + 1)
        )
    length_rows = [
        (length, count, strides[length]) for length, count in length_counts.items()
    ]
    return (
        to_dataframe(length_rows, ["length", "count", "stride"]),
        to_dataframe(placement_rows, ["stretch", *Placement._fields]),
    )


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, using about sqrt(``count``) hash buckets."""
    bucketed = rows.withColumn("band", pmod("lot", ceil(sqrt("count"))))
    return (
        top_k_per_key(bucketed, ["length", "band"], ["lot", "serial"])
        .join(compute_bucket_offsets(bucketed, ["length"], lit(1)), ["length", "band"])
        .withColumn("rank", col("before_band") + col("place") - 1)
    )
