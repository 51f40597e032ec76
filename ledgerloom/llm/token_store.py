"""Sharded, random-access storage for a corpus as a single sequence of token ids."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, shiftright, xxhash64

from ledgerloom.errors import InvalidDirectoryError
from ledgerloom.llm.addressable_codes import AddressableCodes
from ledgerloom.llm.texts import iter_batch_slices, sanitize_text
from ledgerloom.llm.token_shard import TokenShard
from ledgerloom.llm.tokenizer import TokenizerFile
from ledgerloom.llm.workers import prepare_workers, release_memory
from ledgerloom.skew import join_lookup, compute_bucket_offsets, cumulative_window
from ledgerloom.sources.filesystem import is_folder, make_folder, to_qualified_uri
from ledgerloom.workspace import stored

SHARD_TOKENS = 2_000_000
SHARDS_PER_TASK = 8

# Positions are bucketed into blocks of 2 ** 20 so they can be matched to shards with an equi-join.
_BLOCK_BITS = 20


@dataclass(frozen=True)
class TokenStore:
    """A directory of ``TokenShard`` files and a ``manifest`` table that lists them."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return ``file``, ``start``, ``n_tokens``, ``n_documents`` and ``n_bytes`` per shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's token offset in the corpus. ``ids`` is a binary column of
        little-endian uint32 token ids, including the EOS token.
        """
        root_uri = to_qualified_uri(self.spark, self.folder)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for manifest_row in (row for batch in batches for row in batch.to_pylist()):
                shard = TokenShard.open(f"{root_uri}/{manifest_row['file']}")
                token_buffer = pa.py_buffer(shard.tokens.decode())
                buffers = [None, pa.py_buffer(4 * shard.bounds), token_buffer]
                token_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(shard.doc_ids), buffers
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids,
                        "start": manifest_row["start"] + shard.bounds[:-1],
                        "n_tokens": np.diff(shard.bounds),
                        "ids": token_ids.cast(pa.binary()),
                    }
                )
            release_memory()

        prepare_workers(self.spark)
        shards = self.manifest().select("file", "start")
        return shards.repartition(shards.count() // SHARDS_PER_TASK + 1).mapInArrow(
            read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each row's ``position`` without decoding adjacent tokens.

        Null and out-of-range positions are dropped.
        """
        root_uri = to_qualified_uri(self.spark, self.folder)

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_runs = pc.run_end_encode(batch["file"])
                run_ends = file_runs.run_ends.to_pylist()
                for file, start, end in zip(
                    file_runs.values.to_pylist(), [0, *run_ends], run_ends
                ):
                    shard_rows = batch.slice(start, end - start)
                    token_ids = TokenShard.open(f"{root_uri}/{file}").tokens.at(
                        shard_rows["place"].to_numpy()
                    )
                    yield pa.record_batch(
                        {
                            "position": shard_rows["position"],
                            "token_id": token_ids.astype(np.int64),
                        }
                    )

        prepare_workers(self.spark)
        position = col("position").cast("bigint")
        last_position = col("start") + col("n_tokens") - 1
        blocks = sequence(
            shiftright("start", _BLOCK_BITS), shiftright(last_position, _BLOCK_BITS)
        )
        return (
            positions.select(position, shiftright(position, _BLOCK_BITS).alias("block"))
            .join(self.manifest().withColumn("block", explode(blocks)), "block")
            .filter(position.between(col("start"), last_position))
            .select("file", "position", (position - col("start")).alias("place"))
            .hint("rebalance", "file")
            .sortWithinPartitions("file")
            .mapInArrow(look_up_tokens, "position bigint, token_id bigint")
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each document, append ``eos_id`` and write shards in ascending ``doc_id`` order.

    A null or empty text produces only the EOS token. Each row is a separate document: null ids
    sort first, and rows with the same id are ordered by text hash. Other columns are ignored.
    A shard is closed after the document that fills it, so documents never span shards.

    The texts are range-partitioned in a single shuffle, and each task writes its own shards. The
    manifest is written last, so a failed run is safe to retry. Raises ``InvalidDirectoryError``
    if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    if is_folder(spark, f"{folder}/manifest"):
        raise InvalidDirectoryError(f"{folder} already holds a token store")
    run_dir = f"shards-{uuid.uuid4().hex}"
    make_folder(spark, f"{folder}/{run_dir}")
    root_uri = to_qualified_uri(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_docs = _encode_documents(batches, tokenizer, eos_id)
        for shard_index, shard in enumerate(_build_shards(encoded_docs, shard_tokens)):
            file = f"{run_dir}/{partition_id:07}-{shard_index:05}.dac"
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "band": partition_id,
                        "file": file,
                        "n_tokens": shard.tokens.length,
                        "n_documents": len(shard.doc_ids),
                        "n_bytes": shard.write(f"{root_uri}/{file}"),
                    }
                ]
            )
            release_memory()

    prepare_workers(spark)
    sort_keys = ["doc_id", "text_hash"]
    shards = stored(
        docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_shards,
            "band bigint, file string, n_tokens bigint, n_documents bigint, n_bytes bigint",
        )
    )
    n_tokens = col("n_tokens")
    start = (
        col("before_band")
        + F.sum(n_tokens).over(cumulative_window(["band"], ["file"]))
        - n_tokens
    )
    manifest = join_lookup(
        shards, compute_bucket_offsets(shards, (), n_tokens), ["band"]
    ).select("file", start.alias("start"), "n_tokens", "n_documents", "n_bytes")
    manifest.write.parquet(f"{folder}/manifest")
    return TokenStore(spark, folder)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: TokenizerFile, eos_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each document's id and its token ids with ``eos_id`` appended."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            token_ids = tokenizer.encode(batch["text"][batch_slice])
            end_offsets = np.cumsum(pc.list_value_length(token_ids).to_numpy())
            tokens = np.insert(token_ids.flatten().to_numpy(), end_offsets, eos_id)
            documents = np.split(
                tokens, end_offsets[:-1] + np.arange(1, len(end_offsets))
            )
            yield from zip(batch["doc_id"][batch_slice].to_pylist(), documents)


def _build_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[TokenShard]:
    while True:
        doc_ids, token_arrays, bounds = [], [], [0]
        for doc_id, tokens in documents:
            doc_ids.append(doc_id)
            token_arrays.append(tokens)
            bounds.append(bounds[-1] + len(tokens))
            if bounds[-1] >= shard_tokens:
                break
        if not token_arrays:
            return
        codes = AddressableCodes.encode(np.concatenate(token_arrays))
        yield TokenShard(pa.array(doc_ids, pa.int64()), np.array(bounds), codes)
