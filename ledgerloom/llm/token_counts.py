"""Cached token counting that avoids encoding the same text twice with the same tokenizer."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, sha2, unhex, xxhash64

from ledgerloom.llm.texts import sanitize_text, with_arrow_columns
from ledgerloom.llm.tokenizer import TokenizerFile
from ledgerloom.skew import join_lookup
from ledgerloom.sources.filesystem import make_folder
from ledgerloom.workspace import stored


@dataclass(frozen=True)
class TokenCountCache:
    """An append-only Parquet table of ``n_tokens`` by ``tokenizer`` version and text ``digest``."""

    spark: SparkSession
    folder: str

    def counts(self, tokenizer: TokenizerFile) -> DataFrame:
        """Read a tokenizer's current entries. Concurrent jobs may have written duplicates."""
        partition_path = self._partition(tokenizer)
        make_folder(self.spark, partition_path)
        return self.spark.read.schema("digest binary, n_tokens bigint").parquet(
            partition_path
        )

    def append(self, tokenizer: TokenizerFile, counts: DataFrame) -> None:
        """Append cache entries. Each is valid on its own, so a partial write is safe."""
        counts.select("digest", "n_tokens").write.mode("append").parquet(
            self._partition(tokenizer)
        )

    def _partition(self, tokenizer: TokenizerFile) -> str:
        return f"{self.folder}/tokenizer={tokenizer.version_digest()}"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache: TokenCountCache,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cached`` flag for each input row.

    Before hashing, measuring and encoding, the text is passed through ``normalize`` and coerced to
    valid UTF-8, with null treated as empty. The cache key is its SHA-256 digest and the tokenizer
    version. Each distinct cache miss is encoded once and its count is appended to the cache.

    Duplicates are grouped by digest only, with partial aggregation before the shuffle. The texts
    to encode are fetched on a join key that differs between duplicates, which avoids skew, and
    without a shuffle when there are few misses. Duplicate rows and null ids each produce an output
    row. Other columns are ignored.
    """
    text = sanitize_text(normalize(col("text")))
    normalized_docs = docs.select(
        "doc_id", text.alias("text"), xxhash64("doc_id", text).alias("row_key")
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    cached_counts = (
        cache.counts(tokenizer).groupBy("digest").agg(F.min("n_tokens").alias("known"))
    )
    lookup_results = stored(
        join_lookup(
            normalized_docs.select("doc_id", "row_key", digest, n_bytes),
            cached_counts,
            ["digest"],
        )
    )

    cache_misses = stored(
        lookup_results.filter(col("known").isNull())
        .groupBy("digest")
        .agg(F.min("row_key").alias("row_key"))
        .select("row_key")
    )
    uncached_texts = (
        normalized_docs.join(cache_misses, "row_key", "left_semi")
        .select("row_key", "text")
        .distinct()
    )

    def count_batch_tokens(texts: pa.Array) -> dict:
        return {"n_tokens": pc.list_value_length(tokenizer.encode(texts))}

    counted_texts = with_arrow_columns(
        uncached_texts,
        count_batch_tokens,
        pa.struct({"n_tokens": pa.int64()}),
        col("text"),
    )
    new_counts = stored(counted_texts.select(digest, "n_tokens"))
    cache.append(tokenizer, new_counts)
    return join_lookup(lookup_results, new_counts, ["digest"]).select(
        "doc_id",
        "n_bytes",
        coalesce("known", "n_tokens").alias("n_tokens"),
        col("known").isNotNull().alias("cached"),
    )
