"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

1. Compute a circulant MinHash signature for each text and deduplicate identical shingle sets.
2. Group sets that share a band into LSH buckets and compare each with its bucket's center. This
   links a cluster of near-duplicates with one comparison per member.
3. If a bucket's other sets still span several components, use an exact prefix filter to find
   candidate pairs among them, and compare those too.

No link within a bucket is missed, regardless of bucket size, and no bucket is expanded into all
pairs. Hashes are only used to prune candidates: every link is verified on the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from ledgerloom.llm.minhash import CirculantMinHash, shingle_hashes, shingle_set
from ledgerloom.llm.prefix_filter import (
    BITMAP_WORDS,
    build_bitmap,
    passes_bitmap_filter,
    find_candidate_pairs,
)
from ledgerloom.llm.selection import split_by_bloom_filter
from ledgerloom.llm.texts import pack_row_struct, sanitize_text, with_arrow_columns
from ledgerloom.operators.components import connected_components
from ledgerloom.skew import full_partition_window, join_lookup
from ledgerloom.workspace import stored

_SIGNATURE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
        "bitmap": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle Jaccard similarity is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    minhash: CirculantMinHash = CirculantMinHash()

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10_000)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id
    is kept. A null or empty text has no shingles and is never linked. Each row is evaluated on its
    own text, even if its id is duplicated. A null id is only used as the ``component_id`` if the
    component has no other id. Other columns are ignored.
    """
    return _assign_components(docs, similarity).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the input rows that ``group_near_duplicates`` keeps, deduplicated by id and text.

    Rows are returned unchanged. Only texts that may be dropped or duplicated are shuffled.
    """
    key_counts = _assign_components(docs, similarity).groupBy("row_key", "kept").count()
    affected_keys = stored(key_counts.filter(~col("kept") | (col("count") > 1)))
    candidates, unaffected = split_by_bloom_filter(
        docs.select(pack_row_struct(docs), _row_key()), affected_keys, "row_key"
    )
    dropped_keys = affected_keys.filter(~col("kept"))
    retained = candidates.dropDuplicates(["row_key"]).join(
        dropped_keys, "row_key", "left_anti"
    )
    return unaffected.unionByName(retained).select("row.*")


def _row_key() -> Column:
    """Build a join key from the id and text hash. Including the id avoids skew on copied texts."""
    text_hash = F.hex(xxhash64("text"))
    return concat_ws(":", col("doc_id").cast("string"), text_hash).alias("row_key")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    rows = docs.select("doc_id", _row_key(), sanitize_text().alias("text"))
    signatures = stored(
        with_arrow_columns(
            rows, partial(_compute_signatures, similarity), _SIGNATURE, col("text")
        ).drop("text")
    )
    sets = stored(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("doc_id", "row_key", "buckets", "bitmap")
            )
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    members = _bucket_members(sets)
    candidate_keys = stored(
        sets.join(members, "set_id", "left_semi").select("row_key", "set_id")
    )
    candidate_rows = split_by_bloom_filter(rows, candidate_keys, "row_key")[0].join(
        candidate_keys, "row_key"
    )
    texts = stored(candidate_rows.dropDuplicates(["row_key"]).select("set_id", "text"))

    non_centers = members.filter(col("set_id") != col("centre"))
    center_pairs = non_centers.select(
        col("set_id").alias("source"), col("centre").alias("target")
    )
    initial_components = _find_linked_components(
        _confirmed(
            _filter_pairs_by_bitmap(center_pairs, sets, similarity), texts, similarity
        )
    )
    unresolved_shingles = _unresolved_bucket_shingles(
        non_centers, initial_components, texts, similarity
    )
    remaining_pairs = find_candidate_pairs(
        unresolved_shingles, sets.select("set_id", "bitmap"), similarity.ratio
    )
    merged_components = _find_linked_components(
        _confirmed(remaining_pairs, texts, similarity), within=initial_components
    )

    initial_assignments = _map_to_components(
        sets.select("digest", "doc_id", "set_id"), "set_id", initial_components
    )
    assignments = stored(
        _map_to_components(initial_assignments, "set_id", merged_components)
    )
    min_doc_ids = assignments.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    min_id_by_digest = join_lookup(assignments, min_doc_ids, ["set_id"]).select(
        "digest", "first_id"
    )
    component_id = coalesce("first_id", "doc_id")
    return join_lookup(signatures, min_id_by_digest, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "row_key",
    )


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    sets = list(shingle_hashes(texts, similarity.shingle_words))
    minhash = similarity.minhash
    band_keys = minhash.band_keys(
        np.array([minhash.signature(shingles) for shingles in sets])
    )
    bitmaps = np.concatenate([build_bitmap(shingles) for shingles in sets])
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        "buckets": pa.FixedSizeListArray.from_arrays(band_keys.ravel(), minhash.bands),
        "bitmap": pa.FixedSizeListArray.from_arrays(bitmaps, BITMAP_WORDS),
    }


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``set_id`` and ``centre`` for each member of a bucket with multiple sets.

    The center is the member whose shared buckets have the largest total size. In a cluster of
    edited copies, this is the one closest to the original.
    """
    bucket_entries = sets.select("set_id", explode("buckets").alias("bucket"))
    shared_buckets = stored(
        bucket_entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    members = stored(
        bucket_entries.join(shared_buckets, "bucket").select(
            "bucket",
            "set_id",
            F.sum("count")
            .over(full_partition_window(["set_id"], ["bucket"]))
            .alias("company"),
        )
    )
    center_id = F.max(struct("company", "set_id"))["set_id"].alias("centre")
    centers = members.groupBy("bucket").agg(center_id)
    return stored(join_lookup(members, centers, ["bucket"]).drop("company"))


def _filter_pairs_by_bitmap(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs that pass the bitmap filter."""
    pairs = pairs.distinct()
    sketches = sets.select("set_id", "n_shingles", "bitmap")
    for side in ("source", "target"):
        pairs = pairs.join(sketches.toDF(side, f"{side}_size", f"{side}_bitmap"), side)
    total_size = col("source_size") + col("target_size")
    is_candidate = passes_bitmap_filter(
        col("source_bitmap"), col("target_bitmap"), total_size, similarity.ratio
    )
    return pairs.filter(is_candidate).select("source", "target")


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    for side in ("source", "target"):
        pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)

    def verify_pairs(sources: pa.Array, targets: pa.Array) -> Iterator[tuple]:
        get_shingles = lru_cache(maxsize=2)(
            partial(shingle_set, size=similarity.shingle_words)
        )
        numerator, denominator = similarity.ratio.as_integer_ratio()
        for source, target in zip(sources, targets):
            source_set = get_shingles(source.as_py())
            target_set = get_shingles(target.as_py())
            overlap = len(source_set & target_set)
            yield (
                denominator * overlap
                >= numerator * (len(source_set) + len(target_set) - overlap),
            )

    text_cols = col("source_text"), col("target_text")
    compared_pairs = with_arrow_columns(
        pairs, verify_pairs, pa.struct({"linked": pa.bool_()}), *text_cols
    )
    return compared_pairs.filter("linked").select("source", "target")


def _unresolved_bucket_shingles(
    non_centers: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return shingle hashes of non-center sets in buckets where they span multiple components."""
    assignments = _map_to_components(
        non_centers.withColumn("group", col("set_id")), "group", components
    )
    bucket_flags = assignments.groupBy("bucket").agg(
        (F.min("group") != F.max("group")).alias("divided")
    )
    unresolved_sets = stored(
        assignments.join(stored(bucket_flags.filter("divided")), "bucket")
        .select("set_id", "group")
        .distinct()
    )

    def hash_shingles(batch: pa.Array) -> Iterator[tuple]:
        return (
            (hashes.view(np.int64),)
            for hashes in shingle_hashes(batch, similarity.shingle_words)
        )

    output_schema = pa.struct({"hashes": pa.list_(pa.int64())})
    hashed_sets = with_arrow_columns(
        texts.join(unresolved_sets, "set_id"), hash_shingles, output_schema, col("text")
    )
    sets_with_size = stored(
        hashed_sets.drop("text").withColumn("size", size("hashes").cast("bigint"))
    )
    return sets_with_size.select(
        "set_id", "group", "size", explode("hashes").alias("element")
    )


def _find_linked_components(
    edges: DataFrame, within: DataFrame | None = None
) -> DataFrame:
    """Find connected components, first mapping nodes to their components in ``within`` if given."""
    if within is not None:
        edges = _map_to_components(
            _map_to_components(edges, "source", within), "target", within
        ).distinct()
    return stored(connected_components(edges))


def _map_to_components(
    rows: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each node id in ``column`` with its component id; isolated nodes keep their id."""
    return (
        join_lookup(rows, components.withColumnRenamed("node", column), [column])
        .withColumn(column, coalesce("component", column))
        .drop("component")
    )
