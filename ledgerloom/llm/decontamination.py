"""Benchmark decontamination: detect documents that would leak benchmark text into training."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from ledgerloom.llm.texts import (
    Words,
    from_bytes,
    get_text_bytes_and_offsets,
    pack_row_struct,
    sanitize_text,
    with_arrow_columns,
)
from ledgerloom.llm.wu_manber import WuManber
from ledgerloom.skew import join_lookup, union_all
from ledgerloom.workspace import stored

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Bytes of benchmark text per index shard, and the number of shards a worker holds at once. An
# index is about 7 times the size of its text.
SHARD_BYTES = 8 << 20
SHARDS_PER_SCAN = 4

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

_MATCH_SCHEMA = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_RESULT_COLUMNS = (*_MATCH_SCHEMA.names, "contaminated")


def _words(texts: pa.Array) -> Words:
    data, offsets = get_text_bytes_and_offsets(texts)
    return Words.split(
        from_bytes(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )


@dataclass(frozen=True)
class _NgramIndex:
    """Distinct n-grams of one length, each mapped to the benchmark items that contain it."""

    length: int
    search: WuManber
    items: pa.ListArray


class BenchmarkIndex:
    """N-gram index over a set of benchmark items.

    Each n-gram length has its own Wu-Manber matcher, so that short items do not reduce the shift
    distance for longer ones.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = _words(texts)
        self._item_ids = item_ids
        self._vocabulary = words.vocabulary
        self._windows = []
        lengths = np.minimum(words.counts, window)[words.owners]
        in_bounds = np.arange(len(lengths)) + lengths <= words.bounds[words.owners + 1]
        for length in np.unique(lengths).tolist():
            starts = np.flatnonzero(in_bounds & (lengths == length))
            _, first_indices, pattern_ids, counts = np.unique(
                sliding_window_view(words.codes, length)[starts],
                axis=0,
                return_index=True,
                return_inverse=True,
                return_counts=True,
            )
            item_indices = words.owners[starts][np.argsort(pattern_ids.ravel())].astype(
                np.int32
            )
            items = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(counts)]), item_indices
            )
            matcher = WuManber(words.codes, starts[first_indices], length)
            self._windows.append(_NgramIndex(length, matcher, items))

    def mark(
        self, words: Words, hit_mask: np.ndarray, items_by_doc: dict[int, set[str]]
    ) -> None:
        """Flag matched words in ``hit_mask`` and add the matched item IDs to ``items_by_doc``."""
        # All out-of-vocabulary words share a single code.
        code_map = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        codes = code_map.to_numpy()[words.codes]
        for ngram_index in self._windows:
            starts, patterns = ngram_index.search.find(codes)
            in_same_doc = (
                words.owners[starts] == words.owners[starts + ngram_index.length - 1]
            )
            starts = starts[in_same_doc]
            patterns = patterns[in_same_doc]
            for offset in range(ngram_index.length):
                hit_mask[starts + offset] = True
            match_keys = np.unique(words.owners[starts] << 32 | patterns)
            doc_indices, group_starts = np.unique(match_keys >> 32, return_index=True)
            for doc_idx, doc_patterns in zip(
                doc_indices.tolist(),
                np.split(match_keys & 0xFFFFFFFF, group_starts[1:]),
            ):
                ids = self._item_ids.take(
                    ngram_index.items.take(doc_patterns).flatten().unique()
                )
                items_by_doc.setdefault(doc_idx, set()).update(ids.to_pylist())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hit_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    shards_per_scan: int = SHARDS_PER_SCAN,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated`` columns.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if
    it is shorter. A word is a hit if it falls within any n-gram match; ``hit_spans`` holds the
    zero-based, end-exclusive ranges of consecutive hits. A document is contaminated if it has at
    least one hit and at least ``hit_percent`` percent of its words are hits.

    ``item_ids`` holds the distinct IDs of the matched items as sorted strings; a null ID becomes
    the empty string. Null and empty texts have no words in either input. Duplicate documents are
    preserved, and result columns overwrite input columns of the same name.

    Documents are scanned in place. A benchmark larger than ``shard_bytes`` is hash-partitioned into
    shards of about that size, and each scan tokenizes a text once for ``shards_per_scan`` shards.
    If multiple scans are needed, the earlier ones persist only their hits and the last merges them.
    """
    passthrough_df = docs.drop(*_RESULT_COLUMNS)
    packed_df = passthrough_df.select(
        pack_row_struct(passthrough_df), sanitize_text().alias("text")
    )
    *earlier_scans, last_scan = batched(
        _shard_benchmark(benchmark, shard_bytes), shards_per_scan
    )

    input_cols = [col("text")]
    if earlier_scans:
        agg_exprs = (
            flatten(collect_list(name)).alias(name)
            for name in ("item_ids", "hit_spans")
        )
        hits_df = union_all(
            _scan_for_matches(packed_df, _broadcast_indexes(shards, window))
            for shards in earlier_scans
        )
        hits_by_digest_df = stored(hits_df.groupBy("digest").agg(*agg_exprs))
        packed_df = join_lookup(
            packed_df.select("*", _text_digest()), hits_by_digest_df, ["digest"]
        )
        input_cols += [col("item_ids"), col("hit_spans.start"), col("hit_spans.end")]
    matched_df = with_arrow_columns(
        packed_df,
        partial(_match_batch, _broadcast_indexes(last_scan, window)),
        _MATCH_SCHEMA,
        *input_cols
    )
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words"))
    return matched_df.select(
        "row.*", *_MATCH_SCHEMA.names, is_contaminated.alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows flagged by ``find_contamination`` with ``options``; return the rest unchanged."""
    flagged_df = find_contamination(
        docs.select(pack_row_struct(docs), "text"), benchmark, **options
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark.select(item_id, sanitize_text().alias("text")).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("item_id") + octet_length("text"))).first()[0]
        or 0
    )
    num_shards = total_bytes // shard_bytes + 1
    return [
        items_df.filter(pmod(xxhash64("item_id", "text"), num_shards) == i)
        for i in range(num_shards)
    ]


def _broadcast_indexes(shards: Iterable[DataFrame], window: int) -> list[Broadcast]:
    """Build and broadcast an index per shard, holding only one in driver memory at a time."""
    indexes = []
    for shard in shards:
        columns = [column.combine_chunks() for column in shard.toArrow().columns]
        indexes.append(
            shard.sparkSession.sparkContext.broadcast(BenchmarkIndex(*columns, window))
        )
    return indexes


def _text_digest() -> Column:
    return sha2("text", 256).alias("digest")


def _scan_for_matches(df: DataFrame, indexes: Sequence[Broadcast]) -> DataFrame:
    """Return one row per distinct text that matches ``indexes``, then destroy the broadcasts."""
    matched_df = with_arrow_columns(
        df.select("text"), partial(_match_batch, indexes), _MATCH_SCHEMA, col("text")
    )
    hits_df = matched_df.filter(col("n_hit") > 0).select(
        _text_digest(), "item_ids", "hit_spans"
    )
    distinct_hits_df = stored(hits_df.distinct())
    for index in indexes:
        index.destroy()
    return distinct_hits_df


def _match_batch(
    indexes: Sequence[Broadcast], texts: pa.Array, *earlier: pa.Array
) -> Iterator[tuple]:
    words = _words(texts)
    hit_mask = np.zeros(len(words.codes), bool)
    items_by_doc = {}
    for index in indexes:
        index.value.mark(words, hit_mask, items_by_doc)
    for doc_idx, (ids, starts, ends) in enumerate(
        zip(*(column.to_pylist() for column in earlier))
    ):
        if ids:
            items_by_doc.setdefault(doc_idx, set()).update(ids)
            for start, end in zip(starts, ends):
                hit_mask[
                    words.bounds[doc_idx] + start : words.bounds[doc_idx] + end
                ] = True
    for doc_idx, n_words in enumerate(words.counts.tolist()):
        if doc_idx in items_by_doc:
            doc_hits = hit_mask[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            edges = np.flatnonzero(
                np.diff(doc_hits, prepend=False, append=False)
            ).tolist()
            yield n_words, int(doc_hits.sum()), sorted(items_by_doc[doc_idx]), list(
                zip(edges[::2], edges[1::2])
            )
        else:
            yield n_words, 0, [], []
