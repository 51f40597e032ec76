"""Prefilter a large table with a Bloom filter to avoid shuffling rows that have no join match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from ledgerloom.skew import id_bucket
from ledgerloom.workspace import stored

_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4
MAX_WORDS = 1 << 22


def bloom_might_contain(rows: DataFrame, key: str) -> Column:
    """Return a Bloom filter predicate that tests whether the value of ``key`` may be in ``rows``.

    The key must be an integer. There are no false negatives but occasional false positives, so an
    exact join must follow. The filter is capped at 32 MB; beyond 25 million keys its false positive
    rate gradually increases.
    """
    num_words = min(rows.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = xxhash64(col(key).try_cast("bigint"))
    word_index = shiftrightunsigned(key_hash, 32) % num_words
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)

    def collect_sorted_bits(order_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, "bits")))["bits"]

    bloom_filter_df = stored(
        rows.select(word_index.alias("word"), key_mask.alias("bits"))
        .union(rows.sparkSession.range(num_words).select("id", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(id_bucket("word").alias("block"))
        .agg(collect_sorted_bits("word").alias("bits"))
        .agg(flatten(collect_sorted_bits("block")).alias("bits"))
    )
    return (
        get(bloom_filter_df.scalar(), word_index.cast("int")).bitwiseAND(key_mask)
        == key_mask
    )
