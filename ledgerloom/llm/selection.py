"""Sampling and filtering helpers that select a small subset without shuffling the full table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_LOTS = 1 << 53

# Maximum size of the Bloom filter in ``split_by_bloom_filter``, in 64-bit words.
FILTER_WORDS = 1 << 20


def bounded_sample(rows: DataFrame, size: int) -> tuple[DataFrame, float]:
    """Return the ``size`` rows with the lowest hashes and the sample weight of each row.

    A hash threshold first reduces the input to about twice ``size`` rows, so the input to the final
    sort does not grow with the number of tasks.
    """
    sample_weight = max(1.0, rows.count() / size)
    row_hash = pmod(xxhash64(*rows.columns), _LOTS)
    return (
        rows.filter(row_hash < 2 * _LOTS / sample_weight).orderBy(row_hash).limit(size),
        sample_weight,
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, without shuffling them.

    Builds a fixed-size Bloom filter from the keys in ``keys_df`` and broadcasts it. The false
    positive rate is low for up to ten million keys and rises gradually beyond that.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 12), FILTER_WORDS).alias("_word")
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(bit_hash, 64).cast("int")
        )
        for bit_hash in (key_hash, shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter_df = keys_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined_df = rows.select("*", word_index).join(
        broadcast(bloom_filter_df), "_word", "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return (
        joined_df.filter(might_match).drop("_word", "_bits"),
        joined_df.filter(~might_match).drop("_word", "_bits"),
    )
