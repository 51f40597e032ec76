"""Candidate generation for a set similarity join across groups, without comparing all pairs.

Implements the prefix, length and positional filters of Xiao, Wang, Lin and Yu (WWW 2008), which
produce no false negatives. With elements sorted by ascending frequency, the overlap of two sets is
bounded by the number of elements either has left from their first shared element onward. Sets that
share only a frequent passage have too few elements left at that point and are never joined.

Texts generated from the same template have no rare elements, so many of them pass these filters.
The join prunes those pairs with the bitmap filter of Sandes, Teodoro and Melo (2020), at a few
instructions per pair. Overlap for the remaining pairs is computed from lists of passages (groups of
elements that occur in exactly the same sets) instead of individual elements.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from ledgerloom.skew import join_lookup, cumulative_window
from ledgerloom.workspace import stored

BITMAP_WORDS = 8
SETS_PER_SLICE = 2_000

# Each profile entry packs a passage's hash with its element count, which uses this many low bits.
_SIZE_BITS = 20


def build_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a set's XOR bitmap from its element hashes.

    Each element flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    num_bits = 64 * BITMAP_WORDS
    flip_counts = np.bincount(
        hashes.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def passes_bitmap_filter(
    one: Column, other: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets can reach the threshold, given their bitmaps and combined size."""
    num, den = threshold.as_integer_ratio()
    hamming_distance = sum(
        bit_count(one[i].bitwiseXOR(other[i])) for i in range(BITMAP_WORDS)
    )
    return hamming_distance * (num + den) <= (den - num) * total_size


def find_candidate_pairs(
    elements: DataFrame, bitmaps: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return cross-group pairs (``source``, ``target``) that may reach the Jaccard threshold.

    ``elements`` has one row per ``set_id`` and ``element``, with the set's ``size`` and ``group``.
    ``bitmaps`` has each set's ``bitmap``.

    Each set probes only for sets no larger than itself, using a size bucket in the join key. Sets
    in a passage's dominant group probe only the other groups. Frequent passages are salted into
    slices to spread skewed join keys across tasks.
    """
    num = threshold.numerator
    den = threshold.denominator
    size, suffix_size = col("size"), col("reach")
    profiles_df = stored(
        _group_elements_by_membership(elements).join(bitmaps, "set_id")
    )
    prefixes_df = profiles_df.filter(den * suffix_size >= num * size).drop("count")
    # Sets of sizes a and b are similar if their overlap is at least (a + b) * t / (1 + t).
    max_match_size = least(size, floor(suffix_size * (num + den) / num) - size)
    in_index_prefix = max_match_size == size

    by_group = prefixes_df.filter(in_index_prefix).groupBy("passage", "group")
    passage_stats_df = (
        by_group.agg(count("*").alias("sets"), F.min(size).alias("smallest"))
        .groupBy("passage")
        .agg(
            max_by("group", "sets").alias("main_group"),
            F.min("smallest").alias("smallest"),
            F.max("sets").alias("main_sets"),
            (F.sum("sets") - F.max("sets")).alias("other_sets"),
        )
    )
    enriched_df = join_lookup(
        prefixes_df, stored(passage_stats_df), ["passage"]
    ).filter(col("smallest").isNotNull())
    in_main_group = col("group") == col("main_group")
    num_sets = when(col("in_main_group"), col("main_sets")).otherwise(col("other_sets"))
    num_slices = floor(num_sets / SETS_PER_SLICE) + 1
    index_df = (
        enriched_df.filter(in_index_prefix)
        .withColumn("in_main_group", in_main_group)
        .select(
            "passage",
            _size_bucket(size).alias("size_class"),
            "in_main_group",
            pmod(xxhash64("set_id"), num_slices).alias("slice"),
            struct("set_id", "size", "reach", "group", "bitmap").alias("found"),
        )
    )
    min_match_size = greatest("smallest", ceil(size * num / den))
    size_buckets = sequence(_size_bucket(min_match_size), _size_bucket(max_match_size))
    probe_df = (
        enriched_df.filter(min_match_size <= max_match_size)
        .withColumn("size_class", explode(size_buckets))
        .withColumn("among", array_distinct(array(lit(False), ~in_main_group)))
        .withColumn("in_main_group", explode("among"))
        .filter(num_sets > 0)
        .withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
    )
    candidate = col("found")
    total_size = size + candidate["size"]
    pairs_df = (
        probe_df.join(index_df, ["passage", "size_class", "in_main_group", "slice"])
        .filter(candidate["group"] != col("group"))
        .filter((candidate["size"] < size) | (candidate["set_id"] < col("set_id")))
        .filter(candidate["size"] <= max_match_size)
        .filter(candidate["reach"] * (num + den) >= num * total_size)
        .filter(
            passes_bitmap_filter(
                col("bitmap"), candidate["bitmap"], total_size, threshold
            )
        )
        .select("set_id", candidate["set_id"], total_size)
        .toDF("source", "target", "sizes")
        .distinct()
    )
    meets_threshold = col("overlap") * (num + den) >= num * col("sizes")
    return (
        _with_overlap(pairs_df, profiles_df)
        .filter(meets_threshold)
        .select("source", "target")
    )


def _with_overlap(pairs_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Add each pair's number of shared elements. Hash collisions can only overestimate it."""
    max_count = (1 << _SIZE_BITS) - 1
    packed_entry = shiftleft("passage", _SIZE_BITS).bitwiseOR(
        least("count", lit(max_count))
    )
    profiles_df = passages_df.groupBy("set_id").agg(
        collect_list(packed_entry), F.sum("count")
    )
    for side in ("source", "target"):
        pairs_df = join_lookup(
            pairs_df, profiles_df.toDF(side, f"{side}_entries", f"{side}_total"), [side]
        )
    source_only_count = aggregate(
        array_except("source_entries", "target_entries"),
        lit(0).cast("bigint"),
        lambda acc, entry: acc + entry.bitwiseAND(max_count),
    )
    return pairs_df.withColumn("overlap", col("source_total") - source_only_count)


def _group_elements_by_membership(elements: DataFrame) -> DataFrame:
    """Group elements that occur in exactly the same sets into passages.

    Returns one row per set and ``passage``, with its element ``count``. ``reach`` is the suffix
    size: the number of the set's elements in this passage and all more frequent ones. Elements that
    occur in only one group are excluded, since they cannot contribute to cross-group overlap.
    """
    shared_elements_df = (
        elements.groupBy("element")
        .agg(
            count("*").alias("holders"),
            bit_xor(xxhash64("set_id")).alias("passage"),
            (F.min("group") != F.max("group")).alias("crosses_groups"),
        )
        .filter("crosses_groups")
    )
    frequency_window = cumulative_window(["set_id"], [desc("holders"), "passage"])
    return (
        join_lookup(elements, stored(shared_elements_df), ["element"])
        .filter("crosses_groups")
        .groupBy("set_id", "size", "group", "holders", "passage")
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
        .drop("holders")
    )


def _size_bucket(size: Column) -> Column:
    """Map a size to a logarithmic bucket about 1% wide."""
    return floor(log(size) * 100)
