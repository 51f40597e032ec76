"""Skew-resistant joins, rankings and window operations that stay parallel on hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    floor,
    lag,
    last,
    lit,
    log1p,
    pmod,
    row_number,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
)

from ledgerloom.schemas import Keys

LeftJoinType = Literal["left", "left_semi", "left_anti"]

NUM_SALT_BUCKETS = 1024
ID_BUCKET_BITS = 14


def id_bucket(id_col: Column | str) -> Column:
    """Return the bucket number of an id, where each bucket spans 16,384 consecutive ids."""
    return shiftright(id_col, ID_BUCKET_BITS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cumulative_window(keys: Keys, order_by: Sequence[Column | str]) -> WindowSpec:
    """Return a window from the first row of the partition through the current row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_rows_window(keys: Keys, order_by: Sequence[Column | str]) -> WindowSpec:
    """Return a window over all rows of the partition that precede the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def full_partition_window(keys: Keys, order_by: Sequence[Column | str]) -> WindowSpec:
    """Return a whole-partition window, ordered so it can share a pass with ``cumulative_window``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: LeftJoinType = "left"
) -> DataFrame:
    """Left-join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate
    over the same keys meets neither condition. The null-safe comparison hashes on derived
    expressions and so meets both: Spark broadcasts ``lookup_df`` if it is under the broadcast
    threshold, and otherwise spreads a hot key's rows across many tasks.

    If ``keys`` is empty, ``lookup_df`` must have at most one row and is read as a scalar subquery.
    """
    if not keys:
        return _join_single_row(df, lookup_df, how)
    aliases = {key: f"_joined_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _join_single_row(
    df: DataFrame, single_row_df: DataFrame, how: LeftJoinType
) -> DataFrame:
    lookup_row = single_row_df.select(struct(*single_row_df.columns)).scalar()
    if how == "left":
        return df.withColumn("_joined", lookup_row).select(*df.columns, "_joined.*")
    return df.filter(
        lookup_row.isNotNull() if how == "left_semi" else lookup_row.isNull()
    )


def top_k_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[Column | str], k: int | None = None
) -> DataFrame:
    """Add a 1-based row number per key as ``place`` and keep the top ``k`` rows.

    For ``k`` up to 1,000, Spark applies the limit in each input partition before the shuffle, so
    hot keys are safe. Without ``k``, all of a key's rows go to one task, so only omit it for
    aggregated data.
    """
    ranked_df = df.withColumn(
        "place", row_number().over(cumulative_window(keys, order_by))
    )
    return ranked_df if k is None else ranked_df.filter(col("place") <= k)


def top_k_with_count(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    k: int,
    row_id: str,
    count: str,
) -> DataFrame:
    """Like ``top_k_per_key``, but also add each key's total row count in the ``count`` column.

    Rows are first counted and limited to ``k`` within each salt bucket, so the input is evaluated
    once and at most ``k * NUM_SALT_BUCKETS`` rows per key reach a single task.
    """
    salted_keys = [*keys, "_salt"]
    partial_top_k_df = (
        df.withColumn("_salt", pmod(xxhash64(row_id), NUM_SALT_BUCKETS))
        .withColumns(
            {
                "_place": row_number().over(cumulative_window(salted_keys, order_by)),
                "_size": F.count("*").over(
                    full_partition_window(salted_keys, order_by)
                ),
            }
        )
        .filter(col("_place") <= k)
    )
    total_count = F.sum(when(col("_place") == 1, col("_size"))).over(
        full_partition_window(keys, order_by)
    )
    return top_k_per_key(
        partial_top_k_df.select(*df.columns, total_count.alias(count)),
        keys,
        order_by,
        k,
    )


def compute_bucket_offsets(
    df: DataFrame, keys: Keys, weight: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute bucket offsets for a two-level running total that never sorts a key in one task.

    ``df`` must have a ``band`` column that splits each key's sort order into contiguous buckets.
    The result has one row per key and bucket, with any ``extra_aggs`` and three sums of ``weight``:
    ``in_band``, ``before_band`` and ``in_key``. Adding ``before_band`` to a running total within
    the bucket gives the running total within the key.
    """
    bucket_totals_df = df.groupBy(*keys, "band").agg(
        F.sum(weight).alias("in_band"), *extra_aggs
    )
    return bucket_totals_df.withColumns(
        {
            "before_band": F.sum("in_band").over(cumulative_window(keys, ["band"]))
            - col("in_band"),
            "in_key": F.sum("in_band").over(full_partition_window(keys, ["band"])),
        }
    )


def numbered(df: DataFrame, keys: Keys, row_id: str) -> DataFrame:
    """Add a 0-based row ``number`` within each key, ordered by the unique integer ``row_id``."""
    bucketed_df = df.withColumn("_slot", struct(*keys, id_bucket(row_id).alias("band")))
    offsets_df = compute_bucket_offsets(
        bucketed_df.select("_slot.*"), keys, lit(1)
    ).select(struct(*keys, "band").alias("_slot"), "before_band")
    row_index = (col("before_band") + col("place") - 1).alias("number")
    return (
        top_k_per_key(bucketed_df, ["_slot"], [row_id])
        .join(offsets_df, "_slot")
        .select(*df.columns, row_index)
    )


def magnitude_bucket(value: Column | str, precision_bits: int = 0) -> Column:
    """Return an order-preserving log-scale bucket: 10 wide near zero, 0.1% wide for large values.

    All possible amounts fit in about 46,000 buckets. Each of the ``precision_bits`` halves the
    bucket width.
    """
    signed_log = signum(value) * log1p(F.abs(value).cast("double") / 10_000)
    return floor(signed_log * (1_000 << precision_bits))


def rank_bucketed(
    df: DataFrame, keys: Keys, bucket: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Like ``top_k_per_key`` without a limit, but safe for keys of any size.

    ``bucket`` must be non-decreasing in the sort order. Rows are numbered within their bucket and
    then partitioned by that row number, which gives at most one row per bucket in each partition.
    Each bucket's first row thereby gets the total size of all earlier buckets, which becomes the
    bucket's offset. No join is needed, so the input is evaluated once. ``first_band`` is the bucket
    of the key's first row.
    """
    bucket_keys = [*keys, "_band"]
    cross_bucket_window = cumulative_window([*keys, "_number"], ["_band"])
    preceding_count = F.sum("_size").over(cross_bucket_window) - col("_size")
    bucket_offset, first_bucket = (
        first(name).over(cumulative_window(bucket_keys, ["_number"]))
        for name in ("_before", "first_band")
    )
    return (
        df.withColumn("_band", bucket)
        .withColumns(
            {
                "_number": row_number().over(cumulative_window(bucket_keys, order_by)),
                "_size": F.count("*").over(
                    full_partition_window(bucket_keys, order_by)
                ),
            }
        )
        .withColumns(
            {
                "_before": preceding_count,
                "first_band": first("_band").over(cross_bucket_window),
            }
        )
        .select(
            *df.columns,
            (bucket_offset + col("_number")).cast("int").alias("place"),
            first_bucket.alias("first_band"),
        )
    )


def rank_by_amount(
    df: DataFrame, keys: Keys, amount_col: str, tiebreak_col: str
) -> DataFrame:
    """Rank each key's rows by ``amount_col`` descending, breaking ties by ``tiebreak_col``."""
    ranked_df = rank_bucketed(
        df, keys, -magnitude_bucket(amount_col), [desc(amount_col), tiebreak_col]
    )
    return ranked_df.drop("first_band")


def with_previous_value(
    df: DataFrame, keys: Keys, levels: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add ``previous``, a skew-resistant ``lag`` of the non-null ``value`` within each key.

    ``levels`` define the sort order from coarse to fine, and the last must uniquely identify a row.
    The lag is first computed within the finest buckets. Only the first row of each bucket moves on
    to the next coarser level, carrying the bucket's last value, so no task processes a whole key.
    """
    level_names = [f"_level_{depth}" for depth in range(len(levels))]
    level_cols = (col(level) if isinstance(level, str) else level for level in levels)
    lagged_df = df.withColumns(
        {**dict(zip(level_names, level_cols)), "_last": value, "previous": lit(None)}
    )
    for depth in reversed(range(len(level_names))):
        resolved_row_salt = when(col("previous").isNotNull(), col(level_names[-1]))
        partition_keys = [*keys, *level_names[:depth], "_aside"]
        order_by = [level_names[depth]]
        lagged_df = lagged_df.withColumn("_aside", resolved_row_salt).withColumns(
            {
                "previous": coalesce(
                    "previous",
                    lag("_last").over(
                        Window.partitionBy(*partition_keys).orderBy(*order_by)
                    ),
                ),
                "_last": last("_last").over(
                    full_partition_window(partition_keys, order_by)
                ),
            }
        )
    return lagged_df.select(*df.columns, "previous")
