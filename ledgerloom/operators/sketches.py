"""Approximate aggregations that use fixed-size sketches to avoid a large shuffle.

Each task builds one sketch per group and only the sketches are shuffled, so hot keys add no cost.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.logic import all_not_null
from ledgerloom.functions.numbers import parse_number
from ledgerloom.operators.outliers import with_fences
from ledgerloom.schemas import Keys
from ledgerloom.skew import NUM_SALT_BUCKETS

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def _distinct_sketch(col_name: str) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing first since it skips empty strings."""
    return hll_sketch_agg(
        when(all_not_null(col_name), xxhash64(col_name)), _DISTINCT_SKETCH_BITS
    )


def approx_fences(ledger: DataFrame, keys: Keys, accuracy: int = 10_000) -> DataFrame:
    """Estimate quartiles and outlier fences per key, with rank error up to about ``1 / accuracy``."""
    quartiles = percentile_approx(
        col("amount").cast("double"), [0.25, 0.5, 0.75], accuracy
    )
    return with_fences(
        ledger.filter(all_not_null("amount", *keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("amounts"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ),
        )
    )


def approx_column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact non-null and numeric counts and an estimated distinct count per string column."""
    count_cols = ("filled", "numbers", "distinct_cells")
    profile_df = (
        df.select(posexplode(array(*columns)).alias("column_no", "cell"))
        .filter(all_not_null("cell"))
        .groupBy("column_no")
        .agg(
            count("*").alias("filled"),
            count(parse_number(col("cell"))).alias("numbers"),
            hll_sketch_estimate(_distinct_sketch("cell")).alias("distinct_cells"),
        )
    )
    column_names_df = df.sparkSession.tvf.posexplode(lit(list(columns))).toDF(
        "column_no", "column_name"
    )
    return (
        column_names_df.join(profile_df, "column_no", "left")
        .select("column_name", *count_cols)
        .fillna(0)
    )


def approx_monthly_reach(ledger: DataFrame) -> DataFrame:
    """Estimate distinct accounts, merchants and cumulative merchants per category and month."""
    to_date_window = Window.partitionBy("category").orderBy("month_start")
    return (
        ledger.filter(all_not_null("txn_date", "category"))
        .groupBy("category", month_start("txn_date").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_estimate(_distinct_sketch("account_id")).alias("accounts"),
            _distinct_sketch("merchant").alias("sketch"),
        )
        .withColumns(
            {
                "merchants": hll_sketch_estimate("sketch"),
                "merchants_to_date": hll_sketch_estimate(
                    hll_union_agg("sketch").over(to_date_window)
                ),
            }
        )
        .drop("sketch")
    )


def approx_frequent_merchants(
    ledger: DataFrame, min_share: float = 0.003, tolerance: float = 0.001
) -> DataFrame:
    """Return the merchants that appear in at least ``min_share`` of rows, with estimated counts.

    Only rows with a non-null merchant are counted. The count error is less than ``tolerance`` times
    the number of those rows, and merchants with a share below ``min_share - tolerance`` are never
    returned.
    """
    cutoff = min_share - tolerance / 2
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must be above 0 and below min_share")
    # A frequent-items sketch with m counters has a maximum error of 3.5 / m, here < tolerance / 2.
    num_counters = math.ceil(10 / tolerance)
    max_results = math.ceil(1 / (min_share - tolerance))
    sketch = expr(f"approx_top_k_accumulate(merchant, {num_counters})")
    top_merchants = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), "
        f"{min(max_results, num_counters)})"
    )
    # Merge in two stages so that no single task has to merge a sketch from every other task.
    # Grouping by a constant avoids merging zero sketches on empty input, which raises an error.
    return (
        ledger.filter(all_not_null("merchant"))
        .select("merchant", (spark_partition_id() % NUM_SALT_BUCKETS).alias("slice"))
        .groupBy("slice")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("rows"), top_merchants.alias("leaders"))
        .select("rows", inline("leaders").alias("merchant", "transactions"))
        .filter(col("transactions") >= col("rows") * cutoff)
        .drop("rows")
    )
