"""Compute exact quantiles for groups of any size.

Spark's ``percentile`` collects every distinct value of a group in one task's memory. This module
counts values, sums the counts over narrow magnitude buckets (``band``), and sorts only the few
buckets that contain a target rank. A bucket can hold arbitrarily many distinct floating-point
values, so for those types the target buckets are first subdivided in the same way.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import Keys
from ledgerloom.skew import compute_bucket_offsets, magnitude_bucket, cumulative_window

QuantileLevels = Mapping[str, Decimal]
MEDIAN = {"median": Decimal("0.5")}
QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}

# Fractional ranks are represented as integer hundredths.
_INTERPOLATION_STEPS = 100

# For typical values, gives buckets one tenth as wide as an amount's last decimal place.
_REFINEMENT_BITS = 20


def value_counts(df: DataFrame, keys: Keys, column: str) -> DataFrame:
    """Return each key's distinct non-null values as ``value``, with their counts as ``copies``."""
    grouped = df.filter(all_not_null(column)).groupBy(*keys, col(column).alias("value"))
    return grouped.agg(count("*").alias("copies"))


def _interpolation_weight_sql(level: Decimal) -> str:
    """Build SQL for the interpolation weight of a range of ranks, in hundredths.

    The range covers the ``copies`` ranks that follow the first ``before``. A quantile is interpolated
    between the two ranks around its position, so the range has full weight if it contains that
    position; otherwise its weight decreases linearly with distance.
    """
    position = f"(n - 1) * {int(level * _INTERPOLATION_STEPS)}"
    first = f"before * {_INTERPOLATION_STEPS}"
    last = f"(before + copies - 1) * {_INTERPOLATION_STEPS}"
    return f"greatest(0, {_INTERPOLATION_STEPS} - greatest(0, {first} - {position}, {position} - {last}))"


def _refine_bands(candidates: DataFrame, has_target_rank: str) -> DataFrame:
    """Split each ``slot`` into finer buckets and keep the values in those with a target rank."""
    bucketed = candidates.withColumn(
        "band", magnitude_bucket("value", _REFINEMENT_BITS)
    )
    bucket_key = col("slot").withField("band", col("band")).alias("slot")
    rank_offset = (col("before") + col("before_band")).alias("before")
    target_buckets = (
        compute_bucket_offsets(bucketed, ["slot", "before", "n"], col("copies"))
        .select(bucket_key, rank_offset, "n", col("in_band").alias("copies"))
        .filter(has_target_rank)
        .drop("copies")
    )
    return bucketed.select(bucket_key, "value", "copies").join(target_buckets, "slot")


def weighted_quantiles(
    counts: DataFrame, keys: Keys, levels: QuantileLevels
) -> DataFrame:
    """Compute ``quantiles`` from the output of ``value_counts``."""
    if any(
        not 0 <= level <= 1 or level * _INTERPOLATION_STEPS % 1
        for level in levels.values()
    ):
        raise ValueError("Quantile levels must be whole percentages between 0 and 1")
    has_target_rank = " OR ".join(
        f"{_interpolation_weight_sql(level)} > 0" for level in levels.values()
    )
    bucket = magnitude_bucket("value")
    bucket_key = struct(*keys, "band").alias("slot")
    frequency = col("copies")

    target_buckets = (
        compute_bucket_offsets(counts.withColumn("band", bucket), keys, frequency)
        .withColumnsRenamed(
            {"before_band": "before", "in_band": "copies", "in_key": "n"}
        )
        .filter(has_target_rank)
        .select(bucket_key, "before", "n")
    )
    bucketed = counts.withColumn("band", bucket).select(bucket_key, "value", frequency)
    candidates = bucketed.join(target_buckets, "slot")
    if dict(counts.dtypes)["value"] in ("float", "double"):
        candidates = _refine_bands(candidates, has_target_rank)
    cumulative_count = F.sum(frequency).over(cumulative_window(["slot"], ["value"]))
    interpolation_points = candidates.select(
        "slot.*",
        "value",
        frequency,
        "n",
        (col("before") + cumulative_count - frequency).alias("before"),
    ).filter(has_target_rank)
    weights = {
        name: expr(
            f"CAST({_interpolation_weight_sql(level)} / {_INTERPOLATION_STEPS} AS decimal(3, 2))"
        )
        for name, level in levels.items()
    }
    return interpolation_points.groupBy(*keys, col("n").alias("values")).agg(
        *(F.sum(col("value") * weight).alias(name) for name, weight in weights.items())
    )


def quantiles(
    df: DataFrame, keys: Keys, column: str, levels: QuantileLevels
) -> DataFrame:
    """Return the non-null count (``values``) and quantiles for each key with a non-null value.

    The quantile at level p lies at position p(n - 1) of the n sorted values and is interpolated
    linearly. Decimal input produces decimal quantiles without rounding.
    """
    return weighted_quantiles(value_counts(df, keys, column), keys, levels)
