"""Iteratively remove outliers until a ledger has none left.

The retained amounts always form a contiguous range of the sorted values. They therefore stay
distributed as value counts, and each iteration only narrows the bounds of unconverged ledgers.
"""

from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from ledgerloom.functions.ledger import total
from ledgerloom.operators.outliers import with_fences
from ledgerloom.operators.quantiles import QUARTILES, value_counts, weighted_quantiles
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import join_lookup, union_all
from ledgerloom.workspace import stored

_MIN_MAX_LEVELS = {"least": Decimal(0), "greatest": Decimal(1)}


def trim_outliers_iteratively(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Remove each ledger's outliers until convergence and summarize the remaining amounts.

    Returns the number of ``rounds`` that removed outliers, the counts of ``kept`` and ``removed``
    amounts, and the minimum, maximum and total of the kept amounts.
    """
    counts = stored(value_counts(ledger, keys, "amount"))
    value, frequency = col("value"), col("copies")
    return (
        join_lookup(counts, _compute_final_bounds(counts, keys), keys)
        .groupBy(*keys, "rounds")
        .agg(
            F.sum(when(_in_bounds(), frequency).otherwise(0)).alias("kept"),
            F.sum(when(_in_bounds(), 0).otherwise(frequency)).alias("removed"),
            F.min(when(_in_bounds(), value)).alias("minimum"),
            F.max(when(_in_bounds(), value)).alias("maximum"),
            total(when(_in_bounds(), value * frequency)).alias("total"),
        )
    )


def _in_bounds() -> Column:
    return coalesce(col("value").between(col("low"), col("high")), lit(False))


def _compute_final_bounds(counts: DataFrame, keys: Keys) -> DataFrame:
    """Return each ledger's ``rounds`` and the ``low`` and ``high`` bounds of its retained amounts."""
    min_value = col("least")
    max_value = col("greatest")
    lower_fence = col("lower_fence")
    upper_fence = col("upper_fence")
    remaining, converged = counts, []
    for iteration in count():
        fences = with_fences(
            weighted_quantiles(remaining, keys, QUARTILES | _MIN_MAX_LEVELS)
        )
        bounds = stored(
            fences.select(
                *keys,
                lit(iteration).alias("rounds"),
                greatest(min_value, lower_fence).alias("low"),
                least(max_value, upper_fence).alias("high"),
                ((min_value >= lower_fence) & (max_value <= upper_fence)).alias(
                    "is_settled"
                ),
            )
        )
        converged.append(bounds.filter("is_settled"))
        unconverged = bounds.filter(~col("is_settled"))
        if unconverged.isEmpty():
            return union_all(converged)
        inliers = join_lookup(remaining, unconverged, keys).filter(_in_bounds())
        remaining = stored(inliers.select(*counts.columns))
