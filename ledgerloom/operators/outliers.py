"""Detect outlier amounts using each ledger's interquartile range (IQR) fences."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, desc, first, lit, when

from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.quantiles import MEDIAN, QUARTILES, QuantileLevels, quantiles
from ledgerloom.operators.spending import filter_explicit_expenses
from ledgerloom.operators.totals import summary_aggregates
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import join_lookup, top_k_with_count

# Distance from each quartile to its fence, as a multiple of the IQR.
IQR_MULTIPLIER = Decimal("1.5")


def with_fences(
    quartiles: DataFrame, multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` to rows that have ``q1`` and ``q3``."""
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * multiplier
    return quartiles.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def exact_fences(
    ledger: DataFrame,
    keys: Keys = ACCOUNT_KEY,
    multiplier: Decimal = IQR_MULTIPLIER,
    also: QuantileLevels | None = None,
) -> DataFrame:
    """Return each ledger's quartiles, fences and any quantiles in ``also`` as unrounded decimals."""
    return with_fences(
        quantiles(ledger, keys, "amount", {**QUARTILES, **(also or {})}), multiplier
    )


def is_low_outlier() -> Column:
    """True where the amount is strictly below ``lower_fence``; never null."""
    return coalesce(col("amount") < col("lower_fence"), lit(False))


def is_high_outlier() -> Column:
    """True where the amount is strictly above ``upper_fence``; never null."""
    return coalesce(col("amount") > col("upper_fence"), lit(False))


def iqr_fences(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, multiplier: Decimal = IQR_MULTIPLIER
) -> DataFrame:
    """Return the amount count, quartiles and fences of each ledger with a non-null amount."""
    return exact_fences(ledger, keys, multiplier).select(
        *keys,
        col("values").alias("amounts"),
        *(
            col(name).cast("double")
            for name in ("q1", "q3", "lower_fence", "upper_fence")
        ),
    )


def filter_outside_fences(
    ledger: DataFrame, fences: DataFrame, keys: Keys = ACCOUNT_KEY
) -> DataFrame:
    """Return the rows outside their ledger's fences, with the ``side`` and the ``fence`` crossed."""
    crossed_fence = when(is_low_outlier(), col("lower_fence")).otherwise(
        col("upper_fence")
    )
    return (
        join_lookup(ledger, fences.select(*keys, "lower_fence", "upper_fence"), keys)
        .filter(is_low_outlier() | is_high_outlier())
        .select(
            *ledger.columns,
            when(is_low_outlier(), "low").otherwise("high").alias("side"),
            crossed_fence.cast("double").alias("fence"),
        )
    )


def amount_outliers(
    ledger: DataFrame,
    keys: Keys = ACCOUNT_KEY,
    k: int = 10,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Return each ledger's top ``k`` outliers by signed amount, with its total outlier count.

    ``fences`` defaults to the exact fences; pass precomputed or approximate ones to override.
    """
    if fences is None:
        fences = exact_fences(ledger, keys)
    output_columns = ("txn_id", "amount", "merchant", "category", "txn_date")
    outliers = filter_outside_fences(ledger, fences, keys).select(
        *keys, *output_columns
    )
    ranked = top_k_with_count(
        outliers, keys, [desc("amount"), "txn_id"], k, row_id="txn_id", count="outliers"
    )
    return ranked.select(*keys, "place", *output_columns, "outliers")


def category_outliers(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return the expenses above the upper fence of their own category.

    Per-category fences keep large expenses such as rent from masking outliers in other categories.
    """
    group_keys = [*keys, "category"]
    expenses = filter_explicit_expenses(ledger).filter(
        all_not_null("amount", "category")
    )
    return (
        join_lookup(expenses, exact_fences(expenses, group_keys), group_keys)
        .filter(is_high_outlier())
        .select(
            "txn_id",
            *group_keys,
            col("amount").alias("spend"),
            col("upper_fence").cast("double"),
        )
    )


def distribution_summary(ledger: DataFrame, keys: Keys = ()) -> DataFrame:
    """Return summary statistics with exact quartiles and the low and high outlier counts."""
    fences = exact_fences(ledger, keys, also=MEDIAN)
    return (
        join_lookup(ledger.select(*keys, "amount"), fences, keys)
        .groupBy(*keys)
        .agg(
            *summary_aggregates(),
            *(
                first(name).cast("double").alias(name)
                for name in ("q1", "median", "q3")
            ),
            count_if(is_low_outlier()).alias("low_outliers"),
            count_if(is_high_outlier()).alias("high_outliers"),
        )
    )
