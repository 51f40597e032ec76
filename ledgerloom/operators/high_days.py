"""Detect days whose total is unusually high compared with the ledger's other days.

Transactions are aggregated by day first, so each window holds at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    try_sum,
    unix_date,
)

from ledgerloom.functions import exact
from ledgerloom.functions.ledger import top_by_weight, total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.spending import filter_explicit_expenses
from ledgerloom.operators.totals import totals_by_day
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import top_k_per_key

# Threshold for flagging a day, in sample standard deviations above the mean.
DEFAULT_STD_DEVS = 2


def _filter_above_baseline(
    daily_totals: DataFrame, baseline_window: WindowSpec, std_devs: int
) -> DataFrame:
    """Keep days whose ``total`` strictly exceeds the threshold computed over the baseline window."""
    day_count, day_total, baseline_total = map(
        col, ("baseline_days", "total", "baseline_total")
    )
    baseline_units = exact.units(baseline_total)
    scaled_variance = col("scaled_variance")
    approx_scaled_variance = coalesce(
        scaled_variance.cast("double") / exact.UNITS_PER_DOLLAR**2,
        greatest(day_count * col("rough_squares") - F.pow(baseline_total, 2), lit(0.0)),
    )
    mean = exact.mean(baseline_total, day_count)
    std_dev = sqrt(try_divide(approx_scaled_variance, day_count * (day_count - 1)))
    excess = exact.product(day_count, exact.units(day_total)) - baseline_units
    exceeds_threshold = coalesce(
        exact.product(excess, excess, day_count - 1)
        > exact.product(std_devs**2, day_count, scaled_variance),
        day_total > col("threshold"),
    )
    return (
        daily_totals.withColumn("square", exact.square(day_total))
        .withColumns(
            {
                "baseline_days": count("*").over(baseline_window),
                "baseline_total": F.sum(day_total).over(baseline_window),
                "squares": try_sum("square").over(baseline_window),
                "rough_squares": F.sum(F.pow(day_total, 2)).over(baseline_window),
            }
        )
        .withColumn(
            "scaled_variance",
            exact.product(day_count, col("squares"))
            - exact.product(baseline_units, baseline_units),
        )
        .withColumns({"daily_mean": mean, "threshold": mean + std_devs * std_dev})
        .filter((excess > 0) & exceeds_threshold)
        .select(*daily_totals.columns, "baseline_days", "daily_mean", "threshold")
    )


def high_days(
    daily_totals: DataFrame, keys: Keys = ACCOUNT_KEY, std_devs: int = DEFAULT_STD_DEVS
) -> DataFrame:
    """Return days more than ``std_devs`` standard deviations above their ledger's ``daily_mean``."""
    return _filter_above_baseline(daily_totals, Window.partitionBy(*keys), std_devs)


def high_spending_days(
    ledger: DataFrame,
    keys: Keys = ACCOUNT_KEY,
    k: int | None = 5,
    std_devs: int = DEFAULT_STD_DEVS,
) -> DataFrame:
    """Return the ``k`` earliest days on which each ledger's signed total was unusually high."""
    flagged_days = high_days(totals_by_day(ledger, keys), keys, std_devs)
    return top_k_per_key(flagged_days, keys, ["txn_date"], k).select(
        *keys, "place", "txn_date", "total", "daily_mean"
    )


def high_day_merchants(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return every high-spending day with its top merchant by spend."""
    daily_totals = (
        filter_explicit_expenses(ledger)
        .filter(all_not_null("txn_date"))
        .groupBy(*keys, "txn_date", "merchant")
        .agg(total("amount").alias("merchant_spend"), count("*").alias("expenses"))
        .groupBy(*keys, "txn_date")
        .agg(
            total("merchant_spend").alias("total"),
            F.sum("expenses").alias("expenses"),
            top_by_weight("merchant", "merchant_spend").alias("top"),
        )
    )
    return high_days(daily_totals, keys).select(
        *keys, "txn_date", col("total").alias("day_spend"), "expenses", "top.*"
    )


def trailing_high_days(
    ledger: DataFrame,
    keys: Keys = ACCOUNT_KEY,
    lookback_days: int = 90,
    min_baseline_days: int = 10,
    std_devs: int = DEFAULT_STD_DEVS,
) -> DataFrame:
    """Return high-spending days using only prior days as the baseline, as a same-day alert would."""
    trailing_window = (
        Window.partitionBy(*keys).orderBy("day_number").rangeBetween(-lookback_days, -1)
    )
    daily_totals = totals_by_day(filter_explicit_expenses(ledger), keys).withColumn(
        "day_number", unix_date("txn_date")
    )
    return (
        _filter_above_baseline(daily_totals, trailing_window, std_devs)
        .filter(col("baseline_days") >= min_baseline_days)
        .select(
            *keys,
            "txn_date",
            col("total").alias("day_spend"),
            "baseline_days",
            "threshold"
        )
    )
