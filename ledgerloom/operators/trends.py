"""Trends in monthly totals. Window functions run over monthly aggregates, never transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    greatest,
    lit,
    try_divide,
    when,
)

from ledgerloom.functions import exact
from ledgerloom.functions.dates import month_index, month_start
from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.spending import filter_explicit_expenses
from ledgerloom.operators.totals import totals_by, totals_by_month
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import join_lookup, top_k_per_key


def spending_trend(
    ledger: DataFrame,
    keys: Keys = ACCOUNT_KEY,
    window_months: int = 3,
    stable_pct: int = 5,
) -> DataFrame:
    """Classify the trend in monthly totals for each ledger with at least two months.

    Compares the mean of the last ``window_months`` months with that of the first. With fewer than
    ``window_months`` months, the recent period is the last month only; with fewer than twice that,
    the earlier period is the first month only. Months without rows are skipped. A change within
    ``stable_pct`` percent in either direction is ``Stable``.
    """
    month_count = col("months")
    month_rank = col("place")
    recent_months = when(month_count >= window_months, window_months).otherwise(1)
    earlier_months = when(month_count >= 2 * window_months, window_months).otherwise(1)
    period_sums_df = (
        top_k_per_key(totals_by_month(ledger, keys), keys, ["month_start"])
        .withColumn("months", count("*").over(Window.partitionBy(*keys)))
        .filter(month_count >= 2)
        .groupBy(*keys, "months")
        .agg(
            total(when(month_rank <= earlier_months, col("total"))).alias(
                "earlier_sum"
            ),
            total(when(month_rank > month_count - recent_months, col("total"))).alias(
                "recent_sum"
            ),
        )
    )
    # Scale both means to a common denominator so they can be compared without division.
    baseline, delta = col("base"), col("gain")
    scaled_df = period_sums_df.withColumn(
        "base", exact.product(exact.units(col("earlier_sum")), recent_months)
    ).withColumn(
        "gain", exact.product(exact.units(col("recent_sum")), earlier_months) - baseline
    )
    is_stable = (baseline == 0) | (F.abs(delta) * 100 <= F.abs(baseline) * stable_pct)
    change_pct = try_divide((delta * 100).cast("double"), baseline.cast("double"))
    return scaled_df.select(
        *keys,
        "months",
        exact.mean(col("earlier_sum"), earlier_months).alias("earlier"),
        exact.mean(col("recent_sum"), recent_months).alias("recent"),
        _normalize_pct_change(change_pct).alias("change_pct"),
        when(is_stable, "Stable")
        .when(change_pct > 0, "Increasing")
        .otherwise("Decreasing")
        .alias("direction"),
    )


def _normalize_pct_change(change_pct: Column) -> Column:
    """Replace null and negative zero with 0.0."""
    return when(change_pct != 0, change_pct).otherwise(0.0)


def category_growth(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, k: int | None = 5
) -> DataFrame:
    """Return the ``k`` fastest-growing categories between each ledger's first and last month.

    A category absent from the first month uses a baseline of one dollar. Categories without a
    positive total in the last month are filtered out after ranking, so ranks may have gaps.
    """
    first_total = col("first_total")
    last_total = col("last_total")
    baseline = when(first_total == 0, 1).otherwise(first_total)
    month_bounds_df = (
        ledger.filter(all_not_null("category"))
        .groupBy(*keys)
        .agg(
            month_start(F.min("txn_date")).alias("first_month"),
            month_start(F.max("txn_date")).alias("last_month"),
        )
    )

    def sum_for_month(month_col: str) -> Column:
        return total(when(col("month_start") == col(month_col), col("total")))

    growth_df = (
        join_lookup(
            totals_by(ledger, keys, "month_start", "category"), month_bounds_df, keys
        )
        .filter(col("first_month") < col("last_month"))
        .groupBy(*keys, "category")
        .agg(
            sum_for_month("first_month").alias("first_total"),
            sum_for_month("last_month").alias("last_total"),
        )
        .withColumns(
            {
                "gain": exact.units(
                    when(first_total < 0, first_total - last_total).otherwise(
                        last_total - first_total
                    )
                ),
                "base": exact.units(F.abs(baseline)),
            }
        )
    )
    order_by = [exact.fraction_sort_key(col("gain"), col("base")).desc(), "category"]
    growth_pct = (col("gain") * 100).cast("double") / col("base").cast("double")
    return (
        top_k_per_key(growth_df, keys, order_by, k)
        .filter(last_total > 0)
        .select(
            *keys,
            "place",
            "category",
            first_total,
            last_total,
            growth_pct.alias("growth_pct"),
        )
    )


def forecast_monthly_expense(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, min_months: int = 3
) -> DataFrame:
    """Forecast each ledger's spend for the next month using least-squares linear regression.

    Months without an expense count as 0. They contribute nothing to the regression sums, so the
    fit needs only a single aggregation. Negative forecasts are clamped to 0.
    """
    month_idx = month_index("txn_date").cast("decimal(8,0)")
    month_count = col("months")
    spend = col("spend")
    regression_sums_df = (
        filter_explicit_expenses(ledger)
        .filter(all_not_null("txn_date"))
        .groupBy(*keys)
        .agg(
            (F.max(month_idx) - F.min(month_idx) + 1).cast("bigint").alias("months"),
            (F.max(month_idx) + F.min(month_idx)).alias("twice_middle"),
            total("amount").alias("spend"),
            coalesce(F.sum(month_idx * col("amount")), lit(0)).alias("weighted_spend"),
            add_months(month_start(F.max("txn_date")), 1).alias("next_month"),
        )
        .filter(month_count >= max(min_months, 2))
    )
    scaled_covariance = (2 * col("weighted_spend") - col("twice_middle") * spend).cast(
        "double"
    )
    slope = 6 * scaled_covariance / (F.pow(month_count, 3) - month_count)
    forecast = exact.mean(spend, month_count) + slope * (month_count + 1) / 2
    return regression_sums_df.select(
        *keys,
        month_count,
        slope.alias("slope"),
        "next_month",
        greatest(forecast, lit(0.0)).alias("forecast"),
    )
