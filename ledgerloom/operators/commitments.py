"""Recurring expense analysis: subscriptions, their prices and their share of account spending."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_add,
    datediff,
    floor,
    lag,
    lead,
    lit,
    posexplode,
    when,
)

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.quantiles import MEDIAN, quantiles
from ledgerloom.operators.recurrence import recurring_series
from ledgerloom.operators.spending import filter_explicit_expenses
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import join_lookup


def recurring_expense_schedule(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY
) -> DataFrame:
    """Return each recurring expense with its next due date, yearly cost and ``lapsed`` flag.

    A series has lapsed if the ledger's latest transaction is more than twice the mean interval
    after the series' last charge.
    """
    span = col("span")
    gap_count = col("gaps")
    mean_gap = col("mean_gap")
    series_df = recurring_series(filter_explicit_expenses(ledger), keys).filter(
        span > 0
    )
    end_dates_df = ledger.groupBy(*keys).agg(F.max("txn_date").alias("ledger_end"))
    return join_lookup(series_df, end_dates_df, keys).select(
        *keys,
        "merchant",
        col("mean_amount").alias("mean_spend"),
        mean_gap,
        "last_date",
        date_add("last_date", floor(mean_gap).cast("int")).alias("next_due"),
        (col("mean_amount") * 365 / mean_gap).alias("yearly_cost"),
        (datediff("ledger_end", "last_date") * gap_count > 2 * span).alias("lapsed"),
    )


def fixed_and_variable_spending(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY
) -> DataFrame:
    """Split each month's spend into fixed (recurring) and variable amounts."""
    series_keys = [*keys, "merchant"]
    expenses_df = filter_explicit_expenses(ledger)
    fixed_df = recurring_series(expenses_df, keys).select(
        *series_keys, lit(True).alias("is_fixed")
    )
    monthly_df = (
        expenses_df.filter(all_not_null("txn_date"))
        .groupBy(*series_keys, month_start("txn_date").alias("month_start"))
        .agg(F.sum("amount").alias("amount"))
    )
    amount = col("amount")
    is_fixed = col("is_fixed")
    return (
        join_lookup(monthly_df, fixed_df, series_keys)
        .groupBy(*keys, "month_start")
        .agg(
            total(amount).alias("spend"),
            total(when(is_fixed, amount)).alias("fixed_spend"),
            total(when(is_fixed.isNull(), amount)).alias("variable_spend"),
        )
    )


def subscription_merchants(ledger: DataFrame) -> DataFrame:
    """Return merchants with recurring charges in any account, with account counts and median price."""
    merchant_key = ("merchant",)
    expenses_df = filter_explicit_expenses(ledger)
    prices_df = quantiles(
        recurring_series(expenses_df), merchant_key, "mean_amount", MEDIAN
    )
    account_counts_df = expenses_df.groupBy(*merchant_key).agg(
        count_distinct("account_id").alias("paying_accounts")
    )
    return join_lookup(prices_df, account_counts_df, merchant_key).select(
        *merchant_key,
        "paying_accounts",
        col("values").alias("recurring_accounts"),
        col("median").alias("typical_spend"),
    )


def detect_price_changes(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Find price changes: three consecutive charges at one price followed by two at another.

    Expenses are deduplicated by merchant, date and amount, and ordered by amount within each day.
    Consecutive equal charges therefore fall on different days, so only a day's minimum and maximum
    can be part of a run. The amounts in between are collapsed into a single null that breaks runs,
    which limits each series to three rows per day.
    """
    series_keys = [*keys, "merchant"]
    min_amount = F.min("amount")
    max_amount = F.max("amount")
    distinct_count = count_distinct("amount")
    daily_amounts = (
        when(distinct_count == 1, array(min_amount))
        .when(distinct_count == 2, array(min_amount, max_amount))
        .otherwise(array(min_amount, lit(None), max_amount))
    )
    charges_df = (
        filter_explicit_expenses(ledger)
        .filter(all_not_null("merchant", "txn_date") & (col("amount") > 0))
        .groupBy(*series_keys, "txn_date")
        .agg(daily_amounts.alias("outline"))
        .select(
            *series_keys,
            "txn_date",
            posexplode("outline").alias("position", "new_spend"),
        )
    )
    window = Window.partitionBy(*series_keys).orderBy("txn_date", "position")
    new_spend = col("new_spend")
    old_spend = col("old_spend")
    lag_1, lag_2, lag_3 = (lag(new_spend, offset).over(window) for offset in (1, 2, 3))
    is_change = (
        (lag_3 == lag_2)
        & (lag_2 == lag_1)
        & (lag_1 != new_spend)
        & (new_spend == lead(new_spend).over(window))
    )
    change_pct = ((new_spend - old_spend) * 100).cast("double") / old_spend.cast(
        "double"
    )
    return (
        charges_df.withColumns({"old_spend": lag_1, "is_change": is_change})
        .filter("is_change")
        .select(
            *series_keys,
            "txn_date",
            old_spend,
            new_spend,
            change_pct.alias("change_pct"),
        )
    )
