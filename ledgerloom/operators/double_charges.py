"""Detection of duplicate merchant charges and the amounts not yet refunded.

A *series* is all rows with the same ledger, merchant and amount. Each series is aggregated to one
row per day before sorting, which keeps large series cheap and avoids pairwise comparisons.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, least, min_by, when

from ledgerloom.functions.ledger import is_type, merchant_name
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.reimports import mark_reimported_rows
from ledgerloom.schemas import ACCOUNT_KEY, TOTAL_TYPE, Keys
from ledgerloom.skew import preceding_rows_window, cumulative_window


@dataclass(frozen=True)
class DoubleChargeRule:
    """Thresholds, in days, for detecting repeat charges, reversals and habitual purchases."""

    repeat_days: int = 3
    reversal_days: int = 30
    habit_days: int = 5

    def __post_init__(self):
        if min(self.repeat_days, self.reversal_days, self.habit_days) < 0:
            raise ValueError("No number of days may be negative")


def double_charges(
    ledger: DataFrame,
    keys: Keys = ACCOUNT_KEY,
    rule: DoubleChargeRule = DoubleChargeRule(),
) -> DataFrame:
    """Return one row per burst of equal charges at a merchant, at most ``repeat_days`` apart.

    Reimported rows are deduplicated and signs are ignored. Rows without a valid merchant, a date
    or a nonzero amount are excluded. Income with the same merchant and amount reverses the latest
    charge on or before its date, if that charge is at most ``reversal_days`` old. ``at_stake`` is
    the sum of the charges after the first that are not ``reversed``. A series whose bursts have
    charges on at least ``habit_days`` days is flagged ``habitual``, such as a daily coffee or a
    round-trip fare.
    """
    series_keys = [*keys, "merchant", "amount"]
    txn_date = col("txn_date")
    charge_count = col("charges")
    charge_date = when(charge_count > 0, txn_date)
    gap_days = datediff(
        txn_date,
        F.max(charge_date).over(preceding_rows_window(series_keys, [txn_date])),
    )
    days_since_charge = datediff(
        txn_date, F.max(charge_date).over(cumulative_window(series_keys, [txn_date]))
    )
    bursts_df = (
        _aggregate_daily_counts(ledger, keys)
        .withColumns(
            {
                "opens": (charge_count > 0)
                & (gap_days.isNull() | (gap_days > rule.repeat_days)),
                "credits": when(
                    days_since_charge <= rule.reversal_days, col("credits")
                ).otherwise(0),
            }
        )
        .withColumn(
            "burst", count_if("opens").over(cumulative_window(series_keys, [txn_date]))
        )
        .groupBy(*series_keys, "burst")
        .agg(
            min_by("first_txn_id", txn_date).alias("first_txn_id"),
            F.min(txn_date).alias("first_date"),
            F.max(charge_date).alias("last_date"),
            count(charge_date).alias("days"),
            F.sum(charge_count).alias("charges"),
            least(F.sum("credits"), F.sum(charge_count) - 1).alias("reversed"),
        )
        .filter(charge_count > 1)
    )
    return bursts_df.select(
        *series_keys,
        "first_txn_id",
        "first_date",
        "last_date",
        "charges",
        "reversed",
        ((charge_count - 1 - col("reversed")) * col("amount"))
        .cast(TOTAL_TYPE)
        .alias("at_stake"),
        (F.sum("days").over(Window.partitionBy(*series_keys)) >= rule.habit_days).alias(
            "habitual"
        ),
    )


def _aggregate_daily_counts(ledger: DataFrame, keys: Keys) -> DataFrame:
    """Count ``charges`` and ``credits`` per series and day."""
    is_charge = is_type("expense")
    is_credit = is_type("income")
    return (
        mark_reimported_rows(ledger, keys)
        .filter(~col("is_reimport") & (is_charge | is_credit) & (col("amount") != 0))
        .withColumns({"merchant": merchant_name(), "amount": F.abs("amount")})
        .filter(all_not_null("merchant", "txn_date"))
        .groupBy(*keys, "merchant", "amount", "txn_date")
        .agg(
            count_if(is_charge).alias("charges"),
            count_if(is_credit).alias("credits"),
            F.min(when(is_charge, col("txn_id"))).alias("first_txn_id"),
        )
    )
