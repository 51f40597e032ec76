"""Compute exact distinct counts over a sliding window of days without collecting a set per window.

A value enters the window when it occurs while not already in it, and exits once it has been absent
for the full window length. The distinct count is the running total of entries minus exits. Only
the distinct days per value and per key are sorted, so skewed keys and values are not a problem.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    lag,
    lead,
    lit,
    unix_date,
    when,
)

from ledgerloom.functions.ledger import is_type, merchant_name
from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import cumulative_window

WINDOW_DAYS = 90


def sliding_distinct_counts(
    df: DataFrame, keys: Keys, value: Column, date_col: str, days: int
) -> DataFrame:
    """Return four distinct counts of ``value`` for each key and date that has a value.

    ``on_day`` counts the values on that date. Of these, ``unfamiliar`` counts those not seen in the
    preceding ``days`` days, and ``new`` counts those never seen before. ``in_window`` counts the
    values in the ``days`` days ending on that date. Rows with a null value or date are ignored.
    """
    if days < 1:
        raise ValueError("A window needs at least one day")
    epoch_day = col("_day")
    value_window = Window.partitionBy(*keys, "_value").orderBy("_day")
    gap_days = col("_absence")
    is_occurrence = col("_ahead") == 0
    event_offsets = when(col("_next") - epoch_day <= days, lit([0])).otherwise(
        lit([0, days])
    )
    window_count = F.sum(col("unfamiliar") - col("_leaving")).over(
        cumulative_window(keys, [date_col])
    )
    return (
        df.select(*keys, value.alias("_value"), unix_date(date_col).alias("_day"))
        .filter(all_not_null("_value", "_day"))
        .distinct()
        .withColumns(
            {
                "_absence": epoch_day - lag(epoch_day).over(value_window),
                "_next": lead(epoch_day).over(value_window),
            }
        )
        .withColumn("_ahead", explode(event_offsets))
        .groupBy(*keys, date_from_unix_date(epoch_day + col("_ahead")).alias(date_col))
        .agg(
            count_if(is_occurrence).alias("on_day"),
            count_if(is_occurrence & (gap_days.isNull() | (gap_days > days))).alias(
                "unfamiliar"
            ),
            count_if(is_occurrence & gap_days.isNull()).alias("new"),
            count_if(~is_occurrence).alias("_leaving"),
        )
        .withColumn("in_window", window_count)
        .filter(col("on_day") > 0)
        .drop("_leaving")
    )


def rolling_merchant_counts(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return ``sliding_distinct_counts`` for the merchants in each ledger's expenses.

    A high ``unfamiliar`` count relative to ``in_window`` is a sign of a stolen card.
    """
    expenses_df = ledger.filter(is_type("expense"))
    return sliding_distinct_counts(expenses_df, keys, merchant_name(), "txn_date", days)
