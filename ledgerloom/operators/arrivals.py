"""Late-arriving transactions: grace periods for closing a month, and monthly spend nowcasts.

The ledger is first aggregated by month and load date. The unpartitioned windows process only one
row per distinct delay, so their size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    exp,
    greatest,
    last_day,
    lit,
    log1p,
    try_divide,
)

from ledgerloom.functions.dates import month_index, month_start
from ledgerloom.functions.ledger import is_type, total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import ACCOUNT_KEY, TOTAL_TYPE, Keys
from ledgerloom.skew import (
    full_partition_window,
    join_lookup,
    preceding_rows_window,
    union_all,
)
from ledgerloom.workspace import stored


def grace_period_tradeoff(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Summarize the data that would be late if each month closed ``grace_days`` after month end.

    Returns one row per observed delay, whose metrics apply until the next row's ``grace_days``.
    ``late_volume`` is the sum of the absolute late amounts, ``restated_months`` counts the (ledger,
    month) pairs with a late row, and ``complete_share`` is the fraction without one. Rows with a
    null ``txn_date`` belong to no month and are excluded.
    """
    grace_days = col("grace_days")
    delay_days = greatest(datediff(_load_day(), last_day("txn_date")), lit(0))
    max_delay = F.max(grace_days).over(Window.partitionBy(*keys, "month_start"))
    totals_by_delay = (
        ledger.filter(all_not_null("txn_date"))
        .groupBy(
            *keys,
            month_start("txn_date").alias("month_start"),
            delay_days.alias("grace_days")
        )
        .agg(count("*").alias("rows"), total(F.abs("amount")).alias("volume"))
        .withColumn("completes_month", grace_days == max_delay)
        .groupBy(grace_days)
        .agg(
            F.sum("rows").alias("rows"),
            total("volume").alias("volume"),
            count_if("completes_month").alias("months"),
        )
    )

    def sum_late(column: str) -> Column:
        return coalesce(
            F.sum(column).over(preceding_rows_window((), [grace_days.desc()])), lit(0)
        )

    total_months = F.sum("months").over(full_partition_window((), [grace_days.desc()]))
    return totals_by_delay.select(
        grace_days,
        sum_late("rows").alias("late_transactions"),
        sum_late("volume").cast(TOTAL_TYPE).alias("late_volume"),
        sum_late("months").alias("restated_months"),
        ((total_months - sum_late("months")) / total_months).alias("complete_share"),
    )


def compute_min_grace_days(
    ledger: DataFrame, complete_share: float, keys: Keys = ACCOUNT_KEY
) -> int:
    """Return the minimum grace days for at least ``complete_share`` of months to be complete.

    Pass the result to ``close_months``. Returns 0 if no row has a ``txn_date``.
    """
    if not 0 < complete_share <= 1:
        raise ValueError("The share must lie in (0, 1]")
    candidates = grace_period_tradeoff(ledger, keys).filter(
        col("complete_share") >= complete_share
    )
    return candidates.agg(F.min("grace_days")).first()[0] or 0


def nowcast_monthly_spend(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each month's ``known_spend`` and its ``expected_spend`` once late rows have arrived.

    Uses the chain-ladder method from loss reserving: a month is expected to grow from one age to
    the next at the pooled rate of all older months. ``completeness`` is the estimated fraction
    known at the month's age. It is estimated from all expenses, regardless of the ``by`` columns.

    The as-of date is the latest load date. Ages roll over on that day of each calendar month, so
    the latest development period is as long as the others. No growth is assumed where the base is
    zero, or beyond the age of the oldest month. Future months have age 0.
    """
    as_of_date = col("clock")
    load_day = col("load_day")
    spend_by_load_day = (
        ledger.filter(is_type("expense") & all_not_null("txn_date"))
        .groupBy(
            *by,
            month_start("txn_date").alias("month_start"),
            _load_day().alias("load_day")
        )
        .agg(total(F.abs("amount")).alias("spend"))
    )

    def age_on(day: Column) -> Column:
        is_past_cutoff = dayofmonth(day) > dayofmonth(as_of_date)
        months = (
            month_index(day) - month_index("month_start") + is_past_cutoff.cast("int")
        )
        return greatest(months, lit(0))

    age_cols = age_on(as_of_date).alias("age_months"), age_on(load_day).alias(
        "age_at_load"
    )
    triangle = stored(
        join_lookup(
            spend_by_load_day, ledger.agg(F.max(_load_day()).alias("clock")), ()
        )
        .groupBy(*by, "month_start", *age_cols)
        .agg(total("spend").alias("spend"))
    )
    known_spend = triangle.groupBy(*by, "month_start", "age_months").agg(
        total("spend").alias("known_spend")
    )
    return join_lookup(
        known_spend, _estimate_completeness(triangle), ["age_months"]
    ).withColumn("expected_spend", col("known_spend") / col("completeness"))


def _estimate_completeness(triangle: DataFrame) -> DataFrame:
    """Estimate the fraction of a month's spend that is known at each age.

    Spend counts towards the growth base from its age at load to its month's current age. A running
    sum adds it at the former and subtracts it at the latter, avoiding a join of months with ages.
    """
    age = col("age_months")
    arrived_spend = col("came")
    deltas = union_all(
        [
            triangle.select(
                col("age_at_load").alias("age_months"), col("spend").alias("came")
            ),
            triangle.select(age, col("spend").alias("left")),
        ]
    )
    base_spend = F.sum(arrived_spend - col("left")).over(
        preceding_rows_window((), [age])
    )
    remaining_log_growth = coalesce(
        F.sum("growth").over(preceding_rows_window((), [age.desc()])), lit(0)
    )
    return (
        deltas.groupBy(age)
        .agg(total(arrived_spend).alias("came"), total("left").alias("left"))
        .withColumn(
            "growth", log1p(try_divide(arrived_spend.cast("double"), base_spend))
        )
        .select(age, exp(-remaining_log_growth).alias("completeness"))
    )


def _load_day() -> Column:
    return col("loaded_at").cast("date")
