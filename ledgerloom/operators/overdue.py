"""Point-in-time detection of overdue recurring charges, based on the data loaded as of each day.

A series' schedule can only change on a day when it receives rows, so the days in between are never
evaluated. Instead, each schedule version computes the first day on which it would be overdue, and
that day counts only if the version is still valid then.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    flatten,
    floor,
    greatest,
    isnull,
    lead,
    lit,
    sort_array,
    sqrt,
    try_divide,
    try_sum,
    when,
)

from ledgerloom.functions import exact
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.recurrence import with_recurrence_flags
from ledgerloom.operators.spending import filter_explicit_expenses
from ledgerloom.schemas import TOTAL_TYPE
from ledgerloom.skew import preceding_rows_window, cumulative_window

GRACE_DAYS = 100
SERIES_KEY = ("account_id", "merchant")

# Aggregate state needed by the rule. Its size is bounded by distinct dates, not by row count.
SUMS_DDL = (
    f"occurrences bigint, amounts bigint, dated bigint, total {TOTAL_TYPE}, squares {exact.BIG_INTEGER_TYPE}, "
    "rough_squares double, days array<date>"
)


def missed_charges(ledger: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Return the ``alerts`` that would have been raised up to the ledger's latest load date."""
    load_day = col("loaded_at").cast("date")
    as_of_date = ledger.agg(F.max(load_day)).scalar()
    return alerts(
        build_schedule_versions(
            aggregate_daily_loads(ledger, load_day), as_of_date, grace_days
        )
    )


def aggregate_daily_loads(ledger: DataFrame, load_day: Column) -> DataFrame:
    """Aggregate expenses by series and ``load_day``."""
    amount = col("amount")
    return (
        filter_explicit_expenses(ledger)
        .filter(all_not_null("merchant"))
        .groupBy(*SERIES_KEY, load_day.alias("load_day"))
        .agg(
            count("*").alias("occurrences"),
            count(amount).alias("amounts"),
            count("txn_date").alias("dated"),
            F.sum(amount).alias("total"),
            try_sum(exact.square(amount)).alias("squares"),
            F.sum(amount.cast("double") ** 2).alias("rough_squares"),
            collect_set("txn_date").alias("days"),
        )
        .withColumns({"is_new": lit(True), "alerted": lit(None).cast("date")})
    )


def build_schedule_versions(
    daily_loads: DataFrame, as_of_date: Column, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Build schedule versions from running totals of the ``aggregate_daily_loads`` output.

    Each version takes effect the day after its load, and a recurring one has an ``alert_date``.
    ``raises`` is true if the version is still valid on that date, the date is not after
    ``as_of_date``, and no alert has been raised for its ``last_date`` yet. ``alerted`` is the latest
    ``last_date`` alerted on so far, and ``is_current`` marks the latest version of a series.

    For incremental runs, a current version passed in with ``is_new`` set to false can replace all
    loads up to and including it.
    """
    order_by = ["load_day", "is_new"]
    running_window = cumulative_window(SERIES_KEY, order_by)
    preceding_window = preceding_rows_window(SERIES_KEY, order_by)
    additive_columns = ("occurrences", "amounts", "dated", "rough_squares")
    mean_square = try_divide("rough_squares", "amounts")
    variance = mean_square - exact.mean(col("total"), col("amounts")) ** 2
    running_totals = daily_loads.withColumns(
        {
            **{name: F.sum(name).over(running_window) for name in additive_columns},
            "total": F.sum("total").over(running_window).cast(TOTAL_TYPE),
            "squares": try_sum(exact.saturate_on_overflow(col("squares"))).over(
                running_window
            ),
            "days": sort_array(
                array_distinct(flatten(collect_list("days").over(running_window)))
            ),
            "alerted": F.max("alerted").over(running_window),
            "next_load_day": lead("load_day").over(
                Window.partitionBy(*SERIES_KEY).orderBy(*order_by)
            ),
        }
    ).withColumns({"gaps": col("dated") - 1, "spread": sqrt(F.abs(variance))})

    last_date = col("last_date")
    is_recurring = col("is_steady") & col("is_regular") & (col("span") > 0)
    overdue_from = greatest(date_add("load_day", 1), date_add("next_due", grace_days))
    is_valid_on_alert_date = col("alert_date") <= coalesce("next_load_day", as_of_date)
    return (
        with_recurrence_flags(running_totals)
        .withColumn("next_due", date_add(last_date, floor("mean_gap").cast("int")))
        .withColumn("alert_date", when(is_recurring, overdue_from))
        .withColumn("missed_after", when(is_valid_on_alert_date, last_date))
        .withColumn(
            "alerted", greatest("alerted", F.max("missed_after").over(preceding_window))
        )
        .withColumns(
            {
                "raises": all_not_null("missed_after")
                & ~last_date.eqNullSafe(col("alerted")),
                "alerted": greatest("alerted", "missed_after"),
                "is_current": isnull("next_load_day"),
            }
        )
    )


def alerts(versions: DataFrame) -> DataFrame:
    """Return one row per charge after which a series became overdue, as of the first overdue day."""
    return versions.filter("raises").select(
        *SERIES_KEY,
        "last_date",
        "next_due",
        "alert_date",
        col("mean_amount").alias("mean_spend"),
    )
