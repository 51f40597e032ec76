"""Finalize each account's monthly totals and route late data to a separate table.

The stream clock is the date of the latest ``loaded_at`` seen, and drives the watermark. Each
on-time row opens a session window that lasts until its month closes. All windows for an account and
month end at the same time, so they merge into one, which Spark emits and evicts when the watermark
reaches its end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnull,
    lit,
    make_interval,
    session_window,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import month_close_date, start_of_day, month_start
from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import TABLE_SCHEMAS, TOTAL_TYPE
from ledgerloom.skew import union_all
from ledgerloom.sources.store import Batch, Store, Table
from ledgerloom.streaming.sink import commit_batches, get_previous_watermark
from ledgerloom.workspace import stored

GRACE_DAYS = 60

CLOSED_MONTHS = Table(
    "closed_months",
    f"account_id bigint, month_start date, transactions bigint, total {TOTAL_TYPE}",
)
SET_ASIDE = Table("set_aside", f"{TABLE_SCHEMAS['ledger']}, reason string")

_MONTH = ("account_id", "month_start")


def close_months(
    transactions: DataFrame,
    store: Store,
    grace_days: int = GRACE_DAYS,
    disorder_days: int = 0,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each month's totals to ``CLOSED_MONTHS`` exactly once, ``grace_days`` after month end.

    Rows excluded from the totals go to ``SET_ASIDE`` with a ``reason``: ``undated``, ``late`` if
    they were loaded after their month closed, or ``out_of_order`` if they were loaded on time but
    reached the stream after the month was published. ``disorder_days`` is the watermark delay,
    which postpones publication for feeds that are not ordered by ``loaded_at``.
    """
    load_day = col("loaded_at").cast("date")
    close_date = month_close_date("txn_date", grace_days)
    # Late and undated rows get a zero-length window but still advance the watermark.
    hours_until_close = greatest(datediff(close_date, load_day), lit(0)) * 24
    monthly_totals_df = (
        transactions.select(
            "account_id",
            month_start("txn_date").alias("month_start"),
            "amount",
            start_of_day(load_day).alias("clock"),
            hours_until_close.alias("hours_open"),
        )
        .withWatermark("clock", f"{disorder_days} days")
        .groupBy(*_MONTH, session_window("clock", make_interval(hours="hours_open")))
        .agg(count("*").alias("transactions"), total("amount").alias("total"))
        .drop("session_window")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_total = all_not_null("month_start")
        reason = (
            when(isnull("txn_date"), "undated")
            .when(close_date <= load_day, "late")
            .when(
                start_of_day(close_date) <= get_previous_watermark(batch),
                "out_of_order",
            )
        )
        output_df = stored(
            batch_df.withColumn("reason", reason).filter(
                is_total | all_not_null("reason")
            )
        )
        batch.write(CLOSED_MONTHS, output_df.filter(is_total))
        batch.write(SET_ASIDE, output_df.filter(~is_total))

    return commit_batches(
        union_all([monthly_totals_df, transactions]),
        store,
        write_batch,
        interval,
        "append",
    )


def closed_months(store: Store) -> DataFrame:
    """Return the published totals and late-arriving totals for each closed month that has data."""
    late_df = (
        store.read(SET_ASIDE)
        .filter(all_not_null("txn_date"))
        .select(
            "account_id",
            month_start("txn_date").alias("month_start"),
            "amount",
            "reason",
        )
    )
    return (
        union_all([store.read(CLOSED_MONTHS), late_df])
        .groupBy(*_MONTH)
        .agg(
            coalesce(F.sum("transactions"), lit(0)).alias("transactions"),
            total("total").alias("total"),
            count("reason").alias("late_transactions"),
            total("amount").alias("late_total"),
        )
    )
