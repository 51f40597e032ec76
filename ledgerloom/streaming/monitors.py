"""Streaming ledger monitors for monthly expenses, recurring merchants, high days and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.high_days import high_days
from ledgerloom.operators.outliers import exact_fences, filter_outside_fences
from ledgerloom.operators.recurrence import build_series_profiles
from ledgerloom.operators.spending import filter_explicit_expenses
from ledgerloom.operators.totals import totals_by_day
from ledgerloom.schemas import ACCOUNT_KEY, MONEY_TYPE, TOTAL_TYPE
from ledgerloom.skew import top_k_per_key
from ledgerloom.sources.store import Batch, Store, Table
from ledgerloom.streaming.sink import commit_batches

MONTHLY_EXPENSES = Table(
    "monthly_expenses",
    f"account_id bigint, month_start date, category string, expenses bigint, spend {TOTAL_TYPE}, "
    "largest_txn_id bigint",
    ("account_id", "month_start", "category"),
)
SERIES = Table(
    "series",
    "account_id bigint, merchant string, occurrences bigint, mean_amount double, "
    "frequency string, recurs boolean",
    ("account_id", "merchant"),
)
DAILY_TOTALS = Table(
    "daily_totals",
    f"account_id bigint, txn_date date, total {TOTAL_TYPE}",
    ("account_id", "txn_date"),
    sorted_by="account_id",
)
HIGH_DAYS = Table(
    "high_days",
    f"account_id bigint, days array<struct<txn_date: date, total: {TOTAL_TYPE}, threshold: double>>",
    ACCOUNT_KEY,
)
FENCES = Table(
    "fences",
    "account_id bigint, lower_fence decimal(22,7), upper_fence decimal(22,7)",
    ACCOUNT_KEY,
)
ALERTS = Table(
    "alerts",
    f"txn_id bigint, account_id bigint, amount {MONEY_TYPE}, side string, fence double",
)


def track_monthly_expenses(
    transactions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``MONTHLY_EXPENSES``: spend and largest expense per account, month and category."""
    amount_sort_key = when(all_not_null("amount"), struct(-col("amount"), "txn_id"))
    totals_df = (
        filter_explicit_expenses(transactions)
        .filter(all_not_null("txn_date", "category"))
        .groupBy("account_id", month_start("txn_date").alias("month_start"), "category")
        .agg(
            count("*").alias("expenses"),
            total("amount").alias("spend"),
            F.min(amount_sort_key)["txn_id"].alias("largest_txn_id"),
        )
    )
    return commit_batches(
        totals_df,
        store,
        lambda batch_df, batch: batch.write(MONTHLY_EXPENSES, batch_df),
        interval,
    )


def track_recurring_merchants(
    transactions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``SERIES``. The ``recurs`` flag can flip either way as new and late rows arrive."""
    profiles_df = build_series_profiles(transactions).withColumn(
        "recurs", col("is_steady") & col("is_regular")
    )
    return commit_batches(
        profiles_df,
        store,
        lambda batch_df, batch: batch.write(SERIES, batch_df),
        interval,
    )


def recurring_merchants(store: Store) -> DataFrame:
    """Return the series currently flagged as recurring."""
    return store.read(SERIES).filter("recurs").drop("recurs", "batch")


def track_high_days(
    transactions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``HIGH_DAYS``. One late row can shift a threshold, so its account is recomputed."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = batch.write(DAILY_TOTALS, batch_df.repartition(*ACCOUNT_KEY))
        versions_df = store.lookup(DAILY_TOTALS, batch_df, ACCOUNT_KEY).unionByName(
            batch_df
        )
        latest_totals_df = top_k_per_key(
            versions_df, DAILY_TOTALS.key, [desc("batch")], k=1
        )
        flagged_df = (
            high_days(latest_totals_df)
            .groupBy(*ACCOUNT_KEY)
            .agg(
                sort_array(
                    collect_list(struct("txn_date", "total", "threshold"))
                ).alias("days")
            )
        )
        batch.write(
            HIGH_DAYS,
            batch_df.select(*ACCOUNT_KEY)
            .distinct()
            .join(flagged_df, *ACCOUNT_KEY, "left"),
        )

    return commit_batches(totals_by_day(transactions), store, write_batch, interval)


def current_high_days(store: Store) -> DataFrame:
    """Return the days currently flagged as high, one row per account and day."""
    return store.read(HIGH_DAYS).select(*ACCOUNT_KEY, inline("days"))


def initialize_outlier_fences(history_df: DataFrame, store: Store) -> None:
    """Compute and store each account's outlier fences from its history, unless already stored."""
    if not store.has(FENCES.name):
        with store.batch(FENCES.name) as batch:
            batch.write(FENCES, exact_fences(history_df))


def raise_outlier_alerts(
    transactions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append to ``ALERTS`` every incoming row that falls outside its account's stored fences."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch.write(ALERTS, filter_outside_fences(batch_df, store.read(FENCES)))

    projected_df = transactions.select("txn_id", "account_id", "amount")
    return commit_batches(projected_df, store, write_batch, interval)
