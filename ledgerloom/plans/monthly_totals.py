"""Materialized monthly totals, refreshed incrementally from newly loaded rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ledgerloom.functions.dates import timestamp_ntz_literal, month_start
from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import TOTAL_TYPE
from ledgerloom.sources.store import Store, Table

TOTALS = Table(
    "monthly_totals",
    f"account_id bigint, month_start date, total {TOTAL_TYPE}, amounts bigint, total_before {TOTAL_TYPE}, "
    "loaded_through timestamp_ntz",
    ("account_id", "month_start"),
)
REFRESHES = Table(
    "refreshes", "name string, loaded_through timestamp_ntz, months_changed bigint"
)


def refresh_monthly_totals(
    ledger: DataFrame,
    store: Store,
    refresh_name: str,
    loaded_before: datetime | None = None,
) -> None:
    """Add the rows loaded since the last refresh, and before ``loaded_before``, to the totals.

    ``REFRESHES`` records the load-time high watermark in the same commit as the totals, so no row
    is counted twice. Repeating an already committed ``refresh_name`` is a no-op. Loads must become
    visible in ``loaded_at`` order.
    """
    if store.has(refresh_name):
        return
    loaded_at = col("loaded_at")
    high_watermark = store.read(REFRESHES).agg(F.max("loaded_through")).first()[0]
    if high_watermark is not None:
        ledger = ledger.filter(loaded_at > timestamp_ntz_literal(high_watermark))
    if loaded_before is not None:
        ledger = ledger.filter(loaded_at < timestamp_ntz_literal(loaded_before))

    increments_df = (
        ledger.filter(all_not_null("txn_date"))
        .groupBy("account_id", month_start("txn_date").alias("month_start"))
        .agg(
            total("amount").alias("total"),
            count("amount").alias("amounts"),
            F.max(loaded_at).alias("loaded_through"),
        )
    )
    stored_df = store.read(TOTALS).select(
        *TOTALS.key,
        col("total").alias("total_before"),
        col("amounts").alias("amounts_before"),
    )
    updated_totals_df = increments_df.join(
        stored_df, list(TOTALS.key), "left"
    ).withColumns(
        {
            col_name: col(col_name) + coalesce(f"{col_name}_before", lit(0))
            for col_name in ("total", "amounts")
        }
    )
    with store.batch(refresh_name) as batch:
        changed_df = batch.write(TOTALS, updated_totals_df)
        refresh_log_df = changed_df.agg(
            F.max("loaded_through").alias("loaded_through"),
            count("*").alias("months_changed"),
        )
        batch.write(REFRESHES, refresh_log_df.withColumn("name", lit(refresh_name)))


def monthly_totals(store: Store, refresh_name: str) -> DataFrame:
    """Return the stored totals with a change ``status`` for ``refresh_name``, the latest refresh."""
    is_unchanged = col("batch") != store.batch_of(refresh_name)
    return store.read(TOTALS).select(
        *TOTALS.key,
        "total",
        "amounts",
        when(is_unchanged, col("total"))
        .otherwise(col("total_before"))
        .alias("total_before"),
        when(is_unchanged, "unchanged")
        .when(all_not_null("total_before"), "restated")
        .otherwise("new")
        .alias("status"),
    )
