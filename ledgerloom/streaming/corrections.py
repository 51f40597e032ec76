"""Maintain category totals from a stream of late, duplicate and out-of-order corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.plans.ledger_updates import (
    INITIAL_LOAD,
    LEDGER,
    build_initial_versions,
    get_newer_versions,
)
from ledgerloom.schemas import TOTAL_TYPE
from ledgerloom.sources.store import Batch, Store, Table
from ledgerloom.streaming.sink import commit_batches

CATEGORY_TOTALS = Table(
    "category_totals",
    f"account_id bigint, category string, transactions bigint, total {TOTAL_TYPE}",
    ("account_id", "category"),
)


def _category_delta(sign: int, prefix: str = "") -> Column:
    """Build a transaction version's delta to its category totals. A ``sign`` of -1 retracts it."""
    return struct(
        col(f"{prefix}account_id").alias("account_id"),
        when(~col(f"{prefix}removed"), col(f"{prefix}category")).alias("category"),
        lit(sign).alias("transactions"),
        (col(f"{prefix}amount") * sign).alias("total"),
    )


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.filter(all_not_null("category"))
        .groupBy(*CATEGORY_TOTALS.key)
        .agg(F.sum("transactions").alias("transactions"), total("total").alias("total"))
    )


def initialize_ledger_and_totals(ledger: DataFrame, store: Store) -> None:
    """Write the initial ledger and its category totals, unless they are already committed."""
    if not store.has(INITIAL_LOAD):
        with store.batch(INITIAL_LOAD) as batch:
            versions_df = batch.write(LEDGER, build_initial_versions(ledger))
            batch.write(
                CATEGORY_TOTALS,
                _aggregate_deltas(
                    versions_df.select(inline(array(_category_delta(1))))
                ),
            )


def apply_corrections(
    updates: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming updates into the stored ledger and apply their deltas to the totals."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        versions_df = batch.write(LEDGER, get_newer_versions(batch_df, store))
        deltas_df = versions_df.select(
            inline(array(_category_delta(1), _category_delta(-1, "replaced.")))
        )
        previous_totals_df = store.lookup(CATEGORY_TOTALS, deltas_df).drop("batch")
        batch.write(
            CATEGORY_TOTALS,
            _aggregate_deltas(previous_totals_df.unionByName(deltas_df)),
        )

    return commit_batches(updates, store, write_batch, interval)


def category_totals(store: Store) -> DataFrame:
    """Return the totals for each account and category that currently has transactions."""
    return store.read(CATEGORY_TOTALS).filter(col("transactions") > 0).drop("batch")
