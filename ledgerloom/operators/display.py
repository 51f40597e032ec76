"""Ledger views and aggregates for charts, with lowercase types and absolute amounts.

If no row in a ledger has an explicit type, types are inferred from the sign of each amount.
Otherwise, null types stay null. Because this depends on the whole ledger, the aggregations here
first compute results for both explicit and inferred types, then choose between them on the
aggregated rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    isnull,
    lower,
    when,
)

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.ledger import total, infer_type_from_sign
from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import join_lookup, magnitude_bucket, top_k_per_key, rank_bucketed

_BANDS_PER_BLOCK = 1 << 17


def _display_columns(display_type: Column) -> dict[str, Column]:
    return {
        "shown_type": display_type,
        "shown_amount": F.abs("amount"),
        "is_expense": display_type.eqNullSafe("expense"),
    }


def _flag_untyped_ledgers(ledger: DataFrame, keys: Keys) -> DataFrame:
    return ledger.groupBy(*keys).agg((count("txn_type") == 0).alias("untyped"))


def with_display_columns(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Add ``shown_type``, ``shown_amount`` and ``is_expense`` to every row.

    Only rows with a null type depend on the rest of their ledger, so only those are shuffled.
    """
    typed_df = ledger.filter(all_not_null("txn_type")).withColumns(
        _display_columns(lower("txn_type"))
    )
    untyped_df = (
        join_lookup(
            ledger.filter(col("txn_type").isNull()),
            _flag_untyped_ledgers(ledger, keys),
            keys,
        )
        .withColumns(_display_columns(when(col("untyped"), infer_type_from_sign())))
        .drop("untyped")
    )
    return typed_df.unionByName(untyped_df)


def filter_expenses(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return the rows displayed as expenses, with absolute amounts.

    The result keeps the ledger's columns, so it can be passed to any analysis.
    """
    return (
        with_display_columns(ledger, keys)
        .filter("is_expense")
        .withColumns({"amount": col("shown_amount"), "txn_type": col("shown_type")})
        .select(*ledger.columns)
    )


def _with_inferred_types(ledger: DataFrame) -> DataFrame:
    display_type = coalesce(lower("txn_type"), infer_type_from_sign())
    return ledger.withColumns(
        {**_display_columns(display_type), "guessed": col("txn_type").isNull()}
    )


def _drop_unused_inferred_rows(aggregated_df: DataFrame, keys: Keys) -> DataFrame:
    """Drop rows with inferred types from ledgers that have any explicit type.

    ``aggregated_df`` must retain at least one explicitly typed row for each such ledger.
    """
    is_untyped = bool_and("guessed").over(Window.partitionBy(*keys))
    return aggregated_df.withColumn("untyped", is_untyped).filter(
        col("guessed") == col("untyped")
    )


def _aggregate_spend_by(
    ledger: DataFrame, keys: Keys, output_col: str, dimension: Column
) -> DataFrame:
    """Sum spend by dimension, separately for explicit and inferred types.

    Non-expense rows are grouped under a null dimension.
    """
    return (
        _with_inferred_types(ledger)
        .groupBy(*keys, "guessed", when(col("is_expense"), dimension).alias(output_col))
        .agg(total("shown_amount").alias("spend"))
    )


def expense_by_category(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return each ledger's spend per category, ranked in descending order.

    Categories are free text with unbounded cardinality, so this avoids moving all of a ledger's
    aggregated rows into one task. Instead they are ranked in blocks of buckets, with explicit types
    before inferred ones and, within each, non-null categories first. Only the ledger's first block
    is kept.
    """
    totals_df = _aggregate_spend_by(ledger, keys, "category", col("category"))
    block = 2 * col("guessed").cast("int") + isnull("category").cast("int")
    bucket = (block + 1) * _BANDS_PER_BLOCK - 1 - magnitude_bucket("spend")
    return (
        rank_bucketed(totals_df, keys, bucket, [desc("spend"), "category"])
        .filter(
            all_not_null("category")
            & (floor(col("first_band") / _BANDS_PER_BLOCK) == block)
        )
        .select(*keys, "category", "place", "spend")
    )


def expense_by_month(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return each ledger's spend for every month with at least one expense."""
    totals_df = _aggregate_spend_by(
        ledger, keys, "month_start", month_start("txn_date")
    )
    monthly_df = _drop_unused_inferred_rows(totals_df, keys).filter(
        all_not_null("month_start")
    )
    return monthly_df.select(*keys, "month_start", "spend")


def totals_by_type(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Sum absolute amounts by display type, including any nonstandard types in the ledger."""
    totals_df = (
        _with_inferred_types(ledger)
        .groupBy(*keys, "guessed", "shown_type")
        .agg(total("shown_amount").alias("total"))
    )
    return _drop_unused_inferred_rows(totals_df, keys).select(
        *keys, "shown_type", "total"
    )


def top_expenses(ledger: DataFrame, keys: Keys = ACCOUNT_KEY, k: int = 10) -> DataFrame:
    """Return each ledger's ``k`` largest expenses, breaking ties by lowest ``txn_id``."""
    order_by = [desc_nulls_last("shown_amount"), "txn_id"]
    candidates_df = top_k_per_key(
        _with_inferred_types(ledger), [*keys, "guessed", "is_expense"], order_by, k
    )
    expenses_df = _drop_unused_inferred_rows(candidates_df, keys).filter(
        col("is_expense") & all_not_null("shown_amount")
    )
    return top_k_per_key(expenses_df, keys, order_by, k).select(
        *keys, "place", "txn_id", "description", col("shown_amount").alias("spend")
    )
