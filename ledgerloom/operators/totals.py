"""Summary statistics and breakdowns of signed amounts, regardless of transaction type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    map_from_entries,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from ledgerloom.functions import exact
from ledgerloom.functions.dates import month_start
from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.functions.text import matches, null_if_empty
from ledgerloom.operators.quantiles import MEDIAN, quantiles
from ledgerloom.schemas import ACCOUNT_KEY, TOTAL_TYPE, Keys
from ledgerloom.skew import join_lookup, top_k_per_key, rank_by_amount


def totals_by(ledger: DataFrame, keys: Keys, *dimensions: str) -> DataFrame:
    """Return the ``total`` and the count of non-null ``amounts`` per key and dimension.

    Rows with a null dimension are excluded. ``month_start`` is derived from ``txn_date``.
    """
    if "month_start" in dimensions:
        dated_df = ledger.filter(all_not_null("txn_date"))
        ledger = dated_df.withColumn("month_start", month_start("txn_date"))
    return (
        ledger.filter(all_not_null(*dimensions))
        .groupBy(*keys, *dimensions)
        .agg(total("amount").alias("total"), count("amount").alias("amounts"))
    )


def summary_aggregates() -> list[Column]:
    """Return aggregates for row count and amount total, mean, min, max and sample stddev."""
    return [
        count("*").alias("transactions"),
        total("amount").alias("total"),
        exact.mean(F.sum("amount"), count("amount")).alias("mean"),
        F.min("amount").alias("minimum"),
        F.max("amount").alias("maximum"),
        stddev_samp("amount").alias("std_dev"),
    ]


def cash_flow_aggregates() -> list[Column]:
    """Return aggregates for ``expenses`` (negative amounts), ``income`` (positive) and ``net``."""
    amount = col("amount")
    return [
        total(when(amount < 0, -amount)).alias("expenses"),
        total(when(amount > 0, amount)).alias("income"),
        total(amount).alias("net"),
    ]


def summary_stats(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, medians_df: DataFrame | None = None
) -> DataFrame:
    """Return each ledger's row count and amount total, mean, exact median, min, max and stddev.

    Pass ``medians_df`` to use a precomputed or approximate ``median`` per key instead.
    """
    if medians_df is None:
        medians_df = quantiles(ledger, keys, "amount", MEDIAN)
    stats_df = ledger.groupBy(*keys).agg(*summary_aggregates())
    return join_lookup(stats_df, medians_df.select(*keys, "median"), keys).select(
        *keys,
        "transactions",
        "total",
        "mean",
        col("median").cast("double"),
        "minimum",
        "maximum",
        "std_dev",
    )


def cash_flow(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return expenses (negative amounts), income and net for each ledger that has expenses."""
    return (
        ledger.groupBy(*keys).agg(*cash_flow_aggregates()).filter(col("expenses") > 0)
    )


def totals_by_category(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Rank each ledger's categories by total, in descending order."""
    ranked_df = rank_by_amount(
        totals_by(ledger, keys, "category"), keys, "total", "category"
    )
    return ranked_df.select(*keys, "category", "place", "total", "amounts")


def top_merchants(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, k: int = 10
) -> DataFrame:
    """Return the ``k`` merchants with the largest totals in each ledger."""
    ranked_df = top_k_per_key(
        totals_by(ledger, keys, "merchant"), keys, [desc("total"), "merchant"], k
    )
    return ranked_df.select(*keys, "place", "merchant", "total", "amounts")


def totals_by_month(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return each ledger's total for every calendar month that has transactions."""
    return totals_by(ledger, keys, "month_start")


def totals_by_day(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return each ledger's total for every day that has transactions."""
    return totals_by(ledger, keys, "txn_date").drop("amounts")


def category_month_matrix(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return a total for each combination of a ledger's months and categories, zero-filled."""
    months_df = (
        ledger.filter(all_not_null("txn_date", "category"))
        .select(*keys, month_start("txn_date").alias("month_start"))
        .distinct()
        .groupBy(*keys)
        .agg(collect_list("month_start").alias("months"))
    )
    category_totals_df = (
        totals_by(ledger, keys, "month_start", "category")
        .groupBy(*keys, "category")
        .agg(
            map_from_entries(collect_list(struct("month_start", "total"))).alias(
                "totals"
            )
        )
    )
    cell_total = coalesce(try_element_at("totals", col("month_start")), lit(0)).cast(
        TOTAL_TYPE
    )
    return (
        join_lookup(category_totals_df, months_df, keys)
        .withColumn("month_start", explode("months"))
        .select(*keys, "month_start", "category", cell_total.alias("total"))
    )


def pivot_category_month(
    ledger: DataFrame, categories: Sequence[str], keys: Keys = ACCOUNT_KEY
) -> DataFrame:
    """Return ``category_month_matrix`` in wide format, with one column per given category."""
    return (
        ledger.filter(all_not_null("txn_date", "category"))
        .groupBy(*keys, month_start("txn_date").alias("month_start"))
        .agg(
            *(
                total(when(col("category") == category, col("amount"))).alias(category)
                for category in categories
            )
        )
    )


def pivot_top_categories_by_month(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, k: int = 30
) -> DataFrame:
    """Pivot monthly totals into one column for each of the ``k`` most frequent categories.

    Names that differ only in case, whitespace or punctuation share a column, ``in_<category>``.
    Columns are ordered by descending frequency, and ``elsewhere`` sums all other categories, so a
    row always adds up to its month's categorized total. Only the ``k`` names are collected to the
    driver.
    """
    slug = array_join(matches(lower("category"), r"[\p{L}\p{N}]++"), "_")
    normalized_df = ledger.filter(all_not_null("txn_date", "category")).withColumn(
        "category", concat(lit("in_"), null_if_empty(slug))
    )
    counts_df = (
        normalized_df.filter(all_not_null("category")).groupBy("category").count()
    )
    top_categories = [
        row.category for row in counts_df.orderBy(desc("count"), "category").take(k)
    ]
    pivot_col = when(col("category").isin(top_categories), col("category")).otherwise(
        "elsewhere"
    )
    return pivot_category_month(
        normalized_df.withColumn("category", pivot_col),
        [*top_categories, "elsewhere"],
        keys,
    )
