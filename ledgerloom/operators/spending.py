"""Spending analyses that use the explicit transaction type and work under any sign convention."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lead,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from ledgerloom.functions.dates import month_index, month_start
from ledgerloom.functions.ledger import is_type, total
from ledgerloom.functions.logic import first_match, all_not_null
from ledgerloom.schemas import ACCOUNT_KEY, TOTAL_TYPE, Keys
from ledgerloom.skew import join_lookup, top_k_per_key


def filter_explicit_expenses(ledger: DataFrame) -> DataFrame:
    """Return the rows explicitly typed as ``expense``, with absolute amounts."""
    return ledger.filter(is_type("expense")).withColumn("amount", F.abs("amount"))


def sum_amounts_by_type(txn_type: str) -> Column:
    """Return an aggregate expression that sums the absolute amounts of ``txn_type`` rows."""
    return total(when(is_type(txn_type), F.abs("amount")))


def audit_sign_convention(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Infer each ledger's sign convention and compare its expense totals by sign and by type.

    The summary treats negative amounts as expenses while the charts use the transaction type, so
    the two agree only under the ``expenses_negative`` convention.
    """
    amount = col("amount")

    def is_mostly_negative(txn_type: str) -> Column:
        return count_if(is_type(txn_type) & (amount < 0)) > count_if(
            is_type(txn_type) & (amount > 0)
        )

    typed_nonzero_count = count_if(
        (is_type("expense") | is_type("income")) & (amount != 0)
    )
    convention = (
        when(typed_nonzero_count == 0, "unknown")
        .when(is_mostly_negative("expense"), "expenses_negative")
        .when(is_mostly_negative("income"), "income_negative")
        .otherwise("unsigned")
    )
    return (
        ledger.groupBy(*keys)
        .agg(
            convention.alias("convention"),
            total(when(amount < 0, -amount)).alias("by_sign"),
            sum_amounts_by_type("expense").alias("by_type"),
        )
        .withColumn("difference", (col("by_sign") - col("by_type")).cast(TOTAL_TYPE))
    )


def monthly_cash_flow(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return monthly income, spend, net and running net per ledger, filling gaps between months."""
    month_window = Window.partitionBy(*keys).orderBy("month_start")
    net = col("income") - col("spend")
    month_idx = month_index("month_start")
    monthly_df = (
        ledger.filter(all_not_null("txn_date"))
        .groupBy(*keys, month_start("txn_date").alias("month_start"))
        .agg(
            sum_amounts_by_type("income").alias("income"),
            sum_amounts_by_type("expense").alias("spend"),
        )
        .withColumns(
            {
                "net": net,
                "running_net": F.sum(net).over(month_window).cast(TOTAL_TYPE),
                "empty_months": coalesce(
                    lead(month_idx).over(month_window) - month_idx - 1, lit(0)
                ),
            }
        )
    )
    month_offset = col("step")
    return monthly_df.withColumn(
        "step", explode(sequence(lit(0), "empty_months"))
    ).select(
        *keys,
        add_months("month_start", month_offset).alias("month_start"),
        *(
            when(month_offset == 0, col(name)).otherwise(0).cast(TOTAL_TYPE).alias(name)
            for name in ("income", "spend", "net")
        ),
        "running_net",
    )


def spend_net_of_refunds(
    ledger: DataFrame, refund_matches_df: DataFrame, keys: Keys = ACCOUNT_KEY
) -> DataFrame:
    """Return gross ``spend`` and ``net_spend`` after refunds, per month and category.

    ``refund_matches_df`` is the output of ``match_refunds``. A refund is attributed to the month
    and category of the original purchase, regardless of its own date. Uncategorized expenses are
    grouped under a null category, and expenses with a null date are excluded.
    """
    refunds_df = refund_matches_df.select(
        col("purchase_txn_id").alias("txn_id"), "refunded"
    )
    return (
        filter_explicit_expenses(ledger)
        .filter(all_not_null("txn_date"))
        .join(refunds_df, "txn_id", "left")
        .groupBy(*keys, month_start("txn_date").alias("month_start"), "category")
        .agg(
            total("amount").alias("spend"),
            count("refunded").alias("refunds"),
            total("refunded").alias("refunded"),
        )
        .withColumn("net_spend", (col("spend") - col("refunded")).cast(TOTAL_TYPE))
    )


def spending_cube(ledger: DataFrame) -> DataFrame:
    """Build a spending cube with all subtotals, so dashboards can drill down without another scan.

    Each row covers one account, or all accounts if the id is null; a ``period`` of a month, quarter
    or year beginning at ``period_start``, or all time; and one category, which may be null, or
    ``all_categories``. Expenses with a null date are excluded.

    Grouping sets duplicate each row once per set, so the ledger is first pre-aggregated to the
    finest grain.
    """
    period_starts = {
        name: trunc("txn_date", name).alias(name)
        for name in ("month", "quarter", "year")
    }
    preaggregated_df = (
        filter_explicit_expenses(ledger)
        .filter(all_not_null("txn_date"))
        .groupBy(*ACCOUNT_KEY, *period_starts.values(), "category")
        .agg(
            count("*").alias("expenses"),
            total("amount").alias("spend"),
            F.max("amount").alias("largest"),
        )
    )
    dimension_combos = product(
        [*ACCOUNT_KEY, None], [*period_starts, None], ["category", None]
    )
    grouping_sets = [[name for name in combo if name] for combo in dimension_combos]
    period = first_match(
        (all_not_null(name), name) for name in period_starts
    ).otherwise("all")
    return (
        preaggregated_df.groupingSets(
            grouping_sets, *ACCOUNT_KEY, *period_starts, "category"
        )
        .agg(
            (grouping("category") == 1).alias("all_categories"),
            F.sum("expenses").alias("expenses"),
            total("spend").alias("spend"),
            F.max("largest").alias("largest"),
        )
        .select(
            *ACCOUNT_KEY,
            period.alias("period"),
            coalesce(*period_starts).alias("period_start"),
            "category",
            "all_categories",
            "expenses",
            "spend",
            "largest",
        )
    )


def top_merchants_by_month_and_category(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` merchants by spend per month and category, across all accounts."""
    group_cols = ("month_start", "category")
    expenses_df = (
        filter_explicit_expenses(ledger)
        .filter(all_not_null("txn_date", "category", "merchant"))
        .withColumn("month_start", month_start("txn_date"))
    )
    merchant_totals_df = expenses_df.groupBy(*group_cols, "merchant").agg(
        total("amount").alias("spend"), count_distinct("account_id").alias("accounts")
    )
    group_totals_df = expenses_df.groupBy(*group_cols).agg(
        total("amount").cast("double").alias("market_spend")
    )
    top_merchants_df = top_k_per_key(
        merchant_totals_df, group_cols, [desc("spend"), "merchant"], k
    )
    return join_lookup(top_merchants_df, group_totals_df, group_cols).select(
        *group_cols,
        "place",
        "merchant",
        "spend",
        "accounts",
        try_divide("spend", "market_spend").alias("share"),
    )
