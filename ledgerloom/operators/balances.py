"""Reconciliation of imported amounts against an export's running balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import FILE_KEY, TOTAL_TYPE
from ledgerloom.skew import (
    join_lookup,
    compute_bucket_offsets,
    id_bucket,
    cumulative_window,
    with_previous_value,
)
from ledgerloom.workspace import stored


def reconcile_balances(df: DataFrame) -> DataFrame:
    """Compare each change in ``balance`` with the amounts booked since the previous balance.

    ``df`` must have ``file_id``, ``row_no``, ``amount`` and ``balance`` columns. Returns one row
    per non-null balance, except the first in each file. ``unexplained`` is the absolute balance
    change minus the absolute booked amount, so it does not depend on the file's sign convention.
    A nonzero value indicates a missing, duplicated or misparsed transaction.

    In a file sorted newest first, each amount is on the same row as the later balance. Both sort
    orders are evaluated, and ``newest_first`` is chosen if it reconciles strictly more of the
    file's rows.
    """
    amount = coalesce("amount", lit(0))
    bucketed_df = df.withColumn("band", id_bucket("row_no"))
    offsets_df = compute_bucket_offsets(bucketed_df, FILE_KEY, amount).select(
        *FILE_KEY, "band", "before_band"
    )
    running_total = col("before_band") + F.sum(amount).over(
        cumulative_window([*FILE_KEY, "band"], ["row_no"])
    )
    balances_df = (
        bucketed_df.join(offsets_df, [*FILE_KEY, "band"])
        .withColumn("through", running_total.cast(TOTAL_TYPE))
        .filter(all_not_null("balance"))
        .select(
            *FILE_KEY,
            "row_no",
            "balance",
            "through",
            (col("through") - amount).alias("before"),
        )
    )

    def diff_from_previous(name: str) -> Column:
        return (col(name) - col("previous")[name]).cast(TOTAL_TYPE).alias(name)

    lag_fields = struct("row_no", "balance", "through", "before")
    deltas_df = stored(
        with_previous_value(
            balances_df, FILE_KEY, [id_bucket("row_no"), "row_no"], lag_fields
        )
        .filter(all_not_null("previous"))
        .select(
            *FILE_KEY,
            "row_no",
            col("previous.row_no").alias("previous_row_no"),
            *map(diff_from_previous, ("balance", "through", "before")),
        )
    )
    asc_matches, desc_matches = (
        count_if(F.abs("balance") == F.abs(name)) for name in ("through", "before")
    )
    sort_orders_df = deltas_df.groupBy(*FILE_KEY).agg(
        (desc_matches > asc_matches).alias("newest_first")
    )
    newest_first = col("newest_first")
    change = col("balance")
    booked = when(newest_first, col("before")).otherwise(col("through"))
    return join_lookup(deltas_df, sort_orders_df, FILE_KEY).select(
        *FILE_KEY,
        "row_no",
        "previous_row_no",
        newest_first,
        when(newest_first, -change).otherwise(change).alias("balance_change"),
        booked.alias("booked"),
        (F.abs(change) - F.abs(booked)).cast(TOTAL_TYPE).alias("unexplained"),
    )


def summarize_reconciliation(reconciliation_df: DataFrame) -> DataFrame:
    """Summarize ``reconcile_balances`` per file: sort order, checked and unreconciled row counts."""
    return reconciliation_df.groupBy(*FILE_KEY, "newest_first").agg(
        count("*").alias("checked"),
        count_if(col("unexplained") != 0).alias("unreconciled"),
    )
