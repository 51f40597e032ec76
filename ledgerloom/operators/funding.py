"""Allocate income to expenses on a first-in, first-out (FIFO) basis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from ledgerloom.functions.dates import month_start
from ledgerloom.functions.ledger import is_type, total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.allocation import allocate
from ledgerloom.schemas import ACCOUNT_KEY, MONEY_TYPE, Keys
from ledgerloom.skew import id_bucket


def allocate_income_to_expenses(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY
) -> DataFrame:
    """Return one row per matched expense and income pair, with the allocated ``amount``.

    Transactions are classified by their stated type and allocated in date and id order. They need
    a date and a non-zero amount, whose sign is ignored. ``age_days`` is the number of days from the
    income to the expense, and is negative if the expense came first. Unfunded spending has a row
    with a null income and unspent income a row with a null expense, so each transaction's rows sum
    to its absolute amount.
    """
    is_eligible = (
        (is_type("expense") | is_type("income"))
        & all_not_null("txn_date")
        & (col("amount") != 0)
    )
    transactions = ledger.filter(is_eligible).select(
        *keys,
        is_type("income").alias("is_supply"),
        "txn_date",
        id_bucket("txn_id").alias("block"),
        "txn_id",
        F.abs("amount").alias("quantity"),
    )
    return allocate(transactions, keys, ["txn_date", "block", "txn_id"]).select(
        *keys,
        col("demand.txn_id").alias("expense_txn_id"),
        col("supply.txn_id").alias("income_txn_id"),
        col("quantity").cast(MONEY_TYPE).alias("amount"),
        col("demand.txn_date").alias("spent_on"),
        col("supply.txn_date").alias("earned_on"),
        datediff("demand.txn_date", "supply.txn_date").alias("age_days"),
    )


def age_of_money(allocations: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Break down each month's ``spend`` by how it was funded.

    ``allocations`` is the output of ``allocate_income_to_expenses``. Spending is covered by income
    already received (``in_hand``), covered by later income (``advanced``), or ``unfunded``.
    ``mean_age_days`` is the amount-weighted mean age of the ``in_hand`` portion, or null if there
    is none. A rising age indicates a growing cash reserve, which monthly totals do not show.
    """
    amount = col("amount")
    age_days = col("age_days")
    in_hand_amount = when(age_days >= 0, amount)
    return (
        allocations.filter(all_not_null("spent_on"))
        .groupBy(*keys, month_start("spent_on").alias("month_start"))
        .agg(
            total(amount).alias("spend"),
            total(in_hand_amount).alias("in_hand"),
            total(when(age_days < 0, amount)).alias("advanced"),
            total(when(age_days.isNull(), amount)).alias("unfunded"),
            (
                F.sum(in_hand_amount * age_days).cast("double") / F.sum(in_hand_amount)
            ).alias("mean_age_days"),
        )
    )
