"""Queries for recurring charges: intervals, amounts, schedules and price changes."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import commitments, merchants, recurrence
from ledgerloom.queries import sql_parts as sql
from ledgerloom.sources.tables import read_table


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days between consecutive transactions for each account and merchant."""
    return recurrence.transaction_gaps(read_table(spark, data_dir, "ledger"))


TRANSACTION_GAPS_SQL = """
SELECT txn_id, account_id, merchant, lag(txn_id) OVER series AS previous_txn_id,
       (txn_date - lag(txn_date) OVER series)::INT AS gap_days
FROM ledger WHERE merchant IS NOT NULL AND txn_date IS NOT NULL
WINDOW series AS (PARTITION BY account_id, merchant ORDER BY txn_date, txn_id)
QUALIFY previous_txn_id IS NOT NULL"""


def stable_amount_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants that charge an account a near-constant amount."""
    return recurrence.stable_amount_merchants(read_table(spark, data_dir, "ledger"))


STABLE_AMOUNT_MERCHANTS_SQL = f"""
SELECT account_id, merchant, occurrences, mean_amount, minimum, maximum
FROM {sql.series("ledger")} WHERE is_steady"""


def merchant_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction frequency and regularity for each account and merchant."""
    return recurrence.merchant_cadence(read_table(spark, data_dir, "ledger"))


MERCHANT_CADENCE_SQL = f"""
SELECT account_id, merchant, gaps, mean_gap, gap_std_dev, is_regular, frequency
FROM {sql.series("ledger")} WHERE gaps > 0"""


def recurring_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's 15 largest recurring transactions and their frequency."""
    return recurrence.recurring_transactions(read_table(spark, data_dir, "ledger"))


def _top_recurring_sql(group_col: str) -> str:
    return f"""
    SELECT account_id, {sql.place("account_id", f"mean_amount DESC, {group_col}")} AS place, {group_col},
           mean_amount, occurrences, frequency
    FROM {sql.recurring("ledger", by=group_col)} QUALIFY place <= 15"""


RECURRING_TRANSACTIONS_SQL = _top_recurring_sql("merchant")


def recurring_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect recurring transactions by description, for ledgers with unreliable merchant names."""
    rule = recurrence.RecurrenceRule(by="description")
    return recurrence.recurring_transactions(
        read_table(spark, data_dir, "ledger"), rule=rule
    )


RECURRING_BY_DESCRIPTION_SQL = _top_recurring_sql("description")


def recurring_across_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each merchant to its most common spelling, then detect recurring transactions."""
    ledger = read_table(spark, data_dir, "ledger")
    normalized_df = merchants.with_canonical_merchants(
        ledger, merchants.cluster_merchant_names(ledger)
    )
    return recurrence.recurring_transactions(normalized_df)


def recurring_expense_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recurring expenses with their next due date, yearly cost and lapsed flag."""
    return commitments.recurring_expense_schedule(read_table(spark, data_dir, "ledger"))


RECURRING_EXPENSE_SCHEDULE_SQL = f"""
SELECT account_id, merchant, mean_amount AS mean_spend, mean_gap, last_date,
       last_date + (span // gaps)::INT AS next_due, mean_amount * 365 / mean_gap AS yearly_cost,
       (latest - last_date) * gaps > 2 * span AS lapsed
FROM {sql.recurring(sql.EXPENSES)}
JOIN (SELECT account_id, max(txn_date) AS latest FROM ledger GROUP BY ALL) USING (account_id)
WHERE mean_gap > 0"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charges where a merchant changes from one stable price to another."""
    return commitments.detect_price_changes(read_table(spark, data_dir, "ledger"))


PRICE_CHANGES_SQL = f"""
SELECT account_id, merchant, txn_date, lag(amount) OVER series AS old_spend, amount AS new_spend,
       (new_spend - old_spend) / old_spend::DOUBLE * 100 AS change_pct
FROM (SELECT DISTINCT account_id, merchant, txn_date, amount FROM {sql.EXPENSES}
      WHERE merchant IS NOT NULL AND txn_date IS NOT NULL AND amount > 0)
WINDOW series AS (PARTITION BY account_id, merchant ORDER BY txn_date, amount)
QUALIFY old_spend <> amount AND lag(amount, 2) OVER series = old_spend
    AND lag(amount, 3) OVER series = old_spend AND lead(amount) OVER series = amount"""


def fixed_and_variable_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's monthly spending into fixed (recurring) and variable amounts."""
    return commitments.fixed_and_variable_spending(
        read_table(spark, data_dir, "ledger")
    )


FIXED_AND_VARIABLE_SPENDING_SQL = f"""
SELECT account_id, {sql.MONTH} AS month_start, {sql.total("amount")} AS spend,
       {sql.total("if(is_steady, amount, 0)")} AS fixed_spend,
       {sql.total("if(is_steady, 0, amount)")} AS variable_spend
FROM {sql.EXPENSES} LEFT JOIN {sql.recurring(sql.EXPENSES)} USING (account_id, merchant)
WHERE txn_date IS NOT NULL GROUP BY ALL"""


def subscription_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchants that bill on a schedule, with their account counts and median price."""
    return commitments.subscription_merchants(read_table(spark, data_dir, "ledger"))


SUBSCRIPTION_MERCHANTS_SQL = f"""
SELECT merchant, count(*) AS paying_accounts,
       count(*) FILTER (is_steady AND is_regular) AS recurring_accounts,
       median(mean_amount) FILTER (is_steady AND is_regular) AS typical_spend
FROM {sql.series(sql.EXPENSES)} GROUP BY merchant HAVING recurring_accounts > 0"""
