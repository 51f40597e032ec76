"""Anomaly detection queries for outlier amounts, high-spending days and duplicate charges."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import double_charges as doubles
from ledgerloom.operators import high_days, outliers, peeling, rolling, sliding_distinct
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.upkeep import DROP_REIMPORTED_ROWS_SQL
from ledgerloom.sources.tables import read_table


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR outlier fences for each account."""
    return outliers.iqr_fences(read_table(spark, data_dir, "ledger"))


IQR_FENCES_SQL = f"""
SELECT account_id, amounts, q1 / 8e4 AS q1, q3 / 8e4 AS q3,
       low / 8e4 AS lower_fence, high / 8e4 AS upper_fence
FROM {sql.fences("ledger", "account_id")}"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten largest outlier transactions and its total outlier count."""
    return outliers.amount_outliers(read_table(spark, data_dir, "ledger"))


AMOUNT_OUTLIERS_SQL = f"""
SELECT account_id, {sql.place("account_id", "amount DESC, txn_id")} AS place, txn_id, amount,
       merchant, category, txn_date, count(*) OVER (PARTITION BY account_id) AS outliers
FROM ledger JOIN {sql.fences("ledger", "account_id")} USING (account_id)
WHERE {sql.AMOUNT_IN_EIGHTHS} NOT BETWEEN low AND high QUALIFY place <= 10"""


def category_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses above the upper IQR fence for their account and category."""
    return outliers.category_outliers(read_table(spark, data_dir, "ledger"))


CATEGORY_OUTLIERS_SQL = f"""
SELECT txn_id, account_id, category, amount AS spend, high / 8e4 AS upper_fence
FROM {sql.EXPENSES}
JOIN {sql.fences(sql.EXPENSES, "account_id, category")} USING (account_id, category)
WHERE {sql.AMOUNT_IN_EIGHTHS} > high"""


def whole_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all accounts in a single row, with exact quartiles and outlier counts."""
    return outliers.distribution_summary(read_table(spark, data_dir, "ledger"), keys=())


WHOLE_LEDGER_SUMMARY_SQL = f"""
WITH pooled AS (SELECT 0 AS pool, amount FROM ledger)
SELECT count(*) AS transactions, {sql.total("amount")} AS total, avg(amount) AS mean,
       min(amount) AS minimum, max(amount) AS maximum, stddev_samp(amount) AS std_dev,
       max(q1) / 8e4 AS q1, max(q2) / 8e4 AS median, max(q3) / 8e4 AS q3,
       count(*) FILTER ({sql.AMOUNT_IN_EIGHTHS} < low) AS low_outliers,
       count(*) FILTER ({sql.AMOUNT_IN_EIGHTHS} > high) AS high_outliers
FROM pooled LEFT JOIN {sql.fences("pooled", "pool")} USING (pool)"""


def peel_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim outliers from each account's amounts until none remain."""
    return peeling.trim_outliers_iteratively(read_table(spark, data_dir, "ledger"))


def high_spending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first five days with an unusually high total."""
    return high_days.high_spending_days(read_table(spark, data_dir, "ledger"))


HIGH_SPENDING_DAYS_SQL = f"""
SELECT account_id, {sql.place("account_id", "txn_date")} AS place, txn_date, total, daily_mean
FROM {sql.high_days("ledger")} QUALIFY place <= 5"""


def high_day_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-spending day with its top merchant by spend."""
    return high_days.high_day_merchants(read_table(spark, data_dir, "ledger"))


HIGH_DAY_MERCHANTS_SQL = f"""
SELECT account_id, txn_date, total AS day_spend, entries AS expenses, merchant, merchant_spend
FROM {sql.high_days(sql.EXPENSES)}
LEFT JOIN (
    FROM (SELECT account_id, txn_date, merchant, {sql.total("amount")} AS merchant_spend
          FROM {sql.EXPENSES} WHERE merchant IS NOT NULL GROUP BY ALL)
    QUALIFY {sql.place("account_id, txn_date", "merchant_spend DESC, merchant")} = 1
) USING (account_id, txn_date)"""


def trailing_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-spending days relative to the account's trailing 90-day baseline."""
    return high_days.trailing_high_days(read_table(spark, data_dir, "ledger"))


TRAILING_HIGH_DAYS_SQL = f"""
WITH days AS (
    SELECT account_id, txn_date, {sql.total("amount")} AS day_spend
    FROM {sql.EXPENSES} WHERE txn_date IS NOT NULL GROUP BY ALL)
SELECT own.account_id, own.txn_date, own.day_spend, count(*) AS baseline_days,
       avg(past.day_spend) + 2 * stddev_samp(past.day_spend) AS threshold
FROM days AS own JOIN days AS past
  ON own.account_id = past.account_id AND own.txn_date - past.txn_date BETWEEN 1 AND 90
GROUP BY ALL HAVING baseline_days >= 10 AND own.day_spend > threshold * (1 + 1e-12)"""


def rolling_expense_scores(
    spark: SparkSession, data_dir: str, days: int = rolling.BASELINE_DAYS
) -> DataFrame:
    """Score each expense against its account's exact trailing median and MAD (default 90 days)."""
    return rolling.rolling_expense_scores(
        read_table(spark, data_dir, "ledger"), days=days
    )


def _double_median_sql(sorted_list: str) -> str:
    return f"{sorted_list}[(len({sorted_list}) + 1) // 2] + {sorted_list}[len({sorted_list}) // 2 + 1]"


ROLLING_EXPENSE_SCORES_SQL = f"""
WITH spends AS (
    SELECT *, {sql.units("amount")} AS whole FROM {sql.EXPENSES}
    WHERE txn_date IS NOT NULL AND amount IS NOT NULL),
frames AS (
    SELECT account_id, days.txn_date, list_sort(list(whole)) AS earlier
    FROM (SELECT DISTINCT account_id, txn_date FROM spends) days JOIN spends USING (account_id)
    WHERE days.txn_date - spends.txn_date BETWEEN 1 AND 90 GROUP BY ALL),
centred AS (SELECT *, {_double_median_sql("earlier")} AS centre FROM frames),
baselines AS (
    SELECT *, {_double_median_sql("deviations")} AS spread
    FROM (SELECT *, list_sort([abs(2 * v - centre) FOR v IN earlier]) AS deviations FROM centred))
SELECT txn_id, account_id, txn_date, amount AS spend, coalesce(len(earlier), 0) AS baseline_size,
       (centre::DECIMAL(30, 0) * 0.00005)::DECIMAL(19, 5) AS median,
       (spread::DECIMAL(30, 0) * 0.000025)::DECIMAL(20, 6) AS mad,
       2 * (2 * whole - centre) / nullif(spread, 0) AS score
FROM spends LEFT JOIN baselines USING (account_id, txn_date)"""


def rolling_merchant_counts(
    spark: SparkSession, data_dir: str, days: int = sliding_distinct.WINDOW_DAYS
) -> DataFrame:
    """Count distinct merchants per spending day: that day's, unfamiliar, new and in the window."""
    ledger = read_table(spark, data_dir, "ledger")
    return sliding_distinct.rolling_merchant_counts(ledger, days=days)


ROLLING_MERCHANT_COUNTS_SQL = f"""
WITH visits AS MATERIALIZED (
    SELECT DISTINCT account_id, txn_date, lower({sql.strip("merchant")}) AS shop
    FROM {sql.EXPENSES} WHERE shop NOT IN ('', 'unknown', 'no') AND txn_date IS NOT NULL)
SELECT account_id, txn_date, count(*) FILTER (is_today) AS on_day,
       count(*) FILTER (is_today AND coalesce(absence > 90, true)) AS unfamiliar,
       count(*) FILTER (is_today AND absence IS NULL) AS new,
       count(*) FILTER (is_today OR absence < 90) AS in_window
FROM (SELECT account_id, days.txn_date, bool_or(visits.txn_date = days.txn_date) AS is_today,
             min(nullif(days.txn_date - visits.txn_date, 0)) AS absence
      FROM (SELECT DISTINCT account_id, txn_date FROM visits) days JOIN visits USING (account_id)
      WHERE visits.txn_date <= days.txn_date GROUP BY account_id, days.txn_date, shop)
GROUP BY account_id, txn_date"""


def double_charges(
    spark: SparkSession,
    data_dir: str,
    rule: doubles.DoubleChargeRule = doubles.DoubleChargeRule(),
) -> DataFrame:
    """Find bursts of duplicate charges, with their reversal count and outstanding amount."""
    return doubles.double_charges(read_table(spark, data_dir, "ledger"), rule=rule)


_SERIES_PARTITION_SQL = "PARTITION BY account_id, shop, size"

DOUBLE_CHARGES_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT txn_id, account_id, lower({sql.strip("merchant")}) AS shop, abs(amount) AS size,
           txn_date, lower(txn_type) AS kind
    FROM ledger SEMI JOIN ({DROP_REIMPORTED_ROWS_SQL}) USING (txn_id)
    WHERE shop NOT IN ('', 'unknown', 'no') AND txn_date IS NOT NULL AND amount <> 0),
numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER ({_SERIES_PARTITION_SQL} ORDER BY txn_date) AS burst
    FROM (SELECT *, txn_date - lag(txn_date) OVER ({_SERIES_PARTITION_SQL} ORDER BY txn_date) AS gap
          FROM usable WHERE kind = 'expense')),
bursts AS (
    SELECT account_id, shop, size, first(txn_id ORDER BY txn_date, txn_id) AS first_txn_id,
           min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS charges,
           lead(min(txn_date)) OVER ({_SERIES_PARTITION_SQL} ORDER BY burst) AS next_date,
           sum(if(count(*) > 1, count(DISTINCT txn_date), 0)) OVER ({_SERIES_PARTITION_SQL}) >= 5 AS habitual
    FROM numbered GROUP BY account_id, shop, size, burst)
SELECT account_id, shop AS merchant, size AS amount, first_txn_id, first_date, last_date, charges,
       least(credits, charges - 1) AS reversed,
       (size::DECIMAL(28, 4) * (charges - 1 - reversed))::DECIMAL(28, 4) AS at_stake, habitual
FROM (SELECT bursts.*,
             count(*) FILTER (txn_date BETWEEN first_date AND least(last_date + 30, next_date - 1))
                 AS credits
      FROM bursts LEFT JOIN (FROM usable WHERE kind = 'income') USING (account_id, shop, size)
      WHERE charges > 1 GROUP BY ALL)"""
