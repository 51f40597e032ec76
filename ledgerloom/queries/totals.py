"""Summaries, breakdowns and trends of the ledger's signed amounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import totals, trends
from ledgerloom.queries import sql_parts as sql
from ledgerloom.sources.tables import read_table


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total, mean, median, min, max and standard deviation per account."""
    return totals.summary_stats(read_table(spark, data_dir, "ledger"))


SUMMARY_STATS_SQL = f"""
SELECT account_id, count(*) AS transactions, {sql.total("amount")} AS total, avg(amount) AS mean,
       median(amount::DOUBLE) AS median, min(amount) AS minimum, max(amount) AS maximum,
       stddev_samp(amount) AS std_dev
FROM ledger GROUP BY ALL"""


def cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses, income and net, based on sign, for each account with a negative amount."""
    return totals.cash_flow(read_table(spark, data_dir, "ledger"))


CASH_FLOW_SQL = f"""
SELECT account_id, {sql.total("greatest(-amount, 0)")} AS expenses,
       {sql.total("greatest(amount, 0)")} AS income, {sql.total("amount")} AS net
FROM ledger GROUP BY ALL HAVING min(amount) < 0"""


def totals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's categories, ranked by total."""
    return totals.totals_by_category(read_table(spark, data_dir, "ledger"))


TOTALS_BY_CATEGORY_SQL = f"""
SELECT account_id, category, {sql.place("account_id", "total DESC, category")} AS place,
       total, amounts
FROM (SELECT account_id, category, {sql.total("amount")} AS total, count(amount) AS amounts
      FROM ledger WHERE category IS NOT NULL GROUP BY ALL)"""


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by total for each account."""
    return totals.top_merchants(read_table(spark, data_dir, "ledger"))


TOP_MERCHANTS_SQL = f"""
SELECT account_id, {sql.place("account_id", "total DESC, merchant")} AS place, merchant,
       total, amounts
FROM (SELECT account_id, merchant, {sql.total("amount")} AS total, count(amount) AS amounts
      FROM ledger WHERE merchant IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""


def totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's total per calendar month."""
    return totals.totals_by_month(read_table(spark, data_dir, "ledger"))


TOTALS_BY_MONTH_SQL = f"""
SELECT account_id, {sql.MONTH} AS month_start, {sql.total("amount")} AS total,
       count(amount) AS amounts
FROM ledger WHERE txn_date IS NOT NULL GROUP BY ALL"""


def totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's total per day."""
    return totals.totals_by_day(read_table(spark, data_dir, "ledger"))


TOTALS_BY_DAY_SQL = f"""
SELECT account_id, txn_date, {sql.total("amount")} AS total
FROM ledger WHERE txn_date IS NOT NULL GROUP BY ALL"""


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's month-by-category totals in long format, with gaps zero-filled."""
    return totals.category_month_matrix(read_table(spark, data_dir, "ledger"))


CATEGORY_MONTH_MATRIX_SQL = f"""
WITH filed AS (
    SELECT account_id, {sql.MONTH} AS month_start, category, amount
    FROM ledger WHERE txn_date IS NOT NULL AND category IS NOT NULL)
SELECT account_id, month_start, category, {sql.total("amount")} AS total
FROM (SELECT DISTINCT account_id, month_start FROM filed)
JOIN (SELECT DISTINCT account_id, category FROM filed) USING (account_id)
LEFT JOIN filed USING (account_id, month_start, category)
GROUP BY ALL"""


def leading_categories_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each account's monthly totals into a column per top category and one for the rest."""
    return totals.pivot_top_categories_by_month(read_table(spark, data_dir, "ledger"))


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account's monthly totals as rising, falling or stable."""
    return trends.spending_trend(read_table(spark, data_dir, "ledger"))


SPENDING_TREND_SQL = f"SELECT * FROM {sql.trend('ledger')}"


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's five fastest-growing categories between its first and last month."""
    return trends.category_growth(read_table(spark, data_dir, "ledger"))


CATEGORY_GROWTH_SQL = f"""
WITH ends AS (
    SELECT account_id, category, arg_min(total, month_start) AS first_total,
           arg_max(total, month_start) AS last_total,
           (100 * {sql.units("last_total - first_total")})::DOUBLE
               / {sql.units("if(first_total = 0, 1, first_total)")}::DOUBLE + 0 AS growth_pct
    FROM ({CATEGORY_MONTH_MATRIX_SQL}) GROUP BY account_id, category HAVING count(*) >= 2)
SELECT account_id, {sql.place("account_id", "growth_pct DESC, category")} AS place, category,
       first_total, last_total, growth_pct
FROM ends QUALIFY place <= 5 AND last_total > 0"""
