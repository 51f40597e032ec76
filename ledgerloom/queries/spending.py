"""Queries for account spending and income, based on transaction type."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import display, funding, refunds, spending, trends
from ledgerloom.queries import sql_parts as sql
from ledgerloom.schemas import FIELDS
from ledgerloom.sources.tables import read_table

_DISPLAY_ROWS = """(
    SELECT *, abs(amount) AS shown_amount,
           if(count(txn_type) OVER (PARTITION BY account_id) > 0, lower(txn_type),
              if(amount >= 0, 'expense', 'income')) AS shown_type
    FROM ledger)"""


def display_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's display type, display amount and expense flag, as used in charts."""
    return display.with_display_columns(read_table(spark, data_dir, "ledger")).select(
        "txn_id", "account_id", "shown_type", "shown_amount", "is_expense"
    )


DISPLAY_LEDGER_SQL = f"""
SELECT txn_id, account_id, shown_type, shown_amount,
       coalesce(shown_type = 'expense', false) AS is_expense
FROM {_DISPLAY_ROWS}"""


def expenses_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ledger to rows whose display type is expense, with absolute amounts."""
    expenses = display.filter_expenses(read_table(spark, data_dir, "ledger"))
    return expenses.select("txn_id", "account_id", *FIELDS)


EXPENSES_ONLY_SQL = f"""
SELECT txn_id, account_id, txn_date, description, shown_amount AS amount, merchant, category,
       shown_type AS txn_type
FROM {_DISPLAY_ROWS} WHERE shown_type = 'expense'"""


def expense_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spending per account and category, ranked in descending order."""
    return display.expense_by_category(read_table(spark, data_dir, "ledger"))


EXPENSE_BY_CATEGORY_SQL = f"""
SELECT account_id, category, {sql.place("account_id", "spend DESC, category")} AS place, spend
FROM (SELECT account_id, category, {sql.total("amount")} AS spend
      FROM ({EXPENSES_ONLY_SQL}) WHERE category IS NOT NULL GROUP BY ALL)"""


def expense_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spending per account and month."""
    return display.expense_by_month(read_table(spark, data_dir, "ledger"))


EXPENSE_BY_MONTH_SQL = f"""
SELECT account_id, {sql.MONTH} AS month_start, {sql.total("amount")} AS spend
FROM ({EXPENSES_ONLY_SQL}) WHERE txn_date IS NOT NULL GROUP BY ALL"""


def totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per account and display type (income, expense or any other type)."""
    return display.totals_by_type(read_table(spark, data_dir, "ledger"))


TOTALS_BY_TYPE_SQL = f"""
SELECT account_id, shown_type, {sql.total("shown_amount")} AS total
FROM {_DISPLAY_ROWS} WHERE shown_type IS NOT NULL GROUP BY ALL"""


def top_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's 10 largest individual expenses."""
    return display.top_expenses(read_table(spark, data_dir, "ledger"))


TOP_EXPENSES_SQL = f"""
SELECT account_id, {sql.place("account_id", "amount DESC, txn_id")} AS place, txn_id, description,
       amount AS spend
FROM ({EXPENSES_ONLY_SQL}) WHERE amount IS NOT NULL QUALIFY place <= 10"""


def sign_convention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each account's sign convention and compare expense totals by sign and by type."""
    return spending.audit_sign_convention(read_table(spark, data_dir, "ledger"))


SIGN_CONVENTION_AUDIT_SQL = f"""
SELECT account_id,
       CASE WHEN count(*) FILTER (lower(txn_type) IN ('expense', 'income') AND amount <> 0) = 0
                THEN 'unknown'
            WHEN sum(sign(amount)) FILTER ({sql.IS_EXPENSE}) < 0 THEN 'expenses_negative'
            WHEN sum(sign(amount)) FILTER (lower(txn_type) = 'income') < 0 THEN 'income_negative'
            ELSE 'unsigned' END AS convention,
       {sql.total("greatest(-amount, 0)")} AS by_sign,
       {sql.total(f"if({sql.IS_EXPENSE}, abs(amount), 0)")} AS by_type,
       (by_sign - by_type)::DECIMAL(28, 4) AS difference
FROM ledger GROUP BY account_id"""


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly income, spend, net and running net per account, including empty months."""
    return spending.monthly_cash_flow(read_table(spark, data_dir, "ledger"))


def _month_spine_sql(source: str) -> str:
    return f"""(
        SELECT account_id, unnest(generate_series(
            min({sql.MONTH}), max({sql.MONTH}), INTERVAL 1 MONTH))::DATE AS month_start
        FROM {source} GROUP BY account_id)
        LEFT JOIN (SELECT *, {sql.MONTH} AS month_start FROM {source})
        USING (account_id, month_start)"""


MONTHLY_CASH_FLOW_SQL = f"""
SELECT *,
       sum(net) OVER (PARTITION BY account_id ORDER BY month_start)::DECIMAL(28, 4) AS running_net
FROM (SELECT account_id, month_start,
             {sql.total("if(lower(txn_type) = 'income', abs(amount), 0)")} AS income,
             {sql.total(f"if({sql.IS_EXPENSE}, abs(amount), 0)")} AS spend,
             (income - spend)::DECIMAL(28, 4) AS net
      FROM {_month_spine_sql("ledger")} GROUP BY account_id, month_start)"""


def merchant_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 merchants by spend per month and category, across all accounts."""
    return spending.top_merchants_by_month_and_category(
        read_table(spark, data_dir, "ledger")
    )


MERCHANT_LEADERS_SQL = f"""
SELECT month_start, category, {sql.place("month_start, category", "spend DESC, merchant")} AS place,
       merchant, spend, accounts,
       spend / nullif(sum(spend) OVER (PARTITION BY month_start, category), 0)::DOUBLE AS share
FROM (SELECT {sql.MONTH} AS month_start, category, merchant, {sql.total("amount")} AS spend,
             count(DISTINCT account_id) AS accounts
      FROM {sql.EXPENSES}
      WHERE txn_date IS NOT NULL AND category IS NOT NULL AND merchant IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""


def forecast_monthly_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each account's monthly spending and forecast the next month."""
    return trends.forecast_monthly_expense(read_table(spark, data_dir, "ledger"))


FORECAST_MONTHLY_EXPENSE_SQL = f"""
SELECT account_id, count(*) AS months, regr_slope(spend, step) AS slope,
       (max(month_start) + INTERVAL 1 MONTH)::DATE AS next_month,
       greatest(regr_intercept(spend, step) + slope * months, 0) AS forecast
FROM (SELECT account_id, month_start, {sql.total("amount")} AS spend,
             {sql.place("account_id", "month_start")} - 1 AS step
      FROM {_month_spine_sql(sql.EXPENSES)} GROUP BY account_id, month_start)
GROUP BY account_id HAVING months >= 3"""


def match_refunds(
    spark: SparkSession, data_dir: str, return_days: int = refunds.RETURN_DAYS
) -> DataFrame:
    """Match full and partial refunds one-to-one with their original purchases."""
    return refunds.match_refunds(
        read_table(spark, data_dir, "ledger"), return_days=return_days
    )


MATCH_REFUNDS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT txn_id, account_id, lower({sql.strip("merchant")}) AS shop, txn_date,
           abs(amount) AS amount, lower(txn_type) AS kind
    FROM ledger WHERE shop NOT IN ('', 'unknown', 'no') AND txn_date IS NOT NULL AND amount <> 0),
choices AS MATERIALIZED (
    SELECT account_id, shop, credit.txn_id AS refund_txn_id,
           {sql.place("account_id, shop", "credit.txn_date, credit.txn_id")} AS turn,
           list(bought.txn_id ORDER BY bought.amount, bought.txn_date DESC, bought.txn_id)
               AS fitting
    FROM usable credit JOIN usable bought USING (account_id, shop)
    WHERE credit.kind = 'income' AND bought.kind = 'expense' AND bought.amount >= credit.amount
      AND credit.txn_date - bought.txn_date BETWEEN 0 AND 90
    GROUP BY account_id, shop, credit.txn_id, credit.txn_date),
chosen AS (
    SELECT DISTINCT account_id, shop, 0 AS turn, NULL::BIGINT AS refund_txn_id,
           []::BIGINT[] AS taken FROM choices
    UNION ALL
    SELECT account_id, shop, choices.turn, choices.refund_txn_id,
           list_append(taken, [id FOR id IN fitting IF NOT list_contains(taken, id)][1])
    FROM chosen JOIN choices USING (account_id, shop) WHERE choices.turn = chosen.turn + 1)
SELECT refund_txn_id, chosen.account_id, bought.txn_id AS purchase_txn_id,
       credit.amount AS refunded, bought.amount AS spend,
       (credit.txn_date - bought.txn_date)::INT AS gap_days
FROM chosen JOIN usable credit ON credit.txn_id = refund_txn_id
JOIN usable bought ON bought.txn_id = taken[-1]"""


def spend_net_of_refunds(
    spark: SparkSession, data_dir: str, return_days: int = refunds.RETURN_DAYS
) -> DataFrame:
    """Return spending per account, month and category, net of matched refunds."""
    refund_matches = match_refunds(spark, data_dir, return_days)
    return spending.spend_net_of_refunds(
        read_table(spark, data_dir, "ledger"), refund_matches
    )


SPEND_NET_OF_REFUNDS_SQL = f"""
SELECT bought.account_id, {sql.MONTH} AS month_start, category, {sql.total("amount")} AS spend,
       count(pairs.refunded) AS refunds, {sql.total("pairs.refunded")} AS refunded,
       {sql.total("amount - coalesce(pairs.refunded, 0)")} AS net_spend
FROM {sql.EXPENSES} bought LEFT JOIN ({MATCH_REFUNDS_SQL}) pairs ON txn_id = purchase_txn_id
WHERE txn_date IS NOT NULL GROUP BY ALL"""


def spending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by account, month, quarter, year and category, with all subtotals."""
    return spending.spending_cube(read_table(spark, data_dir, "ledger"))


SPENDING_CUBE_SQL = f"""
SELECT account_id, span AS period, period_start, category, grouping(category) = 1 AS all_categories,
       count(*) AS expenses, {sql.total("amount")} AS spend, max(amount) AS largest
FROM (SELECT *, date_trunc(nullif(span, 'all'), txn_date)::DATE AS period_start
      FROM {sql.EXPENSES}, (VALUES ('month'), ('quarter'), ('year'), ('all')) spans(span)
      WHERE txn_date IS NOT NULL)
GROUP BY span, period_start, CUBE (account_id, category)"""


def fund_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate income to expenses in FIFO order, including any unallocated remainder."""
    return funding.allocate_income_to_expenses(read_table(spark, data_dir, "ledger"))


FUND_EXPENSES_SQL = """
WITH laid_out AS MATERIALIZED (
    SELECT *, sum(size) OVER (PARTITION BY account_id, earned ORDER BY txn_date, txn_id) AS reached,
           sum(size) OVER (PARTITION BY account_id)
               - sum(size) OVER (PARTITION BY account_id, earned) AS other_side
    FROM (SELECT account_id, txn_id, txn_date, abs(amount) AS size,
                 lower(txn_type) = 'income' AS earned
          FROM ledger
          WHERE lower(txn_type) IN ('expense', 'income') AND txn_date IS NOT NULL AND amount <> 0))
SELECT e.account_id, e.txn_id AS expense_txn_id, i.txn_id AS income_txn_id,
       (least(e.reached, i.reached) - greatest(e.reached - e.size, i.reached - i.size))
           ::DECIMAL(18, 4) AS amount,
       e.txn_date AS spent_on, i.txn_date AS earned_on, (e.txn_date - i.txn_date)::INT AS age_days
FROM laid_out e JOIN laid_out i USING (account_id)
WHERE i.earned AND NOT e.earned
  AND e.reached - e.size < i.reached AND i.reached - i.size < e.reached
UNION ALL
SELECT account_id, if(earned, NULL, txn_id), if(earned, txn_id, NULL),
       least(size, reached - other_side)::DECIMAL(18, 4),
       if(earned, NULL, txn_date), if(earned, txn_date, NULL), NULL
FROM laid_out WHERE reached > other_side"""


def age_of_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly spending by funding status, with the mean age of the funds."""
    return funding.age_of_money(fund_expenses(spark, data_dir))


AGE_OF_MONEY_SQL = f"""
SELECT account_id, date_trunc('month', spent_on)::DATE AS month_start,
       {sql.total("amount")} AS spend, {sql.total("if(age_days >= 0, amount, 0)")} AS in_hand,
       {sql.total("if(age_days < 0, amount, 0)")} AS advanced,
       {sql.total("if(age_days IS NULL, amount, 0)")} AS unfunded,
       sum(amount::DOUBLE * age_days) FILTER (age_days >= 0) / in_hand AS mean_age_days
FROM ({FUND_EXPENSES_SQL}) WHERE spent_on IS NOT NULL GROUP BY account_id, month_start"""
