"""Table maintenance queries that handle duplicates, corrections and late-arriving data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.ledger import category_label
from ledgerloom.operators import arrivals, as_of, history
from ledgerloom.plans import (
    ledger_updates,
    ledger_upkeep,
    monthly_totals,
    ofx_exchange,
    uploads,
    xml_exchange,
)
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.defaults import REFRESH_CUTOFF
from ledgerloom.schemas import FIELDS
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.month_close import GRACE_DAYS
from ledgerloom.streaming.replay import split_into_batches
from ledgerloom.workspace import resolve_output_folder

_FIELDS_SQL = ", ".join(FIELDS)


def write_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger as JSON records partitioned by month and return the rows read back."""
    ledger_df = read_table(spark, data_dir, "ledger")
    return ledger_upkeep.export_by_month(
        ledger_df, resolve_output_folder(spark, output_dir)
    ).rows


WRITE_LEDGER_SQL = f"""
SELECT txn_id, account_id, coalesce(strftime(txn_date, '%Y-%m'), 'undated') AS folder_month,
       {_FIELDS_SQL}
FROM ledger"""


def drop_reimported_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine duplicate rows from overlapping imports and return the deduplicated ledger."""
    ledger_df = read_table(spark, data_dir, "ledger")
    return ledger_upkeep.drop_reimported_rows(
        ledger_df, resolve_output_folder(spark, output_dir)
    ).select(
        "txn_id", "account_id", "import_id", "txn_date", "amount", "dropped_copies"
    )


DROP_REIMPORTED_ROWS_SQL = """
WITH counted AS (
    SELECT *, count(*) OVER (
               PARTITION BY account_id, txn_date, amount, description, alone, import_id) AS copies
    FROM (SELECT *, if(txn_date IS NULL OR amount IS NULL, txn_id, NULL) AS alone FROM ledger))
SELECT txn_id, account_id, import_id, txn_date, amount,
       count(*) OVER alike - copies AS dropped_copies
FROM counted
WINDOW alike AS (PARTITION BY account_id, txn_date, amount, description, alone)
QUALIFY rank() OVER (alike ORDER BY copies DESC, import_id) = 1"""


def merge_ledger_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the ledger, merge the corrections feed into it, and return the result."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    ledger_updates.load_ledger(read_table(spark, data_dir, "ledger"), store)
    ledger_updates.merge_updates(read_table(spark, data_dir, "ledger_updates"), store)
    return ledger_updates.read_current_ledger(store)


MERGE_LEDGER_UPDATES_SQL = f"""
SELECT txn_id, account_id, {_FIELDS_SQL}, 'kept' AS origin
FROM ledger WHERE txn_id NOT IN (SELECT txn_id FROM ledger_updates)
UNION ALL
SELECT txn_id, account_id, {_FIELDS_SQL},
       if(txn_id IN (SELECT txn_id FROM ledger), 'updated', 'inserted')
FROM ledger_updates
QUALIFY {sql.place("txn_id", "changed_at DESC, update_id DESC")} = 1 AND NOT removed"""


def refresh_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = REFRESH_CUTOFF,
) -> DataFrame:
    """Store monthly totals as of the cutoff, refresh them incrementally, and report changes."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    ledger_df = read_table(spark, data_dir, "ledger")
    monthly_totals.refresh_monthly_totals(
        ledger_df, store, f"before {cutoff}", loaded_before=cutoff
    )
    monthly_totals.refresh_monthly_totals(ledger_df, store, f"since {cutoff}")
    return monthly_totals.monthly_totals(store, f"since {cutoff}")


REFRESH_MONTHLY_TOTALS_SQL = f"""
SELECT account_id, {sql.MONTH} AS month_start, {sql.total("amount")} AS total,
       count(amount) AS amounts,
       if(bool_or(early), {sql.total("if(early, amount, 0)")}, NULL) AS total_before,
       CASE WHEN bool_and(early) THEN 'unchanged' WHEN bool_or(early) THEN 'restated'
            ELSE 'new' END AS status
FROM (SELECT *, loaded_at < TIMESTAMP '{REFRESH_CUTOFF}' AS early FROM ledger)
WHERE txn_date IS NOT NULL GROUP BY ALL"""


def replace_reuploaded_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Upsert uploads in batches, replacing each file's previous version, and report changes."""
    store = Store(spark, resolve_output_folder(spark, output_dir))
    lines_df = read_table(spark, data_dir, "statement_lines")
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "statement_files"), "received_at", num_batches
    ):
        uploads.apply_uploads(batch_df, lines_df, store)
    return uploads.statements(store)


REPLACE_REUPLOADED_FILES_SQL = f"""
WITH {sql.STATEMENT_CTES},
uploads AS (
    SELECT *, {sql.place("account_id, file_name", "received_at DESC, file_id DESC")} AS age,
           count(*) OVER (PARTITION BY account_id, file_name) AS versions
    FROM statement_files),
latest AS (SELECT account_id, file_name, line_text FROM uploads JOIN data_rows USING (file_id)
           WHERE age = 1),
former AS (SELECT account_id, file_name, line_text FROM uploads JOIN data_rows USING (file_id)
           WHERE age = 2),
tagged AS (
    SELECT *, 'held' AS tag FROM latest
    UNION ALL SELECT *, 'added' FROM (FROM latest EXCEPT ALL FROM former)
    UNION ALL SELECT *, 'dropped' FROM (FROM former EXCEPT ALL FROM latest))
SELECT account_id, file_name, file_id, versions, count(*) FILTER (tag = 'held') AS data_rows,
       count(*) FILTER (tag = 'added') AS rows_added,
       count(*) FILTER (tag = 'dropped') AS rows_dropped
FROM uploads LEFT JOIN tagged USING (account_id, file_name) WHERE age = 1 GROUP BY ALL"""


def trace_updates_to_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each correction to its account's latest upload at the time of the change."""
    updates_df = read_table(spark, data_dir, "ledger_updates")
    return as_of.join_updates_to_uploads(
        updates_df, read_table(spark, data_dir, "statement_files")
    )


TRACE_UPDATES_TO_UPLOADS_SQL = f"""
SELECT update_id, txn_id, u.account_id, file_id, file_name,
       (epoch_us(changed_at) - epoch_us(received_at)) // 1000000 AS age_seconds
FROM ledger_updates u
LEFT JOIN statement_files f ON u.account_id = f.account_id AND received_at <= changed_at
QUALIFY {sql.place("update_id", "received_at DESC, file_id DESC")} = 1"""


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each transaction with its validity interval (SCD Type 2)."""
    updates_df = read_table(spark, data_dir, "ledger_updates")
    return history.build_transaction_history(
        read_table(spark, data_dir, "ledger"), updates_df
    )


TRANSACTION_HISTORY_SQL = f"""
SELECT txn_id, coalesce(changed_at, loaded_at) AS valid_from,
       lead(changed_at) OVER (PARTITION BY txn_id ORDER BY changed_at NULLS FIRST, update_id)
           AS valid_to,
       update_id, account_id, {_FIELDS_SQL}
FROM (FROM ledger UNION ALL BY NAME SELECT DISTINCT * FROM ledger_updates)
QUALIFY removed IS NOT TRUE AND coalesce(valid_from < valid_to, true)"""


def month_restatements(
    spark: SparkSession, data_dir: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return months that changed after closing, reconciling the closed and current totals."""
    return history.month_restatements(transaction_history(spark, data_dir), grace_days)


MONTH_RESTATEMENTS_SQL = f"""
WITH versions AS MATERIALIZED (
    SELECT *, {sql.MONTH} AS month_start, coalesce(amount, 0) AS counted,
           month_start + INTERVAL 1 MONTH + INTERVAL {GRACE_DAYS} DAY AS closing_time
    FROM ({TRANSACTION_HISTORY_SQL}) WHERE txn_date IS NOT NULL)
SELECT account_id, month_start, count(*) FILTER (was.counted IS NULL) AS added,
       count(*) FILTER (today.counted IS NULL) AS dropped,
       count(*) FILTER (today.counted <> was.counted) AS corrected,
       {sql.total("was.counted")} AS closed_total,
       {sql.total("if(was.counted IS NULL, today.counted, 0)")} AS added_change,
       {sql.total("if(today.counted IS NULL, -was.counted, 0)")} AS dropped_change,
       {sql.total("today.counted::DECIMAL(28, 4) - was.counted")} AS corrected_change,
       {sql.total("today.counted")} AS current_total
FROM (FROM versions WHERE valid_from < closing_time AND (valid_to < closing_time) IS NOT TRUE) was
FULL JOIN (FROM versions WHERE valid_to IS NULL) today USING (account_id, month_start, txn_id)
GROUP BY account_id, month_start HAVING added + dropped + corrected > 0"""


def exchange_xml_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the ledger through nested XML statements and flag rows that fail validation."""
    ledger_df = read_table(spark, data_dir, "ledger")
    return xml_exchange.round_trip_statements(
        ledger_df, resolve_output_folder(spark, output_dir)
    )


EXCHANGE_XML_STATEMENTS_SQL = rf"""
SELECT txn_id, account_id, import_id,
       if(forbidden, NULL,
          {sql.place("account_id, import_id, forbidden", "txn_id")}::BIGINT - 1) AS entry_no,
       {_FIELDS_SQL},
       CASE WHEN forbidden THEN 'bad_text' WHEN txn_date IS NULL THEN 'bad_date'
            WHEN amount IS NULL THEN 'bad_amount' END AS problem
FROM (SELECT *, regexp_matches(concat(description, merchant, category, txn_type),
                               '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]') AS forbidden
      FROM ledger)"""


def exchange_ofx_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the ledger and its corrections through OFX files and return the current rows."""
    ledger_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("ledger", "ledger_updates")
    )
    return ofx_exchange.round_trip_ofx(
        ledger_df, updates_df, resolve_output_folder(spark, output_dir)
    )


EXCHANGE_OFX_DOWNLOADS_SQL = f"""
SELECT account_id, txn_id, txn_date, {sql.non_blank("description")} AS description,
       CASE kind WHEN 'expense' THEN -abs(amount) WHEN 'income' THEN abs(amount) ELSE amount END
           AS amount,
       {sql.non_blank("merchant")} AS merchant,
       if(kind IN ('expense', 'income', 'transfer'), kind, NULL) AS txn_type,
       update_id IS NOT NULL AS corrected, count(*) OVER alike AS entries
FROM (SELECT *, lower(txn_type) AS kind, update_id::VARCHAR AS serial
      FROM (FROM ledger UNION ALL BY NAME SELECT DISTINCT * FROM ledger_updates))
WHERE removed OR (amount IS NOT NULL AND year(txn_date) BETWEEN 1 AND 9999)
WINDOW alike AS (PARTITION BY account_id, txn_id)
QUALIFY removed IS NOT TRUE AND 1 = row_number() OVER (alike ORDER BY
    date_trunc('millisecond', changed_at) DESC NULLS LAST, length(serial) DESC, serial DESC)"""


def corrections_before_uploads(
    spark: SparkSession, data_dir: str, days: int = as_of.EXPOSURE_DAYS
) -> DataFrame:
    """Return corrections that the account's next upload may overwrite, joined to that upload."""
    updates_df = read_table(spark, data_dir, "ledger_updates")
    files_df = read_table(spark, data_dir, "statement_files")
    return as_of.corrections_before_uploads(updates_df, files_df, days)


CORRECTIONS_BEFORE_UPLOADS_SQL = f"""
SELECT update_id, txn_id, account_id, file_id, file_name,
       (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS wait_seconds
FROM ledger_updates JOIN statement_files USING (account_id)
WHERE received_at BETWEEN changed_at AND changed_at + INTERVAL 30 DAY
QUALIFY {sql.place("update_id", "received_at, file_id DESC")} = 1"""


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late rows and restated months for each candidate month-close grace period."""
    return arrivals.grace_period_tradeoff(read_table(spark, data_dir, "ledger"))


GRACE_PERIOD_TRADEOFF_SQL = f"""
WITH dated AS (
    SELECT *, (account_id, {sql.MONTH}) AS own_month,
           greatest(loaded_at::DATE - last_day(txn_date), 0)::INT AS needed
    FROM ledger WHERE txn_date IS NOT NULL)
SELECT grace_days, count(*) FILTER (needed > grace_days) AS late_transactions,
       {sql.total("if(needed > grace_days, abs(amount), 0)")} AS late_volume,
       count(DISTINCT own_month) FILTER (needed > grace_days) AS restated_months,
       1 - restated_months / count(DISTINCT own_month) AS complete_share
FROM dated, (SELECT DISTINCT needed AS grace_days FROM dated) GROUP BY grace_days"""


def nowcast_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per category across accounts, observed and projected for late data."""
    labelled_df = read_table(spark, data_dir, "ledger").withColumn(
        "category", category_label()
    )
    return arrivals.nowcast_monthly_spend(labelled_df, by=["category"])


NOWCAST_MONTHLY_SPEND_SQL = f"""
WITH aged AS (
    SELECT {sql.NORMALIZED_CATEGORY} AS label, {sql.MONTH} AS month_start, amount,
           greatest(datediff('month', month_start, clock), 0)::INT AS age_months,
           greatest(datediff('month', month_start, loaded_at)
                    + (day(loaded_at) > day(clock))::INT, 0) AS age_at_load
    FROM {sql.EXPENSES}, (SELECT max(loaded_at) AS clock FROM ledger) WHERE txn_date IS NOT NULL),
factors AS (
    SELECT step, (sum(amount) FILTER (age_at_load <= step))::DOUBLE
                 / nullif(sum(amount) FILTER (age_at_load < step), 0)::DOUBLE AS factor
    FROM aged JOIN (SELECT DISTINCT age_at_load AS step FROM aged) ON step <= age_months
    GROUP BY step)
SELECT label AS category, month_start, age_months, known_spend,
       1 / coalesce(product(factor), 1) AS completeness,
       known_spend::DOUBLE / completeness AS expected_spend
FROM (SELECT label, month_start, age_months, {sql.total("amount")} AS known_spend
      FROM aged GROUP BY ALL)
LEFT JOIN factors ON step > age_months GROUP BY label, month_start, age_months, known_spend"""
