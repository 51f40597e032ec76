"""Backfill queries that run the streaming jobs over the stored tables.

Each query writes its table to a landing directory in several batches, restarts the job from its
checkpoint after each batch, and returns the final stored result. A backfill starts from empty
state, so these queries always use a new directory.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.dates import timestamp_ntz_literal
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.defaults import HISTORY_CUTOFF, RUN_DATE
from ledgerloom.queries.imports import STANDARDIZE_STATEMENTS_SQL
from ledgerloom.queries.upkeep import MERGE_LEDGER_UPDATES_SQL
from ledgerloom.schemas import FIELDS, FILE_KEY
from ledgerloom.skew import join_lookup
from ledgerloom.sources.export_folder import upload_id, restore_uploads
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import (
    corrections,
    imports,
    missed_charges,
    monitors,
    month_close,
    silent_accounts,
)
from ledgerloom.streaming.replay import split_into_batches, replay
from ledgerloom.streaming.silent_accounts import InactivityPolicy
from ledgerloom.workspace import resolve_output_folder


def _create_landing_and_store(spark: SparkSession) -> tuple[str, Store]:
    base_dir = resolve_output_folder(spark)
    return f"{base_dir}/landing", Store(spark, f"{base_dir}/store")


def stream_statement_import(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Import uploads as they arrive in a watched directory and return the resulting ledger."""
    landing_dir, store = _create_landing_and_store(spark)
    files_df = read_table(spark, data_dir, "statement_files")
    lines_df = read_table(spark, data_dir, "statement_lines")
    for batch_df in split_into_batches(files_df, "received_at"):
        restore_uploads(batch_df, lines_df, landing_dir)
        imports.import_arriving_exports(landing_dir, store, run_date).awaitTermination()
    ledger_df = store.read(imports.STATEMENT_LEDGER).withColumn("file_id", upload_id())
    return join_lookup(ledger_df, files_df, FILE_KEY).select(
        "file_id", "row_no", "account_id", *FIELDS
    )


STREAM_STATEMENT_IMPORT_SQL = f"""
SELECT file_id, row_no, account_id, {", ".join(FIELDS)}
FROM ({STANDARDIZE_STATEMENTS_SQL}) JOIN statement_files USING (file_id)"""


def stream_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject saved ledger files on arrival and return load statistics per account."""
    landing_dir, store = _create_landing_and_store(spark)
    files_df = read_table(spark, data_dir, "ledger_files")
    replay(
        files_df,
        "saved_at",
        landing_dir,
        partial(imports.load_arriving_ledgers, store=store),
    )
    return store.read(imports.ACCOUNT_TALLIES).drop("batch")


STREAM_LEDGER_FILES_SQL = f"""
WITH {sql.SAVED_LEDGER_CTES}
SELECT account_id, count(DISTINCT ledger_file_id) FILTER (status = 'valid') AS accepted,
       count(*) FILTER (status <> 'valid') AS refused, count(record_no) AS records,
       {sql.total("amount")} AS total, max(txn_date) AS last_date
FROM saved_files LEFT JOIN valid_records USING (ledger_file_id, account_id) GROUP BY account_id"""


def stream_monthly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate spend and the largest expense per account, month and category."""
    landing_dir, store = _create_landing_and_store(spark)
    ledger_df = read_table(spark, data_dir, "ledger")
    replay(
        ledger_df,
        "loaded_at",
        landing_dir,
        partial(monitors.track_monthly_expenses, store=store),
    )
    return store.read(monitors.MONTHLY_EXPENSES).drop("batch")


STREAM_MONTHLY_EXPENSES_SQL = f"""
SELECT account_id, {sql.MONTH} AS month_start, category, count(*) AS expenses,
       {sql.total("amount")} AS spend,
       first(txn_id ORDER BY amount DESC, txn_id) FILTER (amount IS NOT NULL) AS largest_txn_id
FROM {sql.EXPENSES} WHERE txn_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""


def stream_recurring_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's recurring merchants, added and removed as transactions arrive."""
    landing_dir, store = _create_landing_and_store(spark)
    ledger_df = read_table(spark, data_dir, "ledger")
    replay(
        ledger_df,
        "loaded_at",
        landing_dir,
        partial(monitors.track_recurring_merchants, store=store),
    )
    return monitors.recurring_merchants(store)


STREAM_RECURRING_MERCHANTS_SQL = f"""
SELECT account_id, merchant, occurrences, mean_amount, frequency FROM {sql.recurring("ledger")}"""


def stream_high_spending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's unusually high spending days, recomputed as its transactions arrive."""
    landing_dir, store = _create_landing_and_store(spark)
    ledger_df = read_table(spark, data_dir, "ledger")
    replay(
        ledger_df,
        "loaded_at",
        landing_dir,
        partial(monitors.track_high_days, store=store),
    )
    return monitors.current_high_days(store)


STREAM_HIGH_SPENDING_DAYS_SQL = f"""
SELECT account_id, txn_date, total, threshold FROM {sql.high_days("ledger")}"""


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Return outlier alerts for rows loaded at or after the cutoff, using earlier rows' fences."""
    landing_dir, store = _create_landing_and_store(spark)
    ledger_df = read_table(spark, data_dir, "ledger")
    is_history = col("loaded_at") < timestamp_ntz_literal(cutoff)
    monitors.initialize_outlier_fences(ledger_df.filter(is_history), store)
    incoming_df = ledger_df.filter(~is_history)
    replay(
        incoming_df,
        "loaded_at",
        landing_dir,
        partial(monitors.raise_outlier_alerts, store=store),
    )
    return store.read(monitors.ALERTS).drop("batch")


STREAM_OUTLIER_ALERTS_SQL = f"""
WITH history AS (FROM ledger WHERE loaded_at < TIMESTAMP '{HISTORY_CUTOFF}')
SELECT txn_id, account_id, amount, if({sql.AMOUNT_IN_EIGHTHS} < low, 'low', 'high') AS side,
       if(side = 'low', low, high) / 8e4 AS fence
FROM ledger JOIN {sql.fences("history", "account_id")} USING (account_id)
WHERE loaded_at >= TIMESTAMP '{HISTORY_CUTOFF}' AND {sql.AMOUNT_IN_EIGHTHS} NOT BETWEEN low AND high"""


def stream_ledger_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections feed as a stream and return totals per account and category."""
    landing_dir, store = _create_landing_and_store(spark)
    corrections.initialize_ledger_and_totals(
        read_table(spark, data_dir, "ledger"), store
    )
    updates_df = read_table(spark, data_dir, "ledger_updates")
    replay(
        updates_df,
        "update_id",
        landing_dir,
        partial(corrections.apply_corrections, store=store),
    )
    return corrections.category_totals(store)


STREAM_LEDGER_UPDATES_SQL = f"""
SELECT account_id, category, count(*) AS transactions, {sql.total("amount")} AS total
FROM ({MERGE_LEDGER_UPDATES_SQL}) WHERE category IS NOT NULL GROUP BY ALL"""


def stream_month_close(
    spark: SparkSession, data_dir: str, grace_days: int = month_close.GRACE_DAYS
) -> DataFrame:
    """Return each account's closed months with their published and late-arriving totals."""
    landing_dir, store = _create_landing_and_store(spark)
    job = partial(month_close.close_months, store=store, grace_days=grace_days)
    replay(read_table(spark, data_dir, "ledger"), "loaded_at", landing_dir, job)
    return month_close.closed_months(store)


STREAM_MONTH_CLOSE_SQL = f"""
SELECT account_id, month_start,
       count(*) FILTER (on_time) AS transactions, {sql.total("if(on_time, amount, 0)")} AS total,
       count(*) FILTER (NOT on_time) AS late_transactions,
       {sql.total("if(on_time, 0, amount)")} AS late_total
FROM (SELECT *, {sql.MONTH} AS month_start,
             month_start + INTERVAL 1 MONTH + INTERVAL 60 DAY AS closing_time,
             loaded_at < closing_time AS on_time FROM ledger)
WHERE closing_time <= (SELECT max(loaded_at) FROM ledger) GROUP BY ALL"""


def stream_missed_charges(
    spark: SparkSession, data_dir: str, grace_days: int = missed_charges.GRACE_DAYS
) -> DataFrame:
    """Replay the ledger as a stream and return the alerts for missed recurring expenses."""
    landing_dir, store = _create_landing_and_store(spark)
    job = partial(
        missed_charges.alert_on_missed_charges, store=store, grace_days=grace_days
    )
    replay(read_table(spark, data_dir, "ledger"), "loaded_at", landing_dir, job)
    return store.read(missed_charges.MISSED_CHARGES).drop("batch")


STREAM_MISSED_CHARGES_SQL = f"""
WITH spans AS (
    SELECT *, coalesce(lead(since) OVER (PARTITION BY account_id, merchant ORDER BY since) - 1,
                       (SELECT max(loaded_at)::DATE FROM ledger)) AS until
    FROM (SELECT DISTINCT account_id, merchant, loaded_at::DATE + 1 AS since FROM {sql.EXPENSES})),
known AS (FROM {sql.EXPENSES} JOIN spans USING (account_id, merchant) WHERE loaded_at < since)
SELECT account_id, merchant, last_date, last_date + (span // gaps)::INT AS next_due,
       greatest(since, next_due + 100) AS alert_date, mean_amount AS mean_spend
FROM {sql.recurring("known", "account_id, since, until")}
WHERE span > 0 AND alert_date <= until
QUALIFY {sql.place("account_id, merchant, last_date", "since")} = 1"""


def stream_silent_accounts(
    spark: SparkSession, data_dir: str, patience: InactivityPolicy = InactivityPolicy()
) -> DataFrame:
    """Replay the ledger as a stream and return the alerts for accounts that became inactive."""
    landing_dir, store = _create_landing_and_store(spark)
    job = partial(
        silent_accounts.alert_on_silent_accounts, store=store, patience=patience
    )
    replay(read_table(spark, data_dir, "ledger"), "loaded_at", landing_dir, job)
    return store.read(silent_accounts.SILENCES).drop("batch")


STREAM_SILENT_ACCOUNTS_SQL = """
WITH loads AS (
    SELECT *, last_load - lag(last_load) OVER own AS gap, lead(last_load) OVER own AS next_load
    FROM (SELECT DISTINCT account_id, loaded_at::DATE AS last_load FROM ledger)
    WINDOW own AS (PARTITION BY account_id ORDER BY last_load))
SELECT account_id, last_load, last_load + greatest(40, least(3 * gap, 120))::INT + 1 AS alert_date
FROM loads WHERE alert_date <= coalesce(next_load, (SELECT max(last_load) FROM loads))"""
