"""Queries that validate, load, chart and analyze ledgers saved as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, split

from ledgerloom.operators.ledger_files import parse_ledger_files
from ledgerloom.plans import saved_ledgers
from ledgerloom.queries import sql_parts as sql
from ledgerloom.schemas import FIELDS
from ledgerloom.sources.ledger_json import read_ledger_folder, write_ledger_folder
from ledgerloom.sources.tables import read_table
from ledgerloom.workspace import unique_subfolder, resolve_output_folder


def validate_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status, missing fields, and invalid date and amount counts."""
    return parse_ledger_files(read_table(spark, data_dir, "ledger_files")).select(
        "ledger_file_id",
        "status",
        "records",
        "missing_fields",
        "has_type",
        "bad_dates",
        "bad_amounts",
    )


VALIDATE_LEDGER_FILES_SQL = f"""
WITH {sql.SAVED_LEDGER_CTES}
SELECT ledger_file_id, status, records, missing_fields, has_type, bad_dates, bad_amounts
FROM saved_files"""


def read_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the saved ledgers as JSON files and load the valid ones into one typed table."""
    output_folder = resolve_output_folder(spark, output_dir)
    key_cols = ("ledger_file_id", "account_id")
    saved_df = read_table(spark, data_dir, "ledger_files")
    json_folder = unique_subfolder(output_folder, "ledgers")
    write_ledger_folder(saved_df, json_folder, name=key_cols)
    name_parts = split("ledger_file_id", r"\.")
    restored_df = read_ledger_folder(spark, json_folder).withColumns(
        {key: name_parts[i].cast("bigint") for i, key in enumerate(key_cols)}
    )
    files_df = restored_df.unionByName(
        saved_df.filter(isnull("body")).select(*key_cols, "body")
    )
    records_df = saved_ledgers.load_ledger_files(files_df, output_folder, key_cols).rows
    return records_df.select("ledger_file_id", "record_no", "account_id", *FIELDS)


READ_LEDGER_FILES_SQL = f"""
WITH {sql.SAVED_LEDGER_CTES}
SELECT ledger_file_id, record_no, account_id, {", ".join(FIELDS)} FROM valid_records"""


def chart_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the datasets for the four standard charts of each saved ledger."""
    files_df = read_table(spark, data_dir, "ledger_files")
    return saved_ledgers.write_ledger_file_charts(
        files_df, resolve_output_folder(spark, output_dir)
    ).rows


def _chart_totals_sql(chart: str, label: str, order_by: str, condition: str) -> str:
    return f"""
    SELECT ledger_file_id, '{chart}' AS chart, {sql.place("ledger_file_id", order_by)} AS place,
           label, amount
    FROM (SELECT ledger_file_id, {label} AS label, {sql.total("abs(amount)")} AS amount
          FROM charted WHERE {condition} AND {label} IS NOT NULL GROUP BY ALL)"""


CHART_DATASETS_SQL = f"""
WITH {sql.SAVED_LEDGER_CTES},
charted AS (
    SELECT *, if(has_type, lower(txn_type), if(amount >= 0, 'expense', 'income')) AS shown
    FROM saved_records JOIN saved_files USING (ledger_file_id)
    WHERE NOT list_has_any(missing_fields, ['date', 'amount'])
      AND bad_dates + bad_amounts + quoted_amounts = 0)
{_chart_totals_sql("spending_by_category", "category", "amount DESC, label", "shown = 'expense'")}
UNION ALL
{_chart_totals_sql("spending_over_time", "strftime(txn_date, '%Y-%m')", "label", "shown = 'expense'")}
UNION ALL
{_chart_totals_sql("income_vs_expenses", "shown", "label", "true")}
UNION ALL
SELECT ledger_file_id, 'top_expenses',
       {sql.place("ledger_file_id", "abs(amount) DESC, record_no")} AS place,
       description, abs(amount)
FROM charted
WHERE shown = 'expense' AND amount IS NOT NULL AND NOT list_contains(missing_fields, 'description')
QUALIFY place <= 10"""


def analyze_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the findings for each valid saved ledger and return one summary row per file."""
    files_df = read_table(spark, data_dir, "ledger_files")
    return saved_ledgers.analyze_ledger_files(
        files_df, resolve_output_folder(spark, output_dir)
    ).rows


def _count_per_file_sql(source: str, alias: str) -> str:
    return f"(SELECT ledger_file_id, count(*) AS {alias} FROM {source} GROUP BY ALL)"


_PER_FILE_ARGS = ("valid_records", "ledger_file_id")

ANALYZE_LEDGER_FILES_SQL = f"""
WITH {sql.SAVED_LEDGER_CTES}
SELECT ledger_file_id, count(*) AS transactions, {sql.total("amount")} AS total,
       median(amount::DOUBLE) AS median, count(DISTINCT {sql.MONTH}) AS months, direction,
       top_category, top_merchant, coalesce(series, 0) AS recurring,
       count(*) FILTER ({sql.AMOUNT_IN_EIGHTHS} NOT BETWEEN low AND high) AS outliers,
       coalesce(days, 0) AS high_days
FROM valid_records
LEFT JOIN {sql.fences(*_PER_FILE_ARGS)} USING (ledger_file_id)
LEFT JOIN {sql.trend(*_PER_FILE_ARGS)} USING (ledger_file_id)
LEFT JOIN {sql.largest(*_PER_FILE_ARGS, "category")} USING (ledger_file_id)
LEFT JOIN {sql.largest(*_PER_FILE_ARGS, "merchant")} USING (ledger_file_id)
LEFT JOIN {_count_per_file_sql(sql.recurring(*_PER_FILE_ARGS), "series")} USING (ledger_file_id)
LEFT JOIN {_count_per_file_sql(sql.high_days(*_PER_FILE_ARGS), "days")} USING (ledger_file_id)
GROUP BY ALL"""
