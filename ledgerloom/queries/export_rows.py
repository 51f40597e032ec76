"""Queries that parse and normalize export rows already split into the standard columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import export_rows
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.defaults import RUN_DATE
from ledgerloom.schemas import EXPORT_COLUMNS, FIELDS
from ledgerloom.sources.ledger_json import write_ledger_json
from ledgerloom.sources.tables import read_table
from ledgerloom.workspace import resolve_output_folder

_TYPE_COLUMNS = ("raw_type", "transaction_type", "kind", "category_type")
_DESCRIPTION_COLUMNS = ("description", "note", "memo", "payee", "merchant")
_EXPLICIT_TYPE_EXPR = f"coalesce({', '.join(map(sql.type_word, _TYPE_COLUMNS))})"
_FALLBACK_AMOUNT_EXPR = (
    f"coalesce({', '.join(map(sql.number, ('amount', *EXPORT_COLUMNS)))}, 0)"
)
_SOURCE_CATEGORY_EXPR = sql.strip("coalesce(category, raw_type, raw_class)")
_ROWS_WITH_DESCRIPTION = f"""(
    SELECT *, {sql.strip(f"coalesce({', '.join(_DESCRIPTION_COLUMNS)}, 'No description')")}
        AS wording
    FROM export_rows)"""


def _extract_merchant_sql(rule: str) -> str:
    return sql.merchant(
        "wording", f"'extract_{rule}'", "merchant", "payee", "vendor", "store"
    )


def standardize_default_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Standardize every row using only the built-in fallback mapping and write the ledger."""
    rows = read_table(spark, data_dir, "export_rows")
    ledger = export_rows.standardize_export_rows(rows, run_date).select(
        "row_id", "account_id", *FIELDS
    )
    return write_ledger_json(
        ledger, f"{resolve_output_folder(spark, output_dir)}/ledger"
    ).rows


STANDARDIZE_DEFAULT_MAPPING_SQL = f"""
SELECT row_id, account_id, coalesce({sql.day("raw_date")}, DATE '{RUN_DATE}') AS txn_date,
       wording AS description, {_FALLBACK_AMOUNT_EXPR} AS amount, {_extract_merchant_sql("first_word")} AS merchant,
       coalesce({_SOURCE_CATEGORY_EXPR}, {sql.builtin_category("wording")}) AS category,
       coalesce({_EXPLICIT_TYPE_EXPR}, 'expense') AS txn_type
FROM {_ROWS_WITH_DESCRIPTION}"""


def normalize_dates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Parse date strings in mixed standard formats."""
    return export_rows.normalize_dates(
        read_table(spark, data_dir, "export_rows"), run_date
    )


NORMALIZE_DATES_SQL = f"""
SELECT row_id, {sql.day("raw_date")} AS parsed_date,
       coalesce(parsed_date, DATE '{RUN_DATE}') AS txn_date
FROM export_rows"""


def normalize_free_form_dates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Parse free-form, human-readable date strings."""
    return export_rows.normalize_free_form_dates(
        read_table(spark, data_dir, "export_rows"), run_date
    )


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's description from the first non-null description column."""
    return export_rows.normalize_descriptions(
        read_table(spark, data_dir, "export_rows")
    )


NORMALIZE_DESCRIPTIONS_SQL = f"""
SELECT row_id, wording AS description,
       CASE {" ".join(f"WHEN {name} IS NOT NULL THEN '{name}'" for name in _DESCRIPTION_COLUMNS)}
       END AS taken_from
FROM {_ROWS_WITH_DESCRIPTION}"""


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts three ways: the amount column, credit minus debit, and first numeric cell."""
    return export_rows.normalize_amounts(read_table(spark, data_dir, "export_rows"))


NORMALIZE_AMOUNTS_SQL = f"""
SELECT row_id, {sql.number("amount")} AS from_column,
       (coalesce({sql.number("credit")}, 0)::DECIMAL(19, 4) - coalesce({sql.number("debit")}, 0))
           ::DECIMAL(19, 4) AS credit_minus_debit,
       {_FALLBACK_AMOUNT_EXPR} AS with_fallback
FROM export_rows"""


def recover_formatted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover amounts that fail plain parsing because of dollar signs, commas or parentheses."""
    return export_rows.recover_formatted_amounts(
        read_table(spark, data_dir, "export_rows")
    )


RECOVER_FORMATTED_AMOUNTS_SQL = rf"""
WITH lost AS (
    SELECT *, {sql.strip("cell")} AS bare,
           regexp_replace(CASE WHEN bare LIKE '(%)' THEN bare[2:-2]
                          WHEN bare LIKE '-%' THEN bare[2:] ELSE bare END, '^\$', '') AS body
    FROM (SELECT row_id, unnest(['amount', 'debit', 'credit']) AS column_name,
                 unnest([amount, debit, credit]) AS cell FROM export_rows)
    WHERE bare <> '' AND {sql.number("cell")} IS NULL)
SELECT row_id, column_name, cell, TRY_CAST(if(bare[1] IN ('(', '-'), '-', '') || CASE
           WHEN regexp_full_match(body, '\d+,\d\d') THEN replace(body, ',', '.')
           WHEN regexp_full_match(body, '(\d+|\d{{1,3}}(,\d{{3}})+)(\.\d{{1,4}})?')
               THEN replace(body, ',', '') END AS DECIMAL(18, 4)) AS recovered
FROM lost"""


def extract_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's merchant using each of the four extraction rules."""
    return export_rows.extract_merchants(read_table(spark, data_dir, "export_rows"))


EXTRACT_MERCHANTS_SQL = f"""
SELECT row_id, {_extract_merchant_sql("first_word")} AS first_word,
       {_extract_merchant_sql("first_two_words")} AS first_two_words,
       {_extract_merchant_sql("uppercase_words")} AS uppercase_words,
       {_extract_merchant_sql("before_separator")} AS before_separator
FROM {_ROWS_WITH_DESCRIPTION}"""


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row as expense or income from the first type column with a recognized value."""
    return export_rows.normalize_types(read_table(spark, data_dir, "export_rows"))


NORMALIZE_TYPES_SQL = f"""
SELECT row_id, coalesce({_EXPLICIT_TYPE_EXPR}, 'expense') AS txn_type,
       CASE
       {" ".join(f"WHEN {sql.type_word(name)} NOTNULL THEN '{name}'" for name in _TYPE_COLUMNS)}
       END AS taken_from
FROM export_rows"""


def categorize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each row by its source columns and by the two standard keyword lists."""
    return export_rows.categorize_rows(read_table(spark, data_dir, "export_rows"))


CATEGORIZE_ROWS_SQL = f"""
SELECT row_id, {sql.builtin_category("wording")} AS by_builtin,
       coalesce({_SOURCE_CATEGORY_EXPR}, by_builtin) AS by_default,
       coalesce({sql.suggested_category("wording")}, by_default) AS by_suggested
FROM {_ROWS_WITH_DESCRIPTION}"""


def export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with no valid date, amount, description or type per account and month received."""
    return export_rows.summarize_export_quality(
        read_table(spark, data_dir, "export_rows")
    )


EXPORT_QUALITY_SQL = f"""
SELECT account_id, date_trunc('month', received_at)::DATE AS month_start, count(*) AS received,
       count(*) - count(the_date) AS no_date, count(*) - count(the_amount) AS no_amount,
       count(*) - count(the_text) AS no_description, count(*) - count(the_type) AS no_type,
       count(the_text || the_date || the_amount || the_type) AS sound
FROM (SELECT account_id, received_at, {sql.day("raw_date")} AS the_date, {_EXPLICIT_TYPE_EXPR} AS the_type,
             coalesce({", ".join(map(sql.number, ("amount", "debit", "credit")))}) AS the_amount,
             coalesce({", ".join(map(sql.non_blank, _DESCRIPTION_COLUMNS))}) AS the_text
      FROM export_rows)
GROUP BY ALL"""
