"""Individual standardization steps for exports already split into columns with known headers.

Each step shows how the import would derive one field, which helps when choosing a column mapping.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    when,
)

from ledgerloom import vocabulary
from ledgerloom.functions import fields
from ledgerloom.functions.dates import month_start, parse_date
from ledgerloom.functions.fields import MerchantRule
from ledgerloom.functions.free_dates import date_from_parts, extract_date_parts
from ledgerloom.functions.logic import any_of, first_match, all_not_null
from ledgerloom.functions.numbers import (
    exact_difference,
    parse_first_number,
    parse_formatted_amount,
    parse_number,
    zero_amount,
)
from ledgerloom.functions.text import stripped
from ledgerloom.operators.standardize import ColumnMapping, standardize_columns
from ledgerloom.schemas import HEADER_TO_EXPORT_COLUMN, EXPORT_COLUMNS


def _headers_to_columns(headers: Iterable[str]) -> tuple[str, ...]:
    return tuple(
        dict.fromkeys(HEADER_TO_EXPORT_COLUMN.get(name, name) for name in headers)
    )


_DESCRIPTION_COLUMNS = _headers_to_columns(
    ["description", *vocabulary.DESCRIPTION_HEADERS]
)
_TYPE_COLUMNS = _headers_to_columns(vocabulary.TYPE_HEADERS)
_CATEGORY_COLUMNS = _headers_to_columns(vocabulary.CATEGORY_HEADERS)
_AMOUNT_COLUMNS = ("amount", "debit", "credit")


def _description() -> Column:
    return fields.description(map(col, _DESCRIPTION_COLUMNS))


def standardize_export_rows(
    df: DataFrame, run_date: date, mapping: ColumnMapping | None = None
) -> DataFrame:
    """Standardize all six fields, using only the built-in fallbacks if no mapping is given."""
    column_to_header = {
        column: header for header, column in HEADER_TO_EXPORT_COLUMN.items()
    }
    header_to_column = {
        column_to_header.get(column, column): column for column in EXPORT_COLUMNS
    }
    return standardize_columns(df, header_to_column, run_date, mapping)


def normalize_dates(df: DataFrame, run_date: date) -> DataFrame:
    """Parse ``raw_date`` into ``parsed_date``, and into ``txn_date`` with ``run_date`` as fallback."""
    parsed_df = df.select("row_id", parse_date(col("raw_date")).alias("parsed_date"))
    return parsed_df.withColumn("txn_date", coalesce("parsed_date", lit(run_date)))


def normalize_free_form_dates(df: DataFrame, run_date: date) -> DataFrame:
    """Parse dates like ``normalize_dates``, with a free-form fallback for nonstandard formats.

    The fallback handles two-digit years, ordinals, weekdays, filler words and date parts in any
    order. ``read_as`` records which parser matched: ``standard`` or ``free_form``.
    """
    raw_date = col("raw_date")
    standard_date = col("standard")
    return (
        df.select("row_id", raw_date, parse_date(raw_date).alias("standard"))
        .withColumn("parts", when(standard_date.isNull(), extract_date_parts(raw_date)))
        .withColumn(
            "parsed_date",
            coalesce(standard_date, date_from_parts(col("parts"), run_date)),
        )
        .select(
            "row_id",
            raw_date,
            "parsed_date",
            coalesce("parsed_date", lit(run_date)).alias("txn_date"),
            when(all_not_null("standard"), "standard")
            .when(all_not_null("parsed_date"), "free_form")
            .alias("read_as"),
        )
    )


def normalize_descriptions(df: DataFrame) -> DataFrame:
    """Return each row's description, with its source column name in ``taken_from``."""
    source_col = first_match(
        (all_not_null(name), name) for name in _DESCRIPTION_COLUMNS
    )
    return df.select(
        "row_id", _description().alias("description"), source_col.alias("taken_from")
    )


def normalize_amounts(df: DataFrame) -> DataFrame:
    """Parse each row's amount three ways: from ``amount``, as credit minus debit, and with fallbacks."""
    amount, debit, credit = (parse_number(col(name)) for name in _AMOUNT_COLUMNS)
    fallback_amount = parse_first_number(array(*EXPORT_COLUMNS))
    return df.withColumn("from_column", amount).select(
        "row_id",
        "from_column",
        exact_difference(credit, debit).alias("credit_minus_debit"),
        coalesce("from_column", fallback_amount, zero_amount()).alias("with_fallback"),
    )


def recover_formatted_amounts(df: DataFrame) -> DataFrame:
    """Return non-blank amount cells that are not plain numbers, parsed as currency where possible."""
    cell = col("cell")
    return (
        df.unpivot("row_id", list(_AMOUNT_COLUMNS), "column_name", "cell")
        .filter(
            all_not_null("cell") & parse_number(cell).isNull() & (stripped(cell) != "")
        )
        .withColumn("recovered", parse_formatted_amount(cell))
    )


def extract_merchants(df: DataFrame) -> DataFrame:
    """Extract each row's merchant with every ``MerchantRule``; a merchant column takes precedence."""
    explicit_merchant = fields.first_non_blank_merchant(
        map(col, vocabulary.MERCHANT_HEADERS)
    )
    return df.select(
        "row_id", explicit_merchant.alias("named"), _description().alias("text")
    ).select(
        "row_id",
        *(
            coalesce("named", fields.extract_merchant(col("text"), rule)).alias(
                rule.name.lower()
            )
            for rule in MerchantRule
        ),
    )


def normalize_types(df: DataFrame) -> DataFrame:
    """Return each row's type (default ``expense``), with its source column name in ``taken_from``."""
    parsed_df = df.withColumns(
        {name: fields.type_of(col(name)) for name in _TYPE_COLUMNS}
    )
    return parsed_df.select(
        "row_id",
        coalesce(*_TYPE_COLUMNS, lit("expense")).alias("txn_type"),
        first_match((all_not_null(name), name) for name in _TYPE_COLUMNS).alias(
            "taken_from"
        ),
    )


def categorize_rows(df: DataFrame) -> DataFrame:
    """Categorize each row by built-in keywords, by its category columns, and by suggested keywords.

    Each method falls back to the previous one.
    """
    lower_description = col("lowered")
    explicit_category = fields.first_non_null_text(map(col, _CATEGORY_COLUMNS))
    return (
        df.withColumn("lowered", lower(_description()))
        .withColumn("by_builtin", fields.builtin_category(lower_description))
        .withColumn("by_default", coalesce(explicit_category, "by_builtin"))
        .withColumn(
            "by_suggested",
            coalesce(fields.suggested_category(lower_description), "by_default"),
        )
        .select("row_id", "by_builtin", "by_default", "by_suggested")
    )


def summarize_export_quality(df: DataFrame) -> DataFrame:
    """Count the rows whose fields would need a fallback on import, per account and month received."""
    amounts = (parse_number(col(name)) for name in _AMOUNT_COLUMNS)
    quality_checks = {
        "no_date": parse_date(col("raw_date")).isNull(),
        "no_amount": coalesce(*amounts).isNull(),
        "no_description": stripped(concat_ws("", *_DESCRIPTION_COLUMNS)) == "",
        "no_type": fields.extract_explicit_type(map(col, _TYPE_COLUMNS)).isNull(),
    }
    return (
        df.withColumns(quality_checks)
        .groupBy(
            "account_id",
            month_start(col("received_at").cast("date")).alias("month_start"),
        )
        .agg(
            count("*").alias("received"),
            *(count_if(name).alias(name) for name in quality_checks),
            count_if(~any_of(map(col, quality_checks))).alias("sound"),
        )
    )
