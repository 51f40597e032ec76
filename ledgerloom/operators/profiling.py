"""Profile the columns of export files. Columns are keyed by position, as names may repeat."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    posexplode_outer,
    struct,
    transform,
    when,
)

from ledgerloom.functions.dates import is_year_last_date, extract_day_month_fields
from ledgerloom.functions.logic import once
from ledgerloom.functions.readings import STRICT_PARSERS, CellParsers
from ledgerloom.operators.layouts import (
    cells_of,
    data_rows,
    headers,
    collect_leading_lines,
)

COLUMN_KEY = ("file_id", "column_no")

# A property applies to a whole column if it holds for more than this percentage of its cells.
MAJORITY_THRESHOLD_PCT = 70


def exceeds_majority_threshold(match_count: Column, total_count: Column) -> Column:
    """True if ``match_count`` is more than ``MAJORITY_THRESHOLD_PCT`` percent of ``total_count``."""
    return match_count * 100 > total_count * MAJORITY_THRESHOLD_PCT


def with_leading_columns(leading_lines: DataFrame, num_rows: int) -> DataFrame:
    """Add a ``columns`` array to the output of ``collect_leading_lines``.

    Each entry holds a column's position, name and first ``num_rows`` cells.
    """

    def transpose(rows: Column) -> Column:
        return transform(
            "column_names",
            lambda name, position: struct(
                position.alias("column_no"),
                name.alias("name"),
                transform(rows, lambda row: row[position]).alias("cells"),
            ),
        )

    rows = transform(F.slice("lines", 1, num_rows), cells_of)
    return leading_lines.withColumn("columns", once(rows, transpose))


def sample_column_values(
    lines: DataFrame, sample_rows: int = 10, preview_rows: int = 3, max_values: int = 5
) -> DataFrame:
    """Preview each column and list up to ``max_values`` distinct values in its first ``sample_rows``."""
    num_rows = max(sample_rows, preview_rows)
    return (
        with_leading_columns(collect_leading_lines(lines, num_rows), num_rows)
        .select("file_id", posexplode_outer("columns").alias("column_no", "column"))
        .select(
            *COLUMN_KEY,
            col("column.name").alias("column_name"),
            F.slice("column.cells", 1, preview_rows).alias("preview"),
            F.slice(
                array_distinct(F.slice("column.cells", 1, sample_rows)), 1, max_values
            ).alias("first_values"),
        )
    )


def _explode_cells(df: DataFrame) -> DataFrame:
    return df.select("file_id", posexplode_outer("cells").alias("column_no", "cell"))


def profile_columns(
    lines: DataFrame, parsers: CellParsers = STRICT_PARSERS
) -> DataFrame:
    """Count the non-null, distinct, numeric and date cells of every column, over all rows.

    Identical cells are aggregated before parsing. Null counts as one distinct value.
    """
    cell = col("cell")
    non_null_count = col("filled")

    def count_non_null(value: Column) -> Column:
        return F.sum(when(value.isNotNull(), col("copies")))

    counts = (
        _explode_cells(data_rows(lines))
        .groupBy(*COLUMN_KEY, "cell")
        .agg(count("*").alias("copies"))
        .groupBy(*COLUMN_KEY)
        .agg(
            count_non_null(cell).alias("filled"),
            count("*").alias("distinct_cells"),
            count_non_null(parsers.number(cell)).alias("numbers"),
            count_non_null(parsers.date(cell)).alias("dates"),
        )
    )
    header_columns = headers(lines).select(
        "file_id",
        posexplode_outer("column_names").alias("column_no", "column_name"),
        "data_rows",
    )
    return (
        header_columns.join(counts, list(COLUMN_KEY), "left")
        .fillna(0, ["filled", "distinct_cells", "numbers", "dates"])
        .withColumns(
            {
                "is_dense": exceeds_majority_threshold(
                    non_null_count, col("data_rows")
                ),
                "is_numeric": exceeds_majority_threshold(
                    col("numbers"), non_null_count
                ),
                "is_dated": exceeds_majority_threshold(col("dates"), non_null_count),
            }
        )
    )


def audit_date_order(lines: DataFrame) -> DataFrame:
    """Detect whether each column with dates like 03/04/2024 is day-first or month-first.

    Dates are parsed per cell, as month-first where possible. In a day-first column this swaps the
    day and month of every ambiguous date; ``misread`` counts those dates.
    """
    first, second = col("first"), col("second")
    day_first = col("day_first")
    month_first = col("month_first")
    may_contain_date = col("line_text").rlike(r"[-/.]\d\d?[-/.]\d{4}")
    return (
        _explode_cells(data_rows(lines).filter(may_contain_date))
        .filter(is_year_last_date(col("cell")))
        .withColumns(
            dict(zip(("first", "second"), extract_day_month_fields(col("cell"))))
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            count_if(first > 12).alias("day_first"),
            count_if(second > 12).alias("month_first"),
            count_if((first <= 12) & (second <= 12) & (first != second)).alias(
                "ambiguous"
            ),
        )
        .withColumns(
            {
                "verdict": when(day_first > month_first, "day_first")
                .when(day_first < month_first, "month_first")
                .otherwise("unknown"),
                "misread": when(day_first > month_first, col("ambiguous")).otherwise(0),
            }
        )
    )
