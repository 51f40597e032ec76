"""Infer the role of each column in an export file.

A *mapping* is a row with a file's ``column_names``, a header name or null in ``<role>_column`` for
each of the ``ROLES``, and a ``merchant_rule``. Mappings stay in DataFrames, so that neither the
query plan nor the memory used on any one node grows with the number of files or layouts.
"""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    get,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerloom.functions.fields import MerchantRule, uppercase_word_pattern
from ledgerloom.functions.numbers import parse_number
from ledgerloom.functions.readings import STRICT_PARSERS, CellParsers
from ledgerloom.operators.layouts import cells_of, collect_leading_lines
from ledgerloom.operators.profiling import (
    exceeds_majority_threshold,
    profile_columns,
    with_leading_columns,
)
from ledgerloom.vocabulary import HEADER_KEYWORDS

ROLES = ("date", "description", "amount", "debit", "credit", "category", "type")
ROLE_COLUMNS = tuple(f"{role}_column" for role in ROLES)

# Sample sizes: rows read to distinguish text from numbers, rows used for inference, rows previewed.
ROWS_READ, ROWS_JUDGED, ROWS_SHOWN = 100, 10, 3

# Short keywords that also occur inside unrelated words, such as "Running" and "Routing".
_WHOLE_WORD_KEYWORDS = ("in", "out")

ColumnPredicate = Callable[[Column], Column]


def _first_matching_column(*predicates: ColumnPredicate) -> Column:
    """Return the name of the first entry in ``columns`` that matches all predicates, or null."""
    matches = col("columns")
    for predicate in predicates:
        matches = F.filter(matches, predicate)
    return get(matches, 0)["name"]


def _name_contains(
    keywords: Iterable[str], whole_words: Iterable[str] = ()
) -> ColumnPredicate:
    pattern = "|".join(
        rf"(?<!\p{{L}}){word}(?!\p{{L}})" if word in whole_words else word
        for word in keywords
    )
    return lambda column: lower(column["name"]).rlike(pattern)


def _resolve_amount_columns() -> dict[str, Column]:
    """Keep the debit and credit columns if both exist; otherwise keep only the amount column."""
    has_debit_and_credit = (
        col("debit_column").isNotNull() & col("credit_column").isNotNull()
    )
    return {
        "amount_column": when(~has_debit_and_credit, col("amount_column")),
        "debit_column": when(has_debit_and_credit, col("debit_column")),
        "credit_column": when(has_debit_and_credit, col("credit_column")),
    }


def _infer_merchant_rule() -> Column:
    """Infer the merchant extraction rule from the descriptions sampled in ``columns``."""
    position = array_position("column_names", col("description_column")).cast("int")
    descriptions = get("columns", position - 1)["cells"]

    def any_description_matches(pattern: str) -> Column:
        return exists(descriptions, lambda text: text.rlike(pattern))

    return (
        when(descriptions.isNull(), MerchantRule.FIRST_WORD.value)
        .when(
            any_description_matches(uppercase_word_pattern()),
            MerchantRule.UPPERCASE_WORDS.value,
        )
        .when(any_description_matches("[-(]"), MerchantRule.BEFORE_SEPARATOR.value)
        .otherwise(MerchantRule.FIRST_TWO_WORDS.value)
    )


@cache
def _mapping_columns() -> tuple[Column, ...]:
    """Return the output columns of a mapping, for a sampled file with its roles assigned."""
    overrides = {**_resolve_amount_columns(), "type_column": lit(None).cast("string")}
    return (
        *map(col, ("file_id", "delimiter", "column_names")),
        *(overrides.get(name, col(name)).alias(name) for name in ROLE_COLUMNS),
        _infer_merchant_rule().alias("merchant_rule"),
        transform(F.slice("lines", 1, ROWS_SHOWN), cells_of).alias("sample_rows"),
    )


@cache
def _infer_roles_from_sample() -> dict[str, Column]:
    name_matches = {
        role: _name_contains(keywords) for role, keywords in HEADER_KEYWORDS.items()
    }

    def is_dense(column: Column) -> Column:
        return exceeds_majority_threshold(
            size(array_compact(column["cells"])), size(column["cells"])
        )

    def is_high_cardinality(column: Column) -> Column:
        return size(array_distinct(column["cells"])) * 2 > size(column["cells"])

    def has_text(column: Column) -> Column:
        def has_text_in_line(line: Column) -> Column:
            cell_slice = F.slice(cells_of(line), column["column_no"] + 1, 1)
            return exists(
                cell_slice, lambda cell: cell.isNotNull() & parse_number(cell).isNull()
            )

        return exists("lines", has_text_in_line)

    first_dense = _first_matching_column(is_dense)
    return {
        "date_column": coalesce(
            _first_matching_column(name_matches["date"]), first_dense, lit("date")
        ),
        "description_column": coalesce(
            _first_matching_column(name_matches["description"]),
            _first_matching_column(is_high_cardinality, has_text),
            lit("description"),
        ),
        "amount_column": coalesce(
            _first_matching_column(name_matches["amount"], is_dense),
            first_dense,
            lit("amount"),
        ),
        "debit_column": _first_matching_column(name_matches["debit"], is_dense),
        "credit_column": _first_matching_column(name_matches["credit"], is_dense),
        "category_column": _first_matching_column(name_matches["category"]),
    }


def infer_mappings(lines: DataFrame) -> DataFrame:
    """Infer a mapping for each file that has a header, from the header and first ten rows.

    Header keywords take precedence, and the leftmost match wins. Without a match, date and amount
    fall back to the first mostly non-null column regardless of its contents, and description to the
    first high-cardinality text column. ``infer_mappings_whole_file`` is slower but more accurate.
    """
    sample_df = with_leading_columns(
        collect_leading_lines(lines, ROWS_READ), ROWS_JUDGED
    )
    return sample_df.withColumns(_infer_roles_from_sample()).select(*_mapping_columns())


def infer_columns_whole_file(
    lines: DataFrame, parsers: CellParsers = STRICT_PARSERS
) -> DataFrame:
    """Infer the column for each role by profiling the whole file; null if no column matches.

    Unlike ``infer_mappings``, this detects debit and credit columns that are each half empty, checks
    that values parse when choosing date and amount columns, and prefers ``category`` to ``type``.
    """
    name_matches = {
        role: _name_contains(keywords, _WHOLE_WORD_KEYWORDS)
        for role, keywords in HEADER_KEYWORDS.items()
    }

    def is_not_date(column: Column) -> Column:
        return ~column["name"].eqNullSafe(col("date_column"))

    def is_amount_candidate(column: Column) -> Column:
        return is_not_date(column) & column["is_numeric"]

    def is_debit_credit_candidate(column: Column) -> Column:
        return is_not_date(column) & (column["is_numeric"] | column["is_unused"])

    column_profile = struct(
        "column_no",
        col("column_name").alias("name"),
        "is_numeric",
        "is_dated",
        (col("filled") == 0).alias("is_unused"),
        expr("filled > numbers AND distinct_cells * 2 > data_rows").alias(
            "is_varied_text"
        ),
    )
    return (
        profile_columns(lines, parsers)
        .groupBy("file_id")
        .agg(sort_array(collect_list(column_profile)).alias("columns"))
        .withColumn(
            "date_column",
            coalesce(
                _first_matching_column(name_matches["date"]),
                _first_matching_column(lambda column: column["is_dated"]),
            ),
        )
        .withColumns(
            {
                "description_column": coalesce(
                    _first_matching_column(name_matches["description"]),
                    _first_matching_column(
                        is_not_date, lambda column: column["is_varied_text"]
                    ),
                ),
                "amount_column": coalesce(
                    _first_matching_column(name_matches["amount"], is_amount_candidate),
                    _first_matching_column(is_amount_candidate),
                ),
                "debit_column": _first_matching_column(
                    name_matches["debit"], is_debit_credit_candidate
                ),
                "credit_column": _first_matching_column(
                    name_matches["credit"], is_debit_credit_candidate
                ),
                "category_column": coalesce(
                    _first_matching_column(_name_contains(["category"])),
                    _first_matching_column(name_matches["category"]),
                ),
            }
        )
        .withColumns(_resolve_amount_columns())
        .drop("columns")
    )


def infer_mappings_whole_file(
    lines: DataFrame, parsers: CellParsers = STRICT_PARSERS
) -> DataFrame:
    """Build mappings from the columns chosen by ``infer_columns_whole_file``.

    The merchant rule is still inferred from the first rows, because a long file almost certainly
    has an uppercase word in some row.
    """
    sample_df = with_leading_columns(
        collect_leading_lines(lines, ROWS_JUDGED), ROWS_JUDGED
    )
    roles_df = infer_columns_whole_file(lines, parsers)
    return roles_df.join(sample_df, "file_id").select(*_mapping_columns())
