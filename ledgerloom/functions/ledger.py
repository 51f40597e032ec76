"""Column expressions for the standardized ledger schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from ledgerloom.functions.text import null_if_empty
from ledgerloom.schemas import TOTAL_TYPE


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def top_by_weight(name_col: str, weight_col: str) -> Column:
    """Aggregate function: return the non-null name with the largest weight.

    Ties go to the lowest name. Returns a struct of both columns, or null if every name is null.
    """
    entry = struct((-col(weight_col)).alias("order"), name_col, weight_col)
    return F.min(when(col(name_col).isNotNull(), entry)).dropFields("order")


def is_type(txn_type: str) -> Column:
    """Check whether the row's lowercased ``txn_type`` equals the given type."""
    return lower("txn_type") == txn_type


def infer_type_from_sign() -> Column:
    """Infer the type for ledgers that have none, assuming charges are positive amounts."""
    return when(col("amount") >= 0, "expense").otherwise("income")


def _normalize_or_null(column: str, placeholder_pattern: str) -> Column:
    """Strip and lowercase a column in one pass, returning null for blanks and placeholders."""
    pattern = rf"(?sU)\A\s*+(?!(?:{placeholder_pattern})\s*+\z)(.*\S)"
    return null_if_empty(regexp_extract(lower(column), pattern, 1))


def category_label() -> Column:
    """Return the stripped, lowercased category, or null if it is blank or ``other``."""
    return _normalize_or_null("category", "other")


def merchant_name() -> Column:
    """Return the stripped, lowercased merchant, or null if it is blank or an import placeholder."""
    return _normalize_or_null("merchant", "unknown|no")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and keep only letters, dropping branch numbers, padding and punctuation."""
    return regexp_replace(lower(name), r"\P{L}++", "")
