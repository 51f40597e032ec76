"""Parse monetary amounts from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    lit,
    transform,
    translate,
    when,
)

from ledgerloom.functions.text import stripped, full_match_pattern
from ledgerloom.schemas import MONEY_TYPE

_SIMPLE_NUMBER = r"\A[+-]?\d{1,13}+(?:\.\d++)?\z"
_NUMBER = full_match_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")

_DECIMAL_COMMA = r"\d++,\d{2}"
_DECIMAL_POINT = r"(?:\d{1,3}(?:,\d{3})++|\d++)(?:\.\d{1,4})?"


def zero_amount() -> Column:
    """Return a zero literal of ``MONEY_TYPE``."""
    return lit(0).cast(MONEY_TYPE)


def parse_number(cell: Column) -> Column:
    """Parse a number in plain or scientific notation as ``MONEY_TYPE``; otherwise return null.

    Values are rounded half away from zero to four decimals and must be under 10^14 in magnitude.
    """
    text = stripped(cell)
    # Skip the decimal cast for values like 1e-99999999, as rounding would expand all of the zeros.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-5
    return when(cell.rlike(_SIMPLE_NUMBER), cell.try_cast(MONEY_TYPE)).when(
        cell.rlike(_NUMBER),
        when(rounds_to_zero, zero_amount()).otherwise(text.try_cast(MONEY_TYPE)),
    )


def parse_first_number(cells: Column) -> Column:
    """Return the first parseable number in an array of cells, or null."""
    return get(array_compact(transform(cells, parse_number)), 0)


def exact_difference(credit: Column, debit: Column) -> Column:
    """Return credit minus debit, with nulls as 0. The result is one digit wider than ``MONEY_TYPE``."""
    return coalesce(credit, zero_amount()) - coalesce(debit, zero_amount())


def credit_minus_debit(credit: Column, debit: Column) -> Column:
    """Return ``exact_difference`` cast to ``MONEY_TYPE``, or null on overflow."""
    return exact_difference(credit, debit).try_cast(MONEY_TYPE)


def parse_formatted_amount(cell: Column) -> Column:
    """Parse an amount such as ``$1,234.56``, ``(5.00)`` or ``-12,50``; otherwise return null."""

    def matches_format(number_pattern: str) -> Column:
        return cell.rlike(
            full_match_pattern(rf"-?\$?{number_pattern}|\(\$?{number_pattern}\)")
        )

    signed_text = translate(stripped(cell), "()$", "-")
    return (
        when(matches_format(_DECIMAL_COMMA), translate(signed_text, ",", "."))
        .when(matches_format(_DECIMAL_POINT), translate(signed_text, ",", ""))
        .try_cast(MONEY_TYPE)
    )
