"""Strict and lenient date and number parsers for imports."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.free_dates import parse_unambiguous_date
from ledgerloom.functions.numbers import parse_formatted_amount, parse_number


@dataclass(frozen=True)
class CellParsers:
    """A date parser and an amount parser, each returning null for cells it cannot parse."""

    date: Callable[[Column], Column]
    number: Callable[[Column], Column]


STRICT_PARSERS = CellParsers(parse_date, parse_number)

# Also accepts free-form dates with a day, month and year, and amounts such as $1,234.56 or (5.00).
LENIENT_PARSERS = CellParsers(
    date=lambda cell: coalesce(parse_date(cell), parse_unambiguous_date(cell)),
    number=lambda cell: coalesce(parse_number(cell), parse_formatted_amount(cell)),
)
