"""Parse dates from text, independently of the system time zone and locale."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    find_in_set,
    last_day,
    lit,
    lower,
    month,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_date,
    when,
    year,
)

from ledgerloom.functions.text import full_match_pattern

SECONDS_PER_DAY = 24 * 60 * 60

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_SHORT_MONTH_NAMES = tuple(name[:3] for name in MONTH_NAMES)

_MONTH_NAME = "(?i:{})".format("|".join(MONTH_NAMES + _SHORT_MONTH_NAMES))
_YEAR = r"(?!0000)\d{4}"
_OVER_TWELVE = r"1[3-9]|[23]\d"


def _with_optional_time(*patterns: str) -> str:
    return full_match_pattern(rf"(?:{'|'.join(patterns)})(?:[T ]\d\d?:\d\d(?s:.*+))?")


_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"

# Each format has its own capture groups for year, month and day. Groups of non-matching formats
# are empty, so a single replacement string normalizes any of them to year-month-day.
_NUMERIC_DATE = _with_optional_time(
    rf"({_OVER_TWELVE})([-/.])(\d\d?+)\2({_YEAR})",  # day 1, month 3, year 4
    rf"(\d\d?+)([-/.])(\d\d?+)\6({_YEAR})",  # month 5, day 7, year 8
    rf"({_YEAR})(?:([-/])(\d\d?+)\10(\d\d?+)|(\d\d)(\d\d))",  # year 9, month 11 or 13, day 12 or 14
)
_NUMERIC_DATE_REPLACEMENT = "$4$8$9-$3$5$11$13-$1$7$12$14"
_MONTH_NAME_DATE = _with_optional_time(
    rf"(?:(\d\d?+) {_MONTH_NAME}|{_MONTH_NAME} (\d\d?+),) ({_YEAR})"
)
_YEAR_LAST_DATE = _with_optional_time(rf"(\d\d?)[-/.](\d\d?)[-/.]{_YEAR}")


def month_number(text: Column) -> Column:
    """Return the month number for the first three consecutive letters, or 0 if not a month."""
    abbreviation = lower(regexp_extract(text, "[A-Za-z]{3}", 0))
    return find_in_set(abbreviation, lit(",".join(_SHORT_MONTH_NAMES)))


def parse_date(cell: Column) -> Column:
    """Parse a cell as a date, returning null if it is invalid.

    Accepts Y-M-D, Y/M/D, YYYYMMDD, ``Month D, Y``, ``D Month Y`` and M/D/Y with slashes, hyphens
    or dots; the last is parsed day-first only if its first number exceeds 12. A trailing time is
    discarded rather than parsed, so its time zone cannot shift the date.
    """
    month_name_replacement = concat(lit("$3-"), month_number(cell), lit("-$1$2"))
    return (
        when(cell.rlike(_ISO_DATE), cell)
        .when(
            cell.rlike(_NUMERIC_DATE),
            regexp_replace(cell, _NUMERIC_DATE, _NUMERIC_DATE_REPLACEMENT),
        )
        .when(
            cell.rlike(_MONTH_NAME_DATE),
            regexp_replace(cell, lit(_MONTH_NAME_DATE), month_name_replacement),
        )
        .try_cast("date")
    )


def is_year_last_date(cell: Column) -> Column:
    """Check whether the cell is a valid numeric date with the year last."""
    return when(cell.rlike(_YEAR_LAST_DATE), parse_date(cell)).isNotNull()


def extract_day_month_fields(cell: Column) -> tuple[Column, Column]:
    """Return the first two numeric fields of a year-last date, in their original order."""
    first, second = (
        regexp_extract(cell, _YEAR_LAST_DATE, group).try_cast("int") for group in (1, 2)
    )
    return first, second


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: Column) -> Column:
    """Return the timestamp of midnight UTC on the date, regardless of the session time zone."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_close_date(day: Column | str, grace_days: int) -> Column:
    """Return the first date on which the month is closed, after ``grace_days`` full days."""
    return date_add(last_day(day), 1 + grace_days)


def month_label(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(day.cast("string"), "-", 2)


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(day) * 12 + month(day)
