"""Format and escape values for display in reports."""

import re
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    format_number,
    format_string,
    lit,
    regexp_replace,
    replace,
    trim,
    when,
)

NOT_AVAILABLE = "n/a"

_SINGLE_SPACED_ASCII = r"\A[!-~]++(?: [!-~]++)*+\z"


def filled(template: str, *values: Column) -> Column:
    """Like ``format_string``, for ``%s``, ``%d`` and ``%.1f``, optionally indexed as in ``%2$s``.

    The template is parsed once on the driver, whereas Java's formatter would parse it per row.
    """
    prefix, *tokens = re.split(r"%(?:(\d+)\$)?([sd]|\.1f)", template)
    parts, auto_index = [lit(prefix)], count()
    for arg_index, specifier, literal in zip(tokens[::3], tokens[1::3], tokens[2::3]):
        value = values[int(arg_index) - 1 if arg_index else next(auto_index)]
        formatted = (
            format_string("%.1f", value) if specifier == ".1f" else value.cast("string")
        )
        parts += [coalesce(formatted, lit("null")), lit(literal)]
    return concat(*parts)


def money(amount: Column) -> Column:
    """Format an amount as ``$1,234.56`` or ``-$5.00``, or ``n/a`` if it is null."""
    rounded = F.round(amount, 2)
    text = concat(
        when(rounded < 0, "-$").otherwise("$"), format_number(F.abs(rounded), 2)
    )
    return coalesce(text, lit(NOT_AVAILABLE))


def counted(number: Column, noun: str) -> Column:
    """Format a count with a pluralized noun, e.g. ``1 transaction`` or ``1,200 transactions``."""
    return concat(
        format_number(number, 0), when(number == 1, f" {noun}").otherwise(f" {noun}s")
    )


def format_signed_percent(percent: Column) -> Column:
    """Format a percentage with an explicit sign, e.g. ``+12.5%``."""
    return format_string("%+,.1f%%", percent)


def format_long_date(day: Column) -> Column:
    """Format a date in long form, e.g. ``January 5, 2024``."""
    return date_format(day, "MMMM d, yyyy")


def format_long_month(day: Column) -> Column:
    """Format a date as month and year, e.g. ``January 2024``."""
    return date_format(day, "MMMM yyyy")


def to_single_line(text: Column) -> Column:
    """Collapse runs of whitespace or control characters to one space; ``(blank)`` if empty."""
    collapsed = trim(
        regexp_replace(text, r"[\p{IsWhite_Space}\p{Cc}\x{FFFE}\x{FFFF}]++", " ")
    )
    return when(text.rlike(_SINGLE_SPACED_ASCII), text).otherwise(
        regexp_replace(collapsed, r"\A\z", "(blank)")
    )


def escape_markdown(text: Column) -> Column:
    """Escape text for inline use in Markdown."""
    return regexp_replace(to_single_line(text), r"[\\`*_\[\]<>|~]|&(?=#?\w+;)", r"\\$0")


def escape_xml(text: Column) -> Column:
    """Escape text for use as XML element content."""
    escaped = to_single_line(text)
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = replace(escaped, lit(char), lit(entity))
    return escaped
