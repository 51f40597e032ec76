"""Parse delimited lines whose delimiter varies by row.

``from_csv`` requires a constant delimiter and schema, which would mean one query plan per layout.
These expressions take both from columns, so a single plan can read any number of layouts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    call_function,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substr,
    transform,
    when,
)

from ledgerloom.functions.logic import first_match
from ledgerloom.vocabulary import NULL_TOKENS

# Candidate delimiters in priority order.
DELIMITERS = (";", ",", "\t", "|")
BYTE_ORDER_MARK = "\ufeff"

# Patterns for the content of a quoted cell, a cell with its trailing delimiter, and a line that
# ends inside a quoted cell. D is a placeholder for the delimiter.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'((?:"{_QUOTED_CONTENT}")?+[^D]*+)[D]'
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^D]*+[D])*+"{_QUOTED_CONTENT}\z'

# Matches a common export format: every cell is quoted and none contains an embedded quote.
_ALL_QUOTED = r'\A"[^"]*+"(?:[D]"[^"]*+")*+\z'


def strip_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte order mark, if present."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def detect_delimiter(header: Column) -> Column:
    """Return the first of ``DELIMITERS`` found unquoted in the header, defaulting to a comma."""
    unquoted = regexp_replace(header, '"[^"]*+"', "")
    return first_match((unquoted.contains(sep), sep) for sep in DELIMITERS).otherwise(
        ","
    )


def _unquote_cell(cell: Column) -> Column:
    """Unquote and unescape a cell, keeping any text after the closing quote verbatim."""
    quoted_pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)'
    content, suffix = (regexp_extract(cell, quoted_pattern, group) for group in (1, 2))
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"') & cell.rlike(quoted_pattern), unquoted).otherwise(
        cell
    )


def has_unclosed_quote(line: Column, delimiters: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    return rlike(line, replace(lit(_UNCLOSED_QUOTE), lit("D"), delimiters))


def join_cells(cells: Column, delimiter: Column) -> Column:
    """Quote each cell and join them into a line that ``split_line`` can parse back."""
    quote = lit('"')
    quoted = transform(
        cells, lambda c: concat(quote, replace(c, quote, lit('""')), quote)
    )
    return call_function("array_join", quoted, delimiter)


def split_line(line: Column, delimiter: Column) -> Column:
    """Split a line into cells. Quoted cells may contain delimiters and escape quotes as ``""``."""
    pattern = replace(lit(_CELL), lit("D"), delimiter)
    parsed_cells = transform(
        regexp_extract_all(concat(line, delimiter), pattern), _unquote_cell
    )
    plain_cells = split(line, concat(lit("\\"), delimiter))
    is_all_quoted = rlike(line, replace(lit(_ALL_QUOTED), lit("D"), delimiter))
    return (
        when(~line.contains('"'), plain_cells)
        .when(
            line.startswith('"') & is_all_quoted,
            regexp_extract_all(line, lit('"([^"]*+)"')),
        )
        .otherwise(parsed_cells)
    )


def _value(cell: Column) -> Column:
    exceeds_token_length = octet_length(cell) > max(map(len, NULL_TOKENS))
    return when(
        exceeds_token_length | ~array_contains(lit(list(NULL_TOKENS)), cell), cell
    )


def pad_or_truncate_cells(cells: Column, width: Column) -> Column:
    """Pad with nulls or truncate to exactly ``width`` cells, converting ``NULL_TOKENS`` to null."""
    padded = concat(cells, array_repeat(lit(None).cast("string"), width))
    return transform(F.slice(padded, 1, width), _value)
