"""Read and write values in SGML-style markup, where closing tags are optional."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    lit,
    lpad,
    regexp_extract,
    replace,
    transform,
    unhex,
    when,
)

from ledgerloom.functions.logic import first_match, once
from ledgerloom.functions.text import matches, null_if_empty, stripped

# The predefined XML entities, plus the non-breaking space that OFX adds.
_ENTITIES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&nbsp;": "\xa0",
}
_CDATA = r"<!\[CDATA\[((?s:.*?))\]\]>"


def format_element(tag: str, value: Column | str) -> Column:
    """Render an opening tag and its stripped, escaped value; null if the value is null or blank."""
    text = stripped(value)
    for entity in ("&amp;", "&lt;", "&gt;"):
        text = replace(text, lit(_ENTITIES[entity]), lit(entity))
    return concat(lit(f"<{tag}>"), null_if_empty(text))


def extract_tag_value(text: Column | str, tag: str) -> Column:
    """Return the stripped, unescaped value of the first ``tag``, or null if missing or blank.

    An ampersand that does not start a known entity or character reference is left unchanged.
    """

    def unescape(value: Column) -> Column:
        tokens = matches(value, rf"{_CDATA}|&#?\w++;|[^&<]++|[&<]")
        unescaped = array_join(transform(tokens, _unescape_token), "")
        return when(value.rlike("[&<]"), unescaped).otherwise(value)

    raw_value = regexp_extract(text, rf"<{tag}>((?:[^<]++|{_CDATA})*+)", 1)
    return null_if_empty(once(stripped(raw_value), unescape))


def _unescape_token(piece: Column) -> Column:
    code_from_hex = conv(
        null_if_empty(regexp_extract(piece, r"\A&#[xX](\p{XDigit}{1,6});", 1)), 16, 10
    )
    code_point = coalesce(
        code_from_hex, regexp_extract(piece, r"\A&#(\d{1,7});", 1)
    ).try_cast("int")
    is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    return (
        first_match((piece == entity, char) for entity, char in _ENTITIES.items())
        .when(piece.startswith("<!"), regexp_extract(piece, _CDATA, 1))
        .when(
            is_valid_code_point,
            decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"),
        )
        .otherwise(piece)
    )
