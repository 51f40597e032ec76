"""Decode export files. Spark's text reader passes each line's bytes through unvalidated."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    decode,
    is_valid_utf8,
    length,
    lit,
    regexp_replace,
    startswith,
    substr,
    translate,
    unhex,
    when,
)

from ledgerloom.functions.logic import first_match, once

# Windows-1252 differs from Latin-1 only in these bytes, which encode the euro sign, curly quotes
# and similar characters.
_CP1252_SPECIFIC_BYTES = bytes(range(0x80, 0xA0))

# Maps each UTF-16 byte order mark to whether it indicates little-endian.
_UTF16_BOMS = {b"\xff\xfe": True, b"\xfe\xff": False}

# Matches hex-encoded big-endian code units: non-surrogates or high-low surrogate pairs.
_VALID_UTF16_HEX = r"\A(?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+\z"


def decode_utf8_or_cp1252(line: Column) -> Column:
    """Return the line unchanged if it is valid UTF-8, otherwise decode it as Windows-1252.

    Accented Windows-1252 text is almost never valid UTF-8, so detection can be done per line.
    """
    latin1_text = decode(line.cast("binary"), "ISO-8859-1")
    cp1252_text = translate(
        latin1_text,
        _CP1252_SPECIFIC_BYTES.decode("latin-1"),
        _CP1252_SPECIFIC_BYTES.decode("cp1252", "replace"),
    )
    return when(is_valid_utf8(line), line).otherwise(cp1252_text)


def is_little_endian(leading_bytes: Column) -> Column:
    """Check whether the leading UTF-16 BOM is little-endian, returning null if there is none."""
    return first_match(
        (startswith(leading_bytes, lit(bom)), little_endian)
        for bom, little_endian in _UTF16_BOMS.items()
    )


def decode_utf16(raw_bytes: Column, little_endian: Column) -> Column:
    """Decode UTF-16, dropping an odd trailing byte. Return null if a surrogate is unpaired."""
    hex_digits = F.hex(substr(raw_bytes, lit(1), length(raw_bytes).bitwiseAND(-2)))
    big_endian_hex = when(little_endian, regexp_replace(hex_digits, "(..)(..)", "$2$1"))

    def decode_if_valid(code_units: Column) -> Column:
        return when(
            code_units.rlike(_VALID_UTF16_HEX), decode(unhex(code_units), "UTF-16BE")
        )

    return once(big_endian_hex.when(~little_endian, hex_digits), decode_if_valid)
