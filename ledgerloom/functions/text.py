"""Unicode-aware text handling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    get,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

_OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*+"


def full_match_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire cell, allowing leading and trailing whitespace."""
    return rf"\A{_OPTIONAL_WHITESPACE}(?:{pattern}){_OPTIONAL_WHITESPACE}\z"


def stripped(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes U+0020."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Unlike ``nullif``, this evaluates its input only once."""
    return get(array_remove(array(text), ""), 0)


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase user-entered text for comparison."""
    return lower(stripped(text))


def matches(text: Column | str, pattern: str) -> Column:
    """Return an array of all regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def extract_distinct_words(text: Column | str, min_length: int = 1) -> Column:
    """Return the distinct lowercased words, where a word is a maximal run of letters."""
    return array_distinct(matches(lower(text), rf"\p{{L}}{{{min_length},}}+"))


def title_case(text: Column | str) -> Column:
    """Capitalize each run of letters: ``fast-food`` becomes ``Fast-Food``, unlike ``initcap``."""
    tokens = matches(text, r"\p{L}++|\P{L}++")
    return array_join(
        transform(
            tokens,
            lambda token: when(token.rlike(r"\A\p{L}"), initcap(token)).otherwise(
                token
            ),
        ),
        "",
    )


def document_fragment(position: Column | int, text: Column | str) -> Column:
    """Build a document fragment struct with ``position`` and ``text`` fields."""
    return struct(
        lit(position).cast("bigint").alias("position"), lit(text).alias("text")
    )
