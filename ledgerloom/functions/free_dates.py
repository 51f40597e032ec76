"""Parse free-form dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    find_in_set,
    format_string,
    get,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from ledgerloom.functions.dates import MONTH_NAMES, month_number
from ledgerloom.functions.logic import first_match, once
from ledgerloom.functions.text import matches, full_match_pattern

_CLOCK_TIME = (
    r"(?i)(?<!\d)\d\d?(?::\d\d){1,2}(?:\.\d+)?(?:\s*[ap]\.?m\b)?"
    r"(?:\s*(?:z\b|(?:utc|gmt)?[+-]\d\d:?\d\d\b))?"
    r"|(?<![\d.])\d\d?(?:\.\d\d)?\s*(?:[ap]\.?m|o'clock)\b"
    r"|(?<!\d)\d\d?\s?h(?:\s?\d\d)?\b"
    r"|(?<=\d{4})(?:,?\s++(?:at\s++)?)(?:[01]?\d|2[0-3])\.[0-5]\d(?![\d.])"
    r"|(?<=\d{8})t?\d{4}(?:\d\d)?(?:z|[+-]\d{4})?(?!\d)"
)
_MONTH_WORD = r"(?i)(?<!\p{{L}})(?:{}|sept)(?!\p{{L}})".format(
    "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES)
)
_COMPACT_DATE = r"\A(\D*+)(\d{4}|\d\d)(\d\d)(\d\d)(\D*+)\z"

_ORDINAL_ONES = "first second third fourth fifth sixth seventh eighth ninth".split()
_DAY_WORDS = (
    *_ORDINAL_ONES,
    *"tenth eleventh twelfth thirteenth fourteenth fifteenth".split(),
    *"sixteenth seventeenth eighteenth nineteenth twentieth".split(),
    *(f"twenty{unit}" for unit in _ORDINAL_ONES),
    "thirtieth",
    *(f"thirty{unit}" for unit in _ORDINAL_ONES),
)
_DAY_WORD = r"(?i)(?<!\p{{L}})(?:(?:twenty|thirty)[ -]?)?(?:{})(?!\p{{L}})".format(
    "|".join(_DAY_WORDS)
)

# Date repair maps two-digit years to the range 1975 to 2074.
_CENTURY_PIVOT_DATE = date(2025, 1, 1)

# The numbers 1 to 99 spelled out, without spaces or hyphens.
_ONES = "one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_CARDINALS = (
    *_ONES,
    *_TEENS,
    *(tens + ones for tens in _TENS for ones in ("", *_ONES)),
)

_ONES_PATTERN = "|".join(_ONES)
_TWO_DIGIT_WORD_PATTERN = (
    f"{'|'.join(_TEENS)}|(?:{'|'.join(_TENS)})(?:[ -]?(?:{_ONES_PATTERN}))?"
)
_NUMBER_WORD = rf"\b(?:{_DAY_WORD}|{_TWO_DIGIT_WORD_PATTERN}|{_ONES_PATTERN})\b"

# Captures the century and the year of the century, as in "twenty twenty-four".
_YEAR_IN_WORDS = (
    rf"\b(two thousand|nineteen hundred|(?:nineteen|twenty)(?=[ -](?:oh|{_TWO_DIGIT_WORD_PATTERN})\b))"
    rf"(?:[ -](?:oh[ -])?({_TWO_DIGIT_WORD_PATTERN}|{_ONES_PATTERN})\b)?+(?![ -]{_NUMBER_WORD})"
)

# Stop words that can be ignored around a date: weekdays, time zones and bank boilerplate.
_FILLER_WORDS = """
    monday tuesday wednesday thursday friday saturday sunday
    mon tue tues wed weds thu thur thurs fri sat sun
    z utc gmt bst cet cest eet eest est edt cst cdt mst mdt pst pdt ist jst aest
    about and around as at by day in of on the this year date dated value effective due
    paid posted posting booked booking settled cleared processed received charged transaction
    morning afternoon evening night noon midnight local time
""".split()
_FILLER = (
    rf"(?<!\p{{L}})(?:{'|'.join(_FILLER_WORDS)}|(?<=\d)(?:st|nd|rd|th|t))(?!\p{{L}})"
)

# A standalone date is three numbers with a consistent separator, eight digits, or numbers with a
# month name.
_NUMERIC_ONLY_DATE = full_match_pattern(
    r"\d\d?([-/.])\d\d?\1(?:\d\d){1,2}|\d{4}([-/. ])\d\d?\2\d\d?|\d\d?(\.? )\d\d?\3\d{4}|\d{8}"
)
_DATE_WITH_MONTH_WORD = rf"\A\P{{L}}*+{_MONTH_WORD}\P{{L}}*+\z"
_LEADING_DAY_MONTH = r"\A(\d\d?)[-/. ]++(\d\d?)[-/. ]++\d\d"

# Prefilter that skips normalization for cells that cannot contain a date.
_DATE_LIKE = rf"(?U)\d[-/.\s]++\d++[-/.\s]++\d|\d{{8}}|{_MONTH_WORD}"


def extract_date_parts(cell: Column) -> Column:
    """Extract a cell's named month and numeric tokens, ignoring the time of day and filler words.

    A spelled-out day is placed first in ``numbers``. ``is_bare_month`` flags cells that contain
    only a month and one number.
    """
    text = regexp_replace(cell, _CLOCK_TIME, " ")
    day_word = lower(translate(regexp_extract(cell, _DAY_WORD, 0), " -", ""))
    day_number = find_in_set(day_word, lit(",".join(_DAY_WORDS))).cast("string")
    numeric_tokens = matches(regexp_replace(text, _COMPACT_DATE, "$2 $3 $4"), r"\d++")
    bare_month_pattern = rf"\d++[-/]\d++|{_MONTH_WORD}\W*+\d++|\d++\W*+{_MONTH_WORD}"
    return struct(
        month_number(regexp_extract(cell, _MONTH_WORD, 0)).alias("month"),
        concat(array_remove(array(day_number), "0"), numeric_tokens).alias("numbers"),
        cell.rlike(full_match_pattern(bare_month_pattern)).alias("is_bare_month"),
    )


def parse_unambiguous_date(cell: Column) -> Column:
    """Parse a cell that clearly specifies a day, month and year; otherwise return null.

    Apart from a time of day and known filler words, the cell must contain only those three fields,
    in digits or words. This rejects amounts, serial numbers, sentences and partial dates. Numeric
    dates are parsed month-first where possible.
    """

    def parse_normalized(text: Column) -> Column:
        starts_with_short_year = text.rlike(r"\A(?:3[2-9]|[4-9]\d)\D")
        is_date = text.rlike(_DATE_WITH_MONTH_WORD) | (
            text.rlike(_NUMERIC_ONLY_DATE) & ~starts_with_short_year
        )
        parts = extract_date_parts(text).withField("is_bare_month", lit(False))
        return when(
            is_date, once(parts, lambda p: date_from_parts(p, _CENTURY_PIVOT_DATE))
        )

    normalized = once(
        once(_normalize_date_text(cell), _year_words_to_digits), _day_words_to_digits
    )
    return when(cell.rlike(_DATE_LIKE), once(normalized, parse_normalized))


def extract_day_month_fields_lenient(cell: Column) -> tuple[Column, Column]:
    """Return the first two numeric fields of a free-form year-last date, or nulls if no match."""
    text = when(cell.rlike(r"\A[-/.\d]*+\z"), cell).otherwise(
        _normalize_date_text(cell)
    )
    first, second = (
        regexp_extract(text, _LEADING_DAY_MONTH, n).try_cast("int") for n in (1, 2)
    )
    return first, second


def _normalize_date_text(cell: Column) -> Column:
    """Lowercase and remove times, filler words, extra spaces and surrounding punctuation."""
    text = lower(cell)
    for pattern in (_CLOCK_TIME, _FILLER, r"(?U)\s++"):
        text = regexp_replace(text, pattern, " ")
    return regexp_replace(
        text, r"\A[ ,.:;(\[\])]++|[ ,.:;(\[\])-]++\z| (?=[-/.])|(?<=[-/]) ", ""
    )


def _number_word_index(words: Column, number_words: tuple[str, ...]) -> Column:
    return find_in_set(translate(words, " -", ""), lit(",".join(number_words)))


def _year_words_to_digits(text: Column) -> Column:
    century, year_of_century = (
        regexp_extract(text, _YEAR_IN_WORDS, group) for group in (1, 2)
    )
    base_year = when(century.startswith("nineteen"), 1900).otherwise(2000)
    year = base_year + _number_word_index(year_of_century, _CARDINALS)
    return regexp_replace(text, lit(_YEAR_IN_WORDS), year.cast("string"))


def _day_words_to_digits(text: Column) -> Column:
    words = regexp_extract(text, _NUMBER_WORD, 0)
    day = _number_word_index(words, _DAY_WORDS) + _number_word_index(words, _CARDINALS)
    return regexp_replace(text, lit(_NUMBER_WORD), day.cast("string"))


def date_from_parts(parts: Column, reference_date: date) -> Column:
    """Return the first valid date that can be built from ``extract_date_parts`` output, or null.

    Month-first order is tried before day-first, and year-first only if the leading number cannot
    be a day. Two-digit years resolve to within fifty years of ``reference_date``. A month with only
    a four-digit year resolves to the first of that month. A missing year is never imputed.
    """
    named_month = parts["month"]
    numbers = parts["numbers"]
    earliest_year = reference_date.year - 50

    def parse_year(digits: Column) -> Column:
        value = digits.try_cast("int")
        return when(digits.rlike(r"\A[1-9]\d{3}\z"), value).when(
            length(digits) == 2, pmod(value - earliest_year, 100) + earliest_year
        )

    def try_make_date(*year_month_day: Column) -> Column:
        return format_string("%d-%s-%s", *year_month_day).try_cast("date")

    a, b, c = (get(numbers, index) for index in range(3))
    year_a, year_b, year_c = (
        get(transform(numbers, parse_year), index) for index in range(3)
    )
    year_a = when(a.try_cast("int") > 31, year_a)
    is_bare_month = parts["is_bare_month"]
    first_day, token_count = lit(1), size(numbers)
    named_month_date = first_match(
        [
            (
                token_count == 2,
                coalesce(
                    try_make_date(year_b, named_month, a),
                    try_make_date(year_a, named_month, b),
                ),
            ),
            (
                is_bare_month & (length(a) == 4),
                try_make_date(year_a, named_month, first_day),
            ),
        ]
    )
    field_orders = [(year_c, a, b), (year_c, b, a), (year_a, b, c), (year_a, c, b)]
    numeric_date = first_match(
        [
            (
                token_count == 3,
                coalesce(*(try_make_date(*order) for order in field_orders)),
            ),
            (is_bare_month & (length(a) == 4), try_make_date(year_a, b, first_day)),
            (is_bare_month & (length(b) == 4), try_make_date(year_b, a, first_day)),
        ]
    )
    return when(named_month > 0, named_month_date).otherwise(numeric_date)
