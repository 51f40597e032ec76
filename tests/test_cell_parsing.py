"""Tests for parsing numbers, dates, cells and names from text. Malformed cells are synthetic."""

import csv
import io
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ledgerloom.functions import fields, formats
from ledgerloom.functions.cells import DELIMITERS, detect_delimiter, split_line
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.fields import MerchantRule
from ledgerloom.functions.numbers import parse_formatted_amount, parse_number
from ledgerloom.functions.text import stripped, title_case
from ledgerloom.operators.export_rows import normalize_free_form_dates
from ledgerloom.queries import export_rows
from tests.builders import RUN_DATE, evaluate, money, make_table_df


def assert_parses_as_expected(spark, parser, expected):
    assert evaluate(spark, parser(col("cell")), expected) == expected


def test_parse_number(spark):
    valid_inputs = {
        "12.50": "12.5",
        " -7 ": -7,
        "+3.": 3,
        ".5": "0.5",
        "1250e-2": "12.5",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049": 0,
        "0e999": 0,
        "1e-999999999": 0,
        "0" * 60 + "1": 1,
        "1." + "4" * 60: "1.4444",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1e",
        "1e14",
        "1e999999999",
        "99999999999999.99995",
        "$1,234.56",
        "(5.00)",
        "12,50",
        "12d",
        "NaN",
        "Infinity",
        "0x10",
        "1 200",
        "١٢",
    ]
    assert_parses_as_expected(
        spark,
        parse_number,
        {k: money(v) for k, v in valid_inputs.items()} | dict.fromkeys(invalid_inputs),
    )


def test_parse_formatted_amount(spark):
    valid_inputs = {
        "$1,234.56": "1234.56",
        "(5.00)": -5,
        "-12,50": "-12.5",
        " ($1,234) ": -1234,
    }
    invalid_inputs = [
        "41.10 CR",
        "1,23,456",
        "$-5",
        "(5",
        "-(5)",
        "12,5",
        "$1.23456",
        "$100000000000000",
    ]
    expected = {k: money(v) for k, v in valid_inputs.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert_parses_as_expected(spark, parse_formatted_amount, expected)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_parse_date_is_independent_of_session_time_zone(spark, settings, zone):
    march_4_inputs = [
        "2024-03-04",
        "2024/3/4",
        "20240304",
        "03/04/2024",
        "3-4-2024",
        "3.4.2024",
        "mar 4, 2024",
        "04 MARCH 2024",
        "\t2024-03-04T23:30:00-05:00 ",
        "3/4/2024 9:15 pm",
    ]
    invalid_inputs = [
        None,
        "2023-02-29",
        "13/13/2024",
        "0000-01-01",
        "2024",
        "2024-03",
        "3/4/24",
        "3/4-2024",
        "Sept 5, 2024",
        "Marc 4, 2024",
        "2024-03-04T",
        "2024-03-04 noon",
        "31 April 2024",
    ]
    expected = dict.fromkeys(march_4_inputs, date(2024, 3, 4)) | dict.fromkeys(
        invalid_inputs
    )
    expected |= {"13/04/2024": date(2024, 4, 13), "2011-12-30": date(2011, 12, 30)}
    with settings({"spark.sql.session.timeZone": zone}):
        assert_parses_as_expected(spark, parse_date, expected)


def parse_free_form_dates(spark, cells):
    export_rows_df = make_table_df(
        spark, "export_rows", ({"raw_date": cell} for cell in cells)
    )
    return dict(
        normalize_free_form_dates(export_rows_df, RUN_DATE)
        .select("raw_date", "parsed_date")
        .collect()
    )


def test_free_form_dates_round_trip(spark):
    patterns = [
        "%m/%d/%y",
        "%d of %B, %Y",
        "%Y %B %d",
        "%A, %B %d %Y",
        "%d-%b-%y",
        "%d%b%Y",
        "%Y.%m.%d",
        "%a, %d %b %Y 23:59:01 -0500",
        "%a %b %d 07:05:00 UTC %Y",
        "on the %dth day of %B %Y at 5pm",
        "%b. %d '%y",
        "%Y%m%dT235901Z",
        "%Y年%m月%d日",
        "%m %d %Y",
        "10:30 am, %m/%d/%Y",
    ]
    days = [date(1980, 1, 1) + timedelta(days=step * 397) for step in range(60)]
    expected = {day.strftime(pattern): day for day in days for pattern in patterns}
    assert parse_free_form_dates(spark, expected) == expected


def test_free_form_dates_parse_valid_input_and_return_null_otherwise(spark):
    expected = {
        "25/12/23": date(2023, 12, 25),
        "Sept 1st, 2024": date(2024, 9, 1),
        "March 2024": date(2024, 3, 1),
        "2024 31 12": date(2024, 12, 31),
        "the twenty-first of May 2024": date(2024, 5, 21),
        **dict.fromkeys(
            ["March fifth, 2024", "5 March 2024 14h30", "5 March 2024 14.30"],
            date(2024, 3, 5),
        ),
        **dict.fromkeys(
            ["March umpteenth, 2024", "late March 2024", "thirty-second of May 2024"]
        ),
        **dict.fromkeys(
            [None, "", "--", "pending", "see note", "March 5", "1234", "2023-02-29"]
        ),
        **dict.fromkeys(
            ["31 of April, 2024", "29 Feb 23", "30/02/23", "maybe 5 2024", "12.50"]
        ),
    }
    assert parse_free_form_dates(spark, expected) == expected


def test_free_form_dates_are_a_superset_of_standard_dates(spark, sample_dir):
    standard_df = export_rows.normalize_dates(spark, sample_dir).dropna()
    free_form_df = export_rows.normalize_free_form_dates(spark, sample_dir)
    assert standard_df.exceptAll(free_form_df.select(*standard_df.columns)).isEmpty()
    assert not free_form_df.filter("read_as = 'free_form'").isEmpty()


def test_stripped_trims_only_unicode_whitespace(spark):
    assert_parses_as_expected(
        spark,
        stripped,
        {"\u3000\ta \n b \n": "a \n b", "  ": "", "\u200bx": "\u200bx", None: None},
    )


def test_title_case(spark):
    assert_parses_as_expected(
        spark,
        title_case,
        {text: text.title() for text in ["kid's 2go", "FAST-food", "santé", ""]},
    )


def test_delimiter_priority_ignores_quoted_text(spark):
    assert_parses_as_expected(
        spark,
        detect_delimiter,
        {"a;b,c": ";", '"a;b",c': ",", "a|b\tc": "\t", "a|b": "|", "a": ","},
    )


@examples(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from(DELIMITERS),
    st.lists(
        st.lists(st.text('aD ";,\t|\\é', max_size=5), min_size=1, max_size=5),
        min_size=20,
    ),
)
def test_split_line_round_trips_csv_writer_output(spark, delimiter, rows):
    def to_csv_line(cells):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerow(cells)
        return buffer.getvalue().removesuffix("\n")

    assert_parses_as_expected(
        spark,
        lambda line: split_line(line, lit(delimiter)),
        {to_csv_line(row): row for row in rows},
    )


def test_split_line_keeps_very_long_quoted_cell_intact(spark):
    line = '"{}",end'.format('a,""' * 100_000)
    assert_parses_as_expected(
        spark, lambda text: split_line(text, lit(",")), {line: ['a,"' * 100_000, "end"]}
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (MerchantRule.FIRST_WORD, {"Las Vegas": "Las", "": "Unknown"}),
        (
            MerchantRule.FIRST_TWO_WORDS,
            {"bus  ticket home": "bus ticket", "bus": "bus"},
        ),
        (
            MerchantRule.UPPERCASE_WORDS,
            {"Q&Z 24-7 at ÉCO": "Q&Z ÉCO", "A small shop": "A"},
        ),
        (
            MerchantRule.BEFORE_SEPARATOR,
            {"Big Shop [12]": "Big Shop", "(ref) Shop": "(ref)"},
        ),
    ],
)
def test_merchant_rules(spark, rule, expected):
    assert_parses_as_expected(
        spark, lambda text: fields.extract_merchant(text, rule), expected
    )


def test_suggested_and_builtin_categories_differ_for_supermarket(spark):
    assert_parses_as_expected(
        spark, fields.suggested_category, {"supermarket": "Shopping", "rent": None}
    )
    expected = {
        "supermarket": "Groceries",
        "las vegas": "Transportation",
        "rent": "Other",
    }
    assert_parses_as_expected(spark, fields.builtin_category, expected)


def test_money_format(spark):
    expected = {"1234.565": "$1,234.57", "-5": "-$5.00", "-0.001": "$0.00", None: "n/a"}
    assert_parses_as_expected(
        spark, lambda text: formats.money(text.cast("double")), expected
    )
