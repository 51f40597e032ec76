"""Tests that report and chart templates render the same output as Spark's format_string."""

import pytest
from pyspark.sql.functions import col, format_string, length, lit

from ledgerloom.functions import formats
from tests.builders import evaluate


@pytest.mark.parametrize(
    "template", ["$0 %s (%d) %.1f", "%3$.1f%1$s, %2$d and %1$s", "none"]
)
def test_rendered_template_matches_format_string(spark, template):
    values = col("cell"), length("cell") * -1000, lit(2.25)
    cells = ["Café %s", "", None]
    assert evaluate(spark, formats.filled(template, *values), cells) == evaluate(
        spark, format_string(template, *values), cells
    )


def test_to_single_line_normalizes_whitespace_and_empty_strings(spark):
    expected = {
        "a b": "a b",
        "a  b": "a b",
        " a": "a",
        "a\n": "a",
        "": "(blank)",
        None: None,
    }
    assert (
        evaluate(spark, formats.to_single_line(col("cell")), list(expected)) == expected
    )
