"""Tests for delimiter detection over all rows, using synthetic files with misleading headers."""

from random import Random
from ledgerloom.operators.layouts import data_rows
from ledgerloom.queries.imports import import_with_delimiter_detection
from ledgerloom.sources.export_folder import Dialect, read_export_folder, upload_id
from tests.builders import make_lines_df, rows_of

DELIMITERS = ";,\t|"


def reference_detect_delimiter(lines):
    header, *rows = (line for line in lines if line.strip(" "))
    header = header.removeprefix("\ufeff")

    def count_fields(line, delimiter):
        return 1 + sum(segment.count(delimiter) for segment in line.split('"')[::2])

    def count_matching_rows(delimiter):
        return sum(
            count_fields(row, delimiter) == count_fields(header, delimiter)
            for row in rows
        )

    candidates = [delimiter for delimiter in DELIMITERS if delimiter in header] or [","]
    best = max(
        candidates,
        key=lambda delimiter: (count_matching_rows(delimiter) + 1)
        * header.count(delimiter),
    )
    long_row_count = sum(
        count_fields(row, best) > count_fields(header, best) for row in rows
    )
    return (
        best,
        candidates[0],
        header.split(best),
        len(rows),
        count_matching_rows(best),
        long_row_count,
    )


def test_imports_files_with_detected_delimiter(spark, tmp_path):
    lines_df = make_lines_df(
        spark,
        [
            "date,memo; notes,amount",
            "2024-01-05,Tea; green,4.5",
            '2024-01-06,"cut off,2',
        ],
        ["date|memo, long|amount", "2024-02-01|Rent, flat|900"],
        ["memo"],
    )
    delimiters_df = import_with_delimiter_detection(lines_df, str(tmp_path))
    assert rows_of(
        delimiters_df, "file_id", "delimiter", "header_delimiter", "data_rows"
    ) == [(0, ",", ";", 2), (1, "|", ",", 1), (2, ",", ",", 0)]
    ledger_df = spark.read.json(str(tmp_path / "ledger")).withColumn(
        "file_id", upload_id()
    )
    assert rows_of(ledger_df, "file_id", "date", "description", "amount") == [
        (0, "2024-01-05", "Tea; green", 4.5),
        (0, "2024-01-06", '"cut off', 2),
        (1, "2024-02-01", "Rent, flat", 900),
    ]


def test_multiline_records_are_parsed_with_delimiter_detected_from_whole_records(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('day,memo;note,sum\n1,"two\nlines",3\n4,plain,6\n')
    # Scoring physical lines instead of records would pick the semicolon for this file.
    memo = "list:\n" + "tea;2\n" * 9
    (tmp_path / "b.csv").write_text(f'day,memo;note,sum\n1,"{memo}",3\n')
    records_df = read_export_folder(
        spark, str(tmp_path), Dialect(weigh_delimiters=True)
    )
    assert rows_of(data_rows(records_df), "file_id", "row_no", "cells") == [
        ("a.csv", 0, ["1", "two\nlines", "3"]),
        ("a.csv", 1, ["4", "plain", "6"]),
        ("b.csv", 0, ["1", memo, "3"]),
    ]
