"""Tests for importing statement exports into ledgers. All statement data is synthetic."""

import json
from datetime import date, datetime

import pytest

from ledgerloom.__main__ import main
from ledgerloom.operators import import_requests
from ledgerloom.operators.layouts import data_rows, headers
from ledgerloom.plans import reports, statements
from ledgerloom.sources.export_folder import read_export_folder, write_export_folder
from tests.builders import RUN_DATE, make_lines_df, money, rows_of, make_table_df

TYPE_BEFORE_CATEGORY_LINES = [
    "date;type;category;amount;note",
    "2024-01-05;Expense;Fun;15.00;NETFLIX monthly plan",
    "2024-01-06;Income;Salary;2500.00;ACME CORP payroll",
    "2024-01-07;transfer;Food;4.50;corner cafe",
]
DEBIT_AND_CREDIT_LINES = [
    "Date,Description,Debit,Credit",
    "01/05/2024,Corner Cafe - Main St,4.50,",
    "01/06/2024,Payroll (January),,2500.00",
    "01/07/2024,City supermarket,60.00,",
    "01/08/2024,7-Eleven fuel,30.00,",
]
NO_KEYWORD_LINES = [
    "text\tposted\teur",
    "bus ticket home\t2024-03-01\t2.80",
    "water bill due\t2024-03-02\t31.00",
]


@pytest.fixture
def mixed_lines(spark):
    return make_lines_df(
        spark, TYPE_BEFORE_CATEGORY_LINES, DEBIT_AND_CREDIT_LINES, NO_KEYWORD_LINES
    )


def column(ledger_rows, name):
    return [
        row[name]
        for row in sorted(ledger_rows, key=lambda row: (row.file_id, row.row_no))
    ]


def test_row_ranges_are_inclusive_and_clipped(spark):
    rows_df = data_rows(make_lines_df(spark, ["n", "0", "1", "2", "3", "4"]))
    ranges = [(1, 3), (2, -1), (4, 99), (3, 1)]
    assert [
        import_requests.filter_row_range(rows_df, *bounds).count() for bounds in ranges
    ] == [3, 3, 1, 0]
    with pytest.raises(ValueError, match="negative"):
        import_requests.filter_row_range(rows_df, 0, -2)


def make_import_requests(spark, *ranges):
    return make_table_df(
        spark,
        "import_requests",
        (
            {
                "request_id": request_id,
                "file_id": file_id,
                "start_row": start,
                "end_row": end,
                "requested_at": datetime(2024, 1, 1),
            }
            for request_id, file_id, start, end in ranges
        ),
    )


def test_row_ranges_spanning_multiple_buckets(spark):
    lines_df = make_lines_df(spark, ["amount", *map(str, range(40_000))])
    requests_df = make_import_requests(
        spark, (1, 0, 100, 16_500), (2, 0, 16_400, 33_000), (3, 0, 33_001, 33_010)
    )
    assert rows_of(
        import_requests.row_range_coverage(requests_df, lines_df).drop("file_id")
    ) == [
        (0, 99, 0),
        (100, 16_399, 1),
        (16_400, 16_500, 2),
        (16_501, 33_010, 1),
        (33_011, 39_999, 0),
    ]
    validated_df = import_requests.validate_requests(requests_df, headers(lines_df))
    imported_df = import_requests.get_requested_rows(validated_df, lines_df, RUN_DATE)
    counts_df = imported_df.groupBy(
        "request_id", imported_df.amount == imported_df.row_no
    ).count()
    assert rows_of(counts_df) == [(1, True, 16_401), (2, True, 16_601), (3, True, 10)]


def test_preserves_row_order_across_splits_and_volumes(spark, settings, tmp_path):
    lines = [
        "",
        "n",
        *(line for n in range(3000) for line in ([str(n)] if n % 7 else [" ", str(n)])),
    ]
    folder = str(tmp_path / "50% of é+x")
    assert (
        write_export_folder(make_lines_df(spark, lines), folder, lines_per_volume=300)
        == 1
    )
    with settings({"spark.sql.files.maxPartitionBytes": "700"}):
        rows = rows_of(
            data_rows(read_export_folder(spark, folder)), "file_id", "row_no", "cells"
        )
    assert rows == [("0.csv", n, [str(n)]) for n in range(3000)]


@pytest.fixture
def export_dir(tmp_path):
    files = {
        "relevé 50%+1.csv": "\ufeff" + "\r\n".join(TYPE_BEFORE_CATEGORY_LINES),
        "2024/january.CSV": "\n".join(DEBIT_AND_CREDIT_LINES) + "\n",
        "header only.txt": "date,amount\n",
        "blank.csv": "\n  \n",
        "nothing.csv": "",
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    # Synthetic binary content. The first file has a UTF-16 BOM but is not valid UTF-16.
    (tmp_path / "in" / "broken.csv").write_bytes(b'\xff\xfe\x00\xd8a,\n\x80",\x00\n')
    (tmp_path / "in" / "garbled.csv").write_bytes(b'\xfe\x00"a,\n\x80",\x00\n')
    return tmp_path / "in"


def test_pipeline_rerun_after_failure_produces_expected_outputs(
    spark, export_dir, tmp_path, monkeypatch
):
    args = (spark, str(export_dir), str(tmp_path / "out"), RUN_DATE)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(reports, "findings", lambda *_: 1 / 0)
        statements.statements_to_reports(*args)

    runs_df = statements.statements_to_reports(*args).rows
    assert rows_of(
        runs_df, "file_id", "status", "transactions", "total", "top_category"
    ) == [
        ("2024/january.CSV", "done", 4, money("2594.5"), "Other"),
        ("blank.csv", "unreadable", 0, 0, None),
        ("broken.csv", "unreadable", 0, 0, None),
        ("garbled.csv", "done", 1, 0, "Other"),
        ("header only.txt", "empty", 0, 0, None),
        ("nothing.csv", "unreadable", 0, 0, None),
        ("relevé 50%+1.csv", "done", 3, money("2519.5"), "Income"),
    ]
    assert spark.read.text(str(tmp_path / "out/ledger")).count() == 8
    assert len(list(tmp_path.glob("out/charts/chart=*"))) == 4


def test_cli_writes_reports_with_charts(spark, export_dir, tmp_path, capsys):
    main([str(export_dir), str(tmp_path / "out"), "--strict"])
    assert capsys.readouterr().out.splitlines() == [
        "done: 2",
        "empty: 2",
        "unreadable: 3",
    ]
    (report_dir,) = tmp_path.glob("out/reports/*/2024/january.CSV")
    assert "- **Total Expenses**: $94.50" in (report_dir / "report.md").read_text()
    assert len(list(report_dir.glob("*.svg"))) == 4


@pytest.mark.parametrize(
    ("source", "target", "complaint"),
    [
        ("nowhere", "out", "is no folder"),
        ("in", "in/../in/out", "would be read as exports"),
    ],
)
def test_cli_rejects_invalid_directories(
    spark, export_dir, capsys, source, target, complaint
):
    with pytest.raises(SystemExit):
        main([str(export_dir.parent / source), str(export_dir.parent / target)])
    assert complaint in capsys.readouterr().err
