"""Test merging an account's overlapping uploads against hand-computed results."""

from ledgerloom.queries.imports import uploads_to_account_reports
from tests.builders import make_line_rows, rows_of, write_tables

UPLOADS = {
    9: [
        "Date,Memo,Amount",
        "2024-01-05,Tea,-4",
        "2024-01-20,Rent,-900",
        "soon,Gift,-5",
    ],
    10: [
        "Day;Note;Debit;Credit",
        "05/01/2024; Tea ;4;",
        "05/01/2024;Tea;4,00;",
        "20/01/2024;Rent;$900;",
        "20/01/2024;Rent;;900",
        *(f"{day}/02/2024;Bus;3;" for day in (13, 14, 15)),
    ],
    11: ["Date,Memo,Amount", "2024-01-05,Tea,-4"],
    12: ["Date,Memo,Amount"],
    99: ["Date,Memo,Amount", "2024-01-05,Not listed,1"],
}
ACCOUNT_BY_FILE_ID = {9: 1, 10: 1, 11: 2, 12: 3, 13: 3}


def test_deduplicates_overlapping_uploads_and_reports_row_outcomes(spark, tmp_path):
    files = [
        {"file_id": file_id, "account_id": account}
        for file_id, account in ACCOUNT_BY_FILE_ID.items()
    ]
    tables = {
        "statement_files": files,
        "statement_lines": make_line_rows(UPLOADS, step=40_000),
    }
    data_dir = write_tables(tmp_path, tables)
    result_df = uploads_to_account_reports(spark, data_dir, str(tmp_path / "out"))
    assert rows_of(result_df) == [
        (1, 2, 7, 2, 1, 917, 900, 1, "Decreasing"),
        (2, 1, 1, 0, 0, 4, 0, 0, None),
        (3, 2, 0, 0, 0, 0, 0, 0, None),
    ]

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    assert rows_of(
        read_output("rows").filter("outcome != 'kept'"), "file_id", "row_no", "reason"
    ) == [(9, 0, "in_another_upload"), (9, 2, "bad_date"), (10, 2, "in_another_upload")]
    assert rows_of(
        read_output("files").filter("status != 'done'"), "file_id", "status", "reason"
    ) == [(12, "empty", None), (13, "unreadable", "no_header")]
    assert (
        read_output("charts")
        .filter("account_id = 1")
        .select("chart")
        .distinct()
        .count()
        == 4
    )
