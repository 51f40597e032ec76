"""Tests for parsing fixed-width (space-aligned) columns. The bank statements are synthetic."""

from random import Random
from ledgerloom.operators.layouts import data_rows
from ledgerloom.sources.export_folder import Dialect, load_exports, read_export_folder
from tests.builders import day, money, rows_of

FIXED_WIDTH_LINES = [
    "\ufeffDate        Description          Amount",
    "2024-01-05  Tea, green             4.50",
    "",
    "2024-01-06  Rent              112900.00",
    '2024-01-07  Nails,"5  inch         0.25',
]


def random_table(rng):
    """Return random rows and their fixed-width lines: a header, then left- or right-aligned cells."""

    def random_phrase(max_words):
        words = ["a", "éé", "😀bc", "12.50", 'x"']
        return " ".join(rng.choices(words, k=rng.randint(1, max_words)))

    column_indices = range(rng.randint(2, 5))
    header = [random_phrase(2) for _ in column_indices]
    rows = [
        [
            random_phrase(4) if i < 2 or rng.random() < 0.6 else ""
            for i in column_indices
        ]
        for _ in range(rng.randint(1, 6))
    ]
    padded_columns = []
    for cells in zip(header, *rows):
        pad, width = rng.choice([str.ljust, str.rjust]), max(map(len, cells))
        padded_columns.append([pad(cell, width) for cell in cells])
    return rows, ["  ".join(cells) for cells in zip(*padded_columns)]


def test_reads_folder_with_misaligned_fixed_width_and_delimited_files(spark, tmp_path):
    files = {
        "narrow.txt": ["Date       Memo", "5 Jan 2024 Tea"],
        "one column.txt": ["Some  notes", "nothing", "to be cut", "anywhere"],
        "padded.csv": ["day,  memo,   sum", '1,"two\nlines",3', "2,    plain,  4"],
        "unruly.txt": [
            "Day  Memo     Sum",
            *["1    POS 1 a    5"] * 3,
            "2    A_much_longer_memo  123456",
            "End_of_the_statement",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    records_df = read_export_folder(spark, str(tmp_path), Dialect(aligned=True))
    rows_by_file = {}
    for name, _, cells in rows_of(data_rows(records_df), "file_id", "row_no", "cells"):
        rows_by_file.setdefault(name, []).append(cells)
    assert rows_by_file == {
        "narrow.txt": [["5 Jan 2024", "Tea"]],
        "one column.txt": [["nothing"], ["to be cut"], ["anywhere"]],
        "padded.csv": [["1", "two\nlines", "3"], ["2", "    plain", "  4"]],
        "unruly.txt": [
            *[["1", "POS 1 a", "5"]] * 3,
            ["2", "A_much_longer_memo", "123456"],
            ["End_of_the_statement", None, None],
        ],
    }


def test_detects_fixed_width_table_between_preamble_and_footer(spark, tmp_path):
    header, *rows = (line.lstrip("\ufeff") for line in FIXED_WIDTH_LINES)
    preamble = [
        "Some Bank, Main Street",
        "Account:  Checking",
        "From:  2024-01-01  To:  today",
    ]
    footer = [
        header,
        "Total                         112904.75",
        "Thank_you_for_your_custom",
    ]
    (tmp_path / "a.txt").write_text("\n".join([*preamble, header, *rows, *footer]))
    delimited = [
        "Account:  Checking",
        "day;memo;sum",
        "1;Herbal tea;4",
        "2;Tinned soup;3",
    ]
    (tmp_path / "b.csv").write_text("\n".join(delimited))
    exports = load_exports(
        spark, str(tmp_path), Dialect(strip_framing=True, aligned=True)
    )
    assert rows_of(data_rows(exports.records), "file_id", "cells") == [
        ("a.txt", ["2024-01-05", "Tea, green", "4.50"]),
        ("a.txt", ["2024-01-06", "Rent", "112900.00"]),
        ("a.txt", ["2024-01-07", 'Nails,"5  inch', "0.25"]),
        ("b.csv", ["1", "Herbal tea", "4"]),
        ("b.csv", ["2", "Tinned soup", "3"]),
    ]
    assert rows_of(exports.framing.groupBy("role").count()) == [
        ("preamble", 4),
        ("repeated_header", 1),
        ("summary", 1),
        ("trailer", 1),
    ]
