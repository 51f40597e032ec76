"""Tests for reading records from export folders. All files, including corrupt ones, are synthetic."""

import bz2
import csv
import gzip
import io
import re
import zlib
from random import Random

import pyarrow as pa
import pytest

from ledgerloom.errors import InvalidDirectoryError
from ledgerloom.operators.layouts import data_rows
from ledgerloom.plans.statements import statements_to_reports
from ledgerloom.queries import imports
from ledgerloom.sources import export_folder
from ledgerloom.sources.export_folder import load_exports, write_export_folder
from ledgerloom.sources.filesystem import create_marker
from ledgerloom.sources.store import Store
from ledgerloom.streaming.imports import IMPORTED_FILES, import_arriving_exports
from ledgerloom.vocabulary import NULL_TOKENS
from tests.builders import RUN_DATE, make_lines_df, rows_of
from tests.comparison import run_sql


def reference_parse_csv(text):
    """Return each data record's cells and line count using `csv`, or None on an unclosed quote."""
    text = text.lstrip(" \r\n") if re.match(r"[ \r\n]*\n\ufeff", text) else text
    header_match = re.search(
        r'(?:"[^"]*"|[^"\r\n])*[^ \r\n].*', re.sub('"[^"]*"', "q", text)
    )
    first_line = re.split("[\r\n]", header_match[0])[0] if header_match else ""
    delimiter = next(
        (candidate for candidate in ";,\t|" if candidate in first_line), ","
    )
    physical_lines = list(
        io.StringIO(text.removeprefix("\ufeff") + "\nend", newline="")
    )
    reader = csv.reader(physical_lines, delimiter=delimiter)
    records = []
    lines_read = 0
    for record in reader:
        if "".join(physical_lines[lines_read : reader.line_num]).strip(" \r\n"):
            records.append(record)
        lines_read = reader.line_num
    if records.pop() != ["end"]:
        return None
    column_count = len(records[0]) if records else 0
    return [
        (
            [
                None if cell in NULL_TOKENS else cell
                for cell in (record + [""] * column_count)[:column_count]
            ],
            1 + "".join(record).count("\n"),
        )
        for record in records[1:]
    ]


@pytest.fixture(autouse=True)
def long_cells():
    original_limit = csv.field_size_limit(1 << 30)
    yield
    csv.field_size_limit(original_limit)


def test_records_match_csv_reader_across_splits_and_volumes(spark, settings, tmp_path):
    rng = Random(2)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ";",
        "\n",
        "\n",
        "\r",
        "\r\n",
        "a",
        " ",
        "\\",
        "\u2028",
    ]
    texts = [
        rng.choice(["a,b,c\n", '\n"a\nb,c";d\r\n', '\ufeff"x\n""y""",z\r'])
        + "".join(rng.choices(tokens, k=rng.randint(0, 150)))
        for _ in range(30)
    ]
    texts.append(
        "item,n\n" + "\n".join(['5" nail,1', *(f"screw,{n}" for n in range(299))])
    )
    texts.append(
        'memo,n\n"' + "\n".join(f"\ufeffline, {n}" for n in range(150)) + '",1\nlast,2'
    )
    lines_df = make_lines_df(spark, *(text.split("\n") for text in texts))
    write_export_folder(lines_df, str(tmp_path), lines_per_volume=20)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(split_conf):
        exports = load_exports(spark, str(tmp_path))

    expected = {
        f"{index}.csv": reference_parse_csv(text) for index, text in enumerate(texts)
    }
    assert [len(expected[name]) for name in ("30.csv", "31.csv")] == [300, 2]
    assert rows_of(data_rows(exports.records), "file_id", "row_no", "cells") == [
        (name, row_no, cells)
        for name in sorted(expected)
        for row_no, (cells, _) in enumerate(expected[name] or ())
    ]
    expected_rejections = sorted(
        (name, "unclosed_quote") for name in expected if expected[name] is None
    )
    assert expected_rejections and rows_of(exports.refused) == expected_rejections


def test_reads_and_imports_multiline_records_from_sample_exports(
    spark, sample_dir, tmp_path
):
    _, files = run_sql(
        "SELECT file_id, string_agg(line_text, chr(10) ORDER BY line_no) FROM multiline_lines "
        "GROUP BY 1 ORDER BY 1",
        sample_dir,
    )
    expected = [
        (file_id, row_no, *record)
        for file_id, text in files
        for row_no, record in enumerate(reference_parse_csv(text) or ())
    ]
    assert (
        rows_of(imports.read_multiline_records(spark, sample_dir, str(tmp_path)))
        == expected
    )
    assert spark.read.text(str(tmp_path / "ledger")).count() == len(expected)
    assert not spark.read.parquet(str(tmp_path / "refused")).isEmpty()


def test_decodes_cp1252_utf8_and_utf16(spark, tmp_path):
    text = "payee;note\r\nMüller;5 € “off”\rÆ;café\nplain;é"
    for encoding in ("cp1252", "utf-8"):
        (tmp_path / encoding).write_bytes(text.encode(encoding))
    for encoding in ("utf-16-be", "utf-16-le"):
        (tmp_path / encoding).write_bytes(f"\ufeff{text}".encode(encoding))
    exports = load_exports(spark, str(tmp_path))
    assert rows_of(data_rows(exports.records), "file_id", "row_no", "cells") == [
        (name, row_no, cells)
        for name in ("cp1252", "utf-16-be", "utf-16-le", "utf-8")
        for row_no, cells in enumerate(
            [["Müller", "5 € “off”"], ["Æ", "café"], ["plain", "é"]]
        )
    ]
    assert rows_of(exports.refused) == []


def test_utf16_is_split_only_at_line_endings_and_rejected_if_malformed(
    spark, settings, tmp_path
):
    rng = Random(5)
    # In UTF-16, each of the last nine characters contains an LF, CR or NUL byte.
    tokens = [*",,\n\n\ra", "\r\n", '"x\ny"', *"上ĊਅĀ😊\u0a0d\u0d0a\u0a0a\u0a00"]
    texts = ["a,上,c\r\n" + "".join(rng.choices(tokens, k=2_500))]
    texts += [f"a,b\n1,Ā{last_token}" for last_token in dict.fromkeys(tokens)]
    files, expected = {}, {}
    for index, text in enumerate([*texts, "h", ""]):
        for encoding in ("utf-16-be", "utf-16-le"):
            files[f"{index}.{encoding}"] = f"\ufeff{text}".encode(encoding)
            expected[f"{index}.{encoding}"] = reference_parse_csv(text)
    files["packed.gz"] = gzip.compress(files["0.utf-16-le"])
    expected["packed.gz"] = expected["0.utf-16-le"]
    malformed_files = {
        "half-a-pair": "\ufeffa,b\n1,2\n\ud83d,3\n".encode(
            "utf-16-be", "surrogatepass"
        ),
        "half-a-unit": "\ufeffa,b\n1,25".encode("utf-16-le")[:-1],
        "mark-midway": b"a,bc\n" + "\ufeff1,2\n".encode("utf-16-le") + b"\n",
    }
    for name, content in (files | malformed_files).items():
        (tmp_path / name).write_bytes(content)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "1201",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(split_conf):
        exports = load_exports(spark, str(tmp_path))

    assert rows_of(data_rows(exports.records), "file_id", "row_no", "cells") == [
        (name, row_no, cells)
        for name in sorted(expected)
        for row_no, (cells, _) in enumerate(expected[name])
    ]
    assert rows_of(exports.refused) == [
        (name, "unsupported_encoding") for name in malformed_files
    ]


LARGE_CSV_TEXT = "date,amount\n" + "".join(f"2024-01-05,{n}\n" for n in range(20_000))


def write_corrupted_file(spark, path):
    """Write a file with checksums, then change one digit mid-file to cause a checksum mismatch."""
    create_marker(spark, str(path), LARGE_CSV_TEXT)
    path.write_text(LARGE_CSV_TEXT.replace(",10000\n", ",10001\n"))


@pytest.fixture
def troubled_dir(spark, tmp_path):
    files = {
        "a.csv.gz": gzip.compress(b'date,note,amount\n2024-01-05,"two\nlines",1\n'),
        "b.csv.gz": b"date,amount\n2024-01-05,1\n",
        "c.csv.gz": gzip.compress(LARGE_CSV_TEXT.encode())[:-2_000],
        "d é.csv": b"",
        "e.csv": b'date,note\n2024-01-05,"cut',
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    write_corrupted_file(spark, tmp_path / "in" / "f[1].csv")
    return str(tmp_path / "in")


def test_bad_files_are_reported_without_failing_the_job(spark, troubled_dir, tmp_path):
    runs_df = statements_to_reports(
        spark, troubled_dir, str(tmp_path / "out"), RUN_DATE
    ).rows
    assert rows_of(runs_df, "file_id", "status", "transactions", "reason") == [
        ("a.csv.gz", "done", 1, None),
        ("b.csv.gz", "unreadable", 0, "damaged_archive"),
        ("c.csv.gz", "unreadable", 0, "damaged_archive"),
        ("d é.csv", "unreadable", 0, "no_header"),
        ("e.csv", "unreadable", 0, "unclosed_quote"),
        ("f[1].csv", "unreadable", 0, "read_error"),
    ]


def test_streaming_import_records_bad_and_empty_files(spark, troubled_dir, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    import_arriving_exports(troubled_dir, store, RUN_DATE).awaitTermination()
    assert rows_of(store.read(IMPORTED_FILES), "file_id", "rows", "reason") == [
        ("a.csv.gz", 1, None),
        ("b.csv.gz", 0, "damaged_archive"),
        ("c.csv.gz", 0, "damaged_archive"),
        ("d é.csv", 0, None),
        ("e.csv", 0, "unclosed_quote"),
        ("f[1].csv", 0, "read_error"),
    ]


def test_transient_volume_read_error_is_retried_without_data_loss(
    spark, tmp_path, monkeypatch
):
    volume_path = tmp_path / "_volumes" / "a.csv" / "1"
    (tmp_path / "a.csv").write_text("\ufeffdate,amount")
    write_corrupted_file(spark, volume_path)
    original_scan = export_folder._scan
    rejections = []

    def scan_and_repair(*args):
        scan_result = original_scan(*args)
        rejections.append(rows_of(scan_result.refused))
        volume_path.write_text(LARGE_CSV_TEXT)
        return scan_result

    monkeypatch.setattr(export_folder, "_scan", scan_and_repair)
    assert load_exports(spark, str(tmp_path)).records.count() == 20_002
    assert rejections == [[("a.csv", "read_error")], []]


def test_too_many_read_errors_fail_the_job(spark, tmp_path, monkeypatch):
    write_corrupted_file(spark, tmp_path / "a.csv")
    monkeypatch.setattr(export_folder, "MAX_FILES_PER_BATCH", 0)
    with pytest.raises(InvalidDirectoryError, match="cannot be read"):
        load_exports(spark, str(tmp_path))


def test_reads_valid_archives_and_rejects_truncated_ones_for_every_codec(
    spark, tmp_path
):
    text = f"\ufeff{LARGE_CSV_TEXT}{'long' * 200_000}"
    archives = {
        "bz2": bz2.compress(text.encode()),
        "deflate": zlib.compress(text.encode()),
        "gz": gzip.compress(text[:99].encode()) + gzip.compress(text[99:].encode()),
        "zst": pa.compress(text.encode(), "zstd", asbytes=True),
    }
    for codec in ("lz4", "snappy"):
        lines_df = spark.createDataFrame(pa.table({"line": text.split("\n")})).coalesce(
            1
        )
        lines_df.write.text(str(tmp_path / codec), compression=codec)
        archives[codec] = next((tmp_path / codec).glob("part-*")).read_bytes()
    (tmp_path / "in").mkdir()
    for extension, content in archives.items():
        (tmp_path / "in" / f"sound.{extension}").write_bytes(content)
        (tmp_path / "in" / f"cut.{extension}").write_bytes(
            content[: len(content) * 2 // 3]
        )
    exports = load_exports(spark, str(tmp_path / "in"))
    extensions = sorted(archives)
    assert rows_of(exports.refused) == [
        (f"cut.{extension}", "damaged_archive") for extension in extensions
    ]
    assert rows_of(exports.records.groupBy("file_id").count()) == [
        (f"sound.{extension}", 20_002) for extension in extensions
    ]
