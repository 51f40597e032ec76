"""Tests for the ledger's XML round trip. Edge-case strings and malformed files are synthetic."""

from datetime import date
from xml.etree import ElementTree

import pytest

from ledgerloom.errors import ReconciliationError
from ledgerloom.plans import xml_exchange
from ledgerloom.schemas import FIELDS
from ledgerloom.sources.xml_statements import write_statements
from tests.builders import make_ledger_df, rows_of

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\t",
    " a\r\nb\rc\n ",
    "<a b='c'>&amp;\"]]></statement><!--",
    "null",
    "007",
    "\x7f\x85\u2028\ufeff\ufffd 水 😀 \U0010ffff",
    "long & " * 150_000,
]
INVALID_XML_STRINGS = ["\x00", "a\x0bb", "\x1f", "\ufffe", "\uffff"]


def parse_xml_statements(directory):
    roots = (ElementTree.parse(path).getroot() for path in directory.glob("*.xml"))
    return [statement for root in roots for statement in root]


def description_of(entry):
    return entry.get("description") and "".join(
        chunk.get("description") for chunk in entry.iter()
    )


def test_round_trip_preserves_values_and_matches_elementtree(spark, tmp_path):
    rows = [
        {"description": text, "txn_type": text and text[:9]}
        for text in EDGE_CASE_STRINGS
    ]
    rows += [{"category": text, "txn_date": None} for text in INVALID_XML_STRINGS]
    rows += [
        dict.fromkeys(FIELDS),
        {"amount": None},
        {
            "amount": "-99999999999999.9999",
            "txn_date": date(9999, 12, 31),
            "import_id": 2,
        },
    ]
    xml_exchange.round_trip_statements(
        make_ledger_df(spark, [{"account_id": 9}]), str(tmp_path)
    )
    ledger_df = make_ledger_df(spark, rows)
    result_df = xml_exchange.round_trip_statements(ledger_df, str(tmp_path))

    assert rows_of(result_df, "txn_id", *FIELDS) == rows_of(
        ledger_df, "txn_id", *FIELDS
    )
    assert [row[1:] for row in rows_of(result_df, "txn_id", "entry_no", "problem")] == [
        *((entry_no, None) for entry_no in range(len(EDGE_CASE_STRINGS))),
        *[(None, "bad_text")] * len(INVALID_XML_STRINGS),
        (len(EDGE_CASE_STRINGS), "bad_date"),
        (len(EDGE_CASE_STRINGS) + 1, "bad_amount"),
        (0, None),
    ]
    _, longest_statement = sorted(
        parse_xml_statements(tmp_path / "statements"), key=len
    )
    assert list(map(description_of, longest_statement)) == [
        *EDGE_CASE_STRINGS,
        None,
        "purchase",
    ]


def test_large_statement_is_paginated_in_order(spark, tmp_path):
    ids = range(-90_000, 90_000, 100)
    ledger_df = make_ledger_df(spark, ({"txn_id": txn_id} for txn_id in reversed(ids)))
    write_statements(ledger_df, str(tmp_path), entries_per_page=500)
    pages = sorted(
        parse_xml_statements(tmp_path), key=lambda page: int(page.get("page"))
    )
    assert list(map(len, pages)) == [500, 500, 500, 300]
    entries = [entry for page in pages for entry in page]
    assert [(int(e.get("entry_no")), int(e.get("txn_id"))) for e in entries] == list(
        enumerate(ids)
    )


def test_invalid_records_and_malformed_files_do_not_affect_valid_records(
    spark, tmp_path
):
    def make_statement(*entries):
        template = '<transaction txn_id="{}" date="{}" amount="{}"/>'
        transactions_xml = "".join(template.format(*entry) for entry in entries)
        return f'<statement account_id="1" import_id="1">{transactions_xml}</statement>'

    mixed_xml = make_statement(
        (1, "2024-02-30", "1"), (2, "2024-01-05", "12,50"), (3, "2024-01-05", "2")
    )
    files = {
        "sound.xml": f"<statements>{mixed_xml}{make_statement()}</statements>",
        "cut.xml": f"<statements>{make_statement((4, '2024-01-05', '3'))}{mixed_xml[:-70]}",
        "crossed.xml": f"<statements>{mixed_xml.replace('/>', '>', 1)}</statements>",
        "unclosed.xml": f"<statements>{make_statement((5, '2024-01-05', '3'))}",
        "text.xml": "date,amount",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    result_df = xml_exchange.import_statements(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).rows
    assert rows_of(
        result_df.filter("txn_id > 0"), "txn_id", "outcome", "problem", "as_written"
    ) == [
        (1, "quarantined", "bad_date", "2024-02-30"),
        (2, "quarantined", "bad_amount", "12,50"),
        *((txn_id, "accepted", None, None) for txn_id in (3, 4, 5)),
    ]
    parse_errors = dict(
        spark.read.parquet(str(tmp_path / "out" / "malformed")).collect()
    )
    assert (
        set(parse_errors) == set(files) - {"sound.xml"}
        and "mismatched tag" in parse_errors["crossed.xml"]
    )


def test_round_trip_raises_reconciliation_error_when_value_changes(
    spark, tmp_path, monkeypatch
):
    def write_trimmed_statements(df, output_dir):
        write_statements(df.replace(" padded ", "padded"), output_dir)

    monkeypatch.setattr(xml_exchange, "write_statements", write_trimmed_statements)
    ledger_df = make_ledger_df(spark, [{"merchant": " padded "}])
    with pytest.raises(ReconciliationError):
        xml_exchange.round_trip_statements(ledger_df, str(tmp_path))
