"""Tests for reading, merging and writing OFX downloads. All test data is synthetic."""

import gzip
from datetime import date, datetime
from random import Random
from xml.etree import ElementTree

from ledgerloom.plans.ofx_exchange import round_trip_ofx, import_downloads
from ledgerloom.sources.ofx import read_ofx_files
from tests.builders import day, make_ledger_df, money, rows_of, make_table_df


def entry(entry_id, amount="-1", posted="20240105", kind="DEBIT", rest=""):
    return (
        f"<STMTTRN>\r\n<TRNTYPE>{kind}\r\n<DTPOSTED>{posted}\r\n<TRNAMT>{amount}\r\n"
        f"<FITID>{entry_id}\r\n{rest}</STMTTRN>\r\n"
    )


def make_correction_entry(entry_id, of, amount, action="REPLACE"):
    return entry(entry_id, amount, rest=f"<CORRECTFITID>{of}<CORRECTACTION>{action}")


def make_ofx_statement(*entries, account="7", bank="1", end="20240201"):
    return (
        f"OFXHEADER:100\r\n\r\n<OFX><STMTRS><BANKACCTFROM><BANKID>{bank}<ACCTID>{account}"
        f"</BANKACCTFROM><BANKTRANLIST><DTEND>{end}\r\n{''.join(entries)}</BANKTRANLIST>"
        "</STMTRS></OFX>"
    )


def test_parses_bank_value_formats_and_rejects_malformed_files(spark, tmp_path):
    destination_account = "<BANKACCTTO><BANKID>2<ACCTID>99</BANKACCTTO>"
    escaped_fields = (
        "<NAME> B&Q &amp;lt; &#233;&#x1F60A;&#xD800; <MEMO><![CDATA[a <b> &amp;]]> c"
    )
    well_formed_ofx = make_ofx_statement(
        entry("a", "-12,5", "20240105235959.000[-8:PST]", "POS", "<NAME>Müller €"),
        entry("b", "+.5", kind="XFER", rest=destination_account),
        entry("c", "3", kind="int", rest=escaped_fields),
        entry("d", posted="20240230"),
        entry("e", "$4", kind="OTHER"),
        entry(""),
        end="202401312230[-5.5:X]",
    )
    files = {
        "sound.qfx": well_formed_ofx.encode("cp1252"),
        "nameless.ofx.gz": gzip.compress(
            make_ofx_statement(entry("n"), account="").encode()
        ),
        "no-entries.ofx": make_ofx_statement().encode(),
        "cut-between.ofx": well_formed_ofx[
            : well_formed_ofx.index("</BANKTRANLIST>")
        ].encode(),
        "cut-within.ofx": make_ofx_statement(
            entry("a").replace("</STMTTRN>", ""), entry("b")
        ).encode(),
        "empty.ofx": b"",
        "table.csv": b"date,amount\n2024-01-05,1\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    downloads = read_ofx_files(spark, str(tmp_path))

    txn_date = date(2024, 1, 5)
    fields = ("txn_date", "amount", "txn_type", "merchant", "description")
    assert rows_of(downloads.entries, "entry_id", *fields, "problem") == [
        (None, txn_date, -1, "expense", None, None, "no_id"),
        ("a", txn_date, -12.5, "expense", "Müller €", None, None),
        ("b", txn_date, 0.5, "transfer", None, None, None),
        ("c", txn_date, 3, "income", "B&Q &lt; é😊&#xD800;", "a <b> &amp; c", None),
        ("d", None, -1, "expense", None, None, "bad_date"),
        ("e", txn_date, None, None, None, None, "bad_amount"),
        ("n", txn_date, -1, "expense", None, None, "no_account"),
    ]
    assert set(rows_of(downloads.entries, "file_id", "bank", "account", "as_of")) == {
        ("nameless.ofx.gz", "1", None, datetime(2024, 2, 1)),
        ("sound.qfx", "1", "7", datetime(2024, 2, 1, 4)),
    }
    assert rows_of(downloads.refused) == [
        ("cut-between.ofx", "cut_off"),
        ("cut-within.ofx", "cut_off"),
        ("empty.ofx", "not_ofx"),
        ("table.csv", "not_ofx"),
    ]


def test_multi_split_read_matches_source_xml(spark, settings, tmp_path):
    rng = Random(1)
    root = ElementTree.Element("OFX")
    expected = []

    def add_element(parent, tag, **children):
        element = ElementTree.SubElement(parent, tag)
        for name, value in children.items():
            ElementTree.SubElement(element, name).text = str(value)
        return element

    for account, num_entries in enumerate([3, 0, 0, 150, 1, 0, 40, 2]):
        statement = add_element(root, "CCSTMTRS")
        add_element(statement, "CCACCTFROM", ACCTID=account)
        txn_list = add_element(statement, "BANKTRANLIST", DTEND=20240201)
        for i in range(num_entries):
            memo = (
                "x"
                + "".join(rng.choices(["<STMTTRN>", "&", "\n", "é", " "], k=6))
                + "y"
            )
            add_element(
                txn_list, "STMTTRN", DTPOSTED=20240105, TRNAMT=i, FITID=i, MEMO=memo
            )
            expected.append((str(account), str(i), i, memo))
    ElementTree.ElementTree(root).write(
        tmp_path / "cards.ofx", "utf-8", xml_declaration=True
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "997",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(split_conf):
        entries_df = read_ofx_files(spark, str(tmp_path)).entries
    assert rows_of(
        entries_df, "account", "entry_id", "amount", "description"
    ) == sorted(expected)


def test_deduplicates_overlapping_downloads_and_applies_corrections(spark, tmp_path):
    files = {
        "january": make_ofx_statement(
            *(entry(entry_id) for entry_id in "abcde"), *[entry("hot")] * 500
        ),
        "february": make_ofx_statement(
            entry("a", "-2"),
            make_correction_entry("b2", of="b", amount="-3"),
            make_correction_entry("c2", of="c", amount="", action="DELETE"),
            make_correction_entry("d2", of="d", amount="-4"),
            make_correction_entry("9", of="e", amount="-9"),
            make_correction_entry("10", of="e", amount="-10"),
            end="20240301",
        ),
        "march": make_ofx_statement(
            entry("b"),
            entry("c"),
            make_correction_entry("d3", of="d2", amount="-5"),
            entry("a", "?"),
            end="20240401",
        ),
        "other-bank": make_ofx_statement(entry("c", "-6"), bank="2"),
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    _, ledger = import_downloads(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows_of(
        ledger.rows, "bank", "entry_id", "amount", "corrected", "entries"
    ) == [
        ("1", "10", -10, True, 3),
        ("1", "a", -2, False, 2),
        ("1", "b2", -3, True, 3),
        ("1", "d3", -5, True, 1),
        ("1", "hot", -1, False, 500),
        ("2", "c", -6, False, 1),
    ]


def test_round_trip_preserves_markup_and_long_texts(spark, tmp_path):
    texts = [
        "</STMTTRN></OFX><STMTTRN>",
        "<BANKACCTFROM><ACCTID>9",
        "&amp; &#65;",
        "a\r\nb\x00c",
    ]
    texts += ["<![CDATA[x]]>", "%s 100%", "é&<" * 40_000]
    ledger_df = make_ledger_df(
        spark, [*({"description": text} for text in texts), {"txn_date": None}]
    )
    result_df = round_trip_ofx(
        ledger_df, make_table_df(spark, "ledger_updates", []), str(tmp_path)
    )
    assert rows_of(
        result_df, "txn_id", "account_id", "txn_date", "amount", "description"
    ) == [(txn_id, 1, day(0), money(-10), text) for txn_id, text in enumerate(texts)]
    assert rows_of(spark.read.parquet(str(tmp_path / "withheld")), "entry_id") == [
        ("7",)
    ]
