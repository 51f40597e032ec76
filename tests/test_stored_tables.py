"""Test that stored tables stay consistent under failures, retries and out-of-order data."""

import json
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError

from ledgerloom.errors import InvalidDirectoryError
from ledgerloom.operators.ledger_files import parse_ledger_files
from ledgerloom.plans import (
    ledger_updates,
    ledger_upkeep,
    monthly_totals,
    saved_ledgers,
    uploads,
)
from ledgerloom.queries import upkeep
from ledgerloom.queries.defaults import REFRESH_CUTOFF
from ledgerloom.sources import store as store_module
from ledgerloom.sources.filesystem import iter_entry_names
from ledgerloom.sources.store import Store, Table
from ledgerloom.sources.tables import read_table
from ledgerloom.workspace import get_shared_folder
from tests.builders import make_ledger_df, make_lines_df, money, rows_of, make_table_df
from tests.comparison import assert_matches_sql

PRICES = Table("prices", "item string, price int", ("item",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@contextmanager
def stop_before_commit():
    with mock.patch.object(
        store_module, "create_marker", side_effect=OSError("stopped")
    ):
        with pytest.raises(OSError, match="stopped"):
            yield


def write_prices(store, label="unlabelled", **prices):
    with store.batch(label) as batch:
        batch.write(
            PRICES, store.spark.createDataFrame(list(prices.items()), PRICES.ddl)
        )


def test_uncommitted_batch_is_not_visible(store):
    assert store.read(PRICES).isEmpty()
    write_prices(store, "first: a/b.c", tea=1, jam=2)
    with stop_before_commit():
        write_prices(store, "second", tea=9, ham=9)
    write_prices(store, "third", jam=3)
    assert rows_of(store.read(PRICES), "item", "price") == [("jam", 3), ("tea", 1)]
    assert [store.has(label) for label in ("first: a/b.c", "second", "third")] == [
        True,
        False,
        True,
    ]


def test_second_concurrent_commit_fails(store):
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"), store.batch(
        "slow"
    ) as slow_batch:
        slow_batch.write(PRICES, store.spark.createDataFrame([("tea", 9)], PRICES.ddl))
        write_prices(store, "quick", tea=1)
    assert rows_of(store.read(PRICES), "item", "price") == [("tea", 1)]
    assert (store.batch_of("quick"), store.batch_of("slow")) == (0, None)


def test_compaction_preserves_rows_and_limits_batches_read(store, monkeypatch):
    def check_rows_and_get_batch_ids():
        current_df = store.read(PRICES)
        assert rows_of(current_df, "item", "price") == [
            ("ham", 2),
            ("jam", 0),
            ("tea", 3),
        ]
        return sorted(
            {int(path.split("/")[-2][:6]) for path in current_df.inputFiles()}
        )

    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    for prices in [{"tea": 0, "jam": 0}, {"tea": 1}, {"ham": 2}, {"tea": 3}]:
        write_prices(store, **prices)
    assert check_rows_and_get_batch_ids() == [0, 4]
    store.compact(PRICES)
    assert check_rows_and_get_batch_ids() == [5]


def test_lookup_pushes_key_ranges_down_to_scan(spark, store, settings, capsys):
    table = Table("numbers", "id bigint", ("id",), sorted_by="id")
    with store.batch() as batch:
        batch.write(table, spark.range(1000))
    matched_df = store.lookup(table, spark.range(1000).filter("id IN (3, 5, 900)"))
    assert rows_of(matched_df, "id") == [(3,), (5,), (900,)]
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        matched_df.explain()
    assert (
        "And(GreaterThanOrEqual(id,3),LessThanOrEqual(id,5))" in capsys.readouterr().out
    )
    assert store.lookup(table, spark.range(0)).isEmpty()


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    folder = tmp_path / "50% a,b"
    assert list(iter_entry_names(spark, str(folder))) == []
    folder.mkdir()
    assert list(iter_entry_names(spark, str(folder))) == []
    names = ["a,b", "x%20é y", "{c}"]
    for name in names:
        (folder / name).touch()
    for path in (f"{folder}/", f"file://{folder}"):
        assert sorted(iter_entry_names(spark, path)) == names


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
            "sparkContext.master": "yarn",
        }
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_merge_updates_is_atomic_idempotent_and_order_independent(
    spark, store, awkward_dir
):
    ledger_df, updates_df = (
        read_table(spark, awkward_dir, name) for name in ("ledger", "ledger_updates")
    )
    ledger_updates.load_ledger(ledger_df, store)
    with stop_before_commit():
        ledger_updates.merge_updates(updates_df, store)
    assert rows_of(
        ledger_updates.read_current_ledger(store).groupBy("origin").count()
    ) == [("kept", ledger_df.count())]

    for predicate in ("update_id >= 45", "update_id < 45", "true"):
        ledger_updates.merge_updates(updates_df.filter(predicate), store)
    assert_matches_sql(
        ledger_updates.read_current_ledger(store),
        upkeep.MERGE_LEDGER_UPDATES_SQL,
        awkward_dir,
    )


def test_monthly_totals_refresh_is_idempotent(spark, store, awkward_dir):
    ledger_df = read_table(spark, awkward_dir, "ledger")
    monthly_totals.refresh_monthly_totals(ledger_df, store, "first", REFRESH_CUTOFF)
    with stop_before_commit():
        monthly_totals.refresh_monthly_totals(ledger_df, store, "second")
    for _ in range(2):
        monthly_totals.refresh_monthly_totals(ledger_df, store, "second")
    refreshed_df = monthly_totals.monthly_totals(store, "second")
    assert_matches_sql(refreshed_df, upkeep.REFRESH_MONTHLY_TOTALS_SQL, awkward_dir)

    monthly_totals.refresh_monthly_totals(ledger_df, store, "third")
    rerun_df = monthly_totals.monthly_totals(store, "third")
    assert rows_of(rerun_df.drop("total_before", "status")) == rows_of(
        refreshed_df.drop("total_before", "status")
    )
    assert rows_of(rerun_df.select("status").distinct()) == [("unchanged",)]


def test_out_of_order_uploads_keep_latest_statement_version(spark, store):
    lines_df = make_lines_df(
        spark, ["h", "old"], ["h", "a", "b"], ["h", "a", "a", "c"], ["h", "other"]
    )
    files_df = make_table_df(
        spark,
        "statement_files",
        (
            {
                "file_id": n,
                "account_id": 1,
                "file_name": name,
                "received_at": datetime(2024, 1, 1 + n),
            }
            for n, name in enumerate(["may.csv", "may.csv", "may.csv", "june.csv"])
        ),
    )
    for predicate in ("file_id IN (2, 3)", "file_id IN (0, 1)", "file_id IN (1, 2)"):
        uploads.apply_uploads(files_df.filter(predicate), lines_df, store)
    assert rows_of(store.read(uploads.ROWS).groupBy("file_id").count()) == [
        (2, 3),
        (3, 1),
    ]
    assert rows_of(store.read(uploads.PREVIOUS_ROWS), "line_text") == [("a",), ("b",)]
    uploads.compact_rows(store)
    data_files = [
        path for path in store.read(uploads.ROWS).inputFiles() if "/rows/" in path
    ]
    assert spark.read.parquet(*data_files).count() == 4
    assert rows_of(uploads.statements(store)) == [
        (1, "june.csv", 3, 1, 1, 1, 0),
        (1, "may.csv", 2, 3, 3, 2, 1),
    ]
    assert rows_of(
        uploads.read_statement_rows(store), "file_name", "row_no", "line_text"
    ) == [
        ("june.csv", 0, "other"),
        ("may.csv", 0, "a"),
        ("may.csv", 1, "a"),
        ("may.csv", 2, "c"),
    ]


def test_export_overwrites_previous_output_and_keeps_null_fields(spark, tmp_path):
    ledger_upkeep.export_by_month(make_ledger_df(spark, [{}, {}]), str(tmp_path))
    undated_row = {
        "txn_date": None,
        "amount": "12345678901234.5678",
        "merchant": None,
        "category": "",
    }
    assert (
        ledger_upkeep.export_by_month(
            make_ledger_df(spark, [undated_row]), str(tmp_path)
        ).count
        == 1
    )
    (file,) = tmp_path.glob("ledger/*/*.json")
    assert file.parent.name == "folder_month=undated"
    assert json.loads(file.read_text(), parse_float=Decimal) == {
        "txn_id": 0,
        "account_id": 1,
        "date": None,
        "description": "purchase",
        "amount": money("12345678901234.5678"),
        "merchant": None,
        "category": "",
        "type": "expense",
    }


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "ledger").mkdir()
    (tmp_path / "ledger/taxes.txt").write_text("keep")
    with pytest.raises(InvalidDirectoryError, match="taxes.txt"):
        ledger_upkeep.export_by_month(make_ledger_df(spark, [{}]), str(tmp_path))
    assert (tmp_path / "ledger/taxes.txt").read_text() == "keep"


def test_deduplication_accounts_for_all_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    ledger_df = read_table(spark, awkward_dir, "ledger")
    deduplicated_df = ledger_upkeep.drop_reimported_rows(
        ledger_df, str(tmp_path / "once")
    ).select(*ledger_df.columns)
    dropped_df = spark.read.parquet(
        str(tmp_path / "once/ledger/outcome=dropped")
    ).select(*ledger_df.columns)
    assert rows_of(deduplicated_df.union(dropped_df)) == rows_of(ledger_df)
    assert (
        ledger_upkeep.drop_reimported_rows(
            deduplicated_df, str(tmp_path / "twice")
        ).count()
        == deduplicated_df.count()
    )


@pytest.fixture
def saved_files(spark):
    # Synthetic saved ledgers; the last one is intentionally truncated.
    bodies = [
        '[{"date": "2024-01-05", "description": "tea", "amount": 12345678901234.56785,'
        ' "merchant": "Cafe", "category": "Food"}]',
        '[{"date": "2024-01-05", "amount": 2, "merchant": "Cafe"}]',
        '[{"date": "2024-01-05", "amount": "2"}]',
        '[{"date": "2024-',
    ]
    return make_table_df(
        spark,
        "ledger_files",
        ({"ledger_file_id": n, "body": body} for n, body in enumerate(bodies)),
    )


def test_load_preserves_decimal_precision_and_reports_rejected_files(
    spark, saved_files, tmp_path
):
    result = saved_ledgers.load_ledger_files(saved_files, str(tmp_path))
    assert rows_of(result.rows, "amount") == [(money("12345678901234.5679"),)]
    assert rows_of(spark.read.parquet(str(tmp_path / "refused"))) == [
        (1, "incomplete", ["description", "category"]),
        (2, "incomplete", ["description", "merchant", "category"]),
        (3, "malformed", None),
    ]


def test_parser_allows_duplicate_keys_and_parses_exponents_exactly(spark):
    record_prefix = '"date": "2024-01-05", "description": "", "merchant": "", "category": "", "amount":'
    bodies = [
        '{"k": 1, "k": 2}',
        f'[{{{record_prefix} 1, "extra": {{"k": 1, "k": 2}}}}]',
        f"[{{{record_prefix} 123456789012345678e-4}}]",
        f"[{{{record_prefix} 1E14}}]",
    ]
    files = ({"ledger_file_id": n, "body": body} for n, body in enumerate(bodies))
    parsed_df = parse_ledger_files(make_table_df(spark, "ledger_files", files))
    assert rows_of(
        parsed_df, "ledger_file_id", "status", "transactions.amount", "bad_amounts"
    ) == [
        (0, "not_array", None, None),
        (1, "valid", [1], 0),
        (2, "valid", [money("12345678901234.5678")], 0),
        (3, "valid", [None], 1),
    ]


def test_chart_report_lists_generated_charts_or_failure_reason(
    spark, saved_files, tmp_path
):
    saved_ledgers.write_ledger_file_charts(saved_files, str(tmp_path))
    assert rows_of(spark.read.parquet(str(tmp_path / "chart_report"))) == [
        (
            0,
            [
                "income_vs_expenses",
                "spending_by_category",
                "spending_over_time",
                "top_expenses",
            ],
            None,
        ),
        (1, ["income_vs_expenses", "spending_over_time"], None),
        (2, [], "bad_amount"),
        (3, [], "malformed"),
    ]
