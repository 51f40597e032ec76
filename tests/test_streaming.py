"""Test that streaming jobs match the batch results, even after a mid-batch failure."""

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.queries import streams
from ledgerloom.sources import store as store_module
from ledgerloom.sources.export_folder import write_export_folder
from ledgerloom.sources.store import Store
from ledgerloom.streaming import (
    corrections,
    imports,
    missed_charges,
    monitors,
    month_close,
    silent_accounts,
)
from ledgerloom.streaming.replay import replay
from tests.builders import (
    RUN_DATE,
    day,
    make_ledger_df,
    make_lines_df,
    rows_of,
    make_table_df,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def stops(monkeypatch):
    """Fail the first micro-batch just before its commit, and the second just after."""
    pending_failures = {"micro-batch-0": "before", "micro-batch-1": "after"}
    original_create_marker = store_module.create_marker

    def flaky_create_marker(spark, path, text):
        failure_point = pending_failures.pop(json.loads(text)["label"], None)
        if failure_point != "before":
            original_create_marker(spark, path, text)
        if failure_point:
            raise OSError("stopped")

    monkeypatch.setattr(store_module, "create_marker", flaky_create_marker)
    return pending_failures


@pytest.mark.parametrize(
    ("query", "module", "job"),
    [
        ("stream_statement_import", imports, "import_arriving_exports"),
        ("stream_ledger_files", imports, "load_arriving_ledgers"),
        ("stream_monthly_expenses", monitors, "track_monthly_expenses"),
        ("stream_recurring_merchants", monitors, "track_recurring_merchants"),
        ("stream_high_spending_days", monitors, "track_high_days"),
        ("stream_outlier_alerts", monitors, "raise_outlier_alerts"),
        ("stream_ledger_updates", corrections, "apply_corrections"),
        ("stream_month_close", month_close, "close_months"),
        ("stream_missed_charges", missed_charges, "alert_on_missed_charges"),
        ("stream_silent_accounts", silent_accounts, "alert_on_silent_accounts"),
    ],
)
def test_restarted_stream_has_exactly_once_results(
    spark, awkward_dir, monkeypatch, stops, query, module, job
):
    start_stream = getattr(module, job)

    def run_with_restarts(*args, **kwargs):
        streaming_query = start_stream(*args, **kwargs)
        try:
            streaming_query.awaitTermination()
        except StreamingQueryException as error:
            assert "stopped" in str(error)
            return run_with_restarts(*args, **kwargs)
        return streaming_query

    monkeypatch.setattr(module, job, run_with_restarts)
    result_df = getattr(streams, query)(spark, awkward_dir)
    assert not stops
    assert_matches_sql(result_df, getattr(streams, f"{query.upper()}_SQL"), awkward_dir)


def collect_states_per_batch(spark, tmp_path, start_stream, read_state, *batches):
    store = Store(spark, str(tmp_path / "store"))
    states = []
    ledger_df = make_ledger_df(
        spark,
        (
            {**row, "loaded_at": datetime(2025, 1, 1 + n)}
            for n, rows in enumerate(batches)
            for row in rows
        ),
    )

    def run_and_collect_state(stream_df):
        query = start_stream(stream_df, store)
        query.awaitTermination()
        states.append(read_state(store).collect())
        return query

    replay(
        ledger_df,
        "loaded_at",
        str(tmp_path / "landing"),
        run_and_collect_state,
        len(batches),
    )
    return states


def test_late_rows_add_and_retract_recurring_merchant(spark, tmp_path):
    states = collect_states_per_batch(
        spark,
        tmp_path,
        monitors.track_recurring_merchants,
        monitors.recurring_merchants,
        [{"txn_date": day(n)} for n in (0, 30, 90)],
        [{"txn_date": day(60)}],
        [{"txn_date": day(120), "amount": 99}],
    )
    assert [[row.frequency for row in state] for state in states] == [
        [],
        ["monthly"],
        [],
    ]


def test_late_refund_retracts_high_spending_day(spark, tmp_path):
    states = collect_states_per_batch(
        spark,
        tmp_path,
        monitors.track_high_days,
        monitors.current_high_days,
        [{"txn_date": day(n), "amount": 10 if n else 500} for n in range(10)],
        [{"txn_date": day(0), "amount": -490}],
    )
    assert [[row.txn_date for row in state] for state in states] == [[day(0)], []]


def test_each_batch_imports_one_export_with_all_its_volumes(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store = Store(spark, str(tmp_path / "store"))
    write_export_folder(
        make_lines_df(spark, ["amount", *"01234"], ["header only"]),
        landing_dir,
        lines_per_volume=2,
    )
    imports.import_arriving_exports(
        landing_dir, store, RUN_DATE, max_files_per_batch=1
    ).awaitTermination()
    files_df = store.read(imports.IMPORTED_FILES)
    assert rows_of(files_df, "file_id", "rows") == [("0.csv", 5), ("1.csv", 0)]
    assert rows_of(files_df, "batch") == [(0,), (1,)]
    assert rows_of(store.read(imports.STATEMENT_LEDGER), "row_no", "amount") == [
        (n, n) for n in range(5)
    ]


def test_rejected_ledgers_are_quarantined_with_raw_body(spark, tmp_path):
    # Synthetic file with intentionally truncated JSON.
    files_df = make_table_df(
        spark, "ledger_files", [{"ledger_file_id": 1, "account_id": 1, "body": "[{"}]
    )
    store = Store(spark, str(tmp_path / "store"))
    replay(
        files_df,
        "ledger_file_id",
        str(tmp_path / "landing"),
        lambda stream_df: imports.load_arriving_ledgers(stream_df, store),
    )
    assert rows_of(store.read(imports.QUARANTINE), "reason", "body") == [
        ("malformed", "[{")
    ]
