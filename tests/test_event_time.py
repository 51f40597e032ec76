"""Tests for event-time streaming jobs, checked per batch and against day-by-day references."""

from datetime import date, datetime, timedelta
from functools import partial
from itertools import pairwise
from random import Random
from statistics import mean, pstdev

from pyspark.sql.functions import col, explode, lit, sequence

from ledgerloom.operators.overdue import aggregate_daily_loads, missed_charges
from ledgerloom.schemas import TABLE_SCHEMAS
from ledgerloom.sources.store import Store
from ledgerloom.streaming import month_close
from ledgerloom.streaming.missed_charges import (
    MISSED_CHARGES,
    SERIES_STATE,
    alert_on_missed_charges,
)
from ledgerloom.streaming.replay import replay
from ledgerloom.streaming.silent_accounts import (
    SILENCES,
    InactivityPolicy,
    alert_on_silent_accounts,
)
from tests.builders import day, make_ledger_df, rows_of, make_table_df, transactions
from tests.comparison import assert_same_rows


def ingest_and_process(store, job, batch_df):
    """Append a batch to the landing directory, run the job and return its last progress report."""
    batch_df.write.mode("append").parquet(f"{store.path}-landing")
    stream_df = store.spark.readStream.schema(TABLE_SCHEMAS["ledger"]).parquet(
        f"{store.path}-landing"
    )
    query = job(stream_df, store)
    query.awaitTermination()
    return query.lastProgress


def replicate_transaction(spark, row, count):
    return make_ledger_df(spark, [row]).withColumn(
        "txn_id", explode(sequence(lit(1).cast("bigint"), lit(count)))
    )


def test_closed_month_is_emitted_once_and_evicted_from_state(spark, settings, tmp_path):
    store = Store(spark, str(tmp_path / "s"))
    job = partial(month_close.close_months, grace_days=60)
    january = date(2024, 1, 1)
    close_time = datetime(2024, 4, 1)

    def run_batch(batch_df):
        open_month_count = (
            ingest_and_process(store, job, batch_df).stateOperators[0].numRowsTotal
        )
        return (
            rows_of(store.read(month_close.CLOSED_MONTHS).drop("batch")),
            open_month_count,
        )

    # Daylight saving time starts in this time zone the day before January closes.
    with settings({"spark.sql.session.timeZone": "Europe/Berlin"}):
        on_time_df = replicate_transaction(spark, {"amount": 1}, 60_000).union(
            make_ledger_df(
                spark,
                [
                    {
                        "amount": None,
                        "loaded_at": close_time - timedelta(microseconds=1),
                    },
                    {"account_id": 2, "txn_date": date(2024, 2, 29)},
                ],
            )
        )
        assert run_batch(on_time_df) == ([], 2)
        expected = [(1, january, 60_001, 60_000)], 1
        assert (
            run_batch(
                make_ledger_df(spark, [{"txn_date": None, "loaded_at": close_time}])
            )
            == expected
        )
        late_rows = [{"amount": 5, "loaded_at": close_time}, {"amount": -7}]
        assert run_batch(make_ledger_df(spark, late_rows)) == expected

    assert rows_of(store.read(month_close.SET_ASIDE), "reason", "amount") == [
        ("late", 5),
        ("out_of_order", -7),
        ("undated", 10),
    ]
    assert rows_of(month_close.closed_months(store)) == [
        (1, january, 60_001, 60_000, 2, -2)
    ]


def make_load_timestamp(days, hours=9):
    return datetime(2024, 1, 1) + timedelta(days, hours=hours)


def reference_compute_alerts(rows, grace_days):
    """Compute the expected missed-charge alerts by evaluating every series on every day."""
    alerts = {}
    for today in map(
        day,
        range(
            (max(row["loaded_at"] for row in rows) - make_load_timestamp(0, 0)).days + 1
        ),
    ):
        rows_by_series = {}
        for row in rows:
            if row["loaded_at"].date() < today and row["txn_type"].lower() == "expense":
                rows_by_series.setdefault(
                    (row["account_id"], row["merchant"]), []
                ).append(row)
        for series_key, series_rows in rows_by_series.items():
            txn_dates = sorted(
                row["txn_date"] for row in series_rows if row["txn_date"]
            )
            gaps = [(later - earlier).days for earlier, later in pairwise(txn_dates)]
            if (
                len(series_rows) < 3
                or not any(gaps)
                or any(row["amount"] is None for row in series_rows)
            ):
                continue
            amounts = [float(abs(row["amount"])) for row in series_rows]
            is_regular = pstdev(gaps) < 7 or len({gap // 7 for gap in gaps if gap}) == 1
            due_date = txn_dates[-1] + timedelta(sum(gaps) // len(gaps))
            has_stable_amount = 10 * pstdev(amounts) < mean(amounts)
            if (
                is_regular
                and has_stable_amount
                and (today - due_date).days >= grace_days
            ):
                alerts.setdefault(
                    (*series_key, txn_dates[-1]), (due_date, today, mean(amounts))
                )
    return [(*key, *alert) for key, alert in alerts.items()]


def test_missed_charge_alerts_match_reference_in_batch_and_streaming(spark, tmp_path):
    rng = Random(5)
    rows = transactions(
        {
            "account_id": series_id % 3,
            "merchant": f"Club {series_id}",
            "txn_date": day(offset) if rng.random() < 0.95 else None,
            "amount": rng.choice([10] * 30 + [-10, "10.5", 13, None]),
            "txn_type": rng.choice(["expense"] * 9 + ["EXPENSE", "income"]),
            "loaded_at": make_load_timestamp(
                offset + rng.choice([0, 0, 1, 6, 40]), rng.choice([0, 23])
            ),
        }
        for series_id in range(40)
        for offset in range(series_id, series_id + rng.randint(20, 70), 7)
    )
    ledger_df = make_table_df(spark, "ledger", rows)
    expected = reference_compute_alerts(rows, 3)
    assert len(expected) > len({alert[:2] for alert in expected}) > 20
    assert_same_rows(missed_charges(ledger_df, 3).collect(), expected)
    store = Store(spark, str(tmp_path / "store"))
    job = partial(alert_on_missed_charges, store=store, grace_days=3)
    replay(ledger_df, "loaded_at", str(tmp_path / "landing"), job, count=4)
    assert_same_rows(store.read(MISSED_CHARGES).drop("batch").collect(), expected)


def test_timer_fires_on_row_from_another_account_without_updating_other_series(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "s"))

    def run_batch(*rows):
        ingest_and_process(store, alert_on_missed_charges, make_ledger_df(spark, rows))
        return rows_of(
            store.read(MISSED_CHARGES), "merchant", "last_date", "alert_date"
        )

    weekly_charges = [
        {"txn_date": day(offset), "loaded_at": make_load_timestamp(offset)}
        for offset in (0, 7, 14)
    ]
    assert (
        run_batch(
            *weekly_charges,
            {"merchant": "Kiosk", "loaded_at": make_load_timestamp(120, 23)},
        )
        == []
    )
    income_row = {"account_id": 2, "txn_type": "income"}
    expected_alerts = [("Shop", day(14), day(121))]
    assert (
        run_batch({**income_row, "loaded_at": make_load_timestamp(121, 0)})
        == expected_alerts
    )
    assert rows_of(store.read(SERIES_STATE), "merchant", "batch") == [
        ("Kiosk", 0),
        ("Shop", 1),
    ]
    late_row = {"txn_date": day(-7), "loaded_at": make_load_timestamp(0)}
    assert (
        run_batch(late_row, {**income_row, "loaded_at": make_load_timestamp(300)})
        == expected_alerts
    )


def test_large_series_aggregates_to_one_row_per_load_date(spark):
    daily_loads_df = aggregate_daily_loads(
        replicate_transaction(spark, {}, 60_000), col("loaded_at").cast("date")
    )
    assert rows_of(daily_loads_df, "occurrences", "total", "days") == [
        (60_000, 600_000, [day(0)])
    ]


def test_inactivity_alerts_match_reference(spark, tmp_path):
    rng = Random(9)
    load_days_by_account = {
        account_id: rng.sample(range(60), rng.randint(1, 25))
        for account_id in range(30)
    }
    expected = []
    for account_id, load_days in load_days_by_account.items():
        for today in range(
            min(load_days) + 1, max(map(max, load_days_by_account.values())) + 1
        ):
            *_, previous_day, last_day = -99, *sorted(
                offset for offset in load_days if offset < today
            )
            if today - last_day - 1 == min(max(2 * (last_day - previous_day), 3), 6):
                expected.append((account_id, day(last_day), day(today)))
    ledger_df = make_ledger_df(
        spark,
        (
            {"account_id": account_id, "loaded_at": make_load_timestamp(offset, hours)}
            for account_id, load_days in load_days_by_account.items()
            for offset in load_days
            for hours in (0, 23)
        ),
    )
    store = Store(spark, str(tmp_path / "store"))
    job = partial(
        alert_on_silent_accounts, store=store, patience=InactivityPolicy(3, 2)
    )
    replay(ledger_df, "loaded_at", str(tmp_path / "landing"), job, count=4)
    assert (
        len(expected) > 50 and rows_of(store.read(SILENCES).drop("batch")) == expected
    )


def test_large_inactive_account_is_reported_once_and_evicted_from_state(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "s"))

    def run_batch(batch_df):
        account_state, _ = ingest_and_process(
            store, alert_on_silent_accounts, batch_df
        ).stateOperators
        return rows_of(store.read(SILENCES).drop("batch")), account_state.numRowsTotal

    def make_other_account_df(*time_offset):
        return make_ledger_df(
            spark, [{"account_id": 2, "loaded_at": make_load_timestamp(*time_offset)}]
        )

    large_account_df = replicate_transaction(
        spark, {"loaded_at": make_load_timestamp(0)}, 60_000
    )
    assert run_batch(large_account_df.union(make_other_account_df(120, 23))) == ([], 2)
    assert (
        run_batch(make_other_account_df(121, 0))
        == run_batch(make_other_account_df(122))
        == ([(1, day(0), day(121))], 1)
    )
