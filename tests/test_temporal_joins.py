"""Test the as-of join and refund matching against brute force, including a single hot key."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from ledgerloom.operators import refunds
from ledgerloom.operators.as_of import as_of_join, join_updates_to_uploads
from ledgerloom.operators.spending import spend_net_of_refunds
from tests.builders import (
    BASE_DATE,
    day,
    make_ledger_df,
    rows_of,
    make_table_df,
    transactions,
)


def test_join_updates_to_uploads_matches_reference_across_dst(spark, settings):
    rng = Random(1)

    def random_timestamp():
        # DST starts in New York on this date, so clocks skip from 02:00 to 03:00.
        hours = rng.choice([0, 1, 2, 3, 24, 9_000, -500_000])
        return datetime(2024, 3, 10) + timedelta(
            hours=hours, microseconds=rng.randint(-1, 1)
        )

    files = [
        {
            "file_id": n,
            "account_id": n % 9,
            "file_name": f" f{n}",
            "received_at": random_timestamp(),
        }
        for n in range(80)
    ]
    updates = [
        {
            "update_id": n,
            "txn_id": n // 2,
            "account_id": n % 10,
            "changed_at": random_timestamp(),
        }
        for n in range(400)
    ]

    def find_latest_upload(update):
        changed_at = update["changed_at"]
        account_id = update["account_id"]
        prior_files = [
            f
            for f in files
            if f["account_id"] == account_id and f["received_at"] <= changed_at
        ]
        if not prior_files:
            return None, None, None
        latest_file = max(
            prior_files, key=lambda file: (file["received_at"], file["file_id"])
        )
        age_seconds = (changed_at - latest_file["received_at"]) // timedelta(seconds=1)
        return latest_file["file_id"], latest_file["file_name"], age_seconds

    with settings({"spark.sql.session.timeZone": "America/New_York"}):
        result_df = join_updates_to_uploads(
            make_table_df(spark, "ledger_updates", updates + updates[::5]),
            make_table_df(spark, "statement_files", files),
        )
        assert rows_of(result_df) == [
            (
                row["update_id"],
                row["txn_id"],
                row["account_id"],
                *find_latest_upload(row),
            )
            for row in updates
        ]


def test_as_of_join_handles_large_single_group_without_row_explosion(spark):
    id_col = col("id")
    events_df = spark.range(0, 200_000, 2).select(
        id_col.alias("event"), timestamp_seconds(id_col * 60).alias("since")
    )
    timestamp_col = when(id_col > -2, timestamp_seconds(id_col * 60))
    left_df = spark.range(-2, 200_000).withColumn("at", timestamp_col)
    joined_df = as_of_join(left_df, events_df, (), "at", "since")
    expected = when(id_col >= 0, id_col - id_col % 2)
    assert joined_df.filter(col("event").eqNullSafe(expected)).count() == 200_002


def reference_match_refunds(rows, return_days):
    def get_match_key(row):
        return row["account_id"], (row["merchant"] or "").strip().lower()

    def get_eligible_rows(txn_type):
        return [
            {**row, "amount": abs(row["amount"])}
            for row in rows
            if (row["txn_type"] or "").lower() == txn_type
            and row["txn_date"]
            and row["amount"]
            if get_match_key(row)[1] not in ("", "unknown", "no")
        ]

    unmatched_purchases = get_eligible_rows("expense")
    matches = []
    for credit in sorted(
        get_eligible_rows("income"), key=lambda row: (row["txn_date"], row["txn_id"])
    ):
        candidates = [
            (row["amount"], gap_days, row["txn_id"], row)
            for row in unmatched_purchases
            if 0
            <= (gap_days := (credit["txn_date"] - row["txn_date"]).days)
            <= return_days
            if get_match_key(row) == get_match_key(credit)
            and row["amount"] >= credit["amount"]
        ]
        if candidates:
            purchase_amount, gap_days, txn_id, row = min(candidates)
            unmatched_purchases.remove(row)
            matches.append(
                (
                    credit["txn_id"],
                    get_match_key(row)[0],
                    txn_id,
                    credit["amount"],
                    purchase_amount,
                    gap_days,
                )
            )
    return sorted(matches)


@pytest.mark.parametrize("entries_per_tier", [refunds.ENTRIES_PER_TIER, 60])
def test_refunds_match_reference_regardless_of_tier_size(spark, entries_per_tier):
    rng = Random(2)
    rows = transactions(
        {
            "txn_id": txn_id,
            "account_id": rng.choice([1, 1, 1, None]),
            "txn_date": day(rng.choice([None, 0, 1, 2, 10, 11, 12, 20, 21, 30])),
            "amount": rng.choice(
                [None, 0, 5, 5, 5, 5, -5, "5.0001", 7, 9, 20, -21, 300]
            ),
            "merchant": rng.choice(
                ["Shop"] * 9 + [" shop\t", "Other", "Unknown", " ", None]
            ),
            "txn_type": rng.choice(
                ["expense", "EXPENSE", "income", "Income", "income ", None]
            ),
        }
        for txn_id in rng.sample(range(-20_000, 20_000), 1_200)
    )
    matches_df = refunds.match_refunds(
        make_table_df(spark, "ledger", rows),
        return_days=10,
        entries_per_tier=entries_per_tier,
    )
    expected = reference_match_refunds(rows, 10)
    assert len(expected) > 100 and rows_of(matches_df) == expected


def test_equal_amounts_are_pre_aggregated_before_sweep(spark, monkeypatch):
    entry_counts = []
    original_sweep_tiers = refunds._sweep_tiers

    def sweep_tiers_spy(entries, return_days):
        entry_counts.append(entries.count())
        return original_sweep_tiers(entries, return_days)

    monkeypatch.setattr(refunds, "_sweep_tiers", sweep_tiers_spy)
    ledger_df = (
        spark.range(100_000)
        .toDF("txn_id")
        .withColumns(
            {
                "account_id": lit(1),
                "txn_date": lit(BASE_DATE),
                "amount": lit(9.99).cast("decimal(18,4)"),
                "merchant": lit("Shop"),
                "txn_type": when(col("txn_id") % 2 == 0, "expense").otherwise("income"),
            }
        )
    )
    matches_df = refunds.match_refunds(ledger_df)
    txn_id_diff = col("refund_txn_id") - col("purchase_txn_id")
    assert rows_of(matches_df.groupBy(txn_id_diff).count()) == [(1, 50_000)]
    assert sum(entry_counts) < 10


def test_ledger_without_credits_has_no_refunds(spark):
    assert refunds.match_refunds(make_ledger_df(spark, [{}]), keys=()).collect() == []


def test_refund_reduces_spend_in_purchase_month_and_category(spark):
    ledger_df = make_ledger_df(
        spark,
        [
            {"amount": -80, "txn_date": day(20), "category": "Shoes"},
            {"amount": -15, "txn_date": day(21), "category": "Shoes"},
            {
                "amount": 30,
                "txn_date": day(40),
                "category": "Refunds",
                "txn_type": "income",
            },
            {"amount": None, "txn_date": day(41), "category": None},
            {"amount": -9, "txn_date": None},
        ],
    )
    assert rows_of(
        spend_net_of_refunds(ledger_df, refunds.match_refunds(ledger_df))
    ) == [(1, BASE_DATE, "Shoes", 95, 1, 30, 65), (1, day(31), None, 0, 0, 0, 0)]
