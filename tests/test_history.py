"""Tests for transaction history and restatements, compared with a replay of the change feed."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from ledgerloom.operators.history import (
    ledger_as_of,
    month_restatements,
    build_transaction_history,
)
from ledgerloom.workspace import stored
from tests.builders import (
    day,
    make_ledger_df,
    money,
    rows_of,
    make_table_df,
    transactions,
)

# With a ten-day grace period, January closes at the second timestamp and February at the fourth.
TIMESTAMPS = [
    datetime(2024, month, day_of_month)
    for month in (2, 3, 4)
    for day_of_month in (1, 11)
]
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def feed():
    rng = Random(3)

    def make_random_fields():
        return {
            "account_id": rng.choice([1, 1, 2]),
            "txn_date": day(rng.choice([0, 30, 31, 59, None])),
            "amount": money(rng.choice([-5, 0, 7, 7, None])),
        }

    ledger = transactions(
        {**make_random_fields(), "loaded_at": rng.choice(TIMESTAMPS)}
        for _ in range(150)
    )
    updates = [
        {
            "update_id": index - 100,
            "txn_id": rng.randrange(50, 200),
            "removed": rng.random() < 0.25,
            "changed_at": rng.choice(TIMESTAMPS) + rng.randint(-1, 1) * ONE_MICROSECOND,
            **make_random_fields(),
        }
        for index in range(300)
    ]
    return ledger, updates + updates[::5]


@pytest.fixture(scope="module")
def history(spark, feed):
    ledger, updates = feed
    input_dfs = make_table_df(spark, "ledger", ledger), make_table_df(
        spark, "ledger_updates", updates
    )
    return stored(build_transaction_history(*input_dfs))


def replay_feed_as_of(feed, as_of):
    """Apply loads and updates in order through `as_of` and return non-deleted rows by txn_id."""
    ledger, updates = feed
    rows_by_id = {row["txn_id"]: row for row in ledger if row["loaded_at"] <= as_of}
    for update in sorted(
        updates, key=lambda row: (row["changed_at"], row["update_id"])
    ):
        if update["changed_at"] <= as_of:
            rows_by_id[update["txn_id"]] = update
    return {
        txn_id: row
        for txn_id, row in sorted(rows_by_id.items())
        if not row.get("removed")
    }


def test_ledger_as_of_matches_feed_replay(feed, history):
    columns = ("txn_id", "account_id", "txn_date", "amount")
    for as_of in (
        TIMESTAMPS[0] - 2 * ONE_MICROSECOND,
        TIMESTAMPS[1] - ONE_MICROSECOND,
        *TIMESTAMPS[1:4],
        datetime.max,
    ):
        assert rows_of(ledger_as_of(history, as_of), *columns) == [
            tuple(row[name] for name in columns)
            for row in replay_feed_as_of(feed, as_of).values()
        ]


def test_restatements_reconcile_closed_total_with_current_total(feed, history):
    def get_amounts_as_of(as_of, account_id, month):
        return {
            txn_id: row["amount"] or 0
            for txn_id, row in replay_feed_as_of(feed, as_of).items()
            if row["account_id"] == account_id
            and row["txn_date"]
            and row["txn_date"].month == month
        }

    def compute_restatement(account_id, month):
        before = get_amounts_as_of(
            TIMESTAMPS[2 * month - 1] - ONE_MICROSECOND, account_id, month
        )
        after = get_amounts_as_of(datetime.max, account_id, month)
        changes = [
            [after[key] for key in after.keys() - before.keys()],
            [-before[key] for key in before.keys() - after.keys()],
            [
                after[key] - old
                for key, old in before.items()
                if after.get(key, old) != old
            ],
        ]
        totals = sum(before.values()), *map(sum, changes), sum(after.values())
        assert sum(totals[:-1]) == totals[-1]
        return account_id, day(0).replace(month=month), *map(len, changes), *totals

    expected = [
        compute_restatement(account_id, month)
        for account_id in (1, 2)
        for month in (1, 2)
    ]
    assert rows_of(month_restatements(history, grace_days=10)) == expected
    assert all(any(row[column] for row in expected) for column in (2, 3, 4))


def test_history_has_no_gaps_when_updates_are_skewed_to_one_transaction(spark):
    (base_update,) = transactions([{"removed": False, "changed_at": TIMESTAMPS[1]}])
    updates_df = (
        make_table_df(spark, "ledger_updates", [base_update])
        .withColumn("update_id", explode(sequence(lit(0), lit(59_999))))
        .withColumn(
            "changed_at", expr("changed_at + INTERVAL 1 MINUTE * (update_id % 20000)")
        )
    )
    versions = (
        build_transaction_history(make_ledger_df(spark, [{}]), updates_df)
        .toArrow()
        .to_pylist()
    )
    assert {row["update_id"] for row in versions} == {None, *range(40_000, 60_000)}
    duration_counts = Counter(
        row["valid_to"] and row["valid_to"] - row["valid_from"] for row in versions
    )
    assert duration_counts == {
        timedelta(days=10): 1,
        timedelta(minutes=1): 19_999,
        None: 1,
    }
