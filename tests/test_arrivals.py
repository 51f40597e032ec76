"""Test grace periods and spend nowcasts for late-arriving data against brute-force references."""

from datetime import date, datetime, timedelta
from math import prod
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from ledgerloom.operators.arrivals import (
    grace_period_tradeoff,
    nowcast_monthly_spend,
    compute_min_grace_days,
)
from tests.builders import day, make_ledger_df, rows_of, make_table_df, transactions
from tests.comparison import assert_same_rows


def add_months(start, months):
    years, month = divmod(start.month - 1 + months, 12)
    return date(start.year + years, month + 1, 1)


def get_txn_month(row):
    return row["txn_date"].replace(day=1)


def generate_random_transactions():
    rng = Random(5)
    return transactions(
        {
            "account_id": rng.choice([1, 1, 2, 3]),
            "txn_date": rng.choice([day(offset)] * 9 + [None]),
            "amount": rng.choice([None, 0, -3, 7.25, 40]),
            "txn_type": rng.choice(["expense", "Expense", "income", None]),
            "loaded_at": min(
                datetime(2024, 1, 1) + timedelta(offset + rng.uniform(-20, 100)),
                datetime(2024, 8, 17, 12),
            ),
        }
        for offset in rng.choices(range(270), k=500)
    )


def test_grace_period_tradeoff_matches_brute_force(spark):
    rows = generate_random_transactions()
    dated_rows = [row for row in rows if row["txn_date"]]

    def count_account_months(txns):
        return len({(row["account_id"], get_txn_month(row)) for row in txns})

    expected, prev_late_count = [], len(dated_rows)
    for grace_days in range(120):
        late_rows = [
            row
            for row in dated_rows
            if row["loaded_at"].date()
            >= add_months(row["txn_date"], 1) + timedelta(grace_days)
        ]
        if len(late_rows) < prev_late_count:
            volume = sum(abs(row["amount"] or 0) for row in late_rows)
            restated_months = count_account_months(late_rows)
            complete_share = pytest.approx(
                1 - restated_months / count_account_months(dated_rows)
            )
            expected.append(
                (grace_days, len(late_rows), volume, restated_months, complete_share)
            )
        prev_late_count = len(late_rows)
    assert (
        rows_of(grace_period_tradeoff(make_table_df(spark, "ledger", rows))) == expected
    )


def test_min_grace_days_counts_skewed_account_month_once(spark):
    skewed_df = make_ledger_df(spark, [{"loaded_at": datetime(2024, 3, 1)}]).withColumn(
        "txn_id", explode(sequence(lit(1), lit(100_000)))
    )
    ledger_df = skewed_df.union(
        make_ledger_df(spark, [{"account_id": account} for account in (2, 3, 4)])
    )
    assert [compute_min_grace_days(ledger_df, share) for share in (0.75, 0.76)] == [
        1,
        30,
    ]
    assert compute_min_grace_days(make_ledger_df(spark, [{"txn_date": None}]), 1) == 0
    with pytest.raises(ValueError):
        compute_min_grace_days(ledger_df, 0)


def test_nowcast_matches_reference_chain_ladder(spark):
    rows = generate_random_transactions()
    expenses = [
        row
        for row in rows
        if row["txn_date"] and row["txn_type"] in ("expense", "Expense")
    ]
    ages = {get_txn_month(row): max(8 - row["txn_date"].month, 0) for row in expenses}

    def known_spend(month, age):
        cutoff = add_months(month, age).replace(day=17)
        loaded_rows = (
            row
            for row in expenses
            if get_txn_month(row) == month and row["loaded_at"].date() <= cutoff
        )
        return float(sum(abs(row["amount"] or 0) for row in loaded_rows))

    def development_factor(lag):
        observed_months = [month for month, age in ages.items() if age >= lag]
        return sum(known_spend(m, lag) for m in observed_months) / sum(
            known_spend(m, lag - 1) for m in observed_months
        )

    expected = []
    for month, age in ages.items():
        growth = prod(
            map(development_factor, range(age + 1, max(ages.values()) + 1)), start=1.0
        )
        expected.append(
            (
                month,
                age,
                known_spend(month, age),
                1 / growth,
                known_spend(month, age) * growth,
            )
        )
    actual_df = nowcast_monthly_spend(make_table_df(spark, "ledger", rows))
    actual_df = actual_df.withColumn("known_spend", col("known_spend").cast("double"))
    assert_same_rows(actual_df.collect(), expected)


def test_nowcast_predicts_final_totals_for_constant_delay_distribution(spark):
    final_totals = {1: 100, 2: 300, 3: 200, 4: 500, 5: 400}
    ledger_df = make_ledger_df(
        spark,
        [
            {
                "txn_date": date(2024, month, 2),
                "amount": total * tenths // 10,
                "loaded_at": datetime(2024, month + delay, 20),
            }
            for month, total in final_totals.items()
            for delay, tenths in enumerate([5, 3, 2])
            if month + delay <= 5
        ],
    )
    actual = rows_of(
        nowcast_monthly_spend(ledger_df), "month_start", "known_spend", "expected_spend"
    )
    assert [known_spend for _, known_spend, _ in actual] == [100, 300, 200, 400, 200]
    assert [expected_spend for *_, expected_spend in actual] == pytest.approx(
        list(final_totals.values())
    )
