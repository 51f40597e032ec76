"""Tests for double charge detection, compared with a row-by-row reference implementation."""

from random import Random

from pyspark.sql.functions import explode, lit, sequence

from ledgerloom.operators.double_charges import DoubleChargeRule, double_charges
from tests.builders import day, make_ledger_df, rows_of, make_table_df, transactions


def reference_find_double_charges(rows, rule):
    bursts_by_key = {}
    for row in sorted(
        rows, key=lambda row: (row["txn_date"], row["txn_type"], row["txn_id"])
    ):
        key = row["account_id"], row["merchant"].lower(), abs(row["amount"])
        bursts = bursts_by_key.setdefault(key, [])
        gap_days = (
            (row["txn_date"] - bursts[-1][0][-1]["txn_date"]).days
            if bursts
            else float("inf")
        )
        if row["txn_type"] == "income":
            if gap_days <= rule.reversal_days:
                bursts[-1][1].append(row)
        elif gap_days <= rule.repeat_days:
            bursts[-1][0].append(row)
        else:
            bursts.append(([row], []))
    for key, bursts in bursts_by_key.items():
        repeated_bursts = [burst for burst in bursts if len(burst[0]) > 1]
        charge_dates = {
            row["txn_date"] for charges, _ in repeated_bursts for row in charges
        }
        for (first, *repeats), credits in repeated_bursts:
            reversed_count = min(len(credits), len(repeats))
            yield (
                *key,
                first["txn_id"],
                first["txn_date"],
                repeats[-1]["txn_date"],
                len(repeats) + 1,
                reversed_count,
                (len(repeats) - reversed_count) * key[2],
                len(charge_dates) >= rule.habit_days,
            )


def test_double_charges_match_reference(spark):
    rng = Random(3)
    rule = DoubleChargeRule(repeat_days=2, reversal_days=4, habit_days=9)
    rows = transactions(
        {
            "account_id": rng.choice([1, 1, 1, 2, 3]),
            "merchant": rng.choice(["Inn", "INN", "Bar"]),
            "amount": rng.choice([5, -5, 7.5]),
            "txn_date": day(rng.randrange(150)),
            "txn_type": rng.choice(["expense", "expense", "income"]),
        }
        for _ in range(600)
    )
    actual = rows_of(double_charges(make_table_df(spark, "ledger", rows), rule=rule))
    assert actual == sorted(reference_find_double_charges(rows, rule))
    assert {row[-1] for row in actual} == {True, False}


def test_ignores_reimports_and_invalid_rows_and_aggregates_large_burst_to_one_row(
    spark,
):
    invalid_rows = [
        {"merchant": "Unknown"},
        {"amount": 0},
        {"amount": None},
        {"txn_date": None},
    ]
    reimported_rows = [
        {"account_id": 2, "import_id": import_id} for import_id in (1, 2)
    ]
    large_burst_df = make_ledger_df(spark, [{"account_id": 3}]).withColumn(
        "txn_id", explode(sequence(lit(101), lit(100_100)))
    )
    ledger_df = large_burst_df.union(
        make_ledger_df(spark, invalid_rows * 2 + reimported_rows)
    )
    assert rows_of(double_charges(ledger_df)) == [
        (3, "shop", 10, 101, day(0), day(0), 100_000, 0, 999_990, False)
    ]
