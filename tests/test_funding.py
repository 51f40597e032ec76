"""Tests for FIFO allocation of income to expenses, compared with a two-queue reference."""

from collections import defaultdict, deque
from random import Random

import pytest

from ledgerloom.operators.funding import age_of_money, allocate_income_to_expenses
from tests.builders import day, make_ledger_df, money, rows_of, transactions
from tests.comparison import assert_same_rows

FUNDING_COLUMNS = ("expense_txn_id", "income_txn_id", "amount")


def reference_allocate_funding(rows, keys):
    queues_by_key = defaultdict(lambda: {"expense": deque(), "income": deque()})
    valid_rows = (
        row for row in transactions(rows) if row["txn_date"] and row["amount"]
    )
    for row in sorted(valid_rows, key=lambda row: (row["txn_date"], row["txn_id"])):
        queues = queues_by_key[tuple(row[key] for key in keys)]
        queues.get(str(row["txn_type"]).lower(), []).append(
            [row["txn_id"], abs(row["amount"])]
        )
    for key, queues in queues_by_key.items():
        while non_empty_queues := [queue for queue in queues.values() if queue]:
            amount = min(queue[0][1] for queue in non_empty_queues)
            yield *key, *(
                queue[0][0] if queue else None for queue in queues.values()
            ), amount
            for queue in non_empty_queues:
                queue[0][1] -= amount
                if not queue[0][1]:
                    queue.popleft()


def test_allocates_income_across_expenses_in_fifo_order(spark):
    ledger_df = make_ledger_df(
        spark,
        [
            {"txn_date": day(0), "amount": 1000, "txn_type": "Income"},
            {"txn_date": day(10), "amount": -600},
            {"txn_date": day(20), "amount": -700},
            {"txn_date": day(31), "amount": 200, "txn_type": "income"},
            {"txn_date": day(40), "amount": -5},
            {"txn_date": day(1), "amount": 50, "txn_type": "transfer"},
            {"account_id": 2, "amount": 9, "txn_type": "income"},
        ],
    )
    allocations_df = allocate_income_to_expenses(ledger_df)
    assert rows_of(allocations_df, *FUNDING_COLUMNS, "age_days") == [
        (None, 6, 9, None),
        (1, 0, 600, 10),
        (2, None, 100, None),
        (2, 0, 400, 20),
        (2, 3, 200, -11),
        (4, None, 5, None),
    ]
    assert rows_of(age_of_money(allocations_df)) == [
        (1, day(0), 1300, 1000, 200, 100, 14.0),
        (1, day(31), 5, 0, 0, 5, None),
    ]


@pytest.mark.parametrize("keys", [("account_id",), ()])
def test_allocation_matches_reference_with_skew_ties_and_extreme_amounts(spark, keys):
    rng = Random(3)
    txn_ids = rng.sample(range(-60_000, 60_000), 3_000)
    rows = [
        {
            "txn_id": txn_id,
            "account_id": rng.choice([1, rng.randrange(40), rng.randrange(400), None]),
            "txn_date": day(rng.choice([3, 3, *range(8), None])),
            "amount": rng.choice([1, 1, -1, 2, -3, 60, "0.0001", 0, None]),
            "txn_type": rng.choice(
                ["expense", "EXPENSE", "income", "income", "transfer", None]
            ),
        }
        for txn_id in txn_ids
    ]
    max_amount = money("99999999999999.9999")
    rows += [
        {
            "txn_id": 10**6 + index,
            "account_id": 2,
            "amount": max_amount,
            "txn_type": txn_type,
        }
        for index, txn_type in enumerate(
            ["income", "expense", "income", "expense", "income"]
        )
    ]
    allocations = (
        allocate_income_to_expenses(make_ledger_df(spark, rows), keys)
        .select(*keys, *FUNDING_COLUMNS)
        .collect()
    )
    assert_same_rows(allocations, list(reference_allocate_funding(rows, keys)))
    assert len(allocations) <= len(rows)


def test_plan_has_no_joins_or_python_udfs_and_shuffles_by_block_and_cell(spark, capsys):
    allocate_income_to_expenses(
        make_ledger_df(spark, [{}, {"txn_type": "income"}])
    ).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Python" not in plan
    cell_exchange, block_exchange, *_ = (
        line for line in plan.splitlines() if "Exchange" in line
    )
    assert (
        "cell#" in cell_exchange
        and "txn_date#" in block_exchange
        and "block#" in block_exchange
    )
