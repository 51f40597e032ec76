"""Tests for the spending cube, compared with a row-by-row aggregation into each cube cell."""

from collections import defaultdict
from itertools import product
from random import Random

from ledgerloom.operators.spending import spending_cube
from tests.builders import day, make_table_df, transactions
from tests.comparison import assert_same_rows


def get_cube_cells(row):
    month = row["txn_date"].replace(day=1)
    periods = {
        "month": month,
        "quarter": month.replace(month=(month.month - 1) // 3 * 3 + 1),
        "year": month.replace(month=1),
        "all": None,
    }
    categories = [(row["category"], False), (None, True)]
    return product([row["account_id"], None], periods.items(), categories)


def test_subtotals_match_reference_on_skewed_data(spark):
    rng = Random(2)
    random_rows = [
        {
            "account_id": rng.randrange(3),
            "txn_date": day(rng.choice([-1, 0, 31, 90, 91, 400, None])),
            "amount": rng.choice([-30, "0.0001", 12, None]),
            "category": rng.choice(["Home", "home", "", None]),
            "txn_type": rng.choice(["expense", "EXPENSE", "income", None]),
        }
        for _ in range(400)
    ]
    rows = transactions([*random_rows, *[{}] * 5_000])
    amounts_by_cell = defaultdict(list)
    for row in rows:
        if row["txn_date"] and row["txn_type"] in ("expense", "EXPENSE"):
            for account_id, period, category in get_cube_cells(row):
                amounts_by_cell[account_id, *period, *category].append(row["amount"])

    def aggregate_amounts(amounts):
        abs_amounts = [abs(amount) for amount in amounts if amount is not None]
        return len(amounts), sum(abs_amounts), max(abs_amounts, default=None)

    cube_df = spending_cube(make_table_df(spark, "ledger", rows))
    assert_same_rows(
        cube_df.collect(),
        [
            (*cell, *aggregate_amounts(amounts))
            for cell, amounts in amounts_by_cell.items()
        ],
    )
