"""Tests for exact quantiles, ranking and outlier trimming against exact pure-Python references."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from ledgerloom.operators.peeling import trim_outliers_iteratively
from ledgerloom.operators.quantiles import quantiles
from ledgerloom.queries import anomalies
from ledgerloom.skew import rank_by_amount
from tests.builders import make_ledger_df, rows_of
from tests.comparison import run_sql


def quantile(values, level):
    sorted_values = sorted(map(Fraction, values))
    index, weight = divmod(Fraction(level) * (len(sorted_values) - 1), 1)
    return sorted_values[index] + weight * (
        sorted_values[min(index + 1, len(sorted_values) - 1)] - sorted_values[index]
    )


def peeled(values):
    remaining, iterations = values, 0
    while True:
        q1, q3 = quantile(remaining, 0.25), quantile(remaining, 0.75)
        iqr_margin = (q3 - q1) * 3 / 2
        inliers = [
            value for value in remaining if q1 - iqr_margin <= value <= q3 + iqr_margin
        ]
        if len(inliers) == len(remaining):
            return (
                iterations,
                len(remaining),
                len(values) - len(remaining),
                min(remaining),
                max(remaining),
                sum(remaining),
            )
        remaining, iterations = inliers, iterations + 1


def make_ledger_from_amounts(spark, amounts):
    return make_ledger_df(
        spark,
        (
            {"account_id": account, "amount": a}
            for account in amounts
            for a in amounts[account]
        ),
    )


def test_quantiles_are_exact_across_value_ranges(spark):
    rng = Random(1)
    amounts = {
        account: [Decimal(rng.randint(-limit, limit)).scaleb(-4) for _ in range(size)]
        for account, (limit, size) in enumerate(
            (limit, size)
            for limit in (0, 2, 10**6, 10**18 - 1)
            for size in (1, 2, 3, 4, 5, 101, 1000)
        )
    }
    amounts[None] = [Decimal(1), Decimal(2)]
    levels = {f"p{pct}": Decimal(pct) / 100 for pct in (0, 1, 25, 50, 75, 99, 100)}
    quantiles_df = quantiles(
        make_ledger_from_amounts(spark, amounts | {-1: [None]}),
        ["account_id"],
        "amount",
        levels,
    )
    assert {
        row[0]: tuple(map(Fraction, row[1:])) for row in quantiles_df.collect()
    } == {
        account: (len(values), *(quantile(values, level) for level in levels.values()))
        for account, values in amounts.items()
    }


def test_quantiles_of_floats_skewed_into_one_bucket(spark):
    rng = Random(2)
    prices = {
        "crowded": [9.99 + rng.random() / 1000 for _ in range(2000)] + [-5.0, 0.0, 1e9],
        "spread": [rng.uniform(-500, 500) for _ in range(500)],
        None: [1.5, 1.5, 2.25, 70.0],
    }
    rows = [(shop, price) for shop in prices for price in prices[shop]]
    levels = {f"p{pct}": Decimal(pct) / 100 for pct in (0, 25, 50, 99, 100)}
    df = spark.createDataFrame(rows, "shop string, price double")
    assert {
        row[0]: row[2:] for row in quantiles(df, ["shop"], "price", levels).collect()
    } == {
        shop: pytest.approx(
            [float(quantile(shop_prices, level)) for level in levels.values()],
            rel=1e-13,
        )
        for shop, shop_prices in prices.items()
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_rank_by_amount_matches_sort_order(spark, keys):
    rng = Random(5)
    amounts = [
        0.0,
        9.99,
        *(rng.uniform(-1, 1) * 10 ** rng.randrange(9) for _ in range(200)),
    ]
    rows = [
        (rng.choice([None, 1, 1, 2]), rng.choice(amounts), f"n{n}") for n in range(2000)
    ]
    expected, group_sizes = {}, Counter()
    for key, _, name in sorted(rows, key=lambda row: (-row[1], row[2])):
        group = key if keys else None
        group_sizes[group] += 1
        expected[name] = group_sizes[group]
    df = spark.createDataFrame(rows, "key int, amount double, name string")
    ranked_df = rank_by_amount(df, keys, "amount", "name")
    assert dict(rows_of(ranked_df, "name", "place")) == expected


def test_rejects_fractional_percentiles(spark):
    with pytest.raises(ValueError, match="whole percentages"):
        quantiles(make_ledger_df(spark, []), (), "amount", {"tail": Decimal("0.999")})


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_outlier_trimming_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, account_amounts = run_sql(
        "SELECT account_id, list(amount) FROM ledger WHERE amount NOTNULL GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    expected = [(account, *peeled(amounts)) for account, amounts in account_amounts]
    assert rows_of(anomalies.peel_outliers(spark, data_dir)) == expected


def test_outlier_trimming_converges_independently_per_account(spark):
    amounts = {
        1: [1, 2, 3, 4, 5, 6, 7, 14, 15, 900, -800, 1000],
        2: [5, 5, 5, 5, 6],
        3: [1, 2, 3, 4, 7],
    }
    expected = [(account, *peeled(values)) for account, values in amounts.items()]
    assert [iterations for _, iterations, *_ in expected] == [2, 1, 0]
    assert (
        rows_of(trim_outliers_iteratively(make_ledger_from_amounts(spark, amounts)))
        == expected
    )
