"""Test rolling median and MAD against brute force, with and without skew handling."""

from random import Random
from statistics import median

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, date_add, lit

from ledgerloom.operators import rolling
from ledgerloom.operators.range_order import WaveletMatrix
from tests.builders import (
    BASE_DATE,
    day,
    make_ledger_df,
    rows_of,
    make_table_df,
    transactions,
)

POINTS = st.lists(
    st.tuples(st.integers(-40, 40), st.integers(1, 4)), min_size=1, max_size=30
)


def reference_compute_statistics(values):
    median_value = median(values)
    return (
        len(values),
        median_value,
        median(abs(value - median_value) for value in values),
    )


@given(POINTS)
def test_wavelet_matrix_range_statistics_match_reference(points):
    values, weights = np.array(points).T
    start, end = np.triu_indices(len(points) + 1, 1)
    size, median_x2, mad_x4 = WaveletMatrix(values, weights).centre_and_spread(
        start, end
    )
    assert list(zip(size, median_x2 / 2, mad_x4 / 4)) == [
        reference_compute_statistics(np.repeat(values[a:b], weights[a:b]).tolist())
        for a, b in zip(start, end)
    ]


@given(POINTS, st.integers(1, 9))
def test_frame_summary_preserves_statistics(points, width):
    values = np.repeat(*np.array(points).T)
    bands, counts = np.unique(values // width, return_counts=True)
    summary_values = []
    for entry in rolling._summarize_frame(
        bands, bands * width, bands * width + width - 1, counts
    ):
        if "band" in entry:
            summary_values += values[values // width == entry["band"]].tolist()
        else:
            summary_values += [entry["value"]] * entry["copies"]
    assert reference_compute_statistics(summary_values) == reference_compute_statistics(
        values.tolist()
    )


@pytest.mark.parametrize("points_per_task", [rolling.POINTS_PER_TASK, 200])
def test_rolling_medians_match_reference(spark, settings, points_per_task):
    rng, max_amount = Random(3), "99999999999999.9999"
    rows = transactions(
        {
            "account_id": rng.choice([1] * 20 + [None, *range(2, 21)]),
            "txn_date": day(rng.choice([-20_000, -19_999, *range(60)])),
            "amount": rng.choice(
                [
                    0,
                    5,
                    "0.0001",
                    max_amount,
                    f"-{max_amount}",
                    *[round(rng.gauss(30, 20), 4)] * 9,
                ]
            ),
        }
        for _ in range(1_500)
    )
    expected = set()
    for account_id, txn_date in {(row["account_id"], row["txn_date"]) for row in rows}:
        account_rows = (row for row in rows if row["account_id"] == account_id)
        if window_amounts := [
            row["amount"]
            for row in account_rows
            if 1 <= (txn_date - row["txn_date"]).days <= 14
        ]:
            expected.add(
                (account_id, txn_date, *reference_compute_statistics(window_amounts))
            )
    ledger_df = make_table_df(spark, "ledger", rows)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = rows_of(
            rolling.rolling_medians(ledger_df, ["account_id"], 14, points_per_task)
        )
    assert len(actual) == len(expected) and set(actual) == expected


def test_large_ledger_is_split_into_bounded_groups(spark, monkeypatch):
    group_sizes = []
    original_frame_statistics = rolling._frame_statistics

    def frame_statistics_spy(points, days):
        group_sizes.extend(
            row["count"] for row in points.groupBy("ledger", "part").count().collect()
        )
        return original_frame_statistics(points, days)

    monkeypatch.setattr(rolling, "_frame_statistics", frame_statistics_spy)
    df = spark.range(120_000).select(
        date_add(lit(BASE_DATE), (col("id") % 6).cast("int")).alias("txn_date"),
        col("id").cast("decimal(18,4)").alias("amount"),
    )
    assert rows_of(rolling.rolling_medians(df, (), 90)) == [
        (
            day(offset),
            *reference_compute_statistics(
                [n for n in range(120_000) if n % 6 < offset]
            ),
        )
        for offset in range(1, 6)
    ]
    assert max(group_sizes) < 5_000


def test_score_requires_baseline_with_nonzero_mad(spark):
    expenses = [(0, -10), (1, 14), (2, 20), (92, 7), (183, 7), (None, 1), (2, None)]
    ledger_df = make_ledger_df(
        spark,
        ({"txn_date": day(offset), "amount": amount} for offset, amount in expenses),
    )
    scores_df = rolling.rolling_expense_scores(ledger_df)
    assert rows_of(scores_df, "txn_id", "baseline_size", "median", "mad", "score") == [
        (0, 0, None, None, None),
        (1, 1, 10, 0, None),
        (2, 2, 12, 2, 4.0),
        (3, 1, 20, 0, None),
        (4, 0, None, None, None),
    ]
