"""Tests that approximate queries stay within their stated error bounds of the exact results."""

import math

import pytest

from ledgerloom.queries import estimates, sql_parts
from ledgerloom.schemas import EXPORT_COLUMNS
from tests.builders import rows_of
from tests.comparison import run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def test_quartile_rank_error_is_within_one_thousandth(spark, data_dir):
    _, exact_rows = run_sql(
        """SELECT category, list(amount::DOUBLE ORDER BY amount) FROM ledger
           WHERE category NOTNULL AND amount NOTNULL GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    approx_rows = rows_of(estimates.approx_amount_fences(spark, data_dir))
    for row, (category, amounts) in zip(approx_rows, exact_rows, strict=True):
        count, (q1, median, q3) = len(amounts), row[2:5]
        assert row == (
            category,
            count,
            q1,
            median,
            q3,
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
        )
        assert q1 <= median <= q3
        for quantile, estimate in ((0.25, q1), (0.5, median), (0.75, q3)):
            min_rank = max(math.floor((quantile - 0.001) * count) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.001) * count), count - 1)
            assert amounts[min_rank] <= estimate <= amounts[max_rank]


def test_column_distinct_counts_are_within_five_percent(spark, data_dir):
    query = " UNION ALL ".join(
        f"""SELECT '{name}', count({name}), count({sql_parts.number(name)}), count(DISTINCT {name})
            FROM export_rows"""
        for name in EXPORT_COLUMNS
    )
    expected = [
        (*row[:3], about(row[3])) for row in sorted(run_sql(query, data_dir)[1])
    ]
    assert rows_of(estimates.approx_column_distincts(spark, data_dir)) == expected


def test_monthly_reach_is_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        f"""WITH filed AS (SELECT *, {sql_parts.MONTH} AS month FROM ledger
                           WHERE txn_date NOTNULL AND category NOTNULL)
            SELECT category, month, count(*), count(DISTINCT account_id), count(DISTINCT merchant),
                   (SELECT count(DISTINCT merchant) FROM filed AS past
                    WHERE past.category = filed.category AND past.month <= filed.month)
            FROM filed GROUP BY 1, 2 ORDER BY 1, 2""",
        data_dir,
    )
    expected = [(*row[:3], *map(about, row[3:])) for row in exact_rows]
    assert rows_of(estimates.approx_monthly_reach(spark, data_dir)) == expected


def test_frequent_merchants_include_all_heavy_hitters_and_exclude_rare_ones(
    spark, data_dir
):
    _, rows = run_sql(
        "SELECT merchant, count(*) FROM ledger WHERE merchant NOTNULL GROUP BY 1",
        data_dir,
    )
    exact_counts = dict(rows)
    total_count = sum(exact_counts.values())
    approx_counts = dict(rows_of(estimates.approx_frequent_merchants(spark, data_dir)))
    assert {
        merchant
        for merchant, count in exact_counts.items()
        if count >= 0.003 * total_count
    } <= set(approx_counts)
    for merchant, estimate in approx_counts.items():
        assert exact_counts[merchant] >= 0.002 * total_count
        assert abs(estimate - exact_counts[merchant]) <= math.ceil(0.001 * total_count)
