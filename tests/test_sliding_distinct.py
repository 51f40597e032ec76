"""Test sliding-window distinct counts against a brute-force, set-based reference."""

from random import Random

import pytest
from pyspark.sql.functions import col, date_add, floor, lit, when

from ledgerloom.operators.sliding_distinct import (
    rolling_merchant_counts,
    sliding_distinct_counts,
)
from tests.builders import BASE_DATE, day, make_ledger_df, rows_of

NORMALIZED_MERCHANTS = {
    "Inn": "inn",
    " INN ": "inn",
    "Bar": "bar",
    "Zoo": "zoo",
    "Unknown": None,
    None: None,
}


@pytest.mark.parametrize("days", [1, 7])
def test_rolling_merchant_counts_match_reference(spark, days):
    rng = Random(days)
    visits = [
        (
            rng.choice([1, 1, 2]),
            rng.choice([None, *range(90)]),
            rng.choice(list(NORMALIZED_MERCHANTS)),
        )
        for _ in range(300)
    ]
    valid_visits = [
        (key, offset, NORMALIZED_MERCHANTS[name])
        for key, offset, name in visits
        if offset is not None and NORMALIZED_MERCHANTS[name]
    ]

    def get_merchants(account_id, start, end):
        return {
            merchant
            for key, offset, merchant in valid_visits
            if key == account_id and start <= offset <= end
        }

    expected = []
    for account_id, offset in sorted({visit[:2] for visit in valid_visits}):
        day_merchants = get_merchants(account_id, offset, offset)
        not_seen_recently, first_seen = (
            day_merchants - get_merchants(account_id, start, offset - 1)
            for start in (offset - days, 0)
        )
        window_merchants = get_merchants(account_id, offset - days + 1, offset)
        expected.append(
            (
                account_id,
                day(offset),
                *map(
                    len,
                    (day_merchants, not_seen_recently, first_seen, window_merchants),
                ),
            )
        )
    rows = [
        {"account_id": key, "txn_date": day(offset), "merchant": name}
        for key, offset, name in visits
    ]
    ledger_df = make_ledger_df(
        spark, [*rows, {"merchant": "Employer", "txn_type": "income"}]
    )
    assert rows_of(rolling_merchant_counts(ledger_df, days=days)) == expected


def test_distinct_counts_handle_single_group_with_skewed_value(spark):
    id_col = col("id")
    df = spark.range(90_000).select(
        when(id_col % 3 == 0, -1).otherwise(id_col).alias("value"),
        date_add(lit(BASE_DATE), floor(id_col / 30_000).cast("int")).alias("day"),
    )
    assert rows_of(sliding_distinct_counts(df, (), col("value"), "day", 2)) == [
        (day(0), 20_001, 20_001, 20_001, 20_001),
        (day(1), 20_001, 20_000, 20_000, 40_001),
        (day(2), 20_001, 20_000, 20_000, 40_001),
    ]
    with pytest.raises(ValueError):
        sliding_distinct_counts(df, (), col("value"), "day", 0)
