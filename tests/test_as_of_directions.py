"""Test as-of joins in each direction, with and without a tolerance, against brute-force search."""

from datetime import datetime, timedelta
from random import Random

import pytest

from ledgerloom.operators.as_of import as_of_join
from ledgerloom.schemas import ACCOUNT_KEY
from tests.builders import rows_of, make_table_df

ZERO_DURATION = timedelta(0)


@pytest.mark.parametrize("tolerance", [None, timedelta(minutes=40)])
@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_as_of_join_matches_brute_force(spark, direction, tolerance):
    rng = Random(2)
    timestamps = [
        None,
        *(datetime(2024, 1, 1) + timedelta(minutes=20 * step) for step in range(120)),
    ]

    def make_events(id_col, time_col, count, accounts):
        return [
            {
                id_col: i,
                "account_id": rng.choice(accounts),
                time_col: rng.choice(timestamps),
            }
            for i in range(count)
        ]

    updates = make_events("update_id", "changed_at", 400, [1, 1, 2, 3])
    files = make_events("file_id", "received_at", 70, [1, 1, 1, 1, 2])

    def find_best_match(update):
        candidates = []
        for file in files:
            if file["account_id"] == update["account_id"] and file["received_at"]:
                delta = file["received_at"] - update["changed_at"]
                in_direction = {
                    "backward": delta <= ZERO_DURATION,
                    "forward": delta >= ZERO_DURATION,
                    "nearest": True,
                }
                if in_direction[direction] and abs(delta) <= (
                    tolerance or timedelta.max
                ):
                    candidates.append((-abs(delta), -delta, file["file_id"]))
        return max(candidates)[-1] if candidates else None

    input_dfs = make_table_df(spark, "ledger_updates", updates), make_table_df(
        spark, "statement_files", files
    )
    time_cols = "changed_at", "received_at"
    joined_df = as_of_join(
        *input_dfs, ACCOUNT_KEY, *time_cols, ["file_id"], direction, tolerance
    )
    assert rows_of(joined_df, "update_id", "file_id") == [
        (update["update_id"], update["changed_at"] and find_best_match(update))
        for update in updates
    ]
