"""Alert on accounts whose feed has stopped, for example because a bank connection broke.

The stream clock is the date of the latest ``loaded_at`` seen. Each active account has two integers
of state and an event-time timeout. Both are cleared when the timeout fires, so state size is
bounded by the number of recently active accounts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, pmod, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.functions.dates import SECONDS_PER_DAY, start_of_day
from ledgerloom.session import ship_package
from ledgerloom.skew import NUM_SALT_BUCKETS, id_bucket
from ledgerloom.sources.store import Batch, Store, Table
from ledgerloom.streaming.sink import commit_batches

SILENCES = Table("silences", "account_id bigint, last_load date, alert_date date")

# Both fields are days since the Unix epoch. The deadline is the last day a load is still on time.
_STATE = "last_day int, deadline int"


@dataclass(frozen=True)
class InactivityPolicy:
    """Allow an account to be inactive for ``factor`` times the gap between its last two loads.

    The timeout is clamped between ``least_days`` and ``factor * least_days``. New accounts get the
    maximum.
    """

    least_days: int = 40
    factor: int = 3

    def __post_init__(self):
        if min(self.least_days, self.factor) < 1:
            raise ValueError("The days and the factor must be 1 or more")

    def days_after(self, gap_days: int | None) -> int:
        """Return the days of inactivity allowed after ``gap_days`` (``None`` for a first load)."""
        capped_gap = (
            self.least_days if gap_days is None else min(gap_days, self.least_days)
        )
        return max(self.least_days, self.factor * capped_gap)


def alert_on_silent_accounts(
    transactions: DataFrame,
    store: Store,
    patience: InactivityPolicy = InactivityPolicy(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``SILENCES`` on the first day an account exceeds its inactivity timeout.

    An account that resumes and stops again raises a new alert. Rows must arrive ordered by their
    ``loaded_at`` date; rows behind the watermark do not count as activity.

    Each day's rows are salted and deduplicated to a few per account before the stateful operator.
    """
    load_day = col("loaded_at").cast("date")
    ship_package(transactions.sparkSession)
    alerts_df = (
        transactions.select(
            "account_id",
            unix_date(load_day).alias("day"),
            start_of_day(load_day).alias("clock"),
            pmod(id_bucket("txn_id"), NUM_SALT_BUCKETS).alias("salt"),
        )
        # A 12-hour delay accepts more rows for the current day while expiring all earlier days.
        .withWatermark("clock", "12 hours")
        .dropDuplicates()
        .groupBy("account_id")
        .applyInPandasWithState(
            partial(_track_inactivity, patience),
            f"account_id bigint, {_STATE}",
            _STATE,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            "account_id",
            date_from_unix_date("last_day").alias("last_load"),
            date_from_unix_date(col("deadline") + 1).alias("alert_date"),
        )
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch.write(SILENCES, batch_df)

    return commit_batches(alerts_df, store, write_batch, interval, "append")


def _track_inactivity(
    patience: InactivityPolicy,
    key: tuple[int],
    loads: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update an account's state, emitting an alert on timeout or for each load past its deadline."""
    last_day, deadline = state.getOption or (None, None)
    alerts = []
    if state.hasTimedOut:
        alerts.append((*key, last_day, deadline))
        state.remove()
    else:
        for day in sorted({day for pdf in loads for day in pdf["day"].tolist()}):
            if last_day is None:
                last_day = day
                deadline = day + patience.days_after(None)
            elif day > last_day:
                if day > deadline:
                    alerts.append((*key, last_day, deadline))
                last_day, deadline = day, day + patience.days_after(day - last_day)
        state.update((last_day, deadline))
        deadline_ms = deadline * SECONDS_PER_DAY * 1_000
        state.setTimeoutTimestamp(max(deadline_ms, state.getCurrentWatermarkMs() + 1))
    if alerts:
        yield pd.DataFrame(alerts, columns=["account_id", "last_day", "deadline"])
