"""Alerts for recurring charges that fail to arrive, driven by timers in the stream's own time.

The clock is the day of the latest ``loaded_at`` of any row. Each series has a row of state and,
while it recurs, a timer. A micro-batch looks only at the series that got rows and those whose timer
the clock has passed. A timer merely has its series looked at, so one that is out of date does no
harm.

State and timers are tables that are committed together with the alerts. That way rows are summed
before they are shuffled, and no Python runs per series as it would in ``applyInPandasWithState``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import overdue
from ledgerloom.operators.overdue import GRACE_DAYS, SERIES_KEY
from ledgerloom.skew import union_all
from ledgerloom.sources.store import Batch, Store, Table
from ledgerloom.streaming.sink import commit_batches
from ledgerloom.workspace import stored

_SERIES_DDL = "account_id bigint, merchant string"

CLOCK = Table("clock", "name string, today date", ("name",))
SERIES_STATE = Table(
    "series_state",
    f"{_SERIES_DDL}, load_day date, {overdue.SUMS_DDL}, alerted date",
    SERIES_KEY,
    sorted_by="account_id",
)
TIMERS = Table("timers", f"{_SERIES_DDL}, alert_date date", SERIES_KEY)
MISSED_CHARGES = Table(
    "missed_charges",
    f"{_SERIES_DDL}, last_date date, next_due date, alert_date date, mean_spend double",
)


def alert_on_missed_charges(
    transactions: DataFrame,
    store: Store,
    grace_days: int = GRACE_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``MISSED_CHARGES`` once a recurring expense is ``grace_days`` past its due date.

    An alert is never changed or withdrawn; a series that resumes and stops again raises another. A
    day is judged once, so a row that arrives behind the clock counts as loaded on the clock's day.
    """

    def write(arrived: DataFrame, batch: Batch) -> None:
        judged = lit(store.read(CLOCK).agg(F.max("today")).first()[0]).cast("date")
        load_day = greatest(col("loaded_at").cast("date"), judged)
        clock = arrived.agg(greatest(F.max(load_day), judged).alias("today"))
        today = lit(
            batch.write(CLOCK, clock.withColumn("name", lit("loads"))).first().today
        )

        loads = stored(overdue.aggregate_daily_loads(arrived, load_day))
        alert_date = col("alert_date")
        is_due = (judged < alert_date) & (alert_date <= today)
        # Both days are literals, so the timers are not even read while the day stays the same.
        woken = store.read(TIMERS).where((judged < today) & is_due)
        before = store.lookup(
            SERIES_STATE, union_all([loads, woken]).select(*SERIES_KEY)
        )
        history = union_all(
            [before.drop("batch").withColumn("is_new", lit(False)), loads]
        )
        versions = stored(overdue.build_schedule_versions(history, today, grace_days))

        current = versions.where("is_current")
        batch.write(MISSED_CHARGES, overdue.alerts(versions))
        batch.write(SERIES_STATE, current)
        batch.write(TIMERS, current.where(alert_date > today))

    needed = transactions.select(
        *SERIES_KEY, "txn_date", "amount", "txn_type", "loaded_at"
    )
    return commit_batches(needed, store, write, interval)
