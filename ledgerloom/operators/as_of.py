"""As-of joins that match each row to the closest event in time."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    hour,
    lit,
    struct,
    unix_date,
    when,
)

from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import (
    join_lookup,
    preceding_rows_window,
    union_all,
    cumulative_window,
)

Direction = Literal["backward", "forward", "nearest"]

EXPOSURE_DAYS = 30


class _ScanDirection(NamedTuple):
    """The sort order and aggregate used to find the closest event before or after a timestamp."""

    name: str
    order: Callable[[str], Column]
    closest: Callable[[str], Column]

    def within_hour(self) -> Column:
        window = cumulative_window(["_stretch"], [self.order("_moment")])
        return self.closest("_event").over(window).alias(f"{self.name}_in_hour")

    def from_other_hours(self, keys: Keys) -> Column:
        window = preceding_rows_window(
            [f"_stretch.{key}" for key in keys], [self.order("_stretch._hour")]
        )
        return self.closest(self.name).over(window).alias(self.name)

    def found(self) -> Column:
        return coalesce(f"{self.name}_in_hour", self.name)


_EARLIER = _ScanDirection("_earlier", asc, F.max)
_LATER = _ScanDirection("_later", desc, F.min)
_SCANS_BY_DIRECTION = {
    "backward": [_EARLIER],
    "forward": [_LATER],
    "nearest": [_EARLIER, _LATER],
}


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Keys,
    time_col: str,
    event_time_col: str,
    ties: Sequence[str] = (),
    direction: Direction = "backward",
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each row to the latest event with the same keys at or before its ``time_col``.

    With ``direction="forward"``, match the first event at or after that time instead. With
    ``"nearest"``, match the closer of the two, preferring the earlier one if they are equidistant.
    Among events with the same timestamp, the one with the greatest ``ties`` values is selected.
    The event's non-key columns are appended, and are null if the row has a null timestamp or no
    match within ``tolerance``. Events with a null timestamp are never matched.

    Each row joins to at most one event. To handle skew, rows and events are first deduplicated by
    key and timestamp, then partitioned into hourly buckets. Each bucket is scanned independently
    and propagates only one event to the other buckets, so a hot key can be spread over one task
    per hour.
    """
    if direction not in _SCANS_BY_DIRECTION:
        raise ValueError(
            f"The direction must be one of {', '.join(_SCANS_BY_DIRECTION)}"
        )
    scans = _SCANS_BY_DIRECTION[direction]
    event_cols = [event_time_col, *ties]
    event_cols += [
        name for name in events_df.columns if name not in (*keys, *event_cols)
    ]
    timestamp = col("_moment")
    event = col("_event")
    hour_bucket = unix_date(timestamp.cast("date")) * 24 + hour(timestamp)
    timeline_df = (
        union_all(
            [
                df.select(*keys, col(time_col).alias("_moment")),
                events_df.select(*keys, event_time_col, struct(event_cols)).toDF(
                    *keys, "_moment", "_event"
                ),
            ]
        )
        .filter(all_not_null("_moment"))
        .groupBy(*keys, timestamp)
        .agg(F.max(event).alias("_event"))
        .withColumn("_stretch", struct(*keys, hour_bucket.alias("_hour")))
    )
    carryover_df = (
        timeline_df.groupBy("_stretch")
        .agg(*(scan.closest("_event").alias(scan.name) for scan in scans))
        .select("_stretch", *(scan.from_other_hours(keys) for scan in scans))
    )

    def time_distance(candidate: Column) -> Column:
        return F.abs(candidate[event_time_col] - timestamp)

    def pick_closer(left: Column, right: Column) -> Column:
        return when(time_distance(right) < time_distance(left), right).otherwise(
            coalesce(left, right)
        )

    match = reduce(pick_closer, (scan.found() for scan in scans))
    if tolerance is not None:
        match = when(time_distance(match) <= lit(tolerance), match)
    matches_df = (
        timeline_df.select("*", *(scan.within_hour() for scan in scans))
        .join(carryover_df, "_stretch")
        .select(*keys, timestamp.alias(time_col), match.alias("_event"))
    )
    return join_lookup(df, matches_df, [*keys, time_col]).select(
        *df.columns, "_event.*"
    )


def join_updates_to_uploads(updates_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Join each distinct correction to its account's latest upload as of then, with the upload's age."""
    deduped_df = updates_df.select(
        "update_id", "txn_id", *ACCOUNT_KEY, "changed_at"
    ).distinct()
    joined_df = as_of_join(
        deduped_df, files_df, ACCOUNT_KEY, "changed_at", "received_at", ties=["file_id"]
    )
    age = (col("changed_at") - col("received_at")).cast("bigint").alias("age_seconds")
    return joined_df.select(
        "update_id", "txn_id", *ACCOUNT_KEY, "file_id", "file_name", age
    )


def corrections_before_uploads(
    updates_df: DataFrame, files_df: DataFrame, days: int = EXPOSURE_DAYS
) -> DataFrame:
    """Return the distinct corrections whose account uploads again within ``days``, with that upload.

    An export that overlaps the previous one reimports the original version of a corrected or
    deleted row.
    """
    deduped_df = updates_df.select(
        "update_id", "txn_id", *ACCOUNT_KEY, "changed_at"
    ).distinct()
    matched_df = as_of_join(
        deduped_df,
        files_df,
        ACCOUNT_KEY,
        "changed_at",
        "received_at",
        ties=["file_id"],
        direction="forward",
        tolerance=timedelta(days),
    ).filter(all_not_null("received_at"))
    wait = (col("received_at") - col("changed_at")).cast("bigint").alias("wait_seconds")
    return matched_df.select(
        "update_id", "txn_id", *ACCOUNT_KEY, "file_id", "file_name", wait
    )
