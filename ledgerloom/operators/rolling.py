"""Compute the exact median and median absolute deviation (MAD) over a sliding window of days.

Rows are first aggregated into *points*: a day, an amount and a row count. A *frame* is the set of
points in the window preceding a given day. Frames are never materialized or sorted individually.
With a ledger's points sorted by day, each frame is a contiguous range, and a single wavelet matrix
answers all range queries.

A ledger with too many points for one task is aggregated into a histogram of narrow amount buckets
(*bands*) instead. The counts identify the few bands that can contain a frame's median or MAD. Only
those are expanded into points, and the rest of the frame is replaced by up to four weighted
representative points. Both paths produce identical results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    log1p,
    row_number,
    signum,
    struct,
    try_divide,
    unix_date,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.functions import exact
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.range_order import WaveletMatrix
from ledgerloom.operators.spending import filter_explicit_expenses
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.session import ship_package
from ledgerloom.skew import join_lookup, union_all
from ledgerloom.workspace import stored

BASELINE_DAYS = 90
POINTS_PER_TASK = 50_000

# Each band is 0.5% wide, so about 8,300 bands cover all possible amounts.
_BANDS_PER_LOG_UNIT = 200
_ALL_DAYS = 1 << 32


def rolling_expense_scores(
    ledger: DataFrame,
    keys: Keys = ACCOUNT_KEY,
    days: int = BASELINE_DAYS,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Score each dated expense against its ledger's expenses in the preceding ``days`` days.

    The ``score`` is ``(spend - median) / mad``. It is null if the baseline is empty or if most of
    its amounts are equal, which makes the MAD zero.
    """
    expenses_df = (
        filter_explicit_expenses(ledger)
        .where(all_not_null("txn_date", "amount"))
        .select("txn_id", *keys, "txn_date", "amount")
    )
    baselines_df = rolling_medians(expenses_df, keys, days, points_per_task)
    deviation = (col("amount") - col("median")).cast("double")
    return join_lookup(expenses_df, baselines_df, [*keys, "txn_date"]).select(
        "txn_id",
        *keys,
        "txn_date",
        col("amount").alias("spend"),
        coalesce("baseline_size", lit(0)).alias("baseline_size"),
        "median",
        "mad",
        try_divide(deviation, col("mad").cast("double")).alias("score"),
    )


def rolling_medians(
    rows: DataFrame, keys: Keys, days: int, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Return the count, median and MAD of the amounts 1 to ``days`` days before each ``txn_date``.

    Dates with an empty window are omitted. Every input row must have a non-null ``txn_date`` and
    ``amount``. Amounts may have either sign.
    """
    if not 0 < days < _ALL_DAYS // 2:
        raise ValueError(f"{days} is no number of days that a baseline can have")
    ship_package(rows.sparkSession)
    points_df = stored(
        rows.groupBy(
            struct(lit(0), *keys).alias("ledger"),
            unix_date("txn_date").cast("bigint").alias("day"),
            exact.units(col("amount")).cast("bigint").alias("value"),
        ).agg(count("*").alias("copies"))
    )
    skewed_keys_df = stored(
        points_df.groupBy("ledger").count().where(col("count") > points_per_task)
    )
    frame_points_df = points_df.withColumns({"frame": col("day"), "part": lit(0)})
    if not skewed_keys_df.isEmpty():
        frame_points_df = join_lookup(
            frame_points_df, skewed_keys_df, ["ledger"], "left_anti"
        ).unionByName(
            _build_frame_summaries(
                join_lookup(points_df, skewed_keys_df, ["ledger"], "left_semi"), days
            )
        )

    def to_dollars(col_name: str, scale_factor: int, decimal_type: str) -> Column:
        scaled_units = col(col_name).cast("decimal(19,0)")
        return (scaled_units / (scale_factor * exact.UNITS_PER_DOLLAR)).cast(
            decimal_type
        )

    return _frame_statistics(frame_points_df, days).select(
        *(f"ledger.{key}" for key in keys),
        date_from_unix_date(col("frame").cast("int")).alias("txn_date"),
        col("size").alias("baseline_size"),
        to_dollars("centre", 2, "decimal(19,5)").alias("median"),
        to_dollars("spread", 4, "decimal(20,6)").alias("mad"),
    )


def _frame_statistics(points: DataFrame, days: int) -> DataFrame:
    """Compute statistics for each ``frame`` from the points in its ``ledger`` and ``part``."""
    group_cols = ["ledger", "part"]
    stat_cols = ("size", "centre", "spread")
    is_group_start = (
        row_number().over(Window.partitionBy(*group_cols).orderBy("day")) == 1
    )
    schema = points.select(
        "ledger", "frame", *map(col("value").alias, stat_cols)
    ).schema

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches):
            day, frame, value, counts = (
                batch[name].to_numpy() for name in ("day", "frame", "value", "copies")
            )
            group_offset = (
                np.cumsum(batch["opens"].to_numpy(zero_copy_only=False)) * 2 * _ALL_DAYS
            )
            frames, row_indices = np.unique(group_offset + frame, return_index=True)
            start, end = np.searchsorted(group_offset + day, [frames - days, frames])
            is_nonempty = start < end
            stats = WaveletMatrix(value, counts).centre_and_spread(
                start[is_nonempty], end[is_nonempty]
            )
            frame_keys = batch.select(["ledger", "frame"]).take(
                row_indices[is_nonempty]
            )
            yield pa.record_batch([*frame_keys.columns, *stats], schema.names)

    sorted_df = points.withColumn("opens", is_group_start).sortWithinPartitions(
        *group_cols, "day"
    )
    return sorted_df.mapInArrow(compute_partition_stats, schema.toNullable())


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. ``opens`` marks each group's first row."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        split_index = np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False)).max(
            initial=-1
        )
        if split_index > 0 or (split_index == 0 and pending):
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending, batch = [], batch[split_index:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _build_frame_summaries(points: DataFrame, days: int) -> DataFrame:
    """Reduce each frame to a few points with the same statistics, in a separate ``part``."""
    value = col("value")
    age_days = col("frame") - col("day")
    bucketed_df = points.withColumn(
        "band", floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    )
    schema = bucketed_df.withColumnRenamed("day", "frame").schema.toNullable()
    summarize = partial(_summarize_ledger_frames, days, to_arrow_schema(schema))
    summaries_df = stored(
        bucketed_df.groupBy("ledger", "day", "band")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .groupBy("ledger")
        .applyInArrow(lambda cells: summarize(cells), schema)
    )
    expanded_df = (
        bucketed_df.join(
            summaries_df.select("ledger", "band", "frame"), ["ledger", "band"]
        )
        .where(age_days.between(1, days))
        .groupBy("ledger", "frame", value)
        .agg(F.sum("copies").alias("copies"))
    )
    representatives_df = summaries_df.where(isnull("band")).drop("band")
    return union_all([expanded_df, representatives_df]).withColumns(
        {"part": col("frame"), "day": col("frame") - 1}
    )


def _summarize_ledger_frames(days: int, schema: pa.Schema, cells: pa.Table) -> pa.Table:
    """Return each frame's bands to expand and its representative points.

    ``cells`` holds one ledger's counts by day and band.
    """
    cells = cells.sort_by("day")
    day = cells["day"].to_numpy()
    cell_counts = cells["copies"].to_numpy()
    band_bounds = (
        cells.group_by("band")
        .aggregate([("low", "min"), ("high", "max")])
        .sort_by("band")
    )
    band, low, high = (
        band_bounds[name].to_numpy() for name in ("band", "low_min", "high_max")
    )
    band_indices = np.searchsorted(band, cells["band"])
    ledger = cells["ledger"][0].as_py()
    rows = []
    for frame in np.unique(day):
        frame_slice = slice(*np.searchsorted(day, [frame - days, frame]))
        counts = np.bincount(
            band_indices[frame_slice], cell_counts[frame_slice], len(band)
        ).astype(np.int64)
        if len(nonempty := np.flatnonzero(counts)):
            summary_rows = _summarize_frame(
                band[nonempty], low[nonempty], high[nonempty], counts[nonempty]
            )
            rows += ({"ledger": ledger, "frame": frame, **row} for row in summary_rows)
    return pa.Table.from_pylist(rows, schema)


def _summarize_frame(
    band: np.ndarray, low: np.ndarray, high: np.ndarray, counts: np.ndarray
) -> Iterator[dict]:
    """Yield the bands to expand for one frame, then representative points for the other bands.

    A band can be collapsed if it does not contain the median and its deviations are guaranteed to
    be all below or all above the MAD. Collapsed bands on the same side of both the median and the
    MAD are equivalent to any one of their values weighted by their total count. As in
    ``WaveletMatrix``, medians and deviations are doubled so that they remain integers.
    """

    def index_at_rank(values: np.ndarray, rank: int) -> int:
        order = np.argsort(values)
        return order[np.searchsorted(np.cumsum(counts[order]), rank, "right")]

    lower_rank = (counts.sum() - 1) // 2
    upper_rank = counts.sum() // 2
    median_indices = [index_at_rank(low, lower_rank), index_at_rank(low, upper_rank)]
    min_median = low[median_indices].sum()
    max_median = high[median_indices].sum()
    min_deviation = np.maximum(2 * low - max_median, min_median - 2 * high)
    max_deviation = np.maximum(2 * high - min_median, max_median - 2 * low)
    is_within_mad = (
        max_deviation < min_deviation[index_at_rank(min_deviation, lower_rank)]
    )
    is_collapsed = is_within_mad | (
        min_deviation > max_deviation[index_at_rank(max_deviation, upper_rank)]
    )
    is_collapsed[median_indices] = False
    yield from ({"band": band_id} for band_id in band[~is_collapsed])
    regions = 2 * (band > band[median_indices[0]]) + is_within_mad
    for region in np.unique(regions[is_collapsed]):
        region_mask = is_collapsed & (regions == region)
        yield {"value": low[region_mask][0], "copies": counts[region_mask].sum()}
