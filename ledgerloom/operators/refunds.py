"""Match refunds one-to-one with their original purchases.

Each credit's match depends on all earlier credits at the same merchant, so a *series* (one ledger
and merchant) is processed in order. Two optimizations keep a skewed series from overloading a
single task without changing the result:

- Interchangeable rows are aggregated before matching. Purchases with the same day and amount form
  a *lot*, and consecutive credits with the same day and amount form a *run*. Individual rows are
  then joined on their rank within the lot or run.
- Each series is partitioned by amount into *tiers* that are matched in parallel. Unmatched credits
  are promoted to the next tier, which is then rematched. Additional competing credits can never
  improve a credit's match, so no credit needs to retry a tier. This is the deferred acceptance
  algorithm (Gale and Shapley, 1962).
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    floor,
    isnull,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.functions import exact
from ledgerloom.functions.ledger import is_type, merchant_name
from ledgerloom.functions.logic import all_not_null
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.session import ship_package
from ledgerloom.skew import (
    join_lookup,
    compute_bucket_offsets,
    id_bucket,
    magnitude_bucket,
    numbered,
    union_all,
)
from ledgerloom.workspace import stored, materialize_all

RETURN_DAYS = 90
ENTRIES_PER_TIER = 200_000

_ROWS_PER_BATCH = 10_000
_TIER = ["series", "tier"]
_LOT = ["series", "lot_day", "lot_units"]

# An entry is a lot if ``run`` is null, otherwise ``count`` credits of a run from offset ``first``.
_ENTRY = [*_TIER, "day", "run", "first", "units", "count"]


def match_refunds(
    ledger: DataFrame,
    keys: Keys = ACCOUNT_KEY,
    return_days: int = RETURN_DAYS,
    entries_per_tier: int = ENTRIES_PER_TIER,
) -> DataFrame:
    """Return one row per credit matched to the purchase that it fully or partially refunds.

    Purchases are expense rows and credits are income rows. Both need a valid merchant, a date and
    a nonzero amount of either sign. A purchase is eligible for a credit at the same merchant if it
    is at least as large and at most ``return_days`` older. Credits are processed by date and id.
    Each is matched to the smallest eligible unmatched purchase, with ties broken by latest date
    and then lowest id.
    """
    candidates_df = stored(_filter_match_candidates(ledger, keys, return_days))
    purchases_df = candidates_df.where("NOT is_credit")
    credits_df, lots_df = materialize_all(
        _assign_credit_runs(candidates_df.where("is_credit")),
        purchases_df.groupBy("series", "day", "units").count(),
    )
    runs_df = (
        credits_df.groupBy("series", "day", "units", "run")
        .count()
        .withColumn("first", lit(0))
    )
    allocations_df = _allocate_runs_to_lots(
        union_all([runs_df, lots_df]), return_days, entries_per_tier
    )

    offset = col("step")
    rank_pairs_df = (
        allocations_df.repartition("run")
        .withColumn("step", explode(sequence(lit(0), col("count") - 1)))
        .select(*_LOT, "run", col("first") + offset, col("taken") + offset)
        .toDF(*_LOT, "run", "turn", "number")
    )
    lot_purchases_df = purchases_df.select(
        "series", "day", "units", "txn_id", "amount"
    ).toDF(*_LOT, "purchase_txn_id", "spend")
    allocated_lot_purchases_df = join_lookup(
        lot_purchases_df, allocations_df.select(*_LOT).distinct(), _LOT, "left_semi"
    )
    return (
        rank_pairs_df.join(credits_df.drop("series"), ["run", "turn"])
        .join(
            numbered(allocated_lot_purchases_df, _LOT, "purchase_txn_id"),
            [*_LOT, "number"],
        )
        .select(
            col("txn_id").alias("refund_txn_id"),
            *(f"series.{key}" for key in keys),
            "purchase_txn_id",
            col("amount").alias("refunded"),
            "spend",
            (col("day") - col("lot_day")).alias("gap_days"),
        )
    )


def _filter_match_candidates(
    ledger: DataFrame, keys: Keys, return_days: int
) -> DataFrame:
    """Return the credits, plus purchases within the date and amount bounds of a series' credits."""
    day, units = col("day"), col("units")
    transactions_df = (
        ledger.where((is_type("expense") | is_type("income")) & (col("amount") != 0))
        .select(
            struct(*keys, merchant_name().alias("merchant_name")).alias("series"),
            "txn_id",
            is_type("income").alias("is_credit"),
            unix_date("txn_date").alias("day"),
            F.abs("amount").alias("amount"),
            exact.units(F.abs("amount")).cast("bigint").alias("units"),
        )
        .where(all_not_null("series.merchant_name", "day"))
    )
    credit_bounds_df = (
        transactions_df.where("is_credit")
        .groupBy("series")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.min(units).alias("least"),
        )
    )
    return (
        join_lookup(transactions_df, credit_bounds_df, ["series"])
        .where((col("first_day") - day <= return_days) & (day <= col("last_day")))
        .where(units >= col("least"))
        .select(*transactions_df.columns)
    )


def _assign_credit_runs(credits: DataFrame) -> DataFrame:
    """Add ``run``, the first ``txn_id`` of each credit's run, and ``turn``, its 0-based offset."""
    window = Window.partitionBy("series", "day", id_bucket("txn_id")).orderBy("txn_id")

    def value_at_run_start(col_name: str) -> Column:
        return F.max(when(col("opens"), col(col_name))).over(window)

    return credits.withColumns(
        {
            "place": row_number().over(window),
            "opens": ~lag("units").over(window).eqNullSafe(col("units")),
        }
    ).select(
        *credits.columns,
        value_at_run_start("txn_id").alias("run"),
        (col("place") - value_at_run_start("place")).alias("turn"),
    )


def _allocate_runs_to_lots(
    entries: DataFrame, return_days: int, entries_per_tier: int
) -> DataFrame:
    """Allocate credit runs to purchase lots, promoting unmatched credits to higher tiers."""
    bucketed_df = entries.withColumn(
        "band", magnitude_bucket(col("units") / exact.UNITS_PER_DOLLAR, 10)
    )
    bucket_tiers_df = stored(
        compute_bucket_offsets(
            bucketed_df, ["series"], lit(1), bool_or(isnull("run")).alias("has_lots")
        )
        .withColumn("tier", floor(col("before_band") / entries_per_tier))
        .select(*_TIER, "band", "has_lots")
    )
    tier_desc_window = Window.partitionBy("series").orderBy(desc("tier"))
    next_tier = F.min(when(bool_or("has_lots"), col("tier")))
    next_tiers_df = bucket_tiers_df.groupBy(*_TIER).agg(
        next_tier.over(
            tier_desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("next_tier")
    )

    def promote_unmatched(results_df: DataFrame) -> DataFrame:
        unmatched_df = results_df.where(isnull("taken")).join(
            next_tiers_df.where(all_not_null("next_tier")), _TIER
        )
        return stored(unmatched_df.withColumn("tier", col("next_tier")).select(*_ENTRY))

    entries = bucketed_df.join(bucket_tiers_df, ["series", "band"])
    results_df = stored(_sweep_tiers(entries, return_days))
    matched_df = results_df.where(all_not_null("taken"))
    while not (promoted_df := promote_unmatched(results_df)).isEmpty():
        affected_tiers_df = promoted_df.select(*_TIER).distinct()
        lots_and_matches_df = union_all([entries.where(isnull("run")), matched_df])
        rematch_df = join_lookup(
            lots_and_matches_df, affected_tiers_df, _TIER, "left_semi"
        )
        results_df = stored(
            _sweep_tiers(union_all([rematch_df, promoted_df]), return_days)
        )
        unaffected_df = join_lookup(matched_df, affected_tiers_df, _TIER, "left_anti")
        matched_df = stored(
            unaffected_df.unionByName(results_df.where(all_not_null("taken")))
        )
    return matched_df


def _sweep_tiers(entries: DataFrame, return_days: int) -> DataFrame:
    """Match runs within each tier, splitting each run into one row per allocated lot.

    ``taken`` is the number of the lot's purchases allocated earlier, or null for unmatched credits.
    """
    entries = entries.select(*_ENTRY)
    lot_columns = {
        "lot_day": col("day"),
        "lot_units": col("units"),
        "taken": col("count"),
    }
    schema = entries.withColumns(lot_columns).schema.toNullable()

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiers = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(*_TIER)
        )
        allocations = (
            allocation
            for _, tier in tiers
            for allocation in _match_tier(tier, return_days)
        )
        for chunk in batched(allocations, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), to_arrow_schema(schema))

    ship_package(entries.sparkSession)
    return (
        entries.repartition(*_TIER)
        .sortWithinPartitions(*_ENTRY)
        .mapInArrow(match_partition, schema)
    )


@dataclass(slots=True)
class _Lot:
    day: int
    units: int
    count: int
    taken: int = 0


def _match_tier(entries: Iterable[dict], return_days: int) -> Iterator[dict]:
    """Greedily match one tier in date order, keeping available lots sorted by match priority."""
    available_lots: list[_Lot] = []
    for entry in entries:
        day, units, offset, remaining = itemgetter("day", "units", "first", "count")(
            entry
        )
        if entry["run"] is None:
            insort(
                available_lots,
                _Lot(day, units, remaining),
                key=lambda lot: (lot.units, -lot.day),
            )
            continue
        index = bisect_left(available_lots, units, key=attrgetter("units"))
        while remaining and index < len(available_lots):
            lot = available_lots[index]
            if lot.taken == lot.count or day - lot.day > return_days:
                del available_lots[index]
                continue
            count = min(remaining, lot.count - lot.taken)
            lot_fields = {
                "lot_day": lot.day,
                "lot_units": lot.units,
                "taken": lot.taken,
            }
            yield {**entry, "first": offset, "count": count, **lot_fields}
            lot.taken, offset, remaining = (
                lot.taken + count,
                offset + count,
                remaining - count,
            )
        if remaining:
            yield {**entry, "first": offset, "count": remaining}
