"""Detect recurring charges that have a stable amount and a regular interval.

A *series* is all rows for one ledger and merchant. A single aggregation reduces each series to a
few sums and its set of distinct dates, whose size is bounded by the date range rather than the row
count. The same aggregates are used as streaming state.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    datediff,
    floor,
    format_string,
    get,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    try_sum,
    when,
    zip_with,
)

from ledgerloom.functions import exact
from ledgerloom.functions.logic import first_match, all_not_null
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import id_bucket, top_k_per_key, with_previous_value

# Frequency label -> inclusive (min, max) range of the mean gap, in days.
FREQUENCIES = {"weekly": (5, 9), "bi-weekly": (12, 16), "monthly": (28, 33)}


@dataclass(frozen=True)
class RecurrenceRule:
    """Grouping column and thresholds for recurrence detection. Both upper bounds are exclusive."""

    by: str = "merchant"
    min_occurrences: int = 3
    max_amount_variation: Fraction = Fraction(1, 10)
    max_gap_deviation: int = 7


DEFAULT_RULE = RecurrenceRule()


def transaction_gaps(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, by: str = "merchant"
) -> DataFrame:
    """Return the previous transaction and gap in days for each dated row after a series' first."""
    dated_df = ledger.filter(all_not_null(by, "txn_date")).select(
        "txn_id", *keys, by, "txn_date"
    )
    lagged_df = with_previous_value(
        dated_df,
        [*keys, by],
        levels=["txn_date", id_bucket("txn_id"), "txn_id"],
        value=struct("txn_id", "txn_date"),
    )
    return lagged_df.filter(all_not_null("previous")).select(
        "txn_id",
        *keys,
        by,
        col("previous.txn_id").alias("previous_txn_id"),
        datediff("txn_date", "previous.txn_date").alias("gap_days"),
    )


def _has_stable_amount(rule: RecurrenceRule) -> Column:
    count = col("occurrences")
    total = col("total")
    max_variation_squared = rule.max_amount_variation**2
    total_units = exact.units(total)
    has_low_variation = coalesce(
        exact.product(max_variation_squared.denominator, count, col("squares"))
        < exact.product(
            max_variation_squared.denominator + max_variation_squared.numerator,
            total_units,
            total_units,
        ),
        col("spread") < float(rule.max_amount_variation) * exact.mean(total, count),
    )
    has_all_amounts = col("amounts") == count
    return (
        (count >= rule.min_occurrences)
        & has_all_amounts
        & (total > 0)
        & has_low_variation
    )


def _gap_statistics(rule: RecurrenceRule) -> dict[str, Column]:
    """Build the gap statistic columns. ``steps`` omits zero-day gaps, which add nothing to sums."""
    gap_count = col("gaps")
    span = col("span")
    positive_gaps = col("steps")
    sum_of_squares = aggregate(
        positive_gaps, lit(0).cast("bigint"), lambda acc, gap: acc + gap * gap
    )
    scaled_variance = exact.product(gap_count, sum_of_squares) - span * span
    has_low_deviation = scaled_variance < exact.product(
        rule.max_gap_deviation**2, gap_count, gap_count
    )
    same_week_count = floor(array_min(positive_gaps) / 7) == floor(
        array_max(positive_gaps) / 7
    )
    is_regular = (gap_count > 0) & (
        has_low_deviation | coalesce(same_week_count, lit(False))
    )
    mean_gap = try_divide(span, gap_count)
    frequency = first_match(
        (span.between(gap_count * min_gap, gap_count * max_gap), name)
        for name, (min_gap, max_gap) in FREQUENCIES.items()
    ).otherwise(format_string("every %d days", floor(mean_gap)))
    return {
        "mean_gap": mean_gap,
        "gap_std_dev": try_divide(sqrt(scaled_variance), gap_count),
        "is_regular": is_regular,
        "frequency": when(is_regular, frequency),
    }


def build_series_profiles(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, rule: RecurrenceRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per series with amount statistics, gap statistics and two recurrence flags.

    ``is_steady``: the series has at least ``min_occurrences`` rows, no null amounts, a positive
    mean and a population standard deviation below ``max_amount_variation`` times that mean.
    ``is_regular``: the standard deviation of the gaps between dated rows is below
    ``max_gap_deviation`` days, or all positive gaps span the same number of whole weeks.
    """
    aggregates_df = (
        ledger.filter(all_not_null(rule.by))
        .groupBy(*keys, rule.by)
        .agg(
            F.count("*").alias("occurrences"),
            F.count("amount").alias("amounts"),
            F.sum("amount").alias("total"),
            try_sum(exact.square(col("amount"))).alias("squares"),
            stddev_pop("amount").alias("spread"),
            F.min("amount").alias("minimum"),
            F.max("amount").alias("maximum"),
            (F.count("txn_date") - 1).alias("gaps"),
            sort_array(collect_set("txn_date")).alias("days"),
        )
    )
    return with_recurrence_flags(aggregates_df, rule)


def with_recurrence_flags(
    aggregates_df: DataFrame, rule: RecurrenceRule = DEFAULT_RULE
) -> DataFrame:
    """Add the derived columns of ``build_series_profiles`` to precomputed per-series aggregates."""
    days = col("days")
    first_day = get(days, 0)
    last_day = try_element_at(days, lit(-1))
    positive_gap_count = greatest(size(days) - 1, lit(0))
    return aggregates_df.withColumns(
        {
            "mean_amount": exact.mean(col("total"), col("amounts")),
            "is_steady": _has_stable_amount(rule),
            "last_date": last_day,
            "span": datediff(last_day, first_day).cast("bigint"),
            "steps": zip_with(
                F.slice(days, 2, positive_gap_count),
                F.slice(days, 1, positive_gap_count),
                lambda later, earlier: datediff(later, earlier).cast("bigint"),
            ),
        }
    ).withColumns(_gap_statistics(rule))


def stable_amount_merchants(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, rule: RecurrenceRule = DEFAULT_RULE
) -> DataFrame:
    """Return the series whose amounts are positive and nearly constant."""
    return (
        build_series_profiles(ledger, keys, rule)
        .filter("is_steady")
        .select(*keys, rule.by, "occurrences", "mean_amount", "minimum", "maximum")
    )


def merchant_cadence(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, rule: RecurrenceRule = DEFAULT_RULE
) -> DataFrame:
    """Return the frequency and regularity of each series with at least two dated rows."""
    return (
        build_series_profiles(ledger, keys, rule)
        .filter(col("gaps") > 0)
        .select(
            *keys, rule.by, "gaps", "mean_gap", "gap_std_dev", "is_regular", "frequency"
        )
    )


def recurring_series(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, rule: RecurrenceRule = DEFAULT_RULE
) -> DataFrame:
    """Return the profiles of series that have both a stable amount and a regular interval."""
    return build_series_profiles(ledger, keys, rule).filter(
        col("is_steady") & col("is_regular")
    )


def recurring_transactions(
    ledger: DataFrame,
    keys: Keys = ACCOUNT_KEY,
    k: int | None = 15,
    rule: RecurrenceRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the top ``k`` recurring series per ledger by mean amount."""
    return top_series_by_mean_amount(
        recurring_series(ledger, keys, rule), keys, k, rule.by
    )


def top_series_by_mean_amount(
    profiles_df: DataFrame, keys: Keys, k: int | None, by: str
) -> DataFrame:
    """Return the top ``k`` rows of ``build_series_profiles`` output per ledger by mean amount."""
    mean_sort_key = exact.fraction_sort_key(
        exact.units(col("total")), col("occurrences")
    )
    ranked_df = top_k_per_key(profiles_df, keys, [mean_sort_key.desc(), by], k)
    return ranked_df.select(
        *keys, "place", by, "mean_amount", "occurrences", "frequency"
    )
