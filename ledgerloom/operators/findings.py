"""Combine the full analysis of every ledger into one long-format table.

Each finding has a ``section``, a ``place`` (its rank in the section), a ``label`` and a ``figure``.
Some sections also populate ``tally``, ``detail``, ``day`` and a secondary metric, ``context``:

=========  =========  =============  ============  =========  ===========  ================
section    label      figure         tally         detail     day          context
=========  =========  =============  ============  =========  ===========  ================
summary    statistic  value
trend      direction  change in %    month count
growth     category   growth in %                                          last month's sum
category   category   total          amount count
merchant   merchant   total          amount count
month      YYYY-MM    total          amount count             month start
recurring  merchant   mean amount    occurrences   frequency
outlier    merchant   amount         all outliers  category   date
high_day   date       total                                   date         daily mean
=========  =========  =============  ============  =========  ===========  ================
"""

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    lit,
    sqrt,
    try_divide,
    when,
)

from ledgerloom.functions import exact
from ledgerloom.functions.dates import month_label, month_start
from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import first_match, all_not_null
from ledgerloom.operators import trends
from ledgerloom.operators.high_days import high_spending_days
from ledgerloom.operators.outliers import amount_outliers, with_fences
from ledgerloom.operators.quantiles import MEDIAN, QUARTILES, weighted_quantiles
from ledgerloom.operators.recurrence import (
    top_series_by_mean_amount,
    build_series_profiles,
)
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.skew import join_lookup, top_k_per_key, rank_by_amount, union_all
from ledgerloom.workspace import stored, materialize_all

STATISTICS = (
    "transactions",
    "total",
    "mean",
    "median",
    "minimum",
    "maximum",
    "std_dev",
)
CASH_FLOW = ("expenses", "income", "net")
FINDING_COLUMNS = {
    "section": "string",
    "place": "int",
    "label": "string",
    "figure": "double",
    "tally": "bigint",
    "detail": "string",
    "day": "date",
    "context": "double",
}


@dataclass(frozen=True)
class SectionLimits:
    """Maximum number of findings in each limited section. ``None`` means no limit."""

    growth: int | None = 5
    merchant: int = 10
    recurring: int | None = 15
    outlier: int = 10
    high_day: int | None = 5

    def admit(self) -> Column:
        """Return a predicate that is true for findings ranked within their section's limit."""
        cases = (
            (col("section") == field.name, getattr(self, field.name))
            for field in fields(self)
        )
        return coalesce(col("place") <= first_match(cases), lit(True))


DEFAULT_LIMITS = SectionLimits()


def _compute_shared_aggregates(ledger: DataFrame, keys: Keys) -> list[DataFrame]:
    """Materialize the daily category totals, series profiles and value counts shared by sections."""
    daily_totals = ledger.groupBy(*keys, "txn_date", "category").agg(
        total("amount").alias("amount"), count("amount").alias("amounts")
    )
    # Few series are steady, and the frequency of the others is never reported.
    is_steady = col("is_steady")
    series_profiles = build_series_profiles(ledger, keys).select(
        *keys,
        "merchant",
        "occurrences",
        "amounts",
        *(
            when(is_steady, col(name)).alias(name)
            for name in ("mean_amount", "frequency")
        ),
        coalesce("total", lit(0)).alias("total"),
        (is_steady & col("is_regular")).alias("recurs"),
    )
    value_counts = ledger.groupBy(*keys, col("amount").alias("value")).agg(
        count("*").alias("copies")
    )
    return materialize_all(daily_totals, series_profiles, value_counts)


def _build_summary_findings(
    value_counts: DataFrame, keys: Keys, medians: DataFrame
) -> DataFrame:
    """Return summary statistics in long format, with cash flow only if some amount is negative."""
    value, weight = col("value"), col("copies")
    amount_count = F.sum(when(all_not_null("value"), weight))
    # Center on the median to preserve precision: it is within one standard deviation of the mean.
    centered = (value - col("median")).cast("double")
    sum_of_squares = (
        F.sum(weight * centered * centered)
        - F.pow(F.sum(weight * centered), 2) / amount_count
    )
    stats = (
        join_lookup(value_counts, medians.select(*keys, "median"), keys)
        .groupBy(*keys)
        .agg(
            coalesce(F.sum(weight), lit(0)).alias("transactions"),
            total(value * weight).alias("total"),
            exact.mean(total(value * weight), amount_count).alias("mean"),
            first("median").alias("median"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            sqrt(try_divide(sum_of_squares, amount_count - 1)).alias("std_dev"),
            total(when(value < 0, -value * weight)).alias("expenses"),
            total(when(value > 0, value * weight)).alias("income"),
            total(value * weight).alias("net"),
        )
    )
    stack_args = ", ".join(
        f"{position}, '{name}', double({name})"
        for position, name in enumerate(STATISTICS + CASH_FLOW, start=1)
    )
    return stats.selectExpr(
        *keys,
        "expenses",
        f"stack({len(STATISTICS + CASH_FLOW)}, {stack_args}) AS (place, label, figure)",
    ).filter((col("place") <= len(STATISTICS)) | (col("expenses") > 0))


def findings(
    ledger: DataFrame, keys: Keys = ACCOUNT_KEY, limits: SectionLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each ledger's summary, trend, growth, breakdowns, recurring charges and anomalies.

    The ledger is scanned four times: once for each of three aggregates, which are materialized in
    the shared folder, and once to find the outlier rows.
    """

    def build_section(name: str, df: DataFrame, **column_exprs: str) -> DataFrame:
        column_exprs = {"section": f"'{name}'", "place": "place", **column_exprs}
        return df.selectExpr(
            *keys,
            *(
                f"CAST({column_exprs.get(column, 'NULL')} AS {data_type}) AS {column}"
                for column, data_type in FINDING_COLUMNS.items()
            ),
        )

    def aggregate_by(dimension: Column) -> DataFrame:
        labelled = daily_totals.withColumn("label", dimension).filter(
            all_not_null("label")
        )
        return labelled.groupBy(*keys, "label").agg(
            total("amount").alias("total"), F.sum("amounts").alias("amounts")
        )

    daily_totals, series_profiles, value_counts = _compute_shared_aggregates(
        ledger, keys
    )
    quantile_levels = QUARTILES | MEDIAN
    fences = stored(
        with_fences(
            weighted_quantiles(
                value_counts.filter(all_not_null("value")), keys, quantile_levels
            )
        )
    )
    categories = rank_by_amount(aggregate_by(col("category")), keys, "total", "label")
    merchants = top_k_per_key(
        series_profiles, keys, [desc("total"), "merchant"], limits.merchant
    )
    months = top_k_per_key(aggregate_by(month_start("txn_date")), keys, ["label"])
    total_exprs = {"figure": "total", "tally": "amounts"}
    return union_all(
        [
            build_section(
                "summary",
                _build_summary_findings(value_counts, keys, fences),
                label="label",
                figure="figure",
            ),
            build_section(
                "trend",
                trends.spending_trend(daily_totals, keys),
                place="1",
                label="direction",
                figure="change_pct",
                tally="months",
            ),
            build_section(
                "growth",
                trends.category_growth(daily_totals, keys, limits.growth),
                label="category",
                figure="growth_pct",
                context="last_total",
            ),
            build_section("category", categories, label="label", **total_exprs),
            build_section("merchant", merchants, label="merchant", **total_exprs),
            build_section(
                "month",
                months.withColumn("month", month_label(col("label"))),
                label="month",
                day="label",
                **total_exprs,
            ),
            build_section(
                "recurring",
                top_series_by_mean_amount(
                    series_profiles.filter("recurs"), keys, limits.recurring, "merchant"
                ),
                label="merchant",
                figure="mean_amount",
                tally="occurrences",
                detail="frequency",
            ),
            build_section(
                "outlier",
                amount_outliers(ledger, keys, limits.outlier, fences),
                label="merchant",
                figure="amount",
                tally="outliers",
                detail="category",
                day="txn_date",
            ),
            build_section(
                "high_day",
                high_spending_days(daily_totals, keys, limits.high_day),
                label="txn_date",
                figure="total",
                day="txn_date",
                context="daily_mean",
            ),
        ]
    )


def summarize_findings(findings_df: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Summarize the findings as one row per ledger.

    ``recurring`` and ``high_days`` count finding rows, so section limits cap these counts.
    """

    def get_value(section: str, column: str, rank: int = 1) -> Column:
        return F.max(
            when(expr(f"section = '{section}' AND place = {rank}"), col(column))
        )

    def count_findings(section: str) -> Column:
        return count_if(col("section") == section)

    return findings_df.groupBy(*keys).agg(
        get_value("summary", "figure", STATISTICS.index("median") + 1).alias("median"),
        count_findings("month").alias("months"),
        get_value("trend", "label").alias("direction"),
        get_value("category", "label").alias("top_category"),
        get_value("merchant", "label").alias("top_merchant"),
        count_findings("recurring").alias("recurring"),
        coalesce(get_value("outlier", "tally"), lit(0)).alias("outliers"),
        count_findings("high_day").alias("high_days"),
    )
