"""Datasets and SVG rendering for the four standard ledger charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions import svg
from ledgerloom.functions.dates import month_label, month_start
from ledgerloom.functions.logic import first_match, all_not_null
from ledgerloom.functions.text import document_fragment
from ledgerloom.operators import display
from ledgerloom.schemas import ACCOUNT_KEY, TOTAL_TYPE, Keys
from ledgerloom.skew import join_lookup, top_k_per_key, union_all
from ledgerloom.workspace import stored

# Maps each chart's name, used for both its dataset and its image, to its title.
CHART_TITLES = {
    "spending_by_category": "Spending by Category",
    "spending_over_time": "Spending Over Time",
    "top_expenses": "Top Expenses",
    "income_vs_expenses": "Income vs Expenses",
}


def chart_datasets(ledger: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Return each ledger's chart data points: ``chart``, 1-based ``place``, ``label`` and ``amount``.

    The ledger is scanned twice: once for the top expenses, and once for an aggregate shared by the
    other three charts.
    """

    def select_points(
        chart: str, df: DataFrame, label_col: str, amount_col: str
    ) -> DataFrame:
        return df.select(
            *keys,
            lit(chart).alias("chart"),
            "place",
            col(label_col).alias("label"),
            col(amount_col).cast(TOTAL_TYPE).alias("amount"),
        )

    # Pre-aggregate by every dimension these charts use, including the sign of the amount.
    totals_df = stored(
        ledger.withColumn("txn_date", month_start("txn_date"))
        .groupBy(
            *keys,
            "txn_type",
            "txn_date",
            "category",
            (col("amount") >= 0).alias("sign"),
        )
        .agg(F.sum("amount").alias("amount"))
    )
    monthly_df = top_k_per_key(
        display.expense_by_month(totals_df, keys), keys, ["month_start"]
    ).withColumn("month", month_label(col("month_start")))
    type_totals_df = top_k_per_key(
        display.totals_by_type(totals_df, keys), keys, ["shown_type"]
    )
    return union_all(
        [
            select_points(
                "spending_by_category",
                display.expense_by_category(totals_df, keys),
                "category",
                "spend",
            ),
            select_points("spending_over_time", monthly_df, "month", "spend"),
            select_points(
                "top_expenses",
                display.top_expenses(ledger, keys),
                "description",
                "spend",
            ),
            select_points("income_vs_expenses", type_totals_df, "shown_type", "total"),
        ]
    )


def render_chart_lines(
    ledgers_df: DataFrame, points_df: DataFrame, keys: Keys = ACCOUNT_KEY
) -> DataFrame:
    """Render all four charts as SVG for each key in ``ledgers_df``, including charts with no data.

    Returns rows of ``chart``, ``position`` and ``text``. Categories are free text with unbounded
    cardinality, so each bar is a separate row; only the line chart's monthly points are collected
    into an array.
    """
    chart = col("chart")
    point_count = col("points")
    max_amount = col("peak")
    is_line = chart == "spending_over_time"
    point = struct("place", "label", col("amount").cast("double").alias("amount"))
    chart_keys_df = ledgers_df.select(
        *keys, explode(lit(list(CHART_TITLES))).alias("chart")
    )
    charts_df = (
        union_all([points_df, chart_keys_df])
        .groupBy(*keys, "chart")
        .agg(
            count("place").alias("points"),
            F.max(point["amount"]).alias("peak"),
            sort_array(
                collect_list(when(is_line & all_not_null("place"), point))
            ).alias("months"),
        )
    )
    title = first_match((chart == name, text) for name, text in CHART_TITLES.items())
    header = (
        when(point_count == 0, svg.empty_chart(title))
        .when(is_line, svg.line_chart(title, col("months"), max_amount))
        .otherwise(svg.bar_chart(title, point_count))
    )
    header_footer = inline(
        array(document_fragment(0, header), document_fragment(point_count + 1, svg.END))
    )
    bars_df = join_lookup(
        points_df.filter(~is_line),
        charts_df.select(*keys, "chart", "peak"),
        [*keys, "chart"],
    )
    bar_cols = col("place").alias("position"), svg.bar(point, max_amount).alias("text")
    return charts_df.select(*keys, "chart", header_footer).unionByName(
        bars_df.select(*keys, "chart", *bar_cols)
    )
