"""Markdown reports of findings, rendered as one row per line so no report must fit in a single row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    format_number,
    inline,
    lit,
    when,
)

from ledgerloom.functions import formats
from ledgerloom.functions.logic import first_match
from ledgerloom.functions.text import null_if_empty, document_fragment
from ledgerloom.operators.charts import CHART_TITLES
from ledgerloom.schemas import ACCOUNT_KEY, Keys

_TITLE = "# Financial Transaction Analysis Report"
_CHART_LINKS = "\n\n".join(
    f"![{title}]({chart}.svg)" for chart, title in CHART_TITLES.items()
)

# Report sections in order, each with its heading and the fallback text used if it has no findings.
_SECTIONS = {
    "summary": ("## Summary Statistics", "No transactions."),
    "charts": ("## Visualizations", _CHART_LINKS),
    "trend": (
        "## Spending Trends",
        "A trend needs transactions in at least two months.",
    ),
    "growth": (
        "### Top Growing Categories",
        "No category shows growth from the first month to the last.",
    ),
    "category": (
        "## Category & Merchant Breakdown\n\n### By Category",
        "No transaction has a category.",
    ),
    "merchant": ("### Top Merchants", "No transaction has a merchant."),
    "month": ("### By Month", "No transaction has a date."),
    "recurring": ("## Recurring Transactions", "No transactions recur."),
    "outlier": ("## Anomaly Detection", "No amount is unusual."),
    "high_day": ("### High Spending Days", "No day stands out."),
}

# The position of each heading. The gaps leave room for any rank (``place``) a finding can have.
_SECTION_OFFSETS = {
    section: index << 32 for index, section in enumerate(_SECTIONS, start=1)
}

# The display label for each summary statistic.
_STATISTIC_TITLES = {
    "transactions": "Total Transactions",
    "total": "Total Amount",
    "mean": "Average Transaction",
    "median": "Median Transaction",
    "minimum": "Min Transaction",
    "maximum": "Max Transaction",
    "std_dev": "Standard Deviation",
    "expenses": "Total Expenses",
    "income": "Total Income",
    "net": "Net",
}


def _format_finding() -> Column:
    """Format a finding as a Markdown list item, prefixing a section's first item with any intro."""
    label, metric, count, day = (
        col(name) for name in ("label", "figure", "tally", "day")
    )
    escaped_label = formats.escape_markdown(label)
    amount = formats.money(metric)
    context_amount = formats.money(col("context"))
    percent = formats.format_signed_percent(metric)
    txn_count_text = formats.counted(count, "transaction")

    def format_item(title: Column, value: Column, note: Column | None = None) -> Column:
        if note is None:
            return formats.filled("- **%s**: %s", title, value)
        return formats.filled("- **%s**: %s (%s)", title, value, note)

    outlier_intro = formats.filled(
        "Found **%s**.\n", formats.counted(count, "unusual transaction")
    )
    outlier_details = concat_ws(
        ", ",
        escaped_label,
        formats.escape_markdown(col("detail")),
        formats.format_long_date(day),
    )
    text_by_section = {
        "summary": format_item(
            first_match(
                (label == key, title) for key, title in _STATISTIC_TITLES.items()
            ),
            when(label == "transactions", format_number(metric, 0)).otherwise(amount),
        ),
        "trend": formats.filled(
            "- **Trend**: %s\n- **Change**: %s over %s",
            label,
            percent,
            formats.counted(count, "month"),
        ),
        "growth": format_item(
            escaped_label, percent, concat(context_amount, lit(" in the last month"))
        ),
        "category": format_item(escaped_label, amount, txn_count_text),
        "merchant": format_item(escaped_label, amount, txn_count_text),
        "month": format_item(formats.format_long_month(day), amount, txn_count_text),
        "recurring": format_item(
            escaped_label,
            amount,
            concat_ws(", ", "detail", formats.counted(count, "occurrence")),
        ),
        "outlier": concat_ws(
            "\n",
            when(col("place") == 1, outlier_intro),
            format_item(
                amount,
                coalesce(null_if_empty(outlier_details), lit("No additional details")),
            ),
        ),
        "high_day": format_item(
            formats.format_long_date(day),
            amount,
            concat(lit("daily average "), context_amount),
        ),
    }
    return first_match(
        (col("section") == section, text) for section, text in text_by_section.items()
    )


def render_report_lines(findings_df: DataFrame, keys: Keys = ACCOUNT_KEY) -> DataFrame:
    """Render each ledger's report title, headings and findings as ``position`` and ``text`` rows.

    Sorting by ``position`` and joining ``text`` with newlines produces a Markdown document that
    links to ``<chart>.svg`` images in the same directory.
    """

    def render_heading(section: str) -> Column:
        heading, fallback_text = _SECTIONS[section]
        text = when(array_contains("sections", section), f"\n{heading}\n")
        return document_fragment(
            _SECTION_OFFSETS[section], text.otherwise(f"\n{heading}\n\n{fallback_text}")
        )

    headings_df = (
        findings_df.groupBy(*keys)
        .agg(collect_set("section").alias("sections"))
        .select(
            *keys,
            inline(
                array(document_fragment(0, _TITLE), *map(render_heading, _SECTIONS))
            ),
        )
    )
    section_offset = first_match(
        (col("section") == section, offset)
        for section, offset in _SECTION_OFFSETS.items()
    )
    items_df = findings_df.select(
        *keys,
        (section_offset + col("place")).alias("position"),
        _format_finding().alias("text"),
    )
    return headings_df.unionByName(items_df)
