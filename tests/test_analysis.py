"""Test the ledger analyses against hand-computed results and at their threshold boundaries."""

import re
from datetime import date
from fractions import Fraction
from itertools import groupby
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit, when

from ledgerloom.errors import InvalidLedgerError
from ledgerloom.operators import display, high_days, recurrence, totals, trends
from ledgerloom.operators.charts import render_chart_lines
from ledgerloom.operators.findings import findings
from ledgerloom.operators.validation import validate_ledger
from ledgerloom.plans.reports import write_ledger_report, write_documents
from tests.builders import day, make_ledger_df, money, rows_of

HOUSEHOLD_TRANSACTIONS = [
    ("2024-01-05", 15, "StreamCo", "Fun"),
    ("2024-01-08", 40, "GymCo", "Health"),
    ("2024-01-15", 40, "GymCo", "Health"),
    ("2024-01-22", 42, "GymCo", "Health"),
    ("2024-01-25", 20, "CafeCo", "Food"),
    ("2024-02-05", 15, "StreamCo", "Fun"),
    ("2024-02-10", 55, "CafeCo", "Food"),
    ("2024-02-14", 900, "TechCo", "Shopping"),
    ("2024-02-20", -300, "TechCo", "Shopping"),
    ("2024-03-05", 15, "StreamCo", "Fun"),
    ("2024-03-09", 30, "CafeCo", "Food"),
    ("2024-03-12", 25, "CabCo", "Travel"),
]


def household_rows():
    return [
        {
            "txn_date": date.fromisoformat(iso_date),
            "amount": amount,
            "description": merchant,
            "merchant": merchant,
            "category": category,
            "txn_type": "expense" if amount > 0 else "income",
        }
        for iso_date, amount, merchant, category in HOUSEHOLD_TRANSACTIONS
    ]


@pytest.fixture
def household(spark):
    return make_ledger_df(spark, household_rows())


def test_findings_without_grouping_keys(household):
    sections = {}
    for row in sorted(
        findings(household, keys=()).collect(), key=lambda row: row.place
    ):
        sections.setdefault(row.section, []).append(
            (row.label, round(row.figure, 2), row.tally)
        )
    assert [value for _, value, _ in sections.pop("summary")] == [
        12,
        897,
        74.75,
        27.5,
        -300,
        900,
        276.92,
        300,
        1197,
        897,
    ]
    assert sections == {
        "trend": [("Increasing", 90.45, 3)],
        "growth": [("Travel", 2500, None), ("Food", 50, None), ("Fun", 0, None)],
        "category": [
            ("Shopping", 600, 2),
            ("Health", 122, 3),
            ("Food", 105, 3),
            ("Fun", 45, 3),
            ("Travel", 25, 1),
        ],
        "merchant": [
            ("TechCo", 600, 2),
            ("GymCo", 122, 3),
            ("CafeCo", 105, 3),
            ("StreamCo", 45, 3),
            ("CabCo", 25, 1),
        ],
        "month": [("2024-01", 157, 5), ("2024-02", 670, 4), ("2024-03", 70, 3)],
        "recurring": [("GymCo", 40.67, 3), ("StreamCo", 15, 3)],
        "outlier": [("TechCo", 900, 2), ("TechCo", -300, 2)],
        "high_day": [("2024-02-14", 900, None)],
    }


def test_top_expenses_break_ties_by_row_order(household):
    top_rows = rows_of(display.top_expenses(household, keys=()), "place", "txn_id")
    assert [txn_id for _, txn_id in top_rows] == [7, 6, 3, 1, 2, 10, 11, 4, 0, 5]


def test_category_month_pivot_fills_missing_values_with_zero(household):
    assert rows_of(
        totals.pivot_category_month(household, ["Food", "Travel"], keys=())
    ) == [
        (date(2024, 1, 1), 20, 0),
        (date(2024, 2, 1), 55, 0),
        (date(2024, 3, 1), 30, 25),
    ]


def test_amount_stability_is_exact_at_ten_percent_threshold(spark):
    series = {
        "population formula": [89, 100, 111],
        "just under": ["90.0001", 110, 90, 110],
        "huge and just under": ["9000000000000.0001", 11e12, 9e12, 11e12],
        "beyond exact range": ["99999999999999"] * 200,
        "exactly": ["0.09", "0.11", "0.09", "0.11"],
        "huge and exactly": [9e12, 11e12, 9e12, 11e12],
        "two rows": [5, 5],
        "negative": [-5, -5, -5],
        "null amount": [5, 5, 5, None],
    }
    ledger_df = make_ledger_df(
        spark, ({"merchant": m, "amount": a} for m in series for a in series[m])
    )
    stable_merchants = {
        row.merchant for row in recurrence.stable_amount_merchants(ledger_df).collect()
    }
    assert stable_merchants == set(list(series)[:4])


def test_cadence_thresholds(spark):
    expected = {
        (0, 7, 28): None,
        (0, 0, 30, 30, 60, 60): "bi-weekly",
        (4, 4, 4): "every 0 days",
        (0, 10, 21): "every 10 days",
        (0, 9, 18): "weekly",
        (0, 9, 19): "every 9 days",
        (0, 33): "monthly",
    }
    ledger_df = make_ledger_df(
        spark,
        (
            {"merchant": str(days), "txn_date": day(n)}
            for days in expected
            for n in days
        ),
    )
    actual = dict(
        rows_of(recurrence.merchant_cadence(ledger_df), "merchant", "frequency")
    )
    assert actual == {str(days): frequency for days, frequency in expected.items()}


def test_relaxed_rule_by_description_finds_more_recurring_transactions(household):
    rule = recurrence.RecurrenceRule(
        by="description", max_amount_variation=Fraction(1, 2)
    )
    recurring_df = recurrence.recurring_transactions(household, k=None, rule=rule)
    assert rows_of(recurring_df, "place", "description") == [
        (1, "GymCo"),
        (2, "CafeCo"),
        (3, "StreamCo"),
    ]


def test_trend_thresholds(spark):
    monthly_totals = [
        (100, 105),
        (100, "105.0001"),
        (100, 95),
        (100, 94),
        (0, 50),
        (-100, -200),
        (7,),
    ]
    ledger_df = make_ledger_df(
        spark,
        (
            {"account_id": account, "txn_date": day(31 * month), "amount": amount}
            for account, amounts in enumerate(monthly_totals)
            for month, amount in enumerate(amounts)
        ),
    )
    directions = [
        direction
        for _, direction in rows_of(
            trends.spending_trend(ledger_df), "account_id", "direction"
        )
    ]
    assert directions == [
        "Stable",
        "Increasing",
        "Stable",
        "Decreasing",
        "Stable",
        "Increasing",
    ]


def test_growth_ranking_is_exact_beyond_double_precision(spark):
    monthly_totals = {
        "a": ("3000000000000.0001", "4000000000000.0001"),
        "b": (3, 4),
        "c": ("0.3", "0.4"),
    }
    ledger_df = make_ledger_df(
        spark,
        (
            {"category": name, "txn_date": day(40 * month), "amount": amount}
            for name in monthly_totals
            for month, amount in enumerate(monthly_totals[name])
        ),
    )
    assert rows_of(trends.category_growth(ledger_df), "place", "category") == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
    ]


def test_day_exactly_two_stddevs_above_mean_is_not_flagged(spark):
    daily_totals = {1: ["0.3", "0.1"] + ["0.2"] * 7, 2: ["0.3001", "0.1"] + ["0.2"] * 7}
    ledger_df = make_ledger_df(
        spark,
        (
            {"account_id": account, "txn_date": day(offset), "amount": amount}
            for account in daily_totals
            for offset, amount in enumerate(daily_totals[account])
        ),
    )
    assert rows_of(
        high_days.high_spending_days(ledger_df), "account_id", "txn_date"
    ) == [(2, day(0))]


def test_validation_rejects_missing_columns_and_empty_ledger(household):
    with pytest.raises(InvalidLedgerError, match="lacks required columns: merchant"):
        validate_ledger(household.drop("merchant", "txn_type"))
    with pytest.raises(InvalidLedgerError, match="empty"):
        validate_ledger(household.limit(0))


def test_unparseable_amount_becomes_null_unless_strict(household):
    amount = when(col("txn_id") == 0, "x").otherwise("1.5")
    raw_df = household.limit(2).drop("txn_type").withColumn("amount", amount)
    assert rows_of(validate_ledger(raw_df), "amount", "txn_type") == [
        (None, None),
        (money("1.5"), None),
    ]
    with pytest.raises(PySparkException, match="Unreadable amount: x"):
        validate_ledger(raw_df, strict=True).collect()


def test_reports_render_expected_markdown_and_link_to_valid_charts(spark, tmp_path):
    # Synthetic names containing markup, to exercise escaping.
    markup_row = {
        "account_id": 2,
        "merchant": "**a**\n# <b>",
        "category": "x & <y>\x00",
        "description": None,
    }
    null_row = {
        "account_id": 3,
        **dict.fromkeys(["txn_date", "amount", "merchant", "category"]),
    }
    documents = write_ledger_report(
        make_ledger_df(spark, [*household_rows(), markup_row, null_row]), str(tmp_path)
    )

    reports = {}
    lines = sorted(
        documents.rows.select("account_id", "run", "path", "position", "text").collect()
    )
    for (account, run, path), report_lines in groupby(lines, key=lambda line: line[:3]):
        report_path, report = tmp_path / "reports" / run / path, "\n".join(
            line.text for line in report_lines
        )
        assert report_path.read_text() == report + "\n"
        reports[account] = report.splitlines()
        links = [
            line.split("(")[1].rstrip(")")
            for line in reports[account]
            if line.startswith("![")
        ]
        assert len(links) == 4
        assert all(
            ElementTree.parse(report_path.parent / link).getroot().tag.endswith("svg")
            for link in links
        )
    assert {
        "- **Total Income**: $1,197.00",
        "- **Min Transaction**: -$300.00",
        "- **Change**: +90.4% over 3 months",
        "- **Travel**: $25.00 (1 transaction)",
        "- **February 2024**: $670.00 (4 transactions)",
        "- **GymCo**: $40.67 (weekly, 3 occurrences)",
        "Found **2 unusual transactions**.",
        "- **$900.00**: TechCo, Shopping, February 14, 2024",
        "- **February 14, 2024**: $900.00 (daily average $74.75)",
    } <= set(reports[1])
    assert r"- **\*\*a\*\* # \<b\>**: $10.00 (1 transaction)" in reports[2]
    assert {"- **Median Transaction**: n/a", "No transaction has a date."} <= set(
        reports[3]
    )
    assert reports[3][:5] == [
        "# Financial Transaction Analysis Report",
        "",
        "## Summary Statistics",
        "",
        "- **Total Transactions**: 1",
    ]
    assert (
        "$970.00"
        in (tmp_path / "reports" / run / "1/spending_over_time.svg").read_text()
    )


@pytest.mark.parametrize("keys", [("account_id",), ()])
def test_reports_thousands_of_categories_with_bounded_row_size(spark, tmp_path, keys):
    labels = [f"label {i}" for i in range(1, 3001)]
    findings_df, points_df = make_category_findings(
        spark, accounts=[1], categories=len(labels)
    )
    report_lines_df = write_documents(findings_df, points_df, keys, str(tmp_path)).rows
    chart_lines_df = render_chart_lines(
        findings_df.select(*keys).distinct(), points_df, keys
    )
    assert (
        max(
            len(line.text)
            for line in [*report_lines_df.collect(), *chart_lines_df.collect()]
        )
        < 500
    )

    (report_path,) = tmp_path.glob("reports/**/report.md")
    assert re.findall(r"\*\*(label \d+)\*\*", report_path.read_text()) == labels
    svg = ElementTree.parse(report_path.parent / "spending_by_category.svg").getroot()
    assert [text.text for text in svg.findall("{*}g/{*}svg/{*}text")] == labels
    widths = [float(bar.get("width")) for bar in svg.findall("{*}g/{*}rect")]
    assert widths[:2] == [340, 170] and int(svg.get("height")) > 26 * len(labels)


def test_rerun_output_contains_no_stale_reports(spark, tmp_path):
    for accounts in (["1", "2"], ["3"]):
        findings_df, points_df = make_category_findings(spark, accounts, categories=1)
        report_lines_df = write_documents(
            findings_df, points_df, ["account_id"], str(tmp_path)
        ).rows
        (run,) = {line.run for line in report_lines_df.collect()}
        assert (
            sorted(folder.name for folder in (tmp_path / "reports" / run).iterdir())
            == accounts
        )


def make_category_findings(spark, accounts, categories):
    """Build findings and chart points where the category at rank n has a total of 6000 / n."""
    base_df = spark.range(1, categories + 1).withColumn(
        "account_id", explode(lit(accounts))
    )
    common_exprs = "account_id", "int(id) AS place", "concat('label ', id) AS label"
    findings_df = base_df.selectExpr(
        *common_exprs,
        "'category' AS section",
        "6000 / id AS figure",
        "1L AS tally",
        "string(NULL) AS detail",
        "date(NULL) AS day",
        "double(NULL) AS context",
    )
    return findings_df, base_df.selectExpr(
        *common_exprs, "'spending_by_category' AS chart", "6000 / id AS amount"
    )


def test_top_category_pivot_infers_columns_from_data(spark):
    categories = [
        "Food & Drink",
        " food/drink",
        "FOOD DRINK",
        "Éco",
        "éco",
        "Rent",
        "?",
        None,
    ]
    rows = [{"category": name} for name in categories] + [
        {"txn_date": day(40), "amount": 1}
    ]
    pivot_df = totals.pivot_top_categories_by_month(
        make_ledger_df(spark, rows), keys=(), k=2
    )
    assert pivot_df.columns == ["month_start", "in_food_drink", "in_éco", "elsewhere"]
    assert rows_of(pivot_df) == [(day(0), 30, 20, 20), (day(31), 0, 0, 1)]
