"""Test queries on small synthetic tables with hand-computed expected results."""

import json
from datetime import date, datetime
from math import sqrt

import pytest
from pytest import approx

from ledgerloom.queries import (
    anomalies,
    categories,
    export_rows,
    recurrence,
    saved_ledgers,
    spending,
    totals,
)
from tests.builders import (
    day,
    make_line_rows,
    money,
    rows_of,
    transactions,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
MAX_AMOUNT = "99999999999999.9999"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and returns its sorted rows."""
    return lambda query, **tables: rows_of(query(spark, write_tables(tmp_path, tables)))


def ledger(columns, *rows):
    return transactions(dict(zip(columns.split(), row)) for row in rows)


def charges(merchant, amounts, account=1):
    """Build one row per amount, 30 days apart, with fields in ``CHARGE_COLUMNS`` order."""
    return [
        (account, merchant, day(30 * n), amount) for n, amount in enumerate(amounts)
    ]


CHARGE_COLUMNS = "account_id merchant txn_date amount"
MIXED_TXN_TYPE_LEDGER = ledger(
    "account_id txn_type category amount",
    (1, "EXPENSE", "b", -5),
    (1, "expense", "a", 5),
    (1, "expense", "c", None),
    (1, "expense", None, 1),
    (1, "expense ", "a", 7),
    (1, None, "a", 100),
    (2, None, "a", 0),
    (2, None, "b", 30),
    (2, None, "a", -4),
    (2, None, "a", None),
)


def test_txn_type_is_inferred_from_sign_only_for_untyped_accounts(run):
    assert [
        row[2:] for row in run(spending.display_ledger, ledger=MIXED_TXN_TYPE_LEDGER)
    ] == [
        ("expense", 5, True),
        ("expense", 5, True),
        ("expense", None, True),
        ("expense", 1, True),
        ("expense ", 7, False),
        (None, 100, False),
        ("expense", 0, True),
        ("expense", 30, True),
        ("income", 4, False),
        ("income", None, False),
    ]
    expenses = run(spending.expenses_only, ledger=MIXED_TXN_TYPE_LEDGER)
    assert [row[0] for row in expenses] == [0, 1, 2, 3, 6, 7]
    assert run(spending.totals_by_type, ledger=MIXED_TXN_TYPE_LEDGER) == [
        (1, "expense", 11),
        (1, "expense ", 7),
        (2, "expense", 30),
        (2, "income", 4),
    ]


def test_category_ranking_breaks_ties_by_name(run):
    assert run(spending.expense_by_category, ledger=MIXED_TXN_TYPE_LEDGER) == [
        (1, "a", 1, 5),
        (1, "b", 2, 5),
        (1, "c", 3, 0),
        (2, "a", 2, 0),
        (2, "b", 1, 30),
    ]


def test_audit_detects_sign_convention_per_account(run):
    rows = ledger(
        "account_id txn_type amount",
        (1, "expense", -5),
        (1, "expense", -1),
        (1, "expense", 2),
        (1, "transfer", -10),
        (2, "expense", -1),
        (2, "expense", 1),
        (2, "Income", -9),
        (3, "expense", 4),
        (4, None, -3),
        (4, "expense", 0),
    )
    assert run(spending.sign_convention_audit, ledger=rows) == [
        (1, "expenses_negative", 16, 8, 8),
        (2, "income_negative", 10, 2, 8),
        (3, "unsigned", 0, 4, -4),
        (4, "unknown", 3, 0, 3),
    ]


def test_monthly_queries_handle_missing_months(run):
    rows = ledger(
        "txn_date txn_type category amount",
        (JANUARY, "expense", "a", -10),
        (JANUARY, "income", "b", 50),
        (MARCH, "expense", "a", 40),
        (None, "expense", "c", 999),
    )
    assert run(spending.monthly_cash_flow, ledger=rows) == [
        (1, JANUARY, 50, 10, 40, 40),
        (1, FEBRUARY, 0, 0, 0, 40),
        (1, MARCH, 0, 40, -40, 0),
    ]
    assert run(spending.forecast_monthly_expense, ledger=rows) == [
        (1, 3, approx(15), date(2024, 4, 1), approx(50 / 3 + 30)),
    ]
    assert run(totals.category_month_matrix, ledger=rows) == [
        (1, JANUARY, "a", -10),
        (1, JANUARY, "b", 50),
        (1, MARCH, "a", 40),
        (1, MARCH, "b", 0),
    ]


def test_top_merchant_share_is_relative_to_all_merchants(run):
    low_spend_rows = [(1, f"m{n:02}", 1) for n in range(12)]
    rows = ledger(
        "account_id merchant amount",
        *low_spend_rows,
        (1, "z", -4),
        (2, "z", 4),
        (2, None, 99),
    )
    top_merchants = run(spending.merchant_leaders, ledger=rows)
    assert [row[2:] for row in top_merchants] == [
        (1, "z", 8, 2, 0.4),
        *((n + 2, f"m{n:02}", 1, 1, 0.05) for n in range(9)),
    ]


def test_transaction_gaps_order_by_date_then_id(run):
    rows = ledger(
        "merchant txn_date",
        ("a", day(9)),
        ("a", day(2)),
        ("a", None),
        ("a", day(2)),
        ("A", day(5)),
        (None, day(1)),
    )
    assert run(recurrence.transaction_gaps, ledger=rows) == [
        (0, 1, "a", 3, 7),
        (3, 1, "a", 1, 0),
    ]


def test_recurring_schedule_subscriptions_and_fixed_spending(run):
    rows = ledger(
        CHARGE_COLUMNS,
        *charges("gym", [-10, -10, -10]),
        (1, "shop", day(121), 7),
        *charges("gym", [20, 20, 20], account=2),
        (2, None, day(120), 1),
        *charges("gym", [5, 5], account=3),
    )
    assert run(recurrence.recurring_expense_schedule, ledger=rows) == [
        (1, "gym", 10, 30, day(60), day(90), approx(365 / 3), True),
        (2, "gym", 20, 30, day(60), day(90), approx(730 / 3), False),
    ]
    assert run(recurrence.subscription_merchants, ledger=rows) == [("gym", 3, 2, 15)]
    assert run(recurrence.fixed_and_variable_spending, ledger=rows) == [
        (1, JANUARY, 20, 20, 0),
        (1, MARCH, 10, 10, 0),
        (1, date(2024, 5, 1), 7, 0, 7),
        (2, JANUARY, 40, 40, 0),
        (2, MARCH, 20, 20, 0),
        (2, date(2024, 4, 1), 1, 0, 1),
        (3, JANUARY, 10, 0, 10),
    ]


def test_price_change_requires_three_charges_at_old_price_and_two_at_new(run):
    rows = ledger(
        CHARGE_COLUMNS,
        *charges("cut", [8, 8, 8, 6, 6]) * 2,
        *charges("blip", [8, 8, 8, 6, 8]),
        *charges("young", [8, 8, 6, 6]),
    )
    assert run(recurrence.price_changes, ledger=rows) == [
        (1, "cut", day(90), 8, 6, -25)
    ]


def test_outliers_are_strictly_outside_iqr_bounds(run):
    food_rows = [("food", amount) for amount in (1, 2, 3, 4, "-7.0001")]
    rent_rows = [("rent", amount) for amount in (100, 200, 300, 400, 700, None)]
    assert run(
        anomalies.category_outliers,
        ledger=ledger("category amount", *food_rows, *rent_rows),
    ) == [
        (4, 1, "food", money("7.0001"), 7),
    ]
    rows = ledger(
        "account_id amount", (1, -6), (1, 2), (2, 3), (2, 4), (3, 7), (3, None)
    )
    assert run(anomalies.whole_ledger_summary, ledger=rows) == [
        (6, 10, 2, -6, 7, approx(sqrt(23.5)), 2, 3, 4, 1, 0),
    ]


def test_high_spending_day_reports_top_merchant(run):
    baseline_rows = [(1, "cafe", day(n), 1) for n in range(10)]
    spike_rows = [(1, "b", day(10), 30), (1, "a", day(10), -30), (1, None, day(10), 40)]
    assert run(
        anomalies.high_day_merchants,
        ledger=ledger(CHARGE_COLUMNS, *baseline_rows, *spike_rows),
    ) == [
        (1, day(10), 100, 3, "a", 30),
    ]


def test_trailing_window_excludes_rows_older_than_90_days(run):
    max_amount_rows = [(1, "x", day(-1), MAX_AMOUNT)] * 11
    baseline_rows = [(1, "x", day(n), 1) for n in range(10)]
    rows = ledger(
        CHARGE_COLUMNS,
        *max_amount_rows,
        *baseline_rows,
        (1, "x", day(90), 2),
        (1, "x", day(92), 50),
    )
    assert run(anomalies.trailing_high_days, ledger=rows) == [(1, day(90), 2, 10, 1)]


def test_lowest_matching_rule_id_takes_precedence(run):
    rules = [
        {"rule_id": rule_id, "rule_label": label, "keywords": keywords}
        for rule_id, (label, keywords) in enumerate(
            [
                (None, ["tea"]),
                ("kid's 2go", [None, "100%", "tea"]),
                ("x", ["Cake"]),
                ("cakes", ["cake", "ak"]),
                ("none", None),
            ]
        )
    ]
    rows = ledger("description", ("CAKE and TEA",), ("cake",), ("1000",), (None,))
    tables = {"ledger": rows, "keyword_rules": rules}
    assert run(categories.categorize_by_own_rules, **tables) == [
        (0, 1, "Kid'S 2Go"),
        (1, 3, "Cakes"),
        (2, None, "Home"),
        (3, None, "Home"),
    ]
    assert run(categories.keyword_rule_coverage, **tables) == [
        (0, 0, 0, None),
        (1, 1, 1, None),
        (2, 0, 0, None),
        (3, 2, 1, 1),
        (4, 0, 0, None),
    ]


def test_category_fill_counts_each_account_once_per_merchant(run):
    rows = ledger(
        "account_id merchant category",
        (9, "DELI ", "Other"),
        (9, "Unknown", None),
        (1, "unknown", "toys"),
        *[(1, "deli", "bakery")] * 3,
        (2, "Deli", " Food"),
        (3, "deli", "food"),
    )
    suggestions = run(categories.fill_categories_by_merchant, ledger=rows)
    assert suggestions == [(0, "food", 2), (1, None, 0)]


def test_suggested_keywords_require_three_accounts_and_90_percent_precision(run):
    rows = ledger(
        "account_id description category",
        *((n % 3, "Pizza2go pizza pie" + " night" * (n > 0), "Food") for n in range(9)),
        (1, "pizza night", "fun"),
        (1, "pizza", "other"),
        *[(1, "habit", "food")] * 5,
    )
    assert run(categories.suggest_keywords, ledger=rows) == [
        ("pizza", "food", 10, 9, 1)
    ]


EXPORT_TABLES = {
    "statement_lines": make_line_rows(
        {
            0: [
                " ",
                '\ufeff"d;x",n',
                "13/01/2024,1",
                "3/4/2024,1,extra",
                "5/5/2024",
                '"a,b",NA',
            ],
            2: ["n;z;a"],
            7: ["unlisted"],
        }
    ),
    "statement_files": [
        {
            "file_id": n,
            "account_id": 1,
            "file_name": "f",
            "received_at": datetime(2024, 1, 1),
        }
        for n in range(3)
    ],
}


def test_normalization_falls_back_across_known_columns(run):
    raw_rows = [
        {
            "description": " ",
            "note": "unused",
            "raw_type": "?",
            "kind": " IN ",
            "store": "s",
        },
        {
            "memo": "Q&Z Shop - 5",
            "raw_date": "2024-01-05",
            "raw_type": "out",
            "debit": "-2",
        },
        {"credit": MAX_AMOUNT, "debit": f"-{MAX_AMOUNT}"},
    ]
    rows = [
        {"row_id": n, "account_id": 1, "received_at": datetime(2024, 1, 9), **row}
        for n, row in enumerate(raw_rows)
    ]
    assert run(export_rows.normalize_descriptions, export_rows=rows) == [
        (0, "", "description"),
        (1, "Q&Z Shop - 5", "memo"),
        (2, "No description", None),
    ]
    assert run(export_rows.extract_merchants, export_rows=rows)[:2] == [
        (0, "s", "s", "s", "s"),
        (1, "Q&Z", "Q&Z Shop", "Q&Z", "Q&Z Shop"),
    ]
    assert run(export_rows.normalize_types, export_rows=rows) == [
        (0, "income", "kind"),
        (1, "expense", "raw_type"),
        (2, "expense", None),
    ]
    net_amounts = [
        row[2] for row in run(export_rows.normalize_amounts, export_rows=rows)
    ]
    assert net_amounts == [0, 2, 2 * money(MAX_AMOUNT)]
    assert run(export_rows.export_quality, export_rows=rows) == [
        (1, JANUARY, 3, 2, 1, 1, 1, 1)
    ]


def test_analyze_ledger_files_summarizes_saved_ledger(run):
    entries = [
        ("2024-01-01", "gym", 10),
        ("2024-01-31", "gym", "10"),
        ("2024-03-01", "gym", 10),
        ("soon", "shop", 100),
        ("2024-03-02", None, None),
    ]
    records = [
        {
            "date": raw_date,
            "description": "",
            "amount": amount,
            "merchant": name,
            "category": name,
        }
        for raw_date, name, amount in entries
    ]
    bodies = [json.dumps(records), "[]"]
    files = [
        {"ledger_file_id": n, "body": body} for n, body in enumerate(bodies, start=1)
    ]
    assert run(saved_ledgers.analyze_ledger_files, ledger_files=files) == [
        (1, 5, 130, 10, 2, "Decreasing", "shop", "shop", 1, 1, 0),
    ]
