"""Tests that every query with reference SQL returns the same columns and rows as that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom import queries
from tests.comparison import assert_matches_sql

EMPTY_TABLE_QUERIES = [
    "age_of_money",
    "categorize_by_own_rules",
    "chart_datasets",
    "corrections_before_uploads",
    "double_charges",
    "exchange_ofx_downloads",
    "exchange_xml_statements",
    "grace_period_tradeoff",
    "import_without_framing",
    "month_restatements",
    "nowcast_monthly_spend",
    "refresh_monthly_totals",
    "rolling_expense_scores",
    "rolling_merchant_counts",
    "spending_cube",
    "statements_to_reports",
    "stream_high_spending_days",
    "stream_missed_charges",
    "stream_month_close",
    "whole_ledger_summary",
    "write_ledger",
]


def load_reference_queries():
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            if f"{name.upper()}_SQL" in members:
                queries_by_name[name] = (query, members[f"{name.upper()}_SQL"])
    return queries_by_name


REFERENCE_QUERIES = load_reference_queries()
CASES = [
    (name, folder)
    for folder in ("awkward_dir", "sample_dir")
    for name in REFERENCE_QUERIES
]
CASES += [(name, "empty_dir") for name in EMPTY_TABLE_QUERIES]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""

    def compare(name, data_dir):
        query, reference_sql = REFERENCE_QUERIES[name]
        return assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_reference_sql(comparisons, name, folder):
    row_count = comparisons[name, folder].result()
    assert row_count > 0 or folder == "empty_dir"
