"""Test keyword rule coverage: how many rows each rule matches and is applied to."""

from ledgerloom.operators.keyword_rules import keyword_rule_coverage
from tests.builders import make_ledger_df, rows_of, make_table_df


def test_row_with_multiple_matches_counts_once_per_rule(spark, capsys):
    keywords_by_rule = {1: ["coffee shop"], 2: ["co", "coffee"], 3: ["tea"]}
    rules = [
        {"rule_id": n, "rule_label": "a", "keywords": keywords}
        for n, keywords in keywords_by_rule.items()
    ]
    descriptions = ["Coffee shop coffee shop", "cocoa coffee", "cocoa coffee", None]
    coverage_df = keyword_rule_coverage(
        make_ledger_df(spark, [{"description": text} for text in descriptions]),
        make_table_df(spark, "keyword_rules", rules),
    )
    assert rows_of(coverage_df) == [(1, 1, 1, None), (2, 3, 2, 1), (3, 0, 0, None)]
    coverage_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
