"""Tests for merchant name clustering and keyword rule matching."""

from itertools import combinations

import pytest

from ledgerloom.operators import keyword_rules, merchants
from ledgerloom.operators.components import connected_components
from ledgerloom.queries import categories, recurrence
from ledgerloom.sources.tables import read_table
from tests.builders import day, make_ledger_df, rows_of, transactions, write_tables
from tests.comparison import run_sql


def is_fuzzy_match(left, right):
    shorter, longer = sorted(
        ("".join(filter(str.isalpha, name.lower())) for name in (left, right)), key=len
    )
    if shorter == longer:
        return shorter != ""
    return len(shorter) >= 8 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_group_merchants(counts_by_name):
    group_by_name = {name: {name} for name in counts_by_name}
    for left, right in combinations(counts_by_name, 2):
        if is_fuzzy_match(left, right):
            merged = group_by_name[left] | group_by_name[right]
            group_by_name |= dict.fromkeys(merged, merged)
    return sorted(
        (
            name,
            min(group, key=lambda n: (-counts_by_name[n], n)),
            len(group),
            sum(map(counts_by_name.get, group)),
        )
        for name, group in group_by_name.items()
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "empty_dir"])
def test_name_groups_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, counts = run_sql(
        "SELECT merchant, count(*) FROM ledger WHERE merchant NOTNULL GROUP BY 1",
        data_dir,
    )
    assert rows_of(
        categories.merchant_name_groups(spark, data_dir)
    ) == reference_group_merchants(dict(counts))


def test_single_deletions_cluster_transitively_down_to_eight_letters(spark):
    name = "abcdefghijklmn"
    ledger_df = make_ledger_df(
        spark, [{"merchant": name[:length]} for length in (7, *range(8, 15), 11)]
    )
    canonical_df = merchants.with_canonical_merchants(
        ledger_df, merchants.cluster_merchant_names(ledger_df)
    )
    assert rows_of(canonical_df.groupBy("merchant").count()) == [
        (name[:7], 1),
        (name[:11], 8),
    ]


def test_detects_recurring_charge_across_merchant_spellings(spark, tmp_path):
    names = [
        "Streamflix Plus",
        "STREAMFLIX PLUS #2",
        "Streamflix Plus",
        "Streamflx Plus",
    ]
    rows = transactions(
        {"merchant": name, "txn_date": day(30 * n)} for n, name in enumerate(names)
    )
    data_dir = write_tables(tmp_path, {"ledger": rows})
    assert recurrence.recurring_transactions(spark, data_dir).isEmpty()
    recurring_df = recurrence.recurring_across_spellings(spark, data_dir)
    assert rows_of(recurring_df) == [(1, 1, "Streamflix Plus", 10, 4, "monthly")]


def test_connected_components_of_path_cycle_and_star_graphs(spark):
    groups = [range(0, 200), range(200, 230), range(300, 400)]
    edges = [(n, n + 1) for group in groups[:2] for n in group[:-1]] + [(229, 200)]
    edges += [(300, n) for n in groups[2][1:]]
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, ["source", "target"])
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(group) for group in groups
    ]


def test_connected_components_converge_on_long_paths(spark):
    edges_df = (
        spark.range(50_000)
        .filter("id <> 100")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert rows_of(sizes_df, "count") == [(101,), (49_900,)]


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_rules_match_as_literal_substrings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ledger_df, rules_df = (
        read_table(spark, data_dir, name) for name in ("ledger", "keyword_rules")
    )
    valid_rules = rules_df.filter("rule_label IS NOT NULL").orderBy("rule_id").collect()

    def get_matching_rule_ids(text):
        return [
            rule.rule_id
            for rule in valid_rules
            if text is not None
            and any(
                keyword in text.lower()
                for keyword in rule.keywords or ()
                if keyword is not None
            )
        ]

    expected = [
        (txn_id, get_matching_rule_ids(text))
        for txn_id, text in rows_of(ledger_df, "txn_id", "description")
    ]
    matched_df = keyword_rules.with_matching_rules(ledger_df, rules_df)
    assert rows_of(matched_df, "txn_id", "rule_ids") == expected
