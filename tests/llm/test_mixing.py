"""Test hierarchical token budget allocation and document sampling for data mixtures."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from ledgerloom.llm.mixing import (
    MixtureConfig,
    compute_leaf_budgets,
    build_mixture,
    word_count,
)
from tests.builders import rows_of
from tests.llm.corpus import make_docs_df, with_conflicting_columns

SCHEMA = "doc_id bigint, domain string, lang string, source string, n_tokens bigint"


def compute_source_budgets(spark, tokens_by_leaf, config):
    rows = [
        (doc_id, *leaf, tokens)
        for doc_id, (leaf, tokens) in enumerate(tokens_by_leaf.items())
    ]
    budgets_df = compute_leaf_budgets(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), config
    )
    return dict(budgets_df.select("source", "budget").collect())


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    config = MixtureConfig({("web",): 3, ("web", "en"): 2}, tokens=1200, max_epochs=2)
    tokens_by_leaf = {
        ("web", "en", "small"): 50,
        ("web", "en", "large"): 5000,
        ("web", "de", "german"): 5000,
        ("books", "en", "novels"): 5000,
    }
    assert compute_source_budgets(spark, tokens_by_leaf, config) == {
        "small": 100,
        "large": 500,
        "german": 300,
        "novels": 300,
    }
    tokens_by_leaf["web", "en", "large"] = 100
    assert compute_source_budgets(spark, tokens_by_leaf, config) == {
        "small": 100,
        "large": 200,
        "german": 600,
        "novels": 300,
    }
    tokens_by_leaf["web", "de", "german"] = 200
    assert compute_source_budgets(spark, tokens_by_leaf, config) == {
        "small": 100,
        "large": 200,
        "german": 400,
        "novels": 500,
    }


def reference_allocation(budget, capacities, weights, path=()):
    """Recursively split a budget by weight, redistributing the excess from children at capacity."""
    if path in capacities:
        return {path[-1]: budget}
    child_capacity = Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacity[leaf[: len(path) + 1]] += capacity
    allocated = {}
    while pending := [child for child in child_capacity if child not in allocated]:
        rate = (budget - sum(allocated.values())) / sum(
            weights[child] for child in pending
        )
        saturated = [
            child for child in pending if child_capacity[child] <= rate * weights[child]
        ]
        allocated |= {
            child: min(child_capacity[child], rate * weights[child])
            for child in saturated or pending
        }
    subtree_budgets = (
        reference_allocation(amount, capacities, weights, child)
        for child, amount in allocated.items()
    )
    return {
        source: amount
        for budgets in subtree_budgets
        for source, amount in budgets.items()
    }


def test_budgets_match_reference_allocation(spark):
    rng = random.Random(9)
    tokens_by_leaf = {
        (rng.choice("abc"), rng.choice("wxyz"), str(i)): round(10 ** rng.uniform(1, 5))
        for i in range(40)
    }
    weights = {
        leaf[:depth]: rng.randint(1, 9)
        for leaf in tokens_by_leaf
        for depth in (1, 2, 3)
    }
    capacities = {leaf: 2 * tokens for leaf, tokens in tokens_by_leaf.items()}
    expected = reference_allocation(sum(tokens_by_leaf.values()), capacities, weights)
    budgets = compute_source_budgets(
        spark, tokens_by_leaf, MixtureConfig(weights, max_epochs=2)
    )
    assert budgets == pytest.approx(expected, abs=0.51)


def test_document_exceeding_budget_is_included_once_without_truncation(spark):
    docs_df = make_docs_df(spark, ["word " * 500_000, None]).withColumn(
        "n_tokens", word_count()
    )
    mixture_df = build_mixture(docs_df, MixtureConfig({}, levels=["source"], tokens=10))
    assert rows_of(mixture_df.filter("n_tokens > 0"), "n_tokens", "epoch") == [
        (500_000, 0)
    ]


def test_zero_weight_leaf_gets_no_budget_even_when_corpus_is_too_small(spark):
    tokens_by_leaf = {
        ("web", None, "a"): 10,
        ("web", "xx", "b"): 10,
        (None, None, None): 7,
    }
    config = MixtureConfig({("web", "xx"): 0}, tokens=1000, max_epochs=1.5)
    assert compute_source_budgets(spark, tokens_by_leaf, config) == {
        "a": 15,
        "b": 0,
        None: 10,
    }


def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_reached(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            *rng.choices(
                [("web", "en", "hot"), ("web", None, "x"), ("books", "en", None)],
                [20, 2, 1],
            )[0],
            rng.choice([None, 0, 5, 5, 40, 900]),
        )
        for doc_id in range(900)
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    config = MixtureConfig({("web",): 9}, corpus_share=0.9, max_epochs=3.5, seed=5)
    budgets = {
        row[:3]: row.budget for row in compute_leaf_budgets(docs_df, config).collect()
    }

    epochs_df = docs_df.withColumn("epoch", explode(sequence(lit(0), lit(3))))
    tokens_used, expected = defaultdict(int), []
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(5), "epoch", "doc_id")
    ).collect():
        if tokens_used[row[1:4]] < budgets[row[1:4]]:
            tokens_used[row[1:4]] += row.n_tokens or 0
            expected.append((row.doc_id, row.epoch))
    mixture_df = build_mixture(docs_df, config)
    assert rows_of(mixture_df, "doc_id", "epoch") == sorted(expected)
    assert max(epoch for _, epoch in expected) >= 2
    assert rows_of(
        build_mixture(docs_df, replace(config, seed=6)), "doc_id", "epoch"
    ) != sorted(expected)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [(i // 2 or None, "web", "en", "a", 10) for i in range(40)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "epoch", "level_0", "last_lot"
    )
    mixture_rows = build_mixture(
        docs_df.coalesce(1), MixtureConfig({}, tokens=200)
    ).collect()
    assert sorted(Counter(row.doc_id for row in mixture_rows).values()) == [2] * 10
    assert {(row.epoch, row.level_0, row.last_lot) for row in mixture_rows} == {
        (0, "mine", "mine")
    }
    assert build_mixture(docs_df.limit(0), MixtureConfig({})).collect() == []


@pytest.mark.parametrize(
    "weights", [{("web",): -1}, {(): 1}, {("a", "b", "c", "d"): 1}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
