"""Tests that keywords of any length are matched without generating n-grams of every length."""

from hashlib import sha256
from random import Random
from string import ascii_lowercase

import pytest

from ledgerloom.operators import keyword_rules, sieve
from tests.builders import make_ledger_df, rows_of, make_table_df


def make_keyword_rules(spark, keywords):
    rows = [
        {"rule_id": n, "rule_label": "a", "keywords": [k]}
        for n, k in enumerate(keywords)
    ]
    return make_table_df(spark, "keyword_rules", rows)


@pytest.mark.parametrize("lengths", [range(9), range(3, 9), [0]])
def test_matches_equal_naive_substring_search(spark, capsys, lengths):
    rng = Random(3)
    keywords = [
        "".join(rng.choices("aé書", k=length)) for length in lengths for _ in range(3)
    ]
    texts = ["".join(rng.choices("aé書", k=length)) for length in range(60)] + keywords
    ledger_df = make_ledger_df(spark, [{"description": text} for text in texts])
    matched_df = keyword_rules.with_matching_rules(
        ledger_df, make_keyword_rules(spark, keywords)
    )
    assert sorted(
        (row.description, row.rule_ids) for row in matched_df.collect()
    ) == sorted(
        (text, [n for n, keyword in enumerate(keywords) if keyword in text])
        for text in texts
    )
    matched_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


def get_total_shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("words", [50, 200])
def test_long_text_is_not_shuffled_once_per_offset(spark, settings, words):
    rng = Random(5)
    texts = [
        " coffee ".join(
            "".join(rng.choices(ascii_lowercase, k=22)) for _ in range(words)
        )
        for _ in range(4)
    ]
    ledger_df = make_ledger_df(spark, [{"description": text} for text in texts])
    rules_df = make_keyword_rules(spark, ["coffee", " cof", "coffeehouse"])
    bytes_before = get_total_shuffle_write_bytes(spark)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        coverage = rows_of(keyword_rules.keyword_rule_coverage(ledger_df, rules_df))
    assert coverage == [(0, 4, 4, None), (1, 4, 0, 0), (2, 0, 0, None)]
    assert (
        0
        < get_total_shuffle_write_bytes(spark) - bytes_before
        < 10 * sum(map(len, texts))
    )


def test_matches_are_exact_with_long_texts_and_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    prefix = "standing order " * 9
    texts = [
        prefix + "rent",
        prefix + "gas",
        *(prefix[:length] for length in range(60, 68)),
    ]
    texts.append(sha256(texts[0].encode()).hexdigest())
    keywords = [
        "rent",
        prefix + "g",
        prefix[:64],
        prefix + "rents",
        *map(str, range(200)),
    ]
    ledger_df = make_ledger_df(spark, [{"description": text} for text in texts])
    matched_df = keyword_rules.with_matching_rules(
        ledger_df, make_keyword_rules(spark, keywords)
    )
    assert rows_of(matched_df, "description", "rule_ids") == sorted(
        (text, [n for n, keyword in enumerate(keywords) if keyword in text])
        for text in texts
    )
