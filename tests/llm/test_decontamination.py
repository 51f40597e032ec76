"""Tests for Wu-Manber multi-pattern search and benchmark contamination detection."""

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.decontamination import drop_contaminated, find_contamination
from ledgerloom.llm.wu_manber import WuManber
from tests.builders import rows_of
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    texts = [text for _, text in items]
    ids = [item_id for item_id, _ in items]
    return make_docs_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def reference_contamination(text, items):
    def tokenize(value):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower()))

    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        n = min(13, len(item_tokens := tokenize(item_text)))
        ngrams = {item_tokens[i : i + n] for i in range(len(item_tokens) - n + 1)} - {
            ()
        }
        for i in range(len(doc_tokens)):
            if doc_tokens[i : i + n] in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(doc_tokens),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_tokens),
    )


@pytest.mark.parametrize(
    "length, alphabet", [(1, 50), (2, 9), (5, 3), (13, 2), (13, 1_000)]
)
def test_wu_manber_finds_all_occurrences(length, alphabet):
    rng = np.random.default_rng(length)
    tokens = rng.integers(0, alphabet, 3_000)
    windows = np.lib.stride_tricks.sliding_window_view(tokens, length)
    random_patterns = rng.integers(0, alphabet, (9, length))
    patterns = np.concatenate([windows[::97], windows[-1:], random_patterns])
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    matcher = WuManber(patterns.ravel(), np.arange(len(patterns)) * length, length)
    assert sorted(zip(*matcher.find(tokens))) == list(map(tuple, expected))
    assert len(matcher.find(tokens[: length - 1])[0]) == 0


@pytest.mark.parametrize(
    "shard_bytes, shards_per_scan", [(1 << 20, 1), (250, 4), (70, 2)]
)
def test_contamination_matches_brute_force_across_shard_settings(
    spark, shard_bytes, shards_per_scan
):
    passage = prose(1, 30).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:25])),
        (9, "Ünï ÇODE"),
        (2, "one"),
        (2, "one"),
        (None, "two small words"),
        (4, None),
        (5, "?!"),
    ]
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, "two small", "words", "TWO-small_words", "ünï çode"]
    texts += [
        "one " + "x " * 19,
        "one " + "x " * 20,
        prose(2, 30_000) + " " + " ".join(passage),
    ]
    for seed in range(40):
        start = rng.randrange(20)
        excerpt = ", ".join(passage[start : start + rng.randint(11, 18)]).title()
        texts.append(
            f"{prose(seed + 9, rng.randrange(300))} {excerpt} {prose(seed + 60, 9)}"
        )
    result_df = find_contamination(
        make_docs_df(spark, texts),
        make_benchmark_df(spark, items),
        shard_bytes=shard_bytes,
        shards_per_scan=shards_per_scan,
    )
    assert rows_of(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (doc_id, *reference_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_inputs(spark):
    docs_df = make_docs_df(
        spark, ["a leak", "a leak", "fine", "fine", None], [1, 1, 2, 2, None]
    )
    docs_df = with_conflicting_columns(docs_df, "contaminated", "n_hit")
    benchmark_df = make_benchmark_df(spark, [(1, "leak")])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df, "doc_id", "text", "n_hit") == [
        (None, None, "mine"),
        (2, "fine", "mine"),
        (2, "fine", "mine"),
    ]
    spans_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .select("hit_spans")
    )
    assert rows_of(spans_df) == [([(1, 2)],)] * 2
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 5
    assert find_contamination(make_docs_df(spark, []), benchmark_df).collect() == []


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_dir):
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(overlap_df, queries.BENCHMARK_OVERLAP_SQL, sample_dir)
    assert not overlap_df.filter("contaminated").isEmpty()
