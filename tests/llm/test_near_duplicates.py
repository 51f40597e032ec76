"""Test MinHash signatures, the prefix filter and near-duplicate grouping."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import near_duplicates, prefix_filter, queries
from ledgerloom.llm.minhash import CirculantMinHash
from ledgerloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from ledgerloom.llm.prefix_filter import build_bitmap, find_candidate_pairs
from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)


def is_near_duplicate(left, right):
    return bool(left) and 5 * len(left & right) >= 4 * len(left | right)


def reference_duplicate_groups(texts, size):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        starts = range(max(1, len(words) - size + 1)) if words else ()
        shingle_sets.append({tuple(words[start : start + size]) for start in starts})
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if groups[left] != groups[right] and is_near_duplicate(
            shingle_sets[left], shingle_sets[right]
        ):
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def collect_pairs(spark, sets, groups):
    rows = [
        {
            "set_id": set_id,
            "group": groups[set_id],
            "size": len(elements),
            "element": element,
        }
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    elements_df = spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(2)
    bitmaps = {
        "set_id": range(len(sets)),
        "bitmap": [build_bitmap(np.array([*elements])) for elements in sets],
    }
    pairs_df = find_candidate_pairs(
        elements_df, spark.createDataFrame(pa.table(bitmaps)), Fraction(4, 5)
    )
    return {tuple(sorted(pair)) for pair in pairs_df.collect()}


@pytest.mark.parametrize("shared", [20, 50, 80])
def test_minhash_match_rate_estimates_jaccard_similarity(shared):
    minhash = CirculantMinHash()
    rng = np.random.default_rng(shared)
    match_rates = []
    n_candidates = 0
    for _ in range(500):
        union = rng.integers(0, 1 << 63, 100).astype(np.uint64)
        n_exclusive = (100 - shared) // 2
        signatures = np.array(
            [
                minhash.signature(union[n_exclusive:]),
                minhash.signature(union[:-n_exclusive]),
            ]
        )
        match_rates.append(np.mean(signatures[0] == signatures[1]))
        n_candidates += np.equal(*minhash.band_keys(signatures)).any()
    assert np.mean(match_rates) == pytest.approx(shared / 100, abs=0.01)
    assert n_candidates / 500 == pytest.approx(
        1 - (1 - (shared / 100) ** 5) ** 32, abs=0.06
    )
    assert shared < 80 or n_candidates == 500


def test_prefix_filter_finds_all_similar_pairs_across_groups(spark):
    rng = random.Random(5)
    sets = [
        set(rng.sample(range(size), size - rng.randint(0, size // 4)))
        | {rng.randrange(100, 140) for _ in range(rng.randint(0, 3))}
        for size in rng.choices([4, 5, 10, 24, 30, 60], k=200)
    ]
    groups = [rng.choice([0, set_id]) for set_id in range(len(sets))]
    expected_pairs = {
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if groups[left] != groups[right] and is_near_duplicate(sets[left], sets[right])
    }
    candidate_pairs = collect_pairs(spark, sets, groups)
    assert len(expected_pairs) > 100 and expected_pairs <= candidate_pairs
    assert all(groups[left] != groups[right] for left, right in candidate_pairs)


def test_shared_boilerplate_and_large_groups_produce_no_candidate_pairs(spark):
    boilerplate_sets = [
        set(range(85)) | set(range(100 * i, 100 * i + 15)) for i in range(1, 101)
    ]
    same_group_sets = [set(range(-100, 0)) - {-i} for i in range(1, 101)]
    assert (
        collect_pairs(
            spark, boilerplate_sets + same_group_sets, [*range(1, 101), *[0] * 100]
        )
        == set()
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a b c", "A  b\nc", "a b"]
    vocabulary = [f"w{i}" for i in range(400)]
    texts += [" ".join(vocabulary[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(f"v{i}" for i in range(size)) for size in (83, 103, 129)]
    original = prose(1, 150).split()
    for copy_index in range(120):
        words = (
            rng.choice([original, texts[-1].split()])[:] if copy_index else original[:]
        )
        for i in rng.sample(range(150), rng.randint(0, 8)):
            words[i] = rng.choice(["the", f"edit{copy_index}"])
        texts.append(" ".join(words))
    texts += [
        f"{prose(2, 100)} {prose(seed + 10, rng.randint(5, 40))}" for seed in range(80)
    ]
    texts += [prose(3, 20_000), prose(3, 19_000), *[prose(4, 30)] * 100]
    rng.shuffle(texts)
    grouped_df = group_near_duplicates(
        make_docs_df(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert rows_of(grouped_df) == reference_duplicate_groups(texts, 4)


def test_groups_templated_documents_without_all_pairs_comparison(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(7)
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    monkeypatch.setattr(prefix_filter, "SETS_PER_SLICE", 100)
    slot_values = np.array([rng.choices(range(3), k=20) for _ in range(800)])
    texts = [
        " ".join(
            f"w{i}-{values[i // 10]}" if i % 10 == 5 else f"w{i}" for i in range(200)
        )
        for values in slot_values
    ]
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(
        queries.near_duplicate_groups(spark, str(tmp_path))
    ) == reference_duplicate_groups(texts, 4)
    n_similar_pairs = np.triu(
        (slot_values[:, None] != slot_values).sum(axis=2) <= 5, 1
    ).sum()
    n_center_pairs, n_cross_group_pairs = pair_counts
    assert (
        n_center_pairs <= 5 * n_similar_pairs
        and 0 < n_cross_group_pairs <= n_similar_pairs
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    texts = [
        prose(1, 50),
        prose(1, 50),
        prose(1, 49),
        prose(2, 50),
        prose(3, 50),
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts, [5, 5, None, 5, None, 8, 9]), "kept", "row_key"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {(row.doc_id, row.text, row.kept) for row in deduplicated_df.collect()} == {
        (5, texts[0], "mine"),
        (5, texts[3], "mine"),
        (None, texts[4], "mine"),
        (8, None, "mine"),
        (9, "", "mine"),
    }
    assert deduplicated_df.count() == 5
