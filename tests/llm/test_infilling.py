"""Test the Fenwick tree against cumulative sums and fill-in-the-middle against string slicing."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm.fenwick import FenwickTree
from ledgerloom.llm.infilling import (
    BLOCK_BYTES,
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from ledgerloom.llm.queries import INFILLING_EXAMPLES_SQL, infilling_examples
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def reference_infill(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hashes = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hashes[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    first, second = sorted(value % (len(units) + 1) for value in hashes[:2])
    prefix, middle, suffix = map(
        "".join, (units[:first], units[first:second], units[second:])
    )
    if hashes[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def assert_matches_reference(docs_df):
    rows = (
        fill_in_middle(docs_df)
        .withColumn("restored", restore_original_text())
        .collect()
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        assert tuple(row[name] for name in RESULT_COLUMNS) == reference_infill(
            row.doc_id, row.text
        )
        assert row.restored == (row.text or "")
    return rows


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=70)
)
def test_fenwick_tree_prefix_sums_and_rank_search_match_numpy(counts):
    tree = FenwickTree(np.array(counts))
    prefix_sums = np.cumsum([(0, 0), *counts], axis=0)
    assert np.array_equal(tree.before(np.arange(len(prefix_sums))), prefix_sums)
    ranks = np.arange(prefix_sums[-1, 0] + 1)
    blocks, totals = tree.descend(0, ranks)
    assert np.array_equal(
        blocks, np.searchsorted(prefix_sums[:, 0], ranks, "right") - 1
    )
    assert np.array_equal(totals, prefix_sums[blocks])


def test_does_not_split_words_or_characters_at_block_boundaries(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "Zz",
        "w" * 300,
        " ",
        "é",
        "中",
        "🙂",
        "\n",
        "<",
        "P",
        ">",
        "<S",
        "M>",
        "@[`{",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([1, 2, 5, 200])))
        for _ in range(1_500)
    ]
    rows = assert_matches_reference(make_docs_df(spark, texts))
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    assert any(row.middle_chars == 0 for row in rows)


@pytest.mark.parametrize("text", ["a" * BLOCK_BYTES, "é" * BLOCK_BYTES, "x"])
def test_handles_split_points_at_end_of_batch(spark, text):
    assert_matches_reference(make_docs_df(spark, [text] * 12).repartition(12))


def test_handles_edge_case_texts_duplicates_and_null_ids(spark):
    texts = [*EDGE_CASE_TEXTS, "a <M> b", prose(1, 400_000), *["same text here"] * 4]
    docs_df = make_docs_df(spark, texts, [*range(len(texts) - 4), 50, 50, None, -3])
    rows = assert_matches_reference(
        with_conflicting_columns(docs_df, "form", "Output", "n_units")
    )
    assert rows[0]["a.b"] == rows[0]["digest"] == "mine"
    assert assert_matches_reference(make_docs_df(spark, [])) == []


def test_supports_custom_sentinels_and_rates(spark):
    config = InfillingConfig(7, 100, 100, "<|pre|>", "<|suf|>", "<|mid|>")
    docs_df = make_docs_df(spark, [f"<P> <|pre {prose(seed, 9)}" for seed in range(20)])
    rows = (
        fill_in_middle(docs_df, config)
        .withColumn("restored", restore_original_text(config))
        .collect()
    )
    assert all(
        row.output.startswith("<|suf|>") and row.restored == row.text for row in rows
    )


@pytest.mark.parametrize("mark", ["", "<S>", "<S>x", "##", "a<"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="mark"):
        InfillingConfig(prefix_mark=mark)


def test_infilling_query_matches_sql(spark, sample_dir):
    result_df = infilling_examples(spark, sample_dir)
    assert assert_matches_sql(result_df, INFILLING_EXAMPLES_SQL, sample_dir) > 0
