"""Test text statistics, the label model and quality filtering."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.label_model import fit_label_model
from ledgerloom.llm.quality import score_quality
from ledgerloom.llm.text_statistics import with_text_statistics
from tests.builders import rows_of
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "#é ", " \n", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "e f g h",
        "a b c d",
        "e f g h",
        "x " * 8,
        "x " * 9,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)
    ]
    texts.append(prose(0, 60_000) + prose(0, 50))
    expected = [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert (
        rows_of(
            with_text_statistics(make_docs_df(spark, texts)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_label_model_estimates_rule_accuracies_without_ground_truth(spark):
    rng = random.Random(2)
    accuracies = {"sharp": 0.97, "good": 0.9, "fair": 0.8, "poor": 0.65, "coin": 0.5}
    true_labels = [1 if rng.random() < 0.75 else -1 for _ in range(20_000)]
    votes = {
        rule: [
            0 if rng.random() < 0.3 else y if rng.random() < accuracy else -y
            for y in true_labels
        ]
        for rule, accuracy in accuracies.items()
    }
    model = fit_label_model(spark.createDataFrame(pa.table(votes)))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.04)


def test_keeps_document_with_one_negative_vote_and_drops_low_quality_documents(spark):
    clean_texts = [prose(seed, 200) for seed in range(60)]
    low_quality_texts = [prose(seed, 200).replace(" ", "### ") for seed in range(5)]
    low_quality_texts += [
        prose(seed, 200).upper().replace(" ", "!! ") for seed in range(5)
    ]
    duplicate_lines_text = prose(99, 200) + "\nthe chorus" * 8
    rows = (
        score_quality(
            make_docs_df(
                spark, [duplicate_lines_text, *clean_texts, *low_quality_texts]
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert list(rows[0].votes).count(-1) == 1
    assert [row.kept for row in rows] == [True] * 61 + [False] * 10
    assert not any(row.base_failed for row in rows)


def test_drops_short_and_repetitive_texts_regardless_of_votes(spark):
    repeated = " ".join(["a b c d e f g h i j k l m n o"] * 2)
    at_limit, over_limit = (
        f"{repeated} {' '.join(map(str, range(n)))}" for n in (70, 69)
    )
    texts = [None, "", prose(1, 19), prose(1, 20), at_limit, over_limit]
    scored_df = score_quality(make_docs_df(spark, texts), threshold=0)
    assert [row[1] for row in rows_of(scored_df, "doc_id", "kept")] == [
        0,
        0,
        0,
        1,
        1,
        0,
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [prose(1, 90)] * 3, [7, 7, None]), "KEPT", "n_words"
    )
    assert rows_of(score_quality(docs_df), "doc_id", "n_words", "kept", "`a.b`") == [
        (None, 90, True, "mine"),
        (7, 90, True, "mine"),
        (7, 90, True, "mine"),
    ]
    assert score_quality(make_docs_df(spark, [])).collect() == []


def test_quality_query_matches_sql_and_sample_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        quality_df.select("doc_id", *COUNT_COLUMNS), queries.TEXT_COUNTS_SQL, sample_dir
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_df = (
        quality_df.filter("n_words >= 20")
        .select("doc_id", "kept")
        .join(labels_df, "doc_id")
    )
    assert labeled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.97
