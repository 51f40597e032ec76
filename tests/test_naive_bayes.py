"""Tests for Naive Bayes: parity with a pure-Python reference, and intermediate row counts."""

import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id

from ledgerloom.learning import naive_bayes as bayes


def reference_compute_scores(examples, tokens):
    counts = Counter(
        (token, label) for example_tokens, label in examples for token in example_tokens
    )
    vocabulary = {token for token, _ in counts}
    known_tokens = vocabulary.intersection(tokens)
    scores = {}
    for label, label_count in Counter(label for _, label in examples).items():
        if any(counts[token, label] for token in known_tokens):
            total = sum(counts[token, label] + bayes.SMOOTHING for token in vocabulary)
            likelihoods = (
                (counts[token, label] + bayes.SMOOTHING) / total
                for token in known_tokens
            )
            scores[label] = label_count * math.prod(likelihoods)
    return scores


def test_predictions_and_confidences_match_brute_force(spark, tmp_path):
    rng = Random(6)

    def sample_tokens():
        common_tokens = rng.sample(["card", "ref", "pos"], rng.randint(0, 2))
        return common_tokens + [
            f"w{n}" for n in rng.sample(range(150), rng.randint(not common_tokens, 2))
        ]

    examples = [(sample_tokens(), f"label {rng.randrange(40)}") for _ in range(400)]
    test_df = spark.createDataFrame(
        pa.table({"tokens": [[*sample_tokens(), "new"] for _ in range(60)]})
    )
    training_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*examples))), ["tokens", "label"])
    )
    for row in bayes.naive_bayes(training_df, test_df, str(tmp_path)).collect():
        if scores := reference_compute_scores(examples, row.tokens):
            assert scores[row.predicted] == pytest.approx(
                max(scores.values()), rel=1e-9, abs=0
            )
            assert row.confidence == pytest.approx(
                max(scores.values()) / sum(scores.values())
            )
        else:
            assert row.confidence == 0


def test_token_shared_by_all_labels_does_not_cause_row_explosion(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_best_and_odds = bayes._best_and_odds

    def spy_best_and_odds(entries, keys):
        row_counts.append(entries.count())
        return original_best_and_odds(entries, keys)

    monkeypatch.setattr(bayes, "_best_and_odds", spy_best_and_odds)
    df = spark.range(6_000).select(
        array(col("id").cast("string"), lit("size=3")).alias("tokens"),
        (col("id") % 1_500).cast("string").alias("label"),
    )
    assert (
        bayes.naive_bayes(df, df, str(tmp_path)).filter("predicted = label").count()
        == 6_000
    )
    assert sum(row_counts) == 1_500 + 2 * 6_000


def test_partition_count_scales_with_candidates(spark, tmp_path, monkeypatch):
    max_partition_sizes = []
    original_best_and_odds = bayes._best_and_odds

    def spy_best_and_odds(entries, keys):
        if keys == ["set_id"]:
            partition_sizes_df = entries.groupBy(spark_partition_id()).count()
            max_partition_sizes.append(
                partition_sizes_df.agg(F.max("count")).first()[0]
            )
        return original_best_and_odds(entries, keys)

    monkeypatch.setattr(bayes, "_best_and_odds", spy_best_and_odds)
    monkeypatch.setattr(bayes, "CANDIDATES_PER_TASK", 1_000)
    df = spark.range(2_000).select(
        array(col("id").cast("string"), lit("size=3")).alias("tokens"),
        (col("id") % 10).cast("string").alias("label"),
    )
    assert (
        bayes.naive_bayes(df, df, str(tmp_path)).filter("predicted = label").count()
        == 2_000
    )
    assert max_partition_sizes[0] < 1_500
