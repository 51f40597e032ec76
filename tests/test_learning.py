"""Tests that the models are accurate on held-out rows and free of label leakage."""

from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerloom.functions.dates import timestamp_ntz_literal
from ledgerloom.learning import anomaly_scores, segments, transactions
from ledgerloom.queries import models, sql_parts
from ledgerloom.queries.defaults import HISTORY_CUTOFF
from ledgerloom.sources.tables import read_table
from tests import builders
from tests.builders import day, make_ledger_df, rows_of, write_tables
from tests.comparison import assert_same_rows, run_sql

AFTER_CUTOFF_FILTER = f"loaded_at >= '{HISTORY_CUTOFF}'"
LATER_TIMESTAMP = datetime(2024, 8, 1)


def compute_accuracy(predictions, labels):
    return np.mean(
        [predictions[key] == label for key, label in labels if label is not None]
    )


def test_predicts_categories_for_rows_after_cutoff(spark, sample_dir, tmp_path):
    rows = models.learn_categories(spark, sample_dir, str(tmp_path)).collect()
    _, labels = run_sql(
        f"SELECT txn_id, {sql_parts.NORMALIZED_CATEGORY} FROM ledger WHERE {AFTER_CUTOFF_FILTER}",
        sample_dir,
    )
    assert sorted(row.txn_id for row in rows) == sorted(dict(labels))
    assert all(row.predicted and 0 <= row.confidence <= 1 for row in rows)
    accuracy = compute_accuracy({row.txn_id: row.predicted for row in rows}, labels)
    assert accuracy >= 0.9
    reported_metrics = (
        spark.read.json(str(tmp_path / "accuracy")).filter("label IS NULL").first()
    )
    assert reported_metrics.share == pytest.approx(accuracy)


def test_learns_rare_categories_and_tokens(spark, tmp_path):
    def make_row(index):
        word = "".join(chr(ord("a") + int(digit)) for digit in str(index))
        return {"merchant": f"shop {word}", "category": f"kind {index}"}

    rows = [
        *map(make_row, range(1_500)),
        *({**make_row(n), "loaded_at": LATER_TIMESTAMP} for n in range(0, 1_500, 25)),
    ]
    result = transactions.learn_categories(
        make_ledger_df(spark, rows), HISTORY_CUTOFF, str(tmp_path)
    )
    assert rows_of(result.accuracy.filter("label IS NULL"), "rows", "correct") == [
        (60, 60)
    ]


def test_held_out_labels_do_not_affect_predictions(spark, awkward_dir, tmp_path):
    ledger_df = read_table(spark, awkward_dir, "ledger")
    is_held_out = col("loaded_at") >= timestamp_ntz_literal(HISTORY_CUTOFF)
    relabeled_df = ledger_df.withColumn(
        "category", when(is_held_out, "Travel").otherwise(col("category"))
    )
    original_predictions, relabeled_predictions = (
        transactions.learn_categories(df, HISTORY_CUTOFF, str(tmp_path))
        .predictions.drop("label")
        .collect()
        for df in (ledger_df, relabeled_df)
    )
    assert_same_rows(original_predictions, relabeled_predictions)


def test_classifies_income_and_expense(spark, sample_dir):
    rows = models.learn_missing_types(spark, sample_dir).collect()
    _, labels = run_sql(
        f"""SELECT txn_id, lower(trim(txn_type)) AS label FROM ledger
            WHERE txn_type IS NULL OR ({AFTER_CUTOFF_FILTER} AND label IN ('expense', 'income'))""",
        sample_dir,
    )
    assert sorted(row[:2] for row in rows) == sorted(
        (txn_id, label is not None) for txn_id, label in labels
    )
    predictions = {row.txn_id: row.predicted for row in rows}
    for txn_type in ("expense", "income"):
        assert (
            compute_accuracy(
                predictions, [pair for pair in labels if pair[1] == txn_type]
            )
            >= 0.9
        )


def test_empty_training_set_predicts_no_categories_and_defaults_to_expense(
    spark, tmp_path
):
    ledger_df = make_ledger_df(
        spark,
        [
            {"loaded_at": LATER_TIMESTAMP, "txn_type": txn_type}
            for txn_type in ("income", None)
        ],
    )
    args = (ledger_df, HISTORY_CUTOFF, str(tmp_path))
    assert transactions.learn_categories(*args).predictions.isEmpty()
    predictions_df = transactions.learn_missing_types(*args).predictions
    assert rows_of(predictions_df, "is_test", "predicted") == [
        (False, "expense"),
        (True, "expense"),
    ]


@pytest.mark.parametrize(
    ("learn", "label"),
    [
        (transactions.learn_categories, "home"),
        (transactions.learn_missing_types, "income"),
    ],
)
def test_trains_on_single_example_with_null_features(spark, tmp_path, learn, label):
    training_row = {
        "txn_type": "income",
        **dict.fromkeys(["description", "merchant", "amount"]),
    }
    result = learn(
        make_ledger_df(spark, [training_row, {"loaded_at": LATER_TIMESTAMP}]),
        HISTORY_CUTOFF,
        str(tmp_path),
    )
    assert rows_of(result.predictions, "predicted") == [(label,)]


def test_predicts_column_roles_for_files_after_cutoff(spark, sample_dir):
    rows = models.learn_column_roles(spark, sample_dir).collect()
    roles = ("date", "description", "amount", "debit", "credit", "category", "type")
    when_clauses = " ".join(
        f"WHEN {role}_column = column_name THEN '{role}'" for role in roles
    )
    _, labels = run_sql(
        f"""WITH {sql_parts.STATEMENT_CTES}
            SELECT (file_id, column_no, column_name),
                   CASE {when_clauses} WHEN request_id NOTNULL THEN 'other' END
            FROM header_columns JOIN statement_files USING (file_id)
            LEFT JOIN (SELECT DISTINCT ON (file_id) * FROM import_requests WHERE date_column NOTNULL
                       ORDER BY request_id DESC) USING (file_id)
            WHERE received_at >= '{HISTORY_CUTOFF}'""",
        sample_dir,
    )
    assert sorted(row[:3] for row in rows) == sorted(dict(labels))
    assert {row.predicted for row in rows} <= {*roles, "other"}
    assert compute_accuracy({row[:3]: row.predicted for row in rows}, labels) >= 0.85


@pytest.fixture
def many_labels_dir(tmp_path_factory):
    """Write six account groups, each with a unique label that is rarer than 300 shared labels."""
    shared_spend = [
        (account, f"small {n}", 1) for account in range(24) for n in range(300)
    ]
    group_spend = [
        (account, f"main {account % 6}", 900 + account) for account in range(24)
    ]
    rows = (
        {"account_id": a, "category": label, "amount": n}
        for a, label, n in shared_spend + group_spend
    )
    return write_tables(
        tmp_path_factory.mktemp("labels"), {"ledger": builders.transactions(rows)}
    )


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "small_dir", "sample_dir", "many_labels_dir"]
)
def test_clusters_are_compact_and_centroids_are_written(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    _, spend_rows = run_sql(
        f"""SELECT account_id, {sql_parts.NORMALIZED_CATEGORY} AS label, sum(amount)::DOUBLE AS spend
            FROM {sql_parts.EXPENSES} WHERE label NOTNULL GROUP BY ALL HAVING spend > 0""",
        data_dir,
    )
    accounts, labels = (sorted({row[i] for row in spend_rows}) for i in (0, 1))
    profiles = np.zeros((len(accounts), len(labels)))
    for account, label, amount in spend_rows:
        profiles[accounts.index(account), labels.index(label)] = amount
    profiles /= profiles.sum(axis=1, keepdims=True)

    ledger_df = read_table(spark, data_dir, "ledger")
    segments_df = segments.cluster_accounts(ledger_df, str(tmp_path))
    account_ids, top_labels, assignments, distances = zip(*rows_of(segments_df))
    assert list(account_ids) == accounts
    assert list(top_labels) == [labels[i] for i in profiles.argmax(axis=1)]
    segment_ids = sorted(set(assignments))
    assert segment_ids == list(range(min(6, len(np.unique(profiles, axis=0)))))
    centroids = np.array(
        [
            profiles[np.equal(assignments, segment)].mean(axis=0)
            for segment in segment_ids
        ]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(assignments)), assignments], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == assignments) >= 0.95
    assert (
        np.square(distances).sum()
        <= 0.7 * np.square(profiles - profiles.mean(axis=0)).sum()
    )
    written_centroids = np.zeros_like(centroids)
    for row in spark.read.parquet(str(tmp_path / "centres")).collect():
        written_centroids[row.segment, labels.index(row.label)] = row.mean_share
    assert np.allclose(written_centroids, centroids)


@pytest.mark.parametrize("kinds", [0, 1, 6])
def test_each_distinct_profile_gets_a_segment_despite_duplicates(
    spark, tmp_path, kinds
):
    categories = [f"kind {n}" for n in range(kinds)] + ["kind 0"] * 500 * bool(kinds)
    ledger_df = make_ledger_df(
        spark,
        ({"account_id": n, "category": name} for n, name in enumerate(categories)),
    )
    rows = segments.cluster_accounts(ledger_df, str(tmp_path)).collect()
    assert len(rows) == len(categories)
    assert len({row.segment for row in rows}) == kinds
    assert all(row.distance == 0 for row in rows)


def generate_routine_transactions(rng, year_offset):
    """Generate a year of weekday groceries and lunches, plus rent at the start of the month."""
    weekdays = [
        d
        for d in map(day, range(365 * year_offset, 365 * year_offset + 360))
        if d.weekday() < 5
    ]
    rows = [
        {
            "txn_date": txn_date,
            "merchant": merchant,
            "category": category,
            "amount": round(rng.uniform(*amount_range), 2),
        }
        for txn_date in weekdays
        for merchant, category, amount_range in [
            ("Grocer", "Groceries", (30, 70)),
            ("Canteen", "Food", (8, 14)),
        ]
        if rng.random() < 0.4
    ]
    rent = {"merchant": "Landlord", "category": "Housing", "amount": 1200}
    return rows + [
        {**rent, "txn_date": txn_date} for txn_date in weekdays if txn_date.day <= 2
    ]


@pytest.mark.parametrize("held_out", [True, False])
def test_injected_anomalies_score_highest_with_expected_reason(
    spark, tmp_path, held_out
):
    rng = Random(3)
    grocery_txn = {
        "merchant": "Grocer",
        "category": "Groceries",
        "amount": 50,
        "txn_date": date(2025, 3, 4),
    }
    anomalies = {
        "amount": {**grocery_txn, "amount": 1200},
        "merchant": {**grocery_txn, "merchant": "Stranger"},
        "category": {**grocery_txn, "category": "Casino"},
        "timing": {
            "merchant": "Landlord",
            "category": "Housing",
            "amount": 1200,
            "txn_date": date(2025, 3, 16),
        },
    }
    null_txn = dict.fromkeys(["txn_date", "amount", "merchant", "category"])
    scoring_df = make_ledger_df(
        spark,
        [
            *anomalies.values(),
            null_txn,
            {"account_id": 2},
            *generate_routine_transactions(rng, 1),
        ],
    )
    training_df = (
        make_ledger_df(spark, generate_routine_transactions(rng, 0))
        if held_out
        else scoring_df
    )

    model = anomaly_scores.fit_anomaly_model(training_df, str(tmp_path))
    rows = anomaly_scores.score_transactions(
        scoring_df, model, fitted_on_these=not held_out
    ).collect()
    top_rows = sorted(rows, key=lambda row: -row.score)[: len(anomalies)]
    assert sorted((row.txn_id, row.reason) for row in top_rows) == list(
        enumerate(anomalies)
    )
    assert [
        (row.score, row.reason) for row in rows if row.txn_id == len(anomalies)
    ] == [(0, None)]


def test_every_edge_case_row_gets_one_finite_score(spark, awkward_dir):
    scores = rows_of(models.learn_anomaly_scores(spark, awkward_dir), "txn_id", "score")
    assert [(txn_id,) for txn_id, _ in scores] == rows_of(
        read_table(spark, awkward_dir, "ledger"), "txn_id"
    )
    assert all(0 <= score < np.inf for _, score in scores)
