"""Queries that train, save and apply ML models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.learning import anomaly_scores, column_roles, segments, transactions
from ledgerloom.plans.versions import link_versions
from ledgerloom.queries.defaults import HISTORY_CUTOFF
from ledgerloom.sources.tables import read_table
from ledgerloom.workspace import resolve_output_folder


def learn_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Train on rows before the cutoff and predict a category and confidence for newer rows."""
    result = transactions.learn_categories(
        read_table(spark, data_dir, "ledger"),
        cutoff,
        resolve_output_folder(spark, output_dir),
    )
    return result.predictions.select("txn_id", "predicted", "confidence")


def learn_missing_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Predict income or expense for untyped rows, and for newer typed rows as a test set."""
    result = transactions.learn_missing_types(
        read_table(spark, data_dir, "ledger"),
        cutoff,
        resolve_output_folder(spark, output_dir),
    )
    return result.predictions.select("txn_id", "is_test", "predicted")


def learn_column_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Train on users' mappings of older exports and predict each column's role in newer ones."""
    result = column_roles.predict_column_roles(
        read_table(spark, data_dir, "statement_files"),
        read_table(spark, data_dir, "statement_lines"),
        read_table(spark, data_dir, "import_requests"),
        cutoff,
        resolve_output_folder(spark, output_dir),
    )
    return result.predictions.select("file_id", "column_no", "column_name", "predicted")


def cluster_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster accounts into six segments by spending distribution and write the centroids."""
    ledger = read_table(spark, data_dir, "ledger")
    return segments.cluster_accounts(ledger, resolve_output_folder(spark, output_dir))


def learn_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each transaction against its account's usual amount, merchant, category and timing."""
    ledger = read_table(spark, data_dir, "ledger")
    model = anomaly_scores.fit_anomaly_model(
        ledger, f"{resolve_output_folder(spark, output_dir)}/model"
    )
    return anomaly_scores.score_transactions(ledger, model, fitted_on_these=True)


def link_transaction_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Link each newer transaction version to its ledger row by comparing field values."""
    ledger, updates = (
        read_table(spark, data_dir, name) for name in ("ledger", "ledger_updates")
    )
    linkage = link_versions(
        ledger, updates, cutoff, resolve_output_folder(spark, output_dir)
    )
    return linkage.links.select(
        "update_id", "account_id", "linked_txn_id", "confidence"
    )
