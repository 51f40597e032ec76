"""Record linkage job that matches updated transactions to ledger rows and upserts them."""

import logging
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    try_divide,
)

from ledgerloom.functions.dates import timestamp_ntz_literal
from ledgerloom.functions.logic import all_not_null
from ledgerloom.learning.record_linkage import (
    select_best_matches,
    generate_candidate_pairs,
    fit_weights,
    transaction,
)
from ledgerloom.operators.sieve import bloom_might_contain
from ledgerloom.schemas import ACCOUNT_KEY, FIELDS
from ledgerloom.skew import top_k_per_key, union_all
from ledgerloom.sources.tables import write_dataset
from ledgerloom.workspace import stored, materialize_all

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinkageResult:
    """One ``links`` row per scored version, one row of ``quality`` metrics, and the merged ledger."""

    links: DataFrame
    quality: DataFrame
    ledger: DataFrame


def link_versions(
    ledger: DataFrame, updates: DataFrame, cutoff: datetime, output_dir: str
) -> LinkageResult:
    """Train on versions changed before ``cutoff``, then link later versions by their fields.

    Versions are the non-delete updates, deduplicated by ``update_id``. The ``txn_id`` of a later
    version is used only for evaluation. Writes the weights to ``model/``, then reloads them to
    produce ``links/``, ``quality/`` and the merged ``ledger/``. Existing output is overwritten.
    """
    versions = stored(updates.filter(~col("removed")).dropDuplicates(["update_id"]))
    prefiltered_ledger = ledger.filter(bloom_might_contain(versions, "txn_id"))
    candidate_pairs, ground_truth = materialize_all(
        generate_candidate_pairs(versions, ledger),
        versions.select("update_id", "txn_id")
        .join(
            prefiltered_ledger.select("txn_id", transaction().alias("true_row")),
            "txn_id",
            "left",
        )
        .drop("txn_id"),
    )
    is_training = col("changed_at") < timestamp_ntz_literal(cutoff)
    is_true_match = coalesce(col("row") == col("true_row"), lit(False)).alias("right")
    training_pairs = candidate_pairs.join(
        versions.filter(is_training), "update_id", "left_semi"
    )
    weights = fit_weights(
        training_pairs.join(ground_truth, "update_id").select("levels", is_true_match)
    )

    model = pa.table({"level": list(weights), "weight": list(weights.values())})
    saved_model = write_dataset(
        ledger.sparkSession.createDataFrame(model), f"{output_dir}/model", "json"
    )
    links = write_dataset(
        versions.filter(~is_training)
        .join(
            select_best_matches(candidate_pairs, dict(saved_model.rows.collect())),
            "update_id",
            "left",
        )
        .join(ground_truth, "update_id")
        .select(
            "update_id",
            *ACCOUNT_KEY,
            "linked_txn_id",
            "confidence",
            *FIELDS,
            "changed_at",
            all_not_null("true_row").alias("has_true_row"),
            is_true_match,
        ),
        f"{output_dir}/links",
    ).rows
    quality = write_dataset(
        _compute_link_metrics(links), f"{output_dir}/quality", "json"
    ).rows
    if logger.isEnabledFor(logging.INFO):
        logger.info("Links: %s", quality.first().asDict())
    merged = write_dataset(merge_versions(ledger, links), f"{output_dir}/ledger")
    return LinkageResult(links, quality, merged.rows)


def merge_versions(ledger: DataFrame, links: DataFrame) -> DataFrame:
    """Update each linked ledger row to its latest version and insert the unlinked versions.

    ``origin`` is ``kept``, ``updated`` or ``inserted``. An inserted row has no ``txn_id`` yet and
    is identified by its ``update_id``.
    """
    versions = links.withColumnRenamed("linked_txn_id", "txn_id")
    newest_first = [desc("changed_at"), desc("update_id")]
    latest_versions = top_k_per_key(
        versions.filter(all_not_null("txn_id")), ["txn_id"], newest_first, k=1
    )
    maybe_updated = bloom_might_contain(versions, "txn_id")
    false_positives = ledger.filter(maybe_updated).join(
        latest_versions, "txn_id", "left_anti"
    )
    rows_by_origin = {
        "kept": ledger.filter(~maybe_updated).unionByName(false_positives),
        "updated": latest_versions,
        "inserted": versions.filter(isnull("txn_id")),
    }
    merged = union_all(
        rows.withColumn("origin", lit(origin))
        for origin, rows in rows_by_origin.items()
    )
    return merged.select("txn_id", "update_id", *ACCOUNT_KEY, *FIELDS, "origin")


def _compute_link_metrics(links: DataFrame) -> DataFrame:
    return links.agg(
        count("*").alias("versions"),
        count_if("has_true_row").alias("linkable"),
        count("linked_txn_id").alias("linked"),
        count_if("right").alias("right"),
    ).withColumns(
        {
            "precision": try_divide("right", "linked"),
            "recall": try_divide("right", "linkable"),
        }
    )
