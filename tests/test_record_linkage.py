"""Tests for record linkage: accuracy verified in pure Python, and bounded candidate counts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from ledgerloom.learning.record_linkage import BLOCKING_RULES, generate_candidate_pairs
from ledgerloom.plans.versions import link_versions
from ledgerloom.queries.defaults import HISTORY_CUTOFF
from ledgerloom.queries.models import link_transaction_versions
from ledgerloom.schemas import FIELDS
from ledgerloom.sources.tables import read_table
from tests.builders import day, make_ledger_df, rows_of, make_table_df, transactions


def test_held_out_links_are_accurate_without_id_leakage(spark, sample_dir, tmp_path):
    links = rows_of(link_transaction_versions(spark, sample_dir, str(tmp_path)))
    ledger = pq.read_table(f"{sample_dir}/ledger.parquet").to_pylist()
    fields_by_txn_id = {
        row["txn_id"]: [row[name] for name in ("account_id", *FIELDS)] for row in ledger
    }
    ground_truth = {
        row["update_id"]: fields_by_txn_id.get(row["txn_id"])
        for row in pq.read_table(f"{sample_dir}/ledger_updates.parquet").to_pylist()
        if not row["removed"] and row["changed_at"] >= HISTORY_CUTOFF
    }
    assert [link[0] for link in links] == sorted(ground_truth)
    assert all(
        confidence is None if txn_id is None else 0 < confidence <= 1
        for *_, txn_id, confidence in links
    )
    is_correct = [
        fields_by_txn_id[link[2]] == ground_truth[link[0]]
        for link in links
        if link[2] is not None
    ]
    precision = sum(is_correct) / len(is_correct)
    recall = sum(is_correct) / sum(map(bool, ground_truth.values()))
    assert min(precision, recall) >= 0.95
    reported_metrics = spark.read.json(str(tmp_path / "quality")).first()
    assert (reported_metrics.precision, reported_metrics.recall) == pytest.approx(
        (precision, recall)
    )

    masked_txn_id = when(col("update_id").isin(list(ground_truth)), -1).otherwise(
        col("txn_id")
    )
    masked_updates_df = read_table(spark, sample_dir, "ledger_updates").withColumn(
        "txn_id", masked_txn_id
    )
    ledger = read_table(spark, sample_dir, "ledger")
    masked_links_df = link_versions(
        ledger, masked_updates_df, HISTORY_CUTOFF, str(tmp_path)
    ).links
    assert (
        rows_of(
            masked_links_df, "update_id", "account_id", "linked_txn_id", "confidence"
        )
        == links
    )


def test_merges_versions_without_training_data(spark, tmp_path):
    hotel = {"description": "Hotel", "merchant": "Inn", "amount": 200}
    fuel = {"description": None, "merchant": "Pump", "amount": 50, "txn_date": None}
    unmatched_txn = {
        "description": "Vet",
        "merchant": "Vet",
        "amount": 75,
        "txn_date": day(90),
    }
    versions = transactions(
        [
            {**hotel, "amount": 230, "changed_at": datetime(2024, 9, 2)},
            {**hotel, "txn_date": day(2)},
            {**fuel, "category": "Car"},
            unmatched_txn,
            {**hotel, "account_id": 2},
            {**hotel, "removed": True},
        ]
    )
    defaults = {"removed": False, "changed_at": datetime(2024, 9, 1)}
    updates = [
        {**defaults, **row, "update_id": row["txn_id"], "txn_id": -1}
        for row in versions
    ]
    linkage = link_versions(
        make_ledger_df(spark, [hotel, hotel, fuel]),
        make_table_df(spark, "ledger_updates", updates * 2),
        HISTORY_CUTOFF,
        str(tmp_path),
    )
    assert rows_of(linkage.links, "update_id", "linked_txn_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, None),
        (4, None),
    ]
    assert rows_of(linkage.ledger, "origin", "txn_id", "amount", "category") == [
        ("inserted", None, 75, "Home"),
        ("inserted", None, 200, "Home"),
        ("kept", 1, 200, "Home"),
        ("updated", 0, 230, "Home"),
        ("updated", 2, 50, "Car"),
    ]


def test_large_block_yields_bounded_candidates_including_true_match(spark):
    txn_id = col("txn_id")
    ledger_df = (
        make_ledger_df(spark, [{}])
        .withColumn("txn_id", explode(sequence(lit(0), lit(29_999))))
        .withColumns(
            {
                "txn_date": date_add("txn_date", txn_id % 300),
                "amount": (floor(txn_id / 300) + 1).cast("decimal(18,4)"),
            }
        )
    )
    versions_df = ledger_df.filter(txn_id % 29 == 0).withColumns(
        {"update_id": txn_id, "amount": (col("amount") + 0.25).cast("decimal(18,4)")}
    )
    candidate_stats = (
        generate_candidate_pairs(versions_df, ledger_df)
        .groupBy("update_id")
        .agg(F.count("*"), bool_or(txn_id == col("update_id")))
        .collect()
    )
    assert len(candidate_stats) == len(range(0, 30_000, 29))
    assert all(
        count <= 3 * len(BLOCKING_RULES) and has_true_match
        for _, count, has_true_match in candidate_stats
    )
