"""Streaming ingestion of bank exports and saved JSON ledgers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.ledger import total
from ledgerloom.operators.ledger_files import VALID, parse_ledger_files, valid_records
from ledgerloom.operators.mappings import infer_mappings
from ledgerloom.operators.standardize import standardize
from ledgerloom.schemas import ACCOUNT_KEY, FIELDS_DDL, TOTAL_TYPE
from ledgerloom.skew import union_all
from ledgerloom.sources.export_folder import (
    MAX_FILES_PER_BATCH,
    Dialect,
    read_export_stream,
    load_export_batch,
)
from ledgerloom.sources.store import Batch, Store, Table
from ledgerloom.streaming.sink import commit_batches, get_batch_files
from ledgerloom.workspace import cached

STATEMENT_LEDGER = Table("ledger", f"file_id string, row_no bigint, {FIELDS_DDL}")
IMPORTED_FILES = Table("imported_files", "file_id string, rows bigint, reason string")

_SAVED_FILE = ("ledger_file_id", "account_id")
RECORDS = Table(
    "records",
    f"ledger_file_id bigint, account_id bigint, record_no bigint, {FIELDS_DDL}",
)
QUARANTINE = Table(
    "quarantine",
    "ledger_file_id bigint, account_id bigint, reason string, missing_fields array<string>, "
    "body string",
)
ACCOUNT_TALLIES = Table(
    "account_tallies",
    f"account_id bigint, accepted bigint, refused bigint, records bigint, total {TOTAL_TYPE}, "
    "last_date date",
    ACCOUNT_KEY,
    sorted_by="account_id",
)


def import_arriving_exports(
    landing_dir: str,
    store: Store,
    run_date: date,
    interval: str | None = None,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Watch a folder and append each new export to ``STATEMENT_LEDGER`` using its inferred mapping.

    ``IMPORTED_FILES`` records every file with its row count, and a ``reason`` if it was rejected.
    Column mappings are data, so a new file layout does not require a restart.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        exports = load_export_batch(
            batch_df, get_batch_files(batch, batch_df), landing_dir, dialect
        )
        records_df = exports.records
        ledger_df = batch.write(
            STATEMENT_LEDGER,
            standardize(records_df, infer_mappings(records_df), run_date),
        )
        row_counts_df = ledger_df.groupBy("file_id").agg(count("*").alias("rows"))
        files_df = exports.files.join(exports.refused, "file_id", "left")
        batch.write(
            IMPORTED_FILES, files_df.join(row_counts_df, "file_id", "left").fillna(0)
        )

    stream_df = read_export_stream(store.spark, landing_dir, max_files_per_batch)
    return commit_batches(stream_df, store, write_batch, interval)


def load_arriving_ledgers(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append records from valid JSON ledgers to ``RECORDS`` and invalid files to ``QUARANTINE``.

    ``ACCOUNT_TALLIES`` tracks each account's file and record counts, total and latest date.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_rejected = col("status") != VALID
        validated_df = parse_ledger_files(
            batch_df.withColumn("original", col("body"))
        ).withColumns(
            {
                "reason": col("status"),
                "body": when(is_rejected, col("original")),
            }
        )
        with cached(validated_df.drop("original")) as parsed_df:
            records_df = batch.write(RECORDS, valid_records(parsed_df, _SAVED_FILE))
            rejected_df = batch.write(QUARANTINE, parsed_df.filter(is_rejected))
        batch.write(
            ACCOUNT_TALLIES, _compute_updated_counts(records_df, rejected_df, store)
        )

    return commit_batches(
        files.select(*_SAVED_FILE, "body"), store, write_batch, interval
    )


def _compute_updated_counts(
    records: DataFrame, rejected_df: DataFrame, store: Store
) -> DataFrame:
    deltas_df = union_all(
        [
            records.select(
                *ACCOUNT_KEY,
                (col("record_no") == 0).cast("bigint").alias("accepted"),
                lit(1).alias("records"),
                col("amount").alias("total"),
                col("txn_date").alias("last_date"),
            ),
            rejected_df.select(*ACCOUNT_KEY, lit(1).alias("refused")),
        ]
    )
    return (
        union_all([store.lookup(ACCOUNT_TALLIES, deltas_df), deltas_df])
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("accepted", "refused", "records")),
            total("total").alias("total"),
            F.max("last_date").alias("last_date"),
        )
        .fillna(0)
    )
