"""Versioned table of statement rows, where a later upload replaces one with the same file name.

Uploads with the same account and file name are versions of one *statement*, ordered by received
time and then by id. Applying uploads is idempotent and order-independent. ``ROWS`` holds each
statement's latest version, and ``PREVIOUS_ROWS`` holds the previous version for comparison.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest, lit

from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.layouts import data_rows
from ledgerloom.schemas import FILE_KEY, TABLE_SCHEMAS
from ledgerloom.skew import join_lookup, top_k_with_count, union_all
from ledgerloom.sources.store import Store, Table
from ledgerloom.workspace import stored

_STATEMENT_KEY = ("account_id", "file_name")
_ROW_COLUMNS = ("file_id", "row_no", "line_text")
UPLOADS = Table("uploads", TABLE_SCHEMAS["statement_files"], sorted_by="account_id")
STATEMENTS = Table(
    "statements",
    "account_id bigint, file_name string, file_id bigint, versions bigint, data_rows bigint, "
    "rows_added bigint, rows_dropped bigint",
    _STATEMENT_KEY,
    sorted_by="account_id",
)
ROWS = Table(
    "rows",
    "account_id bigint, file_name string, file_id bigint, row_no bigint, line_text string",
    sorted_by="account_id",
    owner=STATEMENTS,
)
PREVIOUS_ROWS = replace(ROWS, name="previous_rows")


def apply_uploads(files: DataFrame, lines: DataFrame, store: Store) -> None:
    """Upsert a batch of uploads, reading and rewriting only the affected statements."""
    with store.batch("uploads") as batch:
        existing_uploads = store.lookup(UPLOADS, files, _STATEMENT_KEY)
        new_uploads = batch.write(
            UPLOADS, files.join(existing_uploads, "file_id", "left_anti")
        )
        existing_versions = join_lookup(
            existing_uploads,
            new_uploads.select(*_STATEMENT_KEY).distinct(),
            _STATEMENT_KEY,
            "left_semi",
        )
        latest_two_versions = stored(
            top_k_with_count(
                existing_versions.unionByName(new_uploads).drop("batch"),
                _STATEMENT_KEY,
                [desc("received_at"), desc("file_id")],
                k=2,
                row_id="file_id",
                count="versions",
            )
        )
        sources = [
            store.lookup(table, new_uploads, _STATEMENT_KEY)
            for table in (ROWS, PREVIOUS_ROWS)
        ]
        sources.append(
            data_rows(join_lookup(lines, new_uploads, FILE_KEY, "left_semi"))
        )
        candidate_rows = union_all(source.select(*_ROW_COLUMNS) for source in sources)
        rows = stored(
            join_lookup(candidate_rows, latest_two_versions, FILE_KEY).filter(
                all_not_null("place")
            )
        )
        batch.write(ROWS, rows.filter(col("place") == 1))
        batch.write(PREVIOUS_ROWS, rows.filter(col("place") == 2))
        batch.write(STATEMENTS, _compare_versions(latest_two_versions, rows))


def _compare_versions(latest_two_versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each statement's latest version with counts of the rows it added and dropped."""
    is_latest = col("place") == 1
    count_delta = col("now") - col("before")
    diff_counts = (
        rows.groupBy(*_STATEMENT_KEY, "line_text")
        .agg(count_if(is_latest).alias("now"), count_if(~is_latest).alias("before"))
        .groupBy(*_STATEMENT_KEY)
        .agg(
            F.sum("now").alias("data_rows"),
            F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
            F.sum(greatest(-count_delta, lit(0))).alias("rows_dropped"),
        )
    )
    return (
        latest_two_versions.filter(is_latest)
        .join(diff_counts, list(_STATEMENT_KEY), "left")
        .fillna(0)
    )


def statements(store: Store) -> DataFrame:
    """Return each statement's latest version, version count, and added and dropped row counts."""
    return store.read(STATEMENTS).drop("batch")


def read_statement_rows(store: Store) -> DataFrame:
    """Return the data rows of the latest version of each statement."""
    return store.read(ROWS).drop("batch")


def compact_rows(store: Store) -> None:
    """Compact both row tables to remove superseded versions from their data files."""
    for table in (ROWS, PREVIOUS_ROWS):
        store.compact(table)
