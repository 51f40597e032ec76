"""Maintenance jobs that rewrite an entire ledger: export and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerloom.functions.dates import month_label
from ledgerloom.operators.reimports import mark_reimported_rows
from ledgerloom.schemas import FIELDS
from ledgerloom.sources.ledger_json import write_ledger_json
from ledgerloom.sources.tables import WriteResult, write_dataset


def export_by_month(ledger: DataFrame, output_dir: str) -> WriteResult:
    """Write JSON records to ``ledger/folder_month=<YYYY-MM>/``, using ``undated`` for null dates.

    The rebalance hint keeps the file count per month low, but splits large months across tasks.
    """
    partition_col = coalesce(month_label(col("txn_date")), lit("undated")).alias(
        "folder_month"
    )
    records_df = ledger.select("txn_id", "account_id", partition_col, *FIELDS).hint(
        "rebalance", "folder_month"
    )
    return write_ledger_json(
        records_df, f"{output_dir}/ledger", folders=["folder_month"]
    )


def drop_reimported_rows(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Split a ledger into ``ledger/outcome=kept/`` and ``ledger/outcome=dropped/`` in one pass.

    Both keep all columns. Returns the kept rows.
    """
    outcome = when(col("is_reimport"), "dropped").otherwise("kept")
    classified_df = (
        mark_reimported_rows(ledger).withColumn("outcome", outcome).drop("is_reimport")
    )
    write_result = write_dataset(
        classified_df, f"{output_dir}/ledger", folders=["outcome"]
    )
    return write_result.rows.filter(col("outcome") == "kept").drop("outcome")
