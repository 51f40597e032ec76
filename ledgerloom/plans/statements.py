"""End-to-end pipeline from bank exports to ledgers, chart data, findings and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, isnull, lit, when

from ledgerloom.errors import InvalidDirectoryError, ReconciliationError
from ledgerloom.functions.ledger import total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.operators.findings import summarize_findings
from ledgerloom.operators.spending import sum_amounts_by_type
from ledgerloom.plans.imports import (
    accepted_rows,
    import_statements,
    import_with_quarantine,
)
from ledgerloom.plans.reports import write_documents, write_findings_and_charts
from ledgerloom.schemas import FILE_KEY, REQUIRED_FIELDS
from ledgerloom.sources.export_folder import Dialect, ExportReadResult, load_exports
from ledgerloom.sources.filesystem import is_folder, to_qualified_uri
from ledgerloom.sources.ledger_json import read_ledger_json, write_ledger_json
from ledgerloom.sources.tables import WriteResult, write_dataset


def statements_to_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    strict: bool = False,
    documents: bool = False,
    weigh_delimiters: bool = False,
    strip_framing: bool = False,
    aligned: bool = False,
) -> WriteResult:
    """Process each export in ``input_dir`` independently and return one summary row per file.

    Writes ``mappings/``, the ledger as JSON in ``ledger/`` and as Parquet in ``transactions/``,
    ``charts/``, ``findings/`` and finally the summary, ``runs/``. Each output depends only on the
    input and is overwritten, so an interrupted job can be rerun.

    With ``strict``, rows with no parseable date or amount are quarantined instead of defaulting to
    ``run_date`` or a fallback amount. ``documents`` adds a Markdown report with charts per file.
    Rejected files and files without a header are marked ``unreadable`` with a ``reason``.
    ``weigh_delimiters`` infers the delimiter from all rows of a file rather than only its header.
    ``strip_framing`` excludes preambles, repeated headers, total rows and trailers from the ledger
    and writes them to ``framing/``. ``aligned`` also enables parsing of space-aligned columns.
    """
    _validate_folders(spark, input_dir, output_dir)
    dialect = Dialect(
        weigh_delimiters=weigh_delimiters, strip_framing=strip_framing, aligned=aligned
    )
    exports = load_exports(spark, input_dir, dialect)
    if strip_framing:
        write_dataset(exports.framing, f"{output_dir}/framing")
    if strict:
        mappings_result, classified_result = import_with_quarantine(
            exports.records, output_dir
        )
        json_result = write_ledger_json(
            accepted_rows(classified_result.rows), f"{output_dir}/ledger"
        )
    else:
        mappings_result, json_result = import_statements(
            exports.records, output_dir, run_date
        )

    ledger = _read_and_verify_ledger(spark, json_result, f"{output_dir}/transactions")
    findings_result, charts_result = write_findings_and_charts(
        ledger, output_dir, FILE_KEY
    )
    if documents:
        write_documents(findings_result.rows, charts_result.rows, FILE_KEY, output_dir)
    runs_df = _runs(exports, mappings_result.rows, ledger, findings_result.rows)
    return write_dataset(runs_df, f"{output_dir}/runs")


def _validate_folders(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    if not is_folder(spark, input_dir):
        raise InvalidDirectoryError(f"{input_dir} is no folder of exports")
    input_uri, output_uri = (
        to_qualified_uri(spark, path).rstrip("/") + "/"
        for path in (input_dir, output_dir)
    )
    if output_uri.startswith(input_uri):
        raise InvalidDirectoryError(
            f"{output_dir} lies within {input_dir}: results would be read as exports"
        )


def _read_and_verify_ledger(
    spark: SparkSession, json_result: WriteResult, parquet_path: str
) -> DataFrame:
    """Convert the JSON ledger to Parquet, verifying every row reads back with its required fields."""
    json_df = read_ledger_json(spark, json_result.path, "file_id string, row_no bigint")
    valid_df = json_df.filter(all_not_null(*REQUIRED_FIELDS)).withColumnRenamed(
        "row_no", "txn_id"
    )
    parquet_result = write_dataset(valid_df, parquet_path)
    if parquet_result.count != json_result.count:
        raise ReconciliationError(
            f"Of {json_result.count} ledger rows, {parquet_result.count} read back with all required fields"
        )
    return parquet_result.rows


def _runs(
    exports: ExportReadResult,
    mappings_df: DataFrame,
    ledger: DataFrame,
    findings_df: DataFrame,
) -> DataFrame:
    totals_df = ledger.groupBy("file_id").agg(
        count("*").alias("transactions"),
        total("amount").alias("total"),
        sum_amounts_by_type("expense").alias("expense_total"),
        sum_amounts_by_type("income").alias("income_total"),
    )
    findings_summary_df = summarize_findings(findings_df, FILE_KEY).select(
        "file_id", "months", "outliers", "top_category"
    )
    status = (
        when(all_not_null("transactions"), "done")
        .when(all_not_null("delimiter"), "empty")
        .otherwise("unreadable")
    )
    reason = when(isnull("delimiter"), coalesce("reason", lit("no_header"))).alias(
        "reason"
    )
    return (
        exports.files.join(exports.refused, "file_id", "left")
        .join(mappings_df, "file_id", "left")
        .join(totals_df, "file_id", "left")
        .join(findings_summary_df, "file_id", "left")
        .select(
            "file_id",
            status.alias("status"),
            *totals_df.columns[1:],
            *findings_summary_df.columns[1:],
            reason,
        )
        .fillna(0)
    )
