"""Job that merges each account's uploads into one ledger and writes its chart data and findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from ledgerloom.functions.ledger import is_type, total
from ledgerloom.functions.logic import all_not_null
from ledgerloom.functions.readings import LENIENT_PARSERS
from ledgerloom.operators.charts import chart_datasets
from ledgerloom.operators.findings import findings, summarize_findings
from ledgerloom.operators.layouts import headers
from ledgerloom.operators.mappings import infer_mappings_whole_file
from ledgerloom.operators.reimports import mark_reimported_rows
from ledgerloom.operators.standardize import standardize_with_repairs
from ledgerloom.plans.imports import reconcile, write_mappings
from ledgerloom.plans.reports import write_charts, write_findings
from ledgerloom.schemas import ACCOUNT_KEY, FIELDS, FILE_KEY
from ledgerloom.skew import join_lookup, union_all
from ledgerloom.sources.tables import WriteResult, write_dataset
from ledgerloom.workspace import run_concurrently

OUTCOMES = ("kept", "dropped", "quarantined")


def report_on_uploads(
    uploads_df: DataFrame, lines_df: DataFrame, rejected_df: DataFrame, output_dir: str
) -> WriteResult:
    """Merge each account's uploads, in any layout, and return one summary row per account.

    ``uploads_df`` maps each ``file_id`` to its ``account_id``. ``rejected_df`` holds the ``reason``
    for files that are missing from ``lines_df``. Files are imported with repairs, and amounts are
    converted to absolute values. Overlapping uploads are deduplicated on date, amount, type and
    description: matching rows are kept from the file with the most of them, or from the first such
    file on a tie.

    Writes ``mappings/``, ``files/`` (each upload's status), ``rows/outcome=kept/`` (the ledgers),
    a partition for each of the other ``OUTCOMES`` (with a ``reason``), ``charts/``, ``findings/``
    (expenses only) and finally ``accounts/``. Each output depends only on the input and is
    overwritten, so an interrupted job can be rerun. Raises ``ReconciliationError`` if an account's
    row counts do not reconcile.
    """
    spark = uploads_df.sparkSession
    file_accounts_df = uploads_df.select(*FILE_KEY, *ACCOUNT_KEY)
    mappings_df, files_df = run_concurrently(
        spark,
        lambda: write_mappings(
            infer_mappings_whole_file(lines_df, LENIENT_PARSERS), output_dir
        ).rows,
        lambda: write_dataset(
            _compute_file_statuses(file_accounts_df, lines_df, rejected_df),
            f"{output_dir}/files",
        ).rows,
    )
    classified_df = _with_outcomes(
        standardize_with_repairs(lines_df, mappings_df).join(
            file_accounts_df, "file_id"
        )
    )
    rows_df = write_dataset(
        classified_df, f"{output_dir}/rows", folders=["outcome"]
    ).rows
    reconcile(files_df, rows_df, "account_id")

    ledger = rows_df.filter(col("outcome") == "kept").select(
        struct(*FILE_KEY, "row_no").alias("txn_id"), *ACCOUNT_KEY, *FIELDS
    )
    findings_result, _ = run_concurrently(
        spark,
        lambda: write_findings(findings(ledger.filter(is_type("expense"))), output_dir),
        lambda: write_charts(chart_datasets(ledger), output_dir),
    )
    return write_dataset(
        _build_account_summaries(files_df, rows_df, findings_result.rows),
        f"{output_dir}/accounts",
    )


def _compute_file_statuses(
    file_accounts_df: DataFrame, lines_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    row_count = col("data_rows")
    status = (
        when(row_count > 0, "done")
        .when(row_count == 0, "empty")
        .otherwise("unreadable")
    )
    return (
        file_accounts_df.join(headers(lines_df), "file_id", "left")
        .join(rejected_df, "file_id", "left")
        .select(
            *file_accounts_df.columns,
            status.alias("status"),
            coalesce(row_count, lit(0)).alias("data_rows"),
            when(row_count.isNull(), coalesce("reason", lit("no_header"))).alias(
                "reason"
            ),
        )
    )


def _with_outcomes(rows_df: DataFrame) -> DataFrame:
    imports_df = rows_df.withColumns(
        {"amount": F.abs("amount"), "import_id": col("file_id")}
    )
    is_invalid = all_not_null("problem")
    is_reimport = col("is_reimport")
    outcome = (
        when(is_invalid, "quarantined").when(is_reimport, "dropped").otherwise("kept")
    )
    return mark_reimported_rows(imports_df, [*ACCOUNT_KEY, "txn_type"]).select(
        *ACCOUNT_KEY,
        *FILE_KEY,
        "row_no",
        *FIELDS,
        when(is_reimport, "in_another_upload")
        .otherwise(col("problem"))
        .alias("reason"),
        when(is_invalid, col("line_text")).alias("line_text"),
        outcome.alias("outcome"),
    )


def _build_account_summaries(
    files_df: DataFrame, rows_df: DataFrame, findings_df: DataFrame
) -> DataFrame:
    outcome = col("outcome")

    def sum_kept_amounts(txn_type: str) -> Column:
        is_included = (outcome == "kept") & is_type(txn_type)
        return total(when(is_included, col("amount"))).alias(f"{txn_type}_total")

    totals_df = (
        union_all([files_df, rows_df])
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("status").alias("files"),
            *(count_if(outcome == name).alias(name) for name in OUTCOMES),
            sum_kept_amounts("expense"),
            sum_kept_amounts("income"),
        )
    )
    findings_summary_df = summarize_findings(findings_df).select(
        *ACCOUNT_KEY, "outliers", "direction"
    )
    return join_lookup(totals_df, findings_summary_df, ACCOUNT_KEY).fillna(
        0, ["outliers"]
    )
