"""Jobs that write ledger analysis outputs: findings, chart data and Markdown reports."""

import posixpath
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit

from ledgerloom.operators.charts import chart_datasets, render_chart_lines
from ledgerloom.operators.documents import render_report_lines
from ledgerloom.operators.findings import findings
from ledgerloom.operators.validation import validate_ledger
from ledgerloom.schemas import ACCOUNT_KEY, Keys
from ledgerloom.sources.named_files import write_named_files
from ledgerloom.sources.tables import WriteResult, write_dataset
from ledgerloom.workspace import unique_subfolder, run_concurrently, stored

REPORT_NAME = "report.md"


def write_findings(findings_df: DataFrame, output_dir: str) -> WriteResult:
    """Write the findings to ``findings/``."""
    return write_dataset(findings_df, f"{output_dir}/findings")


def write_charts(points_df: DataFrame, output_dir: str) -> WriteResult:
    """Write chart data points to ``charts/chart=<name>/``, partitioned by chart."""
    return write_dataset(points_df, f"{output_dir}/charts", folders=["chart"])


def write_findings_and_charts(
    ledger: DataFrame, output_dir: str, keys: Keys
) -> list[WriteResult]:
    """Compute and write findings and chart data concurrently."""
    return run_concurrently(
        ledger.sparkSession,
        lambda: write_findings(findings(ledger, keys), output_dir),
        lambda: write_charts(chart_datasets(ledger, keys), output_dir),
    )


def write_documents(
    findings_df: DataFrame, points_df: DataFrame, keys: Keys, output_dir: str
) -> WriteResult:
    """Write a Markdown report and its four chart images per ledger to ``reports/<run>/<keys>/``.

    Each run writes to its own timestamped directory, so its reports never mix with earlier ones.
    The returned table, ``documents/``, is written last and identifies the completed ``run``. It
    holds the ``position`` and ``text`` of every report line, and the report's ``path`` relative to
    the run directory.
    """

    def with_file_path(lines_df: DataFrame, file_name: Column) -> DataFrame:
        return lines_df.select(
            *keys, concat_ws("/", *keys, file_name).alias("path"), "position", "text"
        )

    run_dir = unique_subfolder(
        f"{output_dir}/reports", f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
    )
    reports_df = with_file_path(
        stored(render_report_lines(findings_df, keys)), lit(REPORT_NAME)
    )
    ledger_keys_df = findings_df.select(*keys).distinct()
    images_df = with_file_path(
        render_chart_lines(ledger_keys_df, points_df, keys),
        concat("chart", lit(".svg")),
    )
    write_named_files(reports_df.unionByName(images_df), run_dir)
    run_id = lit(posixpath.basename(run_dir))
    return write_dataset(
        reports_df.withColumn("run", run_id), f"{output_dir}/documents"
    )


def analyze_ledger(
    df: DataFrame, output_dir: str, keys: Keys = ACCOUNT_KEY
) -> WriteResult:
    """Validate a ledger table and write its findings. Raises if it is empty or lacks columns."""
    return write_findings(findings(validate_ledger(df, keys), keys), output_dir)


def write_ledger_report(
    ledger: DataFrame, output_dir: str, keys: Keys = ACCOUNT_KEY
) -> WriteResult:
    """Write a ledger's findings, chart data and Markdown reports with chart images."""
    findings_result, charts_result = write_findings_and_charts(ledger, output_dir, keys)
    return write_documents(findings_result.rows, charts_result.rows, keys, output_dir)
