"""Jobs that process ledgers saved by users as JSON.

``files_df`` has one row per file, with a ``ledger_file_id`` and the file contents as ``body``.
Invalid files in it are reported and never fail the job.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    sort_array,
    when,
)

from ledgerloom.errors import InvalidLedgerError
from ledgerloom.functions.ledger import total
from ledgerloom.operators.charts import chart_datasets
from ledgerloom.operators.findings import DEFAULT_LIMITS, findings, summarize_findings
from ledgerloom.operators.ledger_files import (
    LEDGER_FILE_KEY,
    VALID,
    chart_rejection_reason,
    get_chartable_records,
    parse_ledger_files,
    get_rejected_files,
    valid_records,
)
from ledgerloom.plans.reports import write_charts, write_findings
from ledgerloom.schemas import Keys
from ledgerloom.sources.tables import WriteResult, write_dataset
from ledgerloom.workspace import cached, checkpoint_dataframe


def read_ledger_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one saved file as a ledger without keys, or raise ``InvalidLedgerError`` if invalid."""
    raw_df = spark.read.text(path, wholetext=True).toDF("body")
    parsed_df = parse_ledger_files(raw_df)
    status, missing_fields = parsed_df.select("status", "missing_fields").first() or (
        "empty",
        None,
    )
    if status != VALID:
        error_detail = (
            f", lacking {', '.join(missing_fields)}" if missing_fields else ""
        )
        raise InvalidLedgerError(f"{path} is refused as {status}{error_detail}")
    return valid_records(parsed_df, keys=()).withColumnRenamed("record_no", "txn_id")


def load_ledger_files(
    files_df: DataFrame, output_dir: str, keys: Keys = LEDGER_FILE_KEY
) -> WriteResult:
    """Write records from valid files to ``records/`` and validation errors to ``refused/``."""
    with cached(parse_ledger_files(files_df)) as parsed_df:
        write_dataset(get_rejected_files(parsed_df, keys), f"{output_dir}/refused")
        return write_dataset(valid_records(parsed_df, keys), f"{output_dir}/records")


def write_ledger_file_charts(files_df: DataFrame, output_dir: str) -> WriteResult:
    """Write every file's chart data to ``charts/``.

    ``chart_report/`` lists the ``charts`` generated for each file, or the ``reason`` it has none.
    """
    with cached(parse_ledger_files(files_df)) as parsed_df:
        points_df = (
            chart_datasets(
                get_chartable_records(parsed_df), [*LEDGER_FILE_KEY, "has_description"]
            )
            .filter(col("has_description") | (col("chart") != "top_expenses"))
            .drop("has_description")
        )
        charts_result = write_charts(points_df, output_dir)
        chart_names_df = charts_result.rows.groupBy(*LEDGER_FILE_KEY).agg(
            sort_array(collect_set("chart")).alias("charts")
        )
        report_df = parsed_df.join(
            chart_names_df, list(LEDGER_FILE_KEY), "left"
        ).select(
            *LEDGER_FILE_KEY,
            coalesce("charts", array()).alias("charts"),
            coalesce(
                chart_rejection_reason(), when(isnull("charts"), "no_types")
            ).alias("reason"),
        )
        write_dataset(report_df, f"{output_dir}/chart_report")
    return charts_result


def analyze_ledger_files(files_df: DataFrame, output_dir: str) -> WriteResult:
    """Load the files, then write ``findings/`` and a ``summary/`` row for each valid file."""
    ledger = load_ledger_files(files_df, output_dir).rows.withColumnRenamed(
        "record_no", "txn_id"
    )
    summary_limits = replace(DEFAULT_LIMITS, recurring=None, high_day=None)
    findings_df = checkpoint_dataframe(
        findings(ledger, LEDGER_FILE_KEY, summary_limits)
    )
    write_findings(findings_df.filter(DEFAULT_LIMITS.admit()), output_dir)
    totals_df = ledger.groupBy(*LEDGER_FILE_KEY).agg(
        count("*").alias("transactions"), total("amount").alias("total")
    )
    summary_df = totals_df.join(
        summarize_findings(findings_df, LEDGER_FILE_KEY), list(LEDGER_FILE_KEY)
    )
    return write_dataset(summary_df, f"{output_dir}/summary")
