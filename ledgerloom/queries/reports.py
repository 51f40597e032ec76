"""Queries that write the full analysis of each account as a table or as Markdown reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import reports
from ledgerloom.queries import anomalies, recurrence, totals
from ledgerloom.queries import sql_parts as sql
from ledgerloom.sources.tables import read_table, read_table_with_inferred_schema
from ledgerloom.workspace import resolve_output_folder


def account_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every account's summary, trend, breakdowns, recurring charges and anomalies."""
    ledger = read_table_with_inferred_schema(spark, data_dir, "ledger")
    return reports.analyze_ledger(
        ledger, resolve_output_folder(spark, output_dir)
    ).rows.drop("day", "context")


def _unpivot_statistics_sql(source: str, start_position: int, *metrics: str) -> str:
    return f"""
    SELECT account_id, 'summary' AS section,
           unnest(range({start_position}, {start_position + len(metrics)}))::INT AS place,
           unnest({list(metrics)}) AS label,
           unnest([{", ".join(f"{metric}::DOUBLE" for metric in metrics)}]) AS figure,
           NULL::BIGINT AS tally, NULL::VARCHAR AS detail
    FROM ({source})"""


_SUMMARY_METRICS = (
    "transactions",
    "total",
    "mean",
    "median",
    "minimum",
    "maximum",
    "std_dev",
)

ACCOUNT_FINDINGS_SQL = f"""
{_unpivot_statistics_sql(totals.SUMMARY_STATS_SQL, 1, *_SUMMARY_METRICS)}
UNION ALL {_unpivot_statistics_sql(totals.CASH_FLOW_SQL, 8, "expenses", "income", "net")}
UNION ALL SELECT account_id, 'trend', 1, direction, change_pct, months, NULL
    FROM ({totals.SPENDING_TREND_SQL})
UNION ALL SELECT account_id, 'growth', place, category, growth_pct, NULL, NULL
    FROM ({totals.CATEGORY_GROWTH_SQL})
UNION ALL SELECT account_id, 'category', place, category, total, amounts, NULL
    FROM ({totals.TOTALS_BY_CATEGORY_SQL})
UNION ALL SELECT account_id, 'merchant', place, merchant, total, amounts, NULL
    FROM ({totals.TOP_MERCHANTS_SQL})
UNION ALL SELECT account_id, 'month', {sql.place("account_id", "month_start")},
                 strftime(month_start, '%Y-%m'), total, amounts, NULL
    FROM ({totals.TOTALS_BY_MONTH_SQL})
UNION ALL SELECT account_id, 'recurring', place, merchant, mean_amount, occurrences, frequency
    FROM ({recurrence.RECURRING_TRANSACTIONS_SQL})
UNION ALL SELECT account_id, 'outlier', place, merchant, amount, outliers, category
    FROM ({anomalies.AMOUNT_OUTLIERS_SQL})
UNION ALL SELECT account_id, 'high_day', place, txn_date::VARCHAR, total, NULL, NULL
    FROM ({anomalies.HIGH_SPENDING_DAYS_SQL})"""


def account_report_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Markdown report and four charts per account, and return the report lines."""
    ledger = read_table(spark, data_dir, "ledger")
    return reports.write_ledger_report(
        ledger, resolve_output_folder(spark, output_dir)
    ).rows.drop("run")
