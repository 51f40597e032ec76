"""Low-cost approximate aggregations across all accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import sketches
from ledgerloom.schemas import EXPORT_COLUMNS
from ledgerloom.sources.tables import read_table


def approx_amount_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier fences per category, within 0.1% rank error."""
    return sketches.approx_fences(read_table(spark, data_dir, "ledger"), ["category"])


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated, numeric and approximate distinct values (within 5%) per export column."""
    return sketches.approx_column_profile(
        read_table(spark, data_dir, "export_rows"), EXPORT_COLUMNS
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct accounts and merchants per category, within 5%."""
    return sketches.approx_monthly_reach(read_table(spark, data_dir, "ledger"))


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants in at least 0.3% of rows, with count error within 0.1% of all rows."""
    return sketches.approx_frequent_merchants(read_table(spark, data_dir, "ledger"))
