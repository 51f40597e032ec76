"""Test that physical plans preserve parallelism when the data is skewed toward one key."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerloom.operators.charts import chart_datasets
from ledgerloom.operators.findings import findings
from ledgerloom.queries import (
    anomalies,
    categories,
    export_rows,
    recurrence,
    saved_ledgers,
    spending,
    totals,
)
from ledgerloom.skew import join_lookup
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.monitors import DAILY_TOTALS
from tests.builders import rows_of


@pytest.fixture
def plan_of(capsys, settings):
    def get_physical_plan(df):
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark, settings, plan_of):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(90_000, numPartitions=6).select("id", key.alias("key"))
    counts_df = df.groupBy("key").count()
    joined_df = (
        join_lookup(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    ):
        assert rows_of(joined_df)[0] == (-1, sum(range(0, 90_000, 3)), 30_000)
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        totals.top_merchants,
        spending.top_expenses,
        spending.merchant_leaders,
        recurrence.recurring_transactions,
    ],
)
def test_window_group_limit_applies_before_shuffle(spark, small_dir, plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query(spark, small_dir)))


@pytest.mark.parametrize(
    "query",
    [
        totals.summary_stats,
        totals.category_month_matrix,
        spending.display_ledger,
        spending.monthly_cash_flow,
        anomalies.amount_outliers,
        anomalies.whole_ledger_summary,
        anomalies.trailing_high_days,
        recurrence.subscription_merchants,
        categories.fill_categories_by_merchant,
        categories.keyword_rule_coverage,
        anomalies.peel_outliers,
        spending.expense_by_category,
    ],
)
def test_no_forced_broadcast_cross_join_or_python_udf(
    spark, small_dir, settings, plan_of, query
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(query(spark, small_dir))
    assert not re.search(r"Broadcast|Cartesian|Python|percentile\(", plan)


@pytest.mark.parametrize(
    "query",
    [
        export_rows.normalize_dates,
        export_rows.extract_merchants,
        saved_ledgers.validate_ledger_files,
    ],
)
def test_narrow_transformations_do_not_shuffle(spark, small_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, small_dir))


@pytest.mark.parametrize(
    "query", [recurrence.merchant_cadence, spending.forecast_monthly_expense]
)
def test_query_uses_single_shuffle(spark, small_dir, plan_of, query):
    assert plan_of(query(spark, small_dir)).count("Exchange") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(totals.totals_by_day(spark, small_dir))
    assert "PushedFilters: [IsNotNull(txn_date)]" in plan
    assert (
        "ReadSchema: struct<account_id:bigint,txn_date:date,amount:decimal(18,4)>"
        in plan
    )


@pytest.mark.parametrize(
    "query", [totals.totals_by_category, spending.expense_by_category]
)
def test_full_ranking_scans_ledger_once(spark, small_dir, plan_of, query):
    assert plan_of(query(spark, small_dir)).count("ledger.parquet") == 1


def test_saved_ledger_is_parsed_once(spark, small_dir, plan_of):
    assert (
        plan_of(saved_ledgers.validate_ledger_files(spark, small_dir)).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize(("analysis", "scans"), [(findings, 4), (chart_datasets, 2)])
def test_analysis_sections_share_ledger_scans(
    spark, small_dir, plan_of, monkeypatch, analysis, scans
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(plan_of(analysis(read_table(spark, small_dir, "ledger"))))
    assert "".join(plans).count("ledger.parquet") == scans


def test_selective_lookup_skips_most_stored_daily_totals(spark, tmp_path):
    daily_totals_df = spark.range(400_000, numPartitions=1).selectExpr(
        "id % 1000 AS account_id",
        "date_from_unix_date(int(id / 1000)) AS txn_date",
        "id AS total",
    )
    store = Store(spark, str(tmp_path))
    with store.batch() as batch:
        batch.write(DAILY_TOTALS, daily_totals_df)
    matched_df = store.lookup(
        DAILY_TOTALS, spark.range(7, 8).toDF("account_id"), ["account_id"]
    )
    assert len(matched_df.collect()) == 400
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    execution_id = status_store.executionsList().last().executionId()
    plan_graph = status_store.planGraph(execution_id).makeDotFile(
        status_store.executionMetrics(execution_id)
    )
    rows_scanned = re.search(
        r"Scan parquet.*?number of output rows: ([\d,]+)", plan_graph
    )[1]
    assert 400 <= int(rows_scanned.replace(",", "")) <= 40_000
