"""Tests that parallelism scales with row count and that rows are not shuffled unnecessarily."""

import re

import pytest
from wattwarden.operators.recall import fault_recall
from wattwarden.operators.seasonal import compute_weekly_load_quantiles
from wattwarden.operators.segments import SegmentPlan
from wattwarden.operators.zscore import zscore_prior
from wattwarden.session import TASK_ROWS_SETTING
from wattwarden.sources.store import Table
from wattwarden.streaming.residuals import ResidualAlerts, union_streams


@pytest.fixture(scope="module")
def readings(spark):
    """Return ten series of 400 readings in a session configured for 500 rows per task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "500")
    return session.range(4000).selectExpr(
        "string(id % 10) AS series_id",
        "timestamp_seconds(id div 10 * 900) AS ts",
        "double(id) AS load_mw",
    )


@pytest.fixture
def written(monkeypatch):
    """Record the shuffle partition counts of each table write, with MIN_FILE_ROWS set to 10."""
    partition_counts = []
    original_store = Table._store

    def store_spy(table, write, df):
        if df.sparkSession.conf.get(TASK_ROWS_SETTING, None):
            partition_counts.append(get_shuffle_partition_counts(df))
        original_store(table, write, df)

    monkeypatch.setattr(Table, "_store", store_spy)
    monkeypatch.setattr("wattwarden.sources.store.MIN_FILE_ROWS", 10)
    return partition_counts


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle, starting with the last shuffle."""
    return list(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning.*, (\d+)\), ", get_executed_plan(df)
            ),
        )
    )


def test_weekly_quantiles_use_one_shuffle_sized_to_input(readings):
    quantiles_df = compute_weekly_load_quantiles(
        readings.union(readings), {"median": 0.5}
    )
    assert get_shuffle_partition_counts(quantiles_df) == [16]
    assert [row.loads for row in quantiles_df.collect()] == [4] * 1000


def test_segment_task_count_scales_beyond_session_partitions(readings):
    df = readings.sparkSession.range(150_000).selectExpr(
        "id % 10 AS series_id", "id AS ts"
    )
    assert SegmentPlan.plan(df).tasks == 10


def test_fault_recall_scans_readings_once(readings):
    comparison_df = readings.selectExpr(
        "*", "0D AS residual", "int(load_mw IN (20, 500)) AS z_flag", "0 AS model_flag"
    )
    faults_df = readings.filter("load_mw = 0").selectExpr(
        "1L AS period_id",
        "series_id",
        "ts AS start_ts",
        "ts + INTERVAL 1 HOUR AS end_ts",
    )
    recall_df = fault_recall(comparison_df, faults_df)
    assert get_executed_plan(recall_df).count("Scan ExistingRDD") == 1
    assert ("0", "zscore", 1, 1, 100, 1800, 1) in recall_df.collect()


def test_large_residual_micro_batch_uses_more_partitions(readings, written, tmp_path):
    actuals_df = readings.sparkSession.range(30_000).selectExpr(
        "string(id % 10) AS series_id",
        "timestamp_seconds(id) AS ts",
        "sin(id) AS load_mw",
    )
    forecasts_df = actuals_df.selectExpr(
        "series_id", "ts", "if(unix_seconds(ts) = 20000, 9D, 0D) AS forecast_mw"
    )
    job = ResidualAlerts(readings.sparkSession, str(tmp_path))
    job.process(union_streams(actuals_df, forecasts_df), 1)
    assert any(4 in partition_counts for partition_counts in written)
    assert [row.forecast_mw for row in job.alerts.read().collect()] == [9]
