"""Tests that streaming matches batch results across micro-batch splits, duplicates and failures."""

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from tests.compare import (
    MONDAY,
    assert_same_rows,
    connect_duckdb,
    collect_ordered,
    make_series_df,
)
from wattwarden.operators.zscore import zscore_prior
from wattwarden.sources import schemas
from wattwarden.streaming.detector import LiveDetector
from wattwarden.streaming.followers import Alerts, DailyRates, StreakNotices
from wattwarden.streaming.job import read_file_stream
from wattwarden.streaming.replay import split_into_batches, replay
from wattwarden.streaming.residuals import ResidualAlerts, union_streams
from wattwarden.streaming.state import SeriesState


def fail_once_after_writing(job, version: int) -> None:
    """Make the job fail once between writing a batch and committing it to the checkpoint."""
    original_process = job.process

    def process_then_fail(batch_df, batch_version):
        original_process(batch_df, batch_version)
        if batch_version == version:
            job.process = original_process
            raise ConnectionError("lost")

    job.process = process_then_fail


def replay_with_a_failure(job, batches) -> None:
    fail_once_after_writing(job, version=2)
    with pytest.raises(StreamingQueryException, match="lost"):
        replay(job, batches[:2])
    replay(job, batches[2:])


def run_duckdb_query(folder: str, sql: str):
    return connect_duckdb(folder).sql(sql).to_arrow_table()


def test_idle_series_state_persists_across_batches(spark, tmp_path):
    def make_counts_df(**values):
        return spark.createDataFrame(
            pa.table({"series_id": [*values], "n": [*values.values()]})
        )

    state = SeriesState(spark, str(tmp_path), "n bigint")
    state.save(make_counts_df(quiet=0, busy=0), 0)
    for version in range(1, 10):
        state.save(make_counts_df(busy=version), version)
    assert dict(state.load(make_counts_df(quiet=0, new=0), 10).collect()) == {
        "quiet": 0
    }
    # Version 8 compacted the table; replaying it must still load the state from before that batch.
    assert dict(state.load(make_counts_df(busy=0), 8).collect()) == {"busy": 7}


def test_live_detector_recovers_from_partially_written_batch(spark, tmp_path):
    loads = [10.0, 12, 14, 30, 14, None, 15, 90, 16]
    readings = make_series_df(spark, load_mw=loads, n=range(len(loads)))
    predicates = ("n < 2", "n BETWEEN 1 AND 3", "n >= 2")
    batches = [readings.filter(predicate).drop("n") for predicate in predicates]
    alerts = Alerts(spark, str(tmp_path))
    rates = DailyRates(spark, str(tmp_path))
    failing_versions = [2]

    def fail_between_handlers(scores, version):
        if version in failing_versions:
            raise ConnectionError(f"lost in version {failing_versions.pop()}")

    def make_detector():
        return LiveDetector(
            spark, str(tmp_path), [alerts, fail_between_handlers, rates], window=3
        )

    with pytest.raises(StreamingQueryException, match="lost"):
        replay(make_detector(), batches[:2])
    assert alerts.read().count() == 1
    replay(make_detector(), batches[2:])

    scores = make_detector().scores.read()
    assert_same_rows(
        scores.toArrow(), zscore_prior(readings, 3).select(scores.columns).toArrow()
    )
    assert [
        message.split(" | ")[1] for message in collect_ordered(alerts.read(), "message")
    ] == [
        "load=30 MW",
        "load=90 MW",
    ]
    assert rates.read().first()[:4] == ("a", MONDAY.date(), 6, 2)


def test_streak_notice_opens_on_fourth_anomaly_and_updates_until_closed(
    spark, tmp_path
):
    scores = make_series_df(
        spark, is_anomaly=[0, 1, 1, 1, 1, 1, 1, 1, 0], batch=[*"111123334"]
    )
    timestamps = collect_ordered(scores, "ts")
    handler = StreakNotices(spark, str(tmp_path))
    snapshots = []
    for version in (1, 2, 3, 4):
        handler(scores.filter(col("batch") == str(version)), version)
        snapshots.append(
            [tuple(row.values())[1:] for row in handler.read().toArrow().to_pylist()]
        )
    assert snapshots == [
        [],
        [(timestamps[1], timestamps[4], timestamps[4], 4, True)],
        [(timestamps[1], timestamps[4], timestamps[7], 7, True)],
        [(timestamps[1], timestamps[4], timestamps[7], 7, False)],
    ]


def test_buffered_readings_are_written_once_and_joined_with_late_forecasts(
    spark, tmp_path
):
    readings = make_series_df(spark, load_mw=[1.0, 2, 1, 50, 1, 2, 1])
    forecasts = make_series_df(spark, forecast_mw=[0.0] * 7)
    job = ResidualAlerts(spark, str(tmp_path), warmup=3)
    for version, batch_df in enumerate(split_into_batches(readings, "ts", parts=2), 1):
        job.process(union_streams(batch_df, forecasts.limit(0)), version)
    job.process(union_streams(readings.limit(0), forecasts), 3)
    assert collect_ordered(job.alerts.read(), "load_mw") == [50]
    assert (
        spark.read.parquet(f"{tmp_path}/waiting", recursiveFileLookup=True).count() == 7
    )


def test_out_of_order_files_cause_no_data_loss(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    detector = LiveDetector(spark, str(tmp_path / "live"))
    make_series_df(spark, load_mw=[float(n % 7) for n in range(400)]).repartition(
        4
    ).write.parquet(input_dir)
    detector.catch_up(read_file_stream(spark, input_dir, schemas.READINGS, max_files=2))
    late_ts, scored_ts = (
        set(collect_ordered(table.read(), "ts"))
        for table in (detector.late, detector.scores)
    )
    assert late_ts and detector.window + len(late_ts | scored_ts) == 400
