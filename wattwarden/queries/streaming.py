"""Queries that backtest the streaming jobs on historical data.

Each query replays its input table in batches, and the job stops and restarts between batches.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from wattwarden.plans.models import admit_models
from wattwarden.session import new_run_folder
from wattwarden.sources import landing, schemas
from wattwarden.sources.inputs import Inputs
from wattwarden.streaming.detector import FeedDetector, BatchHandler, LiveDetector
from wattwarden.streaming.followers import Alerts, DailyRates, StreakNotices
from wattwarden.streaming.forecaster import LiveForecaster
from wattwarden.streaming.ingest import FeedFreshness, FeedUpsert, FileIngest
from wattwarden.streaming.job import read_file_stream
from wattwarden.streaming.replay import split_into_batches, replay
from wattwarden.streaming.residuals import ResidualAlerts, union_streams


def _run_live_detector(
    spark: SparkSession, folder: str, run_folder: str, handler: BatchHandler
) -> LiveDetector:
    detector = LiveDetector(spark, run_folder, [handler])
    replay(detector, split_into_batches(Inputs(spark, folder).readings(), "ts"))
    return detector


def stream_zscore_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live detector, storing a z-score per incoming reading and alerting on anomalies."""
    run_folder = new_run_folder(spark, "live-scores")
    return _run_live_detector(
        spark, folder, run_folder, Alerts(spark, run_folder)
    ).scores.read()


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a human-readable alert for each reading that the live detector flags."""
    run_folder = new_run_folder(spark, "live-alerts")
    alert_handler = Alerts(spark, run_folder)
    _run_live_detector(spark, folder, run_folder, alert_handler)
    return alert_handler.read()


def stream_long_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a notice for each streak of more than three consecutive anomalies in a series."""
    run_folder = new_run_folder(spark, "live-streaks")
    streak_handler = StreakNotices(spark, run_folder)
    _run_live_detector(spark, folder, run_folder, streak_handler)
    return streak_handler.read()


def stream_daily_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the dashboard's daily anomaly rates from the live detector."""
    run_folder = new_run_folder(spark, "live-rates")
    rate_handler = DailyRates(spark, run_folder)
    _run_live_detector(spark, folder, run_folder, rate_handler)
    return rate_handler.read()


def stream_zscore_late_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live detector on the raw feed, labeling each delivery as late, warm-up or scored."""
    detector = FeedDetector(spark, new_run_folder(spark, "live-feed"))
    replay(detector, split_into_batches(Inputs(spark, folder).feed(), "arrival_id"))
    deliveries_df = detector.deliveries()
    return deliveries_df.select(
        "arrival_id", "series_id", "ts", "status", "z_score", "is_anomaly"
    )


def stream_zscore_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live detector with state initialized from history, avoiding a second warm-up."""
    inputs = Inputs(spark, folder)
    detector = FeedDetector(spark, new_run_folder(spark, "warm-start"))
    detector.warm_up(inputs.readings())
    replay(detector, split_into_batches(inputs.feed(), "arrival_id"))
    scored_df = detector.scores.read().filter("status = 'scored'")
    return scored_df.select("series_id", "ts", "load_mw", "z_score", "is_anomaly")


def stream_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally ingest CSV files from a watched landing folder into a readings table."""
    files_df = Inputs(spark, folder).files()
    run_folder = new_run_folder(spark, "live-files")
    job = FileIngest(spark, run_folder, manifest=files_df)
    for batch_df in split_into_batches(files_df, "file_id"):
        landing.write_landing_files(batch_df, f"{run_folder}/landing")
        job.catch_up(
            read_file_stream(
                spark, f"{run_folder}/landing", landing.FILE_SCHEMA, "binaryFile"
            )
        )
    return job.readings.read().select("series_id", "ts", "load_mw", "file_id")


def stream_upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously upsert the feed into a copy of the stored readings."""
    inputs = Inputs(spark, folder)
    job = FeedUpsert(spark, new_run_folder(spark, "live-upsert"))
    job.seed(inputs.readings())
    replay(job, split_into_batches(inputs.feed(), "arrival_id"))
    return job.readings.read()


def stream_feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Track the high-water mark and delivery delays of each series on the live feed."""
    job = FeedFreshness(spark, new_run_folder(spark, "live-freshness"))
    replay(job, split_into_batches(Inputs(spark, folder).feed(), "arrival_id"))
    return job.status.read()


def stream_residual_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Join the reading and forecast streams and flag residuals using only earlier residuals."""
    inputs = Inputs(spark, folder)
    run_folder = new_run_folder(spark, "live-residuals")
    job = ResidualAlerts(spark, run_folder)
    sources = {
        f"{run_folder}/readings": schemas.READINGS,
        f"{run_folder}/forecasts": schemas.FORECASTS,
    }
    # Use fewer, larger forecast batches so they arrive ahead of the readings, as in production.
    reading_batches = split_into_batches(inputs.readings(), "ts")
    forecast_batches = split_into_batches(inputs.forecasts(), "ts", parts=2)
    for batch_pair in zip_longest(reading_batches, forecast_batches):
        for path, batch_df in zip(sources, batch_pair):
            if batch_df is not None:
                batch_df.write.mode("append").parquet(path)
        job.catch_up(
            union_streams(
                *(read_file_stream(spark, *source) for source in sources.items())
            )
        )
    return job.alerts.read()


def stream_checkpoint_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the stored models on a stream, forecasting one step ahead after each reading."""
    inputs = Inputs(spark, folder)
    run_folder = new_run_folder(spark, "live-forecasts")
    model_store, _ = admit_models(inputs.checkpoints(), run_folder)
    job = LiveForecaster(spark, run_folder, model_store.read())
    replay(job, split_into_batches(inputs.readings(), "ts"))
    return job.forecasts.read()
