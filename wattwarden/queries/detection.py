"""Queries for the z-score detectors: scores, anomalies, streaks and failure analysis."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, count_if, inline, lag, lit, struct

from wattwarden.defaults import STABLE_WEEK, WINDOW
from wattwarden.functions.clock import calendar_labels, instant
from wattwarden.operators import diagnostics, seasonal, streaks, tuning, zscore
from wattwarden.operators.comparison import count_agreement
from wattwarden.operators.feed import keep_latest, get_latest_deliveries
from wattwarden.operators.segments import SEGMENT_COL, SegmentPlan
from wattwarden.plans import detection
from wattwarden.plans.ingest import StoredReadings
from wattwarden.queries.ingest import read_load_files
from wattwarden.session import new_run_folder
from wattwarden.sources import schemas
from wattwarden.sources.inputs import Inputs
from wattwarden.sources.store import Table

# Window sizes in 15-minute readings: 18 hours, three days and one week.
SWEEP_WINDOWS = (72, 288, 672)
SWEEP_THRESHOLDS = (2.5, 3.0)
FIRST_RUN_UNTIL = datetime(2025, 4, 1)
CORRECTION_RUNS = (datetime(2025, 5, 2), datetime(2025, 5, 3))


def _compute_scores(spark: SparkSession, folder: str) -> DataFrame:
    return zscore.zscore_prior(Inputs(spark, folder).readings())


def zscore_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reading against a rolling window that includes it."""
    return zscore.zscore_inclusive(Inputs(spark, folder).readings()).drop(SEGMENT_COL)


def zscore_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reading against the preceding window, as the live detector does."""
    return _compute_scores(spark, folder).drop(SEGMENT_COL)


def csv_anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw CSV files and report the top ten anomalies and flag totals per series."""
    lines = read_load_files(spark, folder)
    return detection.report_file_anomalies(
        lines, new_run_folder(spark, "anomaly-report")
    )


def append_scores_once(spark: SparkSession, folder: str) -> DataFrame:
    """Score the readings before April, then all readings twice; count rows appended per run."""
    history = Inputs(spark, folder).readings()
    run_folder = new_run_folder(spark, "scores")
    in_first_run = col("ts") < instant(FIRST_RUN_UNTIL)
    readings = StoredReadings(spark, f"{run_folder}/readings").start_from(
        history.filter(in_first_run)
    )
    scores = detection.StoredScores(spark, f"{run_folder}/scores")
    run_numbers = (1, 2, 3)
    snapshots = []
    for run_no in run_numbers:
        if run_no > 1:
            readings.deliver(
                history.filter(~in_first_run).withColumn("arrival_id", lit(run_no))
            )
        scores.update(readings)
        snapshots.append(scores.read().withColumn("run_no", lit(run_no)))

    count_structs = [
        struct(
            lit(run_no).alias("run_no"),
            count_if(col("run_no") == run_no).alias("rows_stored"),
            count_if((col("run_no") == run_no) & (col("is_anomaly") == 1)).alias(
                "flags"
            ),
        )
        for run_no in run_numbers
    ]
    counts = reduce(DataFrame.union, snapshots).groupBy("series_id")
    counts = counts.agg(array(*count_structs).alias("runs")).select(
        "series_id", inline("runs")
    )
    run_window = Window.partitionBy("series_id").orderBy("run_no")
    return counts.select(
        "series_id",
        "run_no",
        (col("rows_stored") - lag("rows_stored", 1, 0).over(run_window)).alias(
            "rows_appended"
        ),
        (col("flags") - lag("flags", 1, 0).over(run_window)).alias("flags_appended"),
        "rows_stored",
    )


def correct_stored_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the history, then upsert the feed in three runs, rescoring affected rows each time."""
    inputs = Inputs(spark, folder)
    run_folder = new_run_folder(spark, "corrections")
    readings = StoredReadings(spark, f"{run_folder}/readings").start_from(
        inputs.readings()
    )
    scores = detection.StoredScores(spark, f"{run_folder}/scores")
    feed = inputs.feed()
    scores.update(readings)
    feed_snapshots = [
        feed.filter(col("received_at") < instant(cutoff)) for cutoff in CORRECTION_RUNS
    ]
    for run_no, deliveries in enumerate([*feed_snapshots, feed], 1):
        readings.deliver(deliveries, run_no)
        scores.update(readings)
    return scores.read().selectExpr(
        "series_id",
        "ts",
        "load_mw",
        "z_score",
        "is_anomaly",
        "int(scored_in) AS scored_in_run",
    )


def baseline_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scores and report their flag rate, false positives and alarm streaks."""
    run_folder = new_run_folder(spark, "baseline")
    scores_table = Table(spark, f"{run_folder}/scores", schemas.SCORES)
    scores_table.replace(_compute_scores(spark, folder))
    return detection.report_baseline(scores_table.read(), run_folder, STABLE_WEEK)


def top_anomalies_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten anomalies across all series by absolute z-score."""
    top_anomalies = diagnostics.top_anomalies_of_fleet(_compute_scores(spark, folder))
    return top_anomalies.select("rank", "series_id", "ts", "load_mw", "z_score")


def event_top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten anomalies per event type, using custom key and value columns."""
    events = Inputs(spark, folder).events()
    segments = SegmentPlan.plan(events, key="event_type", lookback=WINDOW)
    deduplicated = keep_latest(
        events, "event_id", "value", identity=("event_type", "ts")
    )
    scores = zscore.zscore_prior(deduplicated, value="value", segments=segments)
    top_anomalies = diagnostics.top_anomalies(scores, key="event_type")
    return top_anomalies.select("event_type", "rank", "ts", "value", "z_score")


def labelled_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each anomaly with its day name, hour and month name."""
    flagged = diagnostics.anomalies(_compute_scores(spark, folder))
    return flagged.select("series_id", "ts", "load_mw", "z_score").withColumns(
        calendar_labels()
    )


def flag_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a 1-based ID to each run of consecutive equal flag values within a series."""
    runs = streaks.with_run_ids(_compute_scores(spark, folder), run_id="is_anomaly")
    return runs.select("series_id", "ts", "is_anomaly", "run_id")


def ranked_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank streaks of consecutive flags within each series, longest first."""
    streaks_df = streaks.find_streaks(_compute_scores(spark, folder)).drop(
        "opening", "is_open"
    )
    return streaks.rank_streaks(streaks_df).select(
        "series_id", "rank", "start_ts", "end_ts", "length"
    )


def anomalies_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count flags per day of the week to show bias from weekly seasonality."""
    return diagnostics.flags_by_weekday(_compute_scores(spark, folder))


def anomalies_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count flags per month name to show clusters around holidays."""
    return diagnostics.flags_by_month(_compute_scores(spark, folder))


def anomalies_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count flags per hour of the day to show the daily load ramps that trigger the detector."""
    return diagnostics.flags_by_hour(_compute_scores(spark, folder))


def calendar_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how strongly each series' flags reflect calendar effects rather than real events."""
    return diagnostics.calendar_bias(_compute_scores(spark, folder))


def quiet_period_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the false-positive rate for each period that operators declared event-free."""
    inputs = Inputs(spark, folder)
    return diagnostics.period_flag_rates(inputs.readings(), inputs.quiet_periods())


def zscore_variant_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Count agreements and disagreements between the batch and live z-score detectors."""
    flags = zscore.flag_both_variants(Inputs(spark, folder).readings())
    return count_agreement(flags, "prior_flag", "inclusive_flag")


def zscore_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare flag rates with the target for three window sizes and two thresholds."""
    readings = Inputs(spark, folder).readings()
    return tuning.sweep_parameters(readings, SWEEP_WINDOWS, SWEEP_THRESHOLDS)


def calibrate_zscore_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lowest threshold at which each series meets the flag-rate target."""
    return tuning.calibrate_threshold(_compute_scores(spark, folder))


def rescore_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return historical alerts raised or withdrawn by late-arriving and revised readings."""
    inputs = Inputs(spark, folder)
    return zscore.find_changed_flags(
        inputs.readings(), get_latest_deliveries(inputs.feed())
    )


def area_flag_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up flag rates by grid area and month, with area subtotals and a grand total."""
    return diagnostics.roll_up_areas(
        _compute_scores(spark, folder), Inputs(spark, folder).register()
    )


def area_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping streaks within a grid area so each disturbance is reported once."""
    streaks_df = streaks.find_streaks(_compute_scores(spark, folder))
    return streaks.merge_into_incidents(streaks_df, Inputs(spark, folder).register())


def seasonal_profile_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Return outliers relative to each series' mean load for the same weekday and hour."""
    return seasonal.detect_seasonal_anomalies(Inputs(spark, folder).readings())


def approx_weekly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th load percentiles per series, weekday and hour."""
    quantiles = {"p05_mw": 0.05, "p50_mw": 0.5, "p95_mw": 0.95}
    return seasonal.compute_weekly_load_quantiles(
        Inputs(spark, folder).readings(), quantiles
    )
