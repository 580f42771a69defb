"""Queries that run the residual detector on supplied forecasts and compare it with z-scores."""

from pyspark.sql import DataFrame, SparkSession

from wattwarden.defaults import STABLE_WEEK
from wattwarden.operators import clipping, comparison, residuals
from wattwarden.operators.segments import SEGMENT_COL
from wattwarden.session import new_run_folder
from wattwarden.sources import schemas
from wattwarden.sources.inputs import Inputs
from wattwarden.sources.store import Table


def _load_readings_with_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return residuals.join_forecasts(inputs.readings(), inputs.forecasts())


def _build_comparison(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return comparison.compare_with_forecasts(inputs.readings(), inputs.forecasts())


def residual_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings with their forecast, standardised residual and anomaly flag."""
    return residuals.flag_residuals(_load_readings_with_forecasts(spark, folder)).drop(
        SEGMENT_COL
    )


def residual_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' residual mean, standard deviation and three-sigma band around zero."""
    return residuals.summarize_residual_bands(
        _load_readings_with_forecasts(spark, folder)
    )


def ranked_residual_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank residual anomalies within each series by descending absolute z-score."""
    ranked = residuals.rank_anomalies(
        residuals.flag_residuals(_load_readings_with_forecasts(spark, folder))
    )
    return ranked.select(
        "series_id", "rank", "ts", "load_mw", "forecast_mw", "residual", "residual_z"
    )


def weekly_residual_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forecast bias, RMSE and flag rate per series and week."""
    return residuals.summarize_weekly_errors(
        residuals.flag_residuals(_load_readings_with_forecasts(spark, folder))
    )


def iterative_residual_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Sigma-clip the residuals, excluding flagged readings until no new outliers are found."""
    return clipping.clip_residuals(_load_readings_with_forecasts(spark, folder))


def approx_residual_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate tail quantiles of the forecast error for distribution-free alert thresholds."""
    quantiles = {"p50_mw": 0.5, "p97_mw": 0.97, "p997_mw": 0.997}
    return residuals.compute_error_quantiles(
        _load_readings_with_forecasts(spark, folder), quantiles
    )


def comparison_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise both detectors' flag rates, agreement, false positives and longest streaks."""
    return comparison.head_to_head(_build_comparison(spark, folder), STABLE_WEEK)


def detector_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings flagged by exactly one of the two detectors."""
    disagreements = comparison.disagreements(_build_comparison(spark, folder))
    return disagreements.select("series_id", "ts", "load_mw", "forecast_mw", "verdict")


def weekday_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Count each detector's flags per series and day of the week."""
    return comparison.compare_weekdays(_build_comparison(spark, folder))


def streak_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Return long z-score streaks and whether the residual detector confirms each one."""
    return comparison.confirm_streaks(_build_comparison(spark, folder))


def dashboard_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard KPIs: reading count, flags per detector and flag reduction."""
    return comparison.headline(_build_comparison(spark, folder))


def dashboard_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly min/max load, min/max residual and flag counts for the dashboard charts."""
    return comparison.chart_points(_build_comparison(spark, folder))


def dashboard_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the comparison table and build the dashboard scorecard from it."""
    table = Table(
        spark, new_run_folder(spark, "comparison"), schemas.FORECAST_COMPARISON
    )
    table.replace(_build_comparison(spark, folder))
    return comparison.scorecard(table.read(), STABLE_WEEK)
