"""Residual-based anomaly detection and forecast error metrics.

Residuals are standardised with statistics of the whole series, including later readings, so this
detector is retrospective. See :mod:`wattwarden.streaming.residuals` for the causal version.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    stddev_samp,
)

from wattwarden.defaults import RESIDUAL_THRESHOLD
from wattwarden.functions.clock import week_start
from wattwarden.functions.numeric import (
    exceeds_threshold,
    is_flagged,
    percent,
    residual,
    severity,
    standardise,
)
from wattwarden.operators.running import with_rank
from wattwarden.operators.segments import SegmentPlan, with_series_aggregates


def prepare_forecasts_for_join(forecasts: DataFrame) -> DataFrame:
    """Select the forecast columns. ``has_forecast`` distinguishes a null from a missing row."""
    return forecasts.select(
        "series_id", "ts", "forecast_mw", lit(True).alias("has_forecast")
    )


def join_forecasts(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join readings and forecasts on series and timestamp, and add the ``residual``."""
    return (
        SegmentPlan.plan_together([readings, forecasts])
        .gather(readings, beside=[prepare_forecasts_for_join(forecasts)])
        .filter("has_forecast")
        .drop("has_forecast")
        .withColumn("residual", residual("load_mw", "forecast_mw"))
    )


def _zero_if_constant(stddev: Column) -> Column:
    """Return 0 for constant residuals, where merging partial aggregates can yield about 1e-16."""
    return stddev * (F.min("residual") < F.max("residual")).cast("int")


def residual_moments() -> dict[str, Column]:
    """Return aggregates for the mean and population standard deviation of non-null residuals."""
    return {
        "residual_mean": avg("residual"),
        "residual_std": _zero_if_constant(stddev_pop("residual")),
    }


def flag_residuals(
    residuals_df: DataFrame,
    threshold: float = RESIDUAL_THRESHOLD,
    flag_col: str = "is_anomaly",
    population_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``residual_z`` and a 0/1 flag. Null residuals are not flagged and affect no other row.

    Pass ``population_df`` to compute the statistics over a superset of the rows being flagged.
    """
    return (
        with_series_aggregates(residuals_df, residual_moments(), population_df)
        .withColumn(
            "residual_z", standardise("residual", "residual_mean", "residual_std")
        )
        .withColumn(flag_col, exceeds_threshold("residual_z", threshold).cast("int"))
        .drop("residual_mean", "residual_std")
    )


def summarize_residual_bands(
    residuals_df: DataFrame, num_stddevs: float = RESIDUAL_THRESHOLD
) -> DataFrame:
    """Return residual statistics per series, with a zero-centred band.

    The band extends ``num_stddevs`` sample standard deviations in each direction.
    """
    non_null_df = residuals_df.filter("residual IS NOT NULL")
    band_limit = num_stddevs * _zero_if_constant(stddev_samp("residual"))
    banded_df = with_series_aggregates(non_null_df, {"limit": band_limit})
    return banded_df.groupBy("series_id").agg(
        count("*").alias("residuals"),
        *(moment.alias(name) for name, moment in residual_moments().items()),
        (0 - F.max("limit")).alias("band_lower"),
        F.max("limit").alias("band_upper"),
        count_if(F.abs("residual") > col("limit")).alias("outside_band"),
    )


def rank_anomalies(flagged_df: DataFrame, flag_col: str = "is_anomaly") -> DataFrame:
    """Return all flagged rows with their ``rank`` within the series, where 1 is most severe."""
    ranked_df = with_rank(
        flagged_df.filter(is_flagged(flag_col)), -severity("residual_z"), col("ts")
    )
    return ranked_df.drop("total_rows")


def root_mean_square(error: Column | str) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return sqrt(avg(F.pow(error, 2)))


def summarize_weekly_errors(
    flagged_df: DataFrame, flag_col: str = "is_anomaly"
) -> DataFrame:
    """Compute bias, RMSE and flag rate per series and UTC week, to monitor model drift."""
    return (
        flagged_df.filter("residual IS NOT NULL")
        .groupBy("series_id", week_start().alias("week_start"))
        .agg(
            count("*").alias("residuals"),
            avg("residual").alias("bias_mw"),
            root_mean_square("residual").alias("rmse_mw"),
            count_if(is_flagged(flag_col)).alias("flags"),
        )
        .withColumn("flag_pct", percent("flags", "residuals"))
    )


def compute_error_quantiles(
    residuals_df: DataFrame, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Estimate absolute error quantiles per series, with a rank error of ``1 / accuracy``."""
    approx_quantiles = percentile_approx(
        F.abs("residual"), list(quantiles.values()), accuracy
    )
    return (
        residuals_df.filter("residual IS NOT NULL")
        .groupBy("series_id")
        .agg(
            count("*").alias("residuals"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
