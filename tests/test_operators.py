"""Unit tests for operators and column functions, with hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import lit
from tests.compare import collect_ordered, make_series_df
from wattwarden.functions import clock, numeric
from wattwarden.operators import feed, losses, readings, residuals
from wattwarden.operators.zscore import zscore_inclusive, zscore_prior


def test_flags_use_population_stddev_and_bands_use_sample_stddev(spark):
    residuals_df = make_series_df(spark, residual=[1.0, -1.0] * 5 + [None, 11.0])
    assert collect_ordered(residuals.flag_residuals(residuals_df), "is_anomaly") == [
        0
    ] * 11 + [1]
    band = residuals.summarize_residual_bands(residuals_df).first()
    assert band[1:] == pytest.approx((11, 1, 3.302891, -10.392305, 10.392305, 1))


def test_constant_residuals_have_null_zscore_across_partitions(spark):
    residuals_df = spark.range(0, 2100, numPartitions=7).selectExpr(
        "string(id % 100) AS series_id",
        "timestamp_seconds(id) AS ts",
        "id % 100 / 10 AS residual",
    )
    assert (
        residuals.flag_residuals(residuals_df).filter("residual_z IS NOT NULL").count()
        == 0
    )


def test_warmup_is_counted_in_rows(spark):
    series_df = make_series_df(spark, load_mw=[1.0, None, 3.0, 4.0])
    assert collect_ordered(
        readings.drop_warmup(series_df.union(series_df), 2), "load_mw"
    ) == [3, 4]


def test_loss_weights_partial_and_full_batches_equally(spark):
    actuals_df = make_series_df(spark, load_mw=[5.0] * 4)
    forecasts_df = make_series_df(spark, forecast_mw=[0.0, 4.0, 6.0, 7.0])
    loss = losses.compute_split_losses(
        actuals_df, forecasts_df, seq_len=1, train_fraction=0, batch_size=2
    ).first()
    assert (loss.split, loss.batches, loss.mse, loss.loss) == ("val", 2, 2, 2.5)


def test_early_stopping_ignores_epochs_after_stop(spark):
    history_df = make_series_df(
        spark, run_id=[1] * 5, epoch=[1, 2, 3, 4, 5], val_loss=[5.0, 4, 4, 6, 1]
    )
    assert losses.early_stopping(history_df, patience=2).first()[2:] == (2, 4, 4, True)


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_dst_start_day_has_23_hours(harsh_spark):
    start, end = (
        clock.from_local(lit(date(2025, 3, day)), "Europe/Berlin") for day in (30, 31)
    )
    assert evaluate(harsh_spark, clock.seconds_between(start, end)) == [23 * 3600]


def test_minmax_scale_does_not_clip_or_divide_by_zero(spark):
    cases = [(20.0, 10.0, 30.0), (40.0, 10.0, 30.0), (5.0, 5.0, 5.0)]
    scaled = [numeric.minmax_scale(*map(lit, case)) for case in cases]
    assert evaluate(spark, *scaled, numeric.floor_fraction(lit(90), 0.7)) == [
        0.5,
        1.5,
        0,
        63,
    ]
