"""Tests that segments distribute long series across tasks and split points never affect results."""

import re
from datetime import timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sin, timestamp_seconds, when
from tests.compare import MONDAY, make_series_df
from wattwarden.operators.running import RunningAggregate, with_running_aggregates
from wattwarden.operators.segments import (
    MAX_SPLIT_POINTS,
    MIN_SEGMENT_ROWS,
    SEGMENT_COL,
    SegmentPlan,
    compute_rows_per_segment,
)
from wattwarden.operators.zscore import zscore_prior
from wattwarden.sources.inputs import Inputs

ROWS = 400


@pytest.fixture(scope="module")
def ragged(spark):
    """Return a plan with empty segments, single-row segments and ones shorter than any window."""
    minutes = [
        -5,
        0,
        1,
        2,
        15,
        30,
        450,
        465,
        470,
        480,
        900,
        3000,
        3015,
        3300,
        5985,
        9000,
    ]
    split_points = [MONDAY + timedelta(minutes=minute) for minute in minutes]
    split_points_df = make_series_df(spark, cuts=[split_points]).drop("ts")
    return SegmentPlan(cuts=split_points_df, most_cuts=len(split_points))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed readings in which one series has a third of the rows."""
    return spark.range(15 * MIN_SEGMENT_ROWS).select(
        when(col("id") % 3 == 0, "hot")
        .otherwise(F.hex(col("id") % 500))
        .alias("series_id"),
        timestamp_seconds("id").alias("ts"),
        sin("id").alias("load_mw"),
    )


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@pytest.mark.parametrize("window", [2, 9, 67, 131])
def test_rolling_windows_span_segment_boundaries(spark, ragged, window):
    loads = np.random.default_rng(window).normal(50_000, 0.01, ROWS)
    loads[20], loads[200:350] = 5e7, 0.1
    scores = zscore_prior(make_series_df(spark, load_mw=loads), window, segments=ragged)
    scores = scores.toArrow().sort_by("ts")
    prior_windows = sliding_window_view(loads[:-1], window)
    expected_std = np.where(
        np.ptp(prior_windows, axis=1) > 0, prior_windows.std(axis=1, ddof=1), 0
    )
    np.testing.assert_allclose(
        scores["rolling_mean"], prior_windows.mean(axis=1), rtol=1e-12
    )
    np.testing.assert_allclose(scores["rolling_std"], expected_std, rtol=1e-7, atol=0)


def test_running_aggregates_span_segment_boundaries(spark, ragged):
    values = pd.Series(np.random.default_rng(0).integers(-99, 99, ROWS))
    value_col = col("value")
    result = with_running_aggregates(
        ragged.label(make_series_df(spark, value=values)),
        through=RunningAggregate("max", value_col),
        before=RunningAggregate("sum", value_col, "before"),
        onward=RunningAggregate("min", value_col, "onward"),
        total=RunningAggregate("sum", value_col, "all"),
    )
    result = result.toArrow().sort_by("ts").to_pydict()
    assert result["through"] == list(values.cummax())
    assert result["before"] == list(values.cumsum() - values)
    assert result["onward"] == list(values[::-1].cummin()[::-1])
    assert result["total"] == [values.sum()] * ROWS


def test_splits_only_hot_series_and_bounds_segment_size(skewed):
    sizes = (
        SegmentPlan.plan(skewed)
        .label(skewed)
        .groupBy("series_id", SEGMENT_COL)
        .count()
        .toPandas()
    )
    assert sizes["count"].max() < 2 * MIN_SEGMENT_ROWS
    assert set(sizes.series_id[sizes[SEGMENT_COL] > 0]) == {"hot"}


def test_heavily_duplicated_keys_are_combined_before_shuffle(skewed):
    assert not SegmentPlan.plan(skewed).crowded
    duplicate_ts = when(col("series_id") == "hot", lit(MONDAY)).otherwise(col("ts"))
    duplicates_df = skewed.withColumn("ts", duplicate_ts)
    segments = SegmentPlan.plan(duplicates_df)
    assert segments.crowded
    assert segments.gather(duplicates_df).count() == 10 * MIN_SEGMENT_ROWS + 1


@pytest.mark.parametrize("total", [10**6, 10**9, 10**13, 10**16])
def test_split_point_broadcast_is_bounded_at_any_scale(spark, total):
    segment_rows = compute_rows_per_segment(spark, total, lookback=72)
    assert total / segment_rows <= MAX_SPLIT_POINTS
    assert 72 * total / segment_rows <= 1.01 * segment_rows


def test_scoring_uses_one_shuffle_one_sort_and_no_python_udfs(spark, small_folder):
    scores = zscore_prior(Inputs(spark, small_folder).readings())
    plan = get_final_plan(scores.where("series_id >= 'A'"))
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)
    assert "GreaterThanOrEqual(series_id,A)" in plan
    assert "Python" not in plan and "Arrow" not in plan
