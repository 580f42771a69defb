"""Tune the live detector's window size and threshold against the target flag rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from wattwarden.defaults import TARGET_FLAG_PCT, Z_THRESHOLD
from wattwarden.functions.numeric import exceeds_threshold, floor_div, percent
from wattwarden.operators.running import RunningAggregate, with_running_aggregates
from wattwarden.operators.segments import (
    SEGMENT_COL,
    SegmentPlan,
    ensure_segmented,
    with_series_aggregates,
)
from wattwarden.operators.zscore import with_prior_score
from wattwarden.session import materialize


def sweep_parameters(
    readings: DataFrame,
    window_sizes: Sequence[int],
    thresholds: Sequence[float],
    target_pct: float = TARGET_FLAG_PCT,
) -> DataFrame:
    """Compute the live detector's flag rate per series, window and threshold, in one shuffle."""
    segments = SegmentPlan.plan(readings, lookback=max(window_sizes))
    df = segments.gather(readings, max(window_sizes))
    trials = []
    for window_size in window_sizes:
        score_col = f"z_score_{window_size}"
        df = with_prior_score(df, segments, window_size).withColumn(
            score_col, when(col("is_scored"), coalesce("z_score", lit(0.0)))
        )
        trials += [
            struct(
                lit(window_size).alias("window_rows"),
                lit(float(threshold)).alias("threshold"),
                count(score_col).alias("readings"),
                count_if(exceeds_threshold(score_col, threshold)).alias("flags"),
            )
            for threshold in thresholds
        ]
    return (
        df.groupBy("series_id")
        .agg(array(*trials).alias("trials"))
        .select("series_id", inline("trials"))
        .filter(col("readings") > 0)
        .withColumn("flag_pct", percent("flags", "readings"))
        .withColumn("meets_target", col("flag_pct") < target_pct)
    )


def calibrate_threshold(
    scores: DataFrame,
    target_pct: int = TARGET_FLAG_PCT,
    current_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Find the lowest threshold that keeps each series' flag rate below ``target_pct``.

    The result is an exact order statistic of the absolute scores, treating nulls as 0. It lies
    between the series' minimum and maximum per-segment thresholds, so only scores in that range
    need to be ranked across segments.
    """

    def cutoff_rank(row_count: Column) -> Column:
        return floor_div(row_count.cast("bigint") * target_pct + 99, 100)

    abs_score = F.abs(coalesce("z_score", lit(0.0))).alias("size")
    rank_window = Window.partitionBy("series_id", SEGMENT_COL).orderBy(desc("size"))
    full_frame = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_threshold = row_number().over(rank_window) == cutoff_rank(
        count("*").over(full_frame)
    )
    abs_scores_df = ensure_segmented(scores).select("series_id", SEGMENT_COL, abs_score)
    abs_scores_df = materialize(
        abs_scores_df.withColumn("own_threshold", when(is_threshold, col("size")))
    )
    aggregates = {
        "low": F.min("own_threshold"),
        "high": F.max("own_threshold"),
        "readings": count("*"),
        "default_flags": count_if(exceeds_threshold("size", current_threshold)),
    }
    candidates_df = (
        with_series_aggregates(abs_scores_df, aggregates)
        .filter("size >= low")
        .withColumn("descending", -least("size", "high"))
        .groupBy("series_id", "readings", "default_flags", "descending")
        .count()
    )
    ranked_df = with_running_aggregates(
        materialize(candidates_df),
        order="descending",
        rank=RunningAggregate("sum", col("count")),
    )
    return (
        ranked_df.filter(col("rank") >= cutoff_rank(col("readings")))
        .groupBy("series_id", "readings")
        .agg(
            F.abs(F.min("descending")).alias("threshold"),
            F.max("default_flags").alias("default_flags"),
        )
        .withColumn("needs_raising", col("threshold") > current_threshold)
    )
