"""Iterative sigma clipping: repeat the residual test, excluding residuals already flagged.

A single 1000x glitch inflates a series' standard deviation enough to mask every real anomaly.
Clipping removes the outliers, recomputes the moments and repeats until convergence.

That can take dozens of iterations, too many to run a Spark job for each. However, only the two
tails of the sorted residuals are ever removed. Each pass therefore reduces every segment to a
digest of its extreme values plus the moments of its middle values, and iterates on that digest
until the clipping bounds exclude a middle value. Only series where that happens need another pass.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    row_number,
    var_pop,
    when,
)

from wattwarden.defaults import RESIDUAL_THRESHOLD
from wattwarden.operators.segments import SEGMENT_COL, ensure_segmented
from wattwarden.session import materialize

# Extreme values kept per tail in a series' digest, divided among its segments.
EXTREMES_PER_SERIES = 50_000
_MIN_EXTREMES_PER_SEGMENT = 2

_STATE_COLUMNS = ("low", "high", "rounds", "residuals", "first_round_flags")
_PASS_SCHEMA = (
    "series_id string, low double, high double, rounds int, residuals bigint, "
    "first_round_flags bigint, final_flags bigint, final_mean double, final_std double, "
    "is_final boolean, segments array<int>"
)


def clip_residuals(
    pairs: DataFrame,
    threshold: float = RESIDUAL_THRESHOLD,
    extremes_per_series: int = EXTREMES_PER_SERIES,
) -> DataFrame:
    """Return each series' first-round and total outlier counts, and its moments after clipping."""
    if threshold < 1:
        raise ValueError("a threshold under one deviation could remove every residual")
    valid_pairs = ensure_segmented(pairs).where("residual IS NOT NULL")
    residuals = materialize(valid_pairs.select("series_id", SEGMENT_COL, "residual"))
    max_segments = residuals.agg(F.max(SEGMENT_COL)).first()[0] or 1
    extremes_per_segment = max(
        extremes_per_series // max_segments, _MIN_EXTREMES_PER_SEGMENT
    )
    tail_size = when(col(SEGMENT_COL) > 0, extremes_per_segment).otherwise(
        max(extremes_per_series, extremes_per_segment)
    )

    def clip_series(digest: pd.DataFrame) -> pd.DataFrame:
        return _clip_digest(digest, threshold)

    initial_state = (-np.inf, np.inf, 0, 0, 0)
    active = residuals.withColumns(
        {name: lit(value) for name, value in zip(_STATE_COLUMNS, initial_state)}
    )
    passes = []
    while True:
        by_series = _build_digest(active, tail_size).groupBy("series_id")
        passes.append(materialize(by_series.applyInPandas(clip_series, _PASS_SCHEMA)))
        unconverged = passes[-1].where("NOT is_final")
        if unconverged.isEmpty():
            break
        state = unconverged.select(
            "series_id", explode("segments").alias(SEGMENT_COL), *_STATE_COLUMNS
        )
        active = residuals.join(state, ["series_id", SEGMENT_COL])
    converged = reduce(DataFrame.union, passes).where("is_final")
    return converged.select(
        "series_id",
        "residuals",
        "first_round_flags",
        "final_flags",
        "rounds",
        "final_mean",
        "final_std",
    )


def _build_digest(df: DataFrame, tail_size: Column) -> DataFrame:
    """Reduce each segment's residuals in ``low``..``high`` to its extremes and middle statistics."""
    rank_window = Window.partitionBy("series_id", SEGMENT_COL).orderBy("residual")
    segment_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = row_number().over(rank_window)
    size = count("*").over(segment_window)
    in_middle = rank.between(tail_size + 1, size - tail_size)
    return (
        df.where("residual BETWEEN low AND high")
        .withColumn("middle", when(in_middle, col("residual")))
        .groupBy("series_id", SEGMENT_COL)
        .agg(
            *(first(name).alias(name) for name in _STATE_COLUMNS),
            collect_list(when(col("middle").isNull(), col("residual"))).alias(
                "extremes"
            ),
            count("middle").alias("middle_count"),
            avg("middle").alias("middle_mean"),
            (var_pop("middle") * count("middle")).alias("middle_squares"),
            F.min("middle").alias("middle_min"),
            F.max("middle").alias("middle_max"),
        )
    )


def _clip_digest(digest: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Clip one series' digest until it converges or the bounds exclude a middle value."""
    low, high, rounds, total_count, first_round_flags = (
        digest[name].iloc[0] for name in _STATE_COLUMNS
    )
    extremes = np.concatenate(digest["extremes"].to_list())
    middle_stats = digest[digest["middle_count"] > 0]
    counts = middle_stats["middle_count"].to_numpy()
    means = middle_stats["middle_mean"].to_numpy()
    middle_bounds = middle_stats[["middle_min", "middle_max"]].to_numpy().ravel()
    middle_sum_squares = middle_stats["middle_squares"].sum()

    while True:
        inlier_count = int(len(extremes) + counts.sum())
        if rounds == 0:
            total_count = inlier_count
        elif rounds == 1:
            first_round_flags = total_count - inlier_count
        mean = (extremes.sum() + counts @ means) / inlier_count
        sum_squares = np.square(extremes - mean).sum() + counts @ np.square(
            means - mean
        )
        known_values = np.concatenate([extremes, middle_bounds])
        std = (
            np.sqrt((sum_squares + middle_sum_squares) / inlier_count)
            if np.ptp(known_values) > 0
            else 0.0
        )
        low = max(low, mean - threshold * std)
        high = min(high, mean + threshold * std)
        is_final = (
            not std > 0 or low <= known_values.min() <= known_values.max() <= high
        )
        if is_final:
            break
        rounds += 1
        if np.any((middle_bounds < low) | (middle_bounds > high)):
            break
        extremes = extremes[(extremes >= low) & (extremes <= high)]

    state = (low, high, rounds, total_count, first_round_flags)
    result = {
        "series_id": digest["series_id"].iloc[0],
        **dict(zip(_STATE_COLUMNS, state)),
        "final_flags": total_count - inlier_count,
        "final_mean": mean,
        "final_std": std,
        "is_final": bool(is_final),
        "segments": digest[SEGMENT_COL].to_numpy(),
    }
    return pd.DataFrame([result])
