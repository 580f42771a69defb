"""Rolling z-score detectors. Windows are row-based, regardless of the time between readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, row_number, when

from wattwarden.defaults import WINDOW, Z_THRESHOLD
from wattwarden.functions.columns import quoted
from wattwarden.functions.numeric import finite_or_null, exceeds_threshold, standardise
from wattwarden.operators.rolling import with_rolling_moments
from wattwarden.operators.segments import IS_CONTEXT_COL, SegmentPlan


def with_inclusive_score(
    df: DataFrame,
    segments: SegmentPlan,
    window_size: int = WINDOW,
    value: str = "load_mw",
) -> DataFrame:
    """Add a z-score over the window ending at each row, or null if the window is incomplete.

    ``df`` must come from :meth:`SegmentPlan.gather`.
    """
    is_full_window = col("rolling_count") == window_size
    return (
        with_rolling_moments(df, value, segments, window_size)
        .withColumns(
            {
                name: when(is_full_window, col(name))
                for name in ("rolling_mean", "rolling_std")
            }
        )
        .withColumn("z_score", standardise(value, "rolling_mean", "rolling_std"))
        .drop("rolling_count")
    )


def with_prior_score(
    df: DataFrame,
    segments: SegmentPlan,
    window_size: int = WINDOW,
    value: str = "load_mw",
) -> DataFrame:
    """Add a z-score over the window preceding each row.

    ``df`` must come from :meth:`SegmentPlan.gather`. ``is_scored`` is false for context rows and
    during a series' warm-up.
    """
    is_scored_sql = f"lag({IS_CONTEXT_COL}, {window_size}) {segments.over} IS NOT NULL AND NOT {IS_CONTEXT_COL}"
    score_sql = (
        f"if(rolling_std > 0, ({quoted(value)} - rolling_mean) / rolling_std, 0)"
    )
    df = df.withColumn("is_scored", expr(is_scored_sql))
    return (
        with_rolling_moments(df, value, segments, window_size, skip=1)
        .withColumn("z_score", expr(score_sql))
        .drop("rolling_count")
    )


def zscore_inclusive(
    readings: DataFrame,
    window_size: int = WINDOW,
    threshold: float = Z_THRESHOLD,
    *,
    value: str = "load_mw",
    segments: SegmentPlan | None = None,
) -> DataFrame:
    """Run the batch detector, scoring each reading against a window that includes it.

    Adds ``rolling_mean``, ``rolling_std``, ``z_score`` and a boolean ``is_anomaly``. Warm-up rows
    are kept; their statistics are null, as are those of any window with a missing value. Pass
    ``segments`` to use key and time columns other than ``series_id`` and ``ts``.
    """
    segments = segments or SegmentPlan.plan(readings, lookback=window_size)
    segmented_df = segments.gather(
        readings.withColumn(value, finite_or_null(value)), window_size
    )
    return (
        with_inclusive_score(segmented_df, segments, window_size, value)
        .filter(~col(IS_CONTEXT_COL))
        .drop(IS_CONTEXT_COL)
        .withColumn("is_anomaly", exceeds_threshold("z_score", threshold))
    )


def zscore_prior(
    readings: DataFrame,
    window_size: int = WINDOW,
    threshold: float = Z_THRESHOLD,
    *,
    value: str = "load_mw",
    segments: SegmentPlan | None = None,
) -> DataFrame:
    """Run the live detector, scoring each reading against the preceding window.

    Adds ``rolling_mean``, ``rolling_std``, ``z_score`` and a 0/1 ``is_anomaly``, and drops warm-up
    rows. The statistics ignore missing values, and a zero-variance window gives a score of 0.
    """
    segments = segments or SegmentPlan.plan(readings, lookback=window_size)
    segmented_df = segments.gather(
        readings.withColumn(value, finite_or_null(value)), window_size
    )
    return _flag_after_warmup(
        with_prior_score(segmented_df, segments, window_size, value), threshold
    )


def compute_affected_scores(
    readings: DataFrame, window_size: int = WINDOW, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return :func:`zscore_prior` rows where the reading or one in its window has ``is_changed``.

    ``readings`` only needs to cover one window before and after each changed reading.
    """
    segments = SegmentPlan.plan(readings, lookback=window_size)
    cumulative_frame = segments.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_changed_row = F.max(when(col("is_changed"), col("number"))).over(
        cumulative_frame
    )
    df = (
        segments.gather(readings, window_size)
        .withColumn("number", row_number().over(segments.window))
        .withColumn("is_affected", col("number") - last_changed_row <= window_size)
    )
    scored_df = _flag_after_warmup(
        with_prior_score(df, segments, window_size), threshold
    )
    return scored_df.filter("is_affected").drop("number", "is_changed", "is_affected")


def _flag_after_warmup(scored_df: DataFrame, threshold: float) -> DataFrame:
    flag = exceeds_threshold("z_score", threshold).cast("int")
    return (
        scored_df.filter("is_scored")
        .drop("is_scored", IS_CONTEXT_COL)
        .withColumn("is_anomaly", flag)
    )


def flag_both_variants(
    readings: DataFrame, window_size: int = WINDOW, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compute ``prior_flag`` and ``inclusive_flag`` for each reading after warm-up, in one pass."""
    segments = SegmentPlan.plan(readings, lookback=window_size)
    window_spec = segments.window
    df = with_rolling_moments(
        segments.gather(readings, window_size), "load_mw", segments, window_size
    )
    inclusive_score = standardise("load_mw", "rolling_mean", "rolling_std")
    # A reading's prior window is the previous reading's inclusive window.
    prior_score = standardise(
        "load_mw", *(lag(c).over(window_spec) for c in ("rolling_mean", "rolling_std"))
    )
    flags_df = df.select(
        "series_id",
        "ts",
        exceeds_threshold(prior_score, threshold).alias("prior_flag"),
        (
            exceeds_threshold(inclusive_score, threshold)
            & (col("rolling_count") == window_size)
        ).alias("inclusive_flag"),
        (row_number().over(window_spec) > window_size).alias("is_scored"),
    )
    return flags_df.filter("is_scored").drop("is_scored")


def find_changed_flags(
    stored_df: DataFrame,
    corrections: DataFrame,
    window_size: int = WINDOW,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Return stored readings whose flag is ``raised`` or ``withdrawn`` by ``corrections``.

    Corrections are applied as upserts and must have one row per series and timestamp. The original
    and corrected histories are scored using the same shuffle and sort.
    """
    segments = SegmentPlan.plan_together([stored_df, corrections], window_size)
    updates_df = corrections.select(
        "series_id",
        "ts",
        col("load_mw").alias("new_mw"),
        lit(True).alias("is_corrected"),
    )
    df = segments.gather(
        stored_df.withColumn("was_stored", lit(True)), window_size, [updates_df], "full"
    )
    corrected_load = when(col("is_corrected"), col("new_mw")).otherwise(col("load_mw"))
    score = when(col("is_scored"), col("z_score"))
    df = with_prior_score(
        df.withColumn("new_mw", corrected_load), segments, window_size, "new_mw"
    )
    df = df.withColumn("z_after", score).filter("was_stored")
    df = with_prior_score(df, segments, window_size).withColumn("z_before", score)
    old_flag = exceeds_threshold("z_before", threshold)
    new_flag = exceeds_threshold("z_after", threshold)
    change_type = when(new_flag, "raised").otherwise("withdrawn").alias("change")
    return df.filter(old_flag != new_flag).select(
        "series_id", "ts", change_type, "z_before", "z_after"
    )
