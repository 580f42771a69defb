"""Weekly load seasonality, which a rolling z-score does not account for."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    transform,
    var_pop,
)

from wattwarden.defaults import RESIDUAL_THRESHOLD
from wattwarden.functions.clock import day_of_week, utc_hour
from wattwarden.functions.numeric import exceeds_threshold, standardise
from wattwarden.operators.segments import SegmentPlan
from wattwarden.session import estimate_shuffle_partitions

# A standard deviation below this is floating-point noise from an exactly periodic series.
_MIN_DEVIATION = 1e-6


def detect_seasonal_anomalies(
    readings: DataFrame, threshold: float = RESIDUAL_THRESHOLD
) -> DataFrame:
    """Return outliers relative to ``expected_mw``, the series mean for that UTC weekday and hour."""
    segments = SegmentPlan.plan(readings)
    loads_df = segments.gather(readings.filter("load_mw IS NOT NULL"))
    loads_df = loads_df.withColumn("slot", day_of_week() * 24 + utc_hour())
    slot_stats_df = loads_df.groupBy("series_id", "slot").agg(
        count("*").alias("loads"),
        avg("load_mw").alias("mean"),
        var_pop("load_mw").alias("variance"),
    )
    profiles_df = slot_stats_df.groupBy("series_id").agg(
        map_from_entries(collect_list(struct("slot", "mean"))).alias("profile"),
        sqrt(F.sum(col("loads") * col("variance")) / F.sum("loads")).alias("deviation"),
    )
    all_slots = sequence(lit(0), lit(7 * 24 - 1))
    profiles_df = profiles_df.withColumn(
        "profile", transform(all_slots, lambda slot: col("profile")[slot])
    )
    return (
        segments.attach(
            loads_df, profiles_df.filter(col("deviation") >= _MIN_DEVIATION), "left"
        )
        .withColumn("expected_mw", col("profile")[col("slot")])
        .withColumn("residual_z", standardise("load_mw", "expected_mw", "deviation"))
        .filter(exceeds_threshold("residual_z", threshold))
        .select("series_id", "ts", "load_mw", "expected_mw", "residual_z")
    )


def compute_weekly_load_quantiles(
    readings: DataFrame, quantiles: Mapping[str, float], accuracy: int = 1000
) -> DataFrame:
    """Estimate load quantiles per series, UTC weekday and hour, with rank error ``1 / accuracy``.

    Deduplication and the quantile aggregation share one shuffle, sized from the input row count.
    """
    approx_quantiles = percentile_approx("load_mw", list(quantiles.values()), accuracy)
    group_cols = ["series_id", "day_of_week", "hour"]
    return (
        readings.filter("load_mw IS NOT NULL")
        .withColumns({"day_of_week": day_of_week(), "hour": utc_hour()})
        .repartition(
            estimate_shuffle_partitions(readings.sparkSession, readings.count()),
            *group_cols,
        )
        .dropDuplicates([*group_cols, "ts"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("loads"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
