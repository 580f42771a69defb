"""Standardise, deduplicate, inspect and resample readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from wattwarden.defaults import CADENCE_SECONDS
from wattwarden.functions.clock import SECOND, Period, epoch_day, instant
from wattwarden.functions.columns import as_column
from wattwarden.functions.numeric import finite_or_null, floor_div
from wattwarden.operators.running import with_position
from wattwarden.operators.segments import IS_CONTEXT_COL, SegmentPlan
from wattwarden.session import get_max_task_rows, estimate_shuffle_partitions

_DAY_COLUMN = "_day"
_READING_KEY = ["series_id", _DAY_COLUMN, "ts"]


def standardise_readings(
    df: DataFrame,
    series_col: Column | str = "series_id",
    ts_col: Column | str = "ts",
    value_col: Column | str = "load_mw",
) -> DataFrame:
    """Map a table to the readings schema, nulling non-finite values and dropping null-key rows."""
    return df.select(
        as_column(series_col).cast("string").alias("series_id"),
        as_column(ts_col).alias("ts"),
        finite_or_null(as_column(value_col).cast("double")).alias("load_mw"),
    ).filter("series_id IS NOT NULL AND ts IS NOT NULL")


def _repartition_by_day(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition a large table by series and day to bound the size of each task.

    Duplicate timestamps are rare, so Spark's map-side partial aggregation would hold a whole scan
    in memory for no benefit. Adjacent readings also compress better together.
    """
    spark = df.sparkSession
    df = df.withColumn(_DAY_COLUMN, epoch_day())
    if row_count <= get_max_task_rows(spark):
        return df
    return df.repartition(
        estimate_shuffle_partitions(spark, row_count), "series_id", _DAY_COLUMN
    )


def aggregate_by_timestamp(
    df: DataFrame, row_count: int, *aggregates: Column
) -> DataFrame:
    """Aggregate by series and timestamp, sizing the shuffle from the approximate ``row_count``."""
    return (
        _repartition_by_day(df, row_count)
        .groupBy(_READING_KEY)
        .agg(*aggregates)
        .drop(_DAY_COLUMN)
    )


def deduplicate_readings(df: DataFrame) -> DataFrame:
    """Keep one row per series and timestamp. Triggers a count of ``df`` to size the shuffle."""
    return (
        _repartition_by_day(df, df.count())
        .dropDuplicates(_READING_KEY)
        .drop(_DAY_COLUMN)
    )


def with_row_position(readings: DataFrame) -> DataFrame:
    """Add each reading's zero-based ``position`` in time order and its series' ``total_rows``."""
    return with_position(SegmentPlan.plan(readings).gather(readings))


def drop_warmup(readings: DataFrame, num_rows: int) -> DataFrame:
    """Drop the first ``num_rows`` readings of every series."""
    return (
        with_row_position(readings)
        .filter(col("position") >= num_rows)
        .drop("position", "total_rows")
    )


def time_slice(readings: DataFrame, period: Period) -> DataFrame:
    """Return the readings in an inclusive period, each with its ``position`` in the full history."""
    history = readings.filter(col("ts") <= instant(period.end))
    return with_row_position(history).filter(period.includes()).drop("total_rows")


def preview(readings: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` readings of every series, with its ``total_readings``."""
    distinct_readings = readings.select("series_id", "ts", "load_mw").distinct()
    totals = distinct_readings.groupBy("series_id").agg(
        count("*").alias("total_readings")
    )
    # Spark applies the limit in every task before the shuffle, so long series do not cause skew.
    row_number = F.row_number().over(Window.partitionBy("series_id").orderBy("ts"))
    earliest = distinct_readings.withColumn("number", row_number).filter(
        col("number") <= num_rows
    )
    position = (col("number") - 1).cast("bigint").alias("position")
    return earliest.join(totals, "series_id").select(
        "series_id", position, "ts", "load_mw", "total_readings"
    )


def audit_cadence(
    readings: DataFrame, registry: DataFrame, default_seconds: int = CADENCE_SECONDS
) -> DataFrame:
    """Check the intervals between each series' readings against its declared cadence.

    The detectors use row-based windows, so a gap silently extends the time a window covers.
    """
    segment_plan = SegmentPlan.plan(readings, lookback=1)
    micros = unix_micros("ts")
    steps = (
        segment_plan.gather(readings, lookback=1)
        .withColumn("step", micros - lag(micros).over(segment_plan.window))
        .filter(~col(IS_CONTEXT_COL))
    )
    declared_cadences = registry.filter("cadence_seconds > 0").select(
        "series_id", "cadence_seconds"
    )
    steps = segment_plan.attach(steps, declared_cadences, "left").fillna(
        {"cadence_seconds": default_seconds}
    )
    step = col("step")
    cadence = col("cadence_seconds").cast("bigint") * SECOND
    return steps.groupBy("series_id", "cadence_seconds").agg(
        count("*").alias("readings"),
        count_if(col("load_mw").isNull()).alias("null_loads"),
        count_if(step > cadence).alias("gaps"),
        count_if(step < cadence).alias("short_steps"),
        coalesce(F.sum(floor_div(step - 1, cadence)), lit(0)).alias("missing_slots"),
        (F.max(step) / SECOND).alias("longest_step_seconds"),
    )


def resample(
    readings: DataFrame, slot_seconds: int = CADENCE_SECONDS, max_gap_slots: int = 4
) -> DataFrame:
    """Resample each series to fixed slots: ``slot_ts``, mean ``load_mw``, ``readings``, ``origin``.

    Null loads are ignored. Gaps of up to ``max_gap_slots`` empty slots are linearly interpolated
    between the surrounding ``measured`` slots and marked ``filled``; longer gaps are left unfilled.
    """
    segment_plan = SegmentPlan.plan(readings, lookback=1)
    slot_micros = slot_seconds * SECOND
    slot_start = timestamp_micros(
        floor_div(unix_micros("ts"), slot_micros) * slot_micros
    )
    measured = (
        deduplicate_readings(readings.filter("load_mw IS NOT NULL"))
        .groupBy("series_id", slot_start.alias("ts"))
        .agg(avg("load_mw").alias("load_mw"), count("*").alias("readings"))
    )
    micros = unix_micros("ts")
    load = col("load_mw")
    slots_back = col("slots_back")
    slot_distance = floor_div(
        micros - lag(micros).over(segment_plan.window), slot_micros
    )
    return (
        segment_plan.gather(measured, lookback=1)
        .withColumn(
            "steps",
            when(slot_distance <= max_gap_slots + 1, slot_distance).otherwise(1),
        )
        .withColumn("rise", load - lag(load).over(segment_plan.window))
        .filter(~col(IS_CONTEXT_COL))
        .withColumn("slots_back", explode(sequence(lit(0), col("steps") - 1)))
        .select(
            "series_id",
            timestamp_micros(micros - slots_back * slot_micros).alias("slot_ts"),
            expr(
                "if(slots_back = 0, load_mw, load_mw - rise * slots_back / steps) AS load_mw"
            ),
            expr("if(slots_back = 0, readings, 0) AS readings"),
            expr("if(slots_back = 0, 'measured', 'filled') AS origin"),
        )
    )
