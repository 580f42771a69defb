"""Measure the detectors' recall and detection delay against known faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from wattwarden.functions.clock import seconds_between
from wattwarden.functions.numeric import is_flagged, percent
from wattwarden.operators.ranges import sweep_periods
from wattwarden.operators.running import RunningAggregate
from wattwarden.session import materialize

DETECTOR_FLAG_COLUMNS = {"zscore": "z_flag", "residual": "model_flag"}


def fault_recall(comparison: DataFrame, faults: DataFrame) -> DataFrame:
    """Compute recall, mean delay to the first flag and flags outside faults, per series and detector.

    ``faults`` are periods with ``period_id``, ``series_id``, ``start_ts`` and an inclusive
    ``end_ts``. Only ``comparison`` rows with a non-null residual are evaluated, and only faults
    that contain at least one such row.
    """
    flag_cols = list(DETECTOR_FLAG_COLUMNS.values())
    ts = col("ts")
    points = comparison.filter("residual IS NOT NULL").select(
        "series_id", "ts", *flag_cols
    )
    next_ts_exprs = {
        "next_ts": ts,
        **{
            f"next_{flag_col}": when(is_flagged(flag_col), ts) for flag_col in flag_cols
        },
    }
    events = sweep_periods(
        materialize(points),
        faults,
        **{
            name: RunningAggregate("min", ts_expr, "onward")
            for name, ts_expr in next_ts_exprs.items()
        },
    )
    fault_ranges = faults.selectExpr(
        "series_id", "period_id AS range_id", "start_ts", "end_ts"
    )
    # A single aggregation yields one row per fault, plus one row for all readings of each series.
    is_outside_fault = col("edge").isNull() & (col("open_periods") == 0)
    fault_stats = (
        events.filter("edge IS NULL OR edge = 1")
        .groupBy("series_id", "range_id")
        .agg(
            count("ts").alias("readings"),
            *(F.min(name).alias(name) for name in next_ts_exprs),
            *(
                count_if(is_flagged(flag_col) & is_outside_fault).alias(flag_col)
                for flag_col in flag_cols
            ),
        )
        .join(fault_ranges, ["series_id", "range_id"], "left")
    )

    def build_report(detector: str, flag_col: str) -> Column:
        fault_count = count_if(col("next_ts") <= col("end_ts"))
        first_flag_ts = when(
            col(f"next_{flag_col}") <= col("end_ts"), col(f"next_{flag_col}")
        )
        return struct(
            lit(detector).alias("detector"),
            fault_count.alias("faults"),
            count(first_flag_ts).alias("detected"),
            percent(count(first_flag_ts), fault_count).alias("recall_pct"),
            avg(seconds_between("start_ts", first_flag_ts)).alias("mean_delay_seconds"),
            F.sum(flag_col).alias("outside_flags"),
        )

    reports = array(*(build_report(*pair) for pair in DETECTOR_FLAG_COLUMNS.items()))
    reports = when(F.sum("readings") > 0, reports).alias("reports")
    by_series = fault_stats.groupBy("series_id").agg(reports)
    return by_series.select("series_id", inline("reports"))
