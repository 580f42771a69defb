"""Residual-based anomaly detection on streaming readings and forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from wattwarden.defaults import RESIDUAL_THRESHOLD, WINDOW
from wattwarden.functions.clock import epoch_day
from wattwarden.functions.numeric import (
    finite_or_null,
    exceeds_threshold,
    residual,
    standardise,
)
from wattwarden.operators.running import RunningAggregate, with_running_aggregates
from wattwarden.operators.segments import (
    SEGMENT_COL,
    SegmentPlan,
    with_series_aggregates,
)
from wattwarden.session import materialize, run_concurrently
from wattwarden.sources import schemas
from wattwarden.sources.store import DayPartitionedTable, Table
from wattwarden.streaming.job import StreamJob
from wattwarden.streaming.state import SeriesState

_JOINED_SCHEMA = f"{schemas.READINGS}, forecast_mw double"
# Residuals are shifted by `origin`, the series' first residual, before summing. This keeps the sums
# numerically stable under a large bias, and exactly 0 as long as all residuals are equal.
_MOMENTS_SCHEMA = "origin double, count bigint, sum double, squares double"
_WATERMARKS_SCHEMA = (
    "oldest_ts timestamp, read_until timestamp, forecast_until timestamp"
)


def union_streams(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Tag and union readings and forecasts into the input stream for :class:`ResidualAlerts`."""
    return readings.withColumn("has_reading", lit(True)).unionByName(
        forecasts.withColumn("has_forecast", lit(True)), allowMissingColumns=True
    )


def _min_watermark() -> Column:
    reading_ts = col("read_until")
    forecast_ts = col("forecast_until")
    return when(reading_ts < forecast_ts, reading_ts).when(
        forecast_ts <= reading_ts, forecast_ts
    )


class ResidualAlerts(StreamJob):
    """Append to ``alerts`` each residual that is an outlier against its series' earlier residuals.

    Both streams deliver each series in time order, and either may run ahead. A series' watermark is
    the latest timestamp both have reached, and only rows past it are buffered for the join. Spark's
    stream-stream join has one watermark for all series, and would have to retain every row.

    Buffered rows never expire. They are written once, partitioned by day, and reread only when a
    watermark advances over that day, so series that never get forecasts add no cost to later
    batches. Rows arriving at or before their series' watermark go to ``late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warmup: int = WINDOW,
        threshold: float = RESIDUAL_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.warmup, self.threshold = warmup, threshold
        input_schema = f"{_JOINED_SCHEMA}, has_reading boolean, has_forecast boolean"
        self.alerts = Table(
            spark, f"{folder}/alerts", f"{_JOINED_SCHEMA}, residual_z double"
        )
        self.late = Table(spark, f"{folder}/late", input_schema)
        self._state = SeriesState(
            spark, f"{folder}/state", f"{_WATERMARKS_SCHEMA}, {_MOMENTS_SCHEMA}"
        )
        self._waiting = DayPartitionedTable(
            spark, f"{folder}/waiting", input_schema, combine=lambda df: df
        )

    def process(self, batch: DataFrame, version: int) -> None:
        batch = batch.filter("series_id IS NOT NULL AND ts IS NOT NULL")
        states = materialize(self._advance(self._state.load(batch, version), batch))
        candidates = self._due(states, version).unionByName(batch)
        segments = SegmentPlan.plan(candidates)
        residuals = materialize(self._pair(candidates, states, segments))
        batch_with_state = segments.attach(batch, states)
        pending = batch_with_state.filter("frontier IS NULL OR ts > frontier")
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(
                self._alerts(segments.spread(residuals)), version
            ),
            lambda: self.late.append(
                batch_with_state.filter("ts <= settled_until"), version
            ),
            lambda: self._waiting.append(pending, version),
            lambda: self._state.save(self._add(states, residuals), version),
        )

    @staticmethod
    def _advance(states: DataFrame, batch: DataFrame) -> DataFrame:
        """Advance the watermark of each series in the batch from ``settled_until`` to ``frontier``."""
        ts = col("ts")
        batch_bounds = batch.groupBy("series_id").agg(
            F.min(ts).alias("first_ts"),
            F.max(when(col("has_reading"), ts)).alias("last_read"),
            F.max(when(col("has_forecast"), ts)).alias("last_forecast"),
        )
        updated_states = batch_bounds.join(states, "series_id", "left").withColumns(
            {
                "settled_until": _min_watermark(),
                "waiting_from": coalesce(_min_watermark(), "oldest_ts"),
                "oldest_ts": least("oldest_ts", "first_ts"),
                "read_until": greatest("read_until", "last_read"),
                "forecast_until": greatest("forecast_until", "last_forecast"),
            }
        )
        return updated_states.withColumn("frontier", _min_watermark())

    def _due(self, states: DataFrame, version: int) -> DataFrame:
        """Read buffered rows for series whose watermark advanced, pruned to the affected days."""
        advanced_series = states.filter(
            "waiting_from <= frontier AND NOT frontier <=> settled_until"
        )
        day_bounds = advanced_series.agg(
            F.min(epoch_day("waiting_from")), F.max(epoch_day("frontier")) + 1
        )
        days = range(*(day or 0 for day in day_bounds.first()))
        return self._waiting.read(version, days).join(
            advanced_series, "series_id", "left_semi"
        )

    @staticmethod
    def _pair(
        candidates: DataFrame, states: DataFrame, segments: SegmentPlan
    ) -> DataFrame:
        """Return the residuals between the old and new watermarks, with their series' moments."""
        readings, forecasts = (
            candidates.filter(flag_col).select(
                "series_id", "ts", finite_or_null(value_col).alias(value_col)
            )
            for flag_col, value_col in (
                ("has_reading", "load_mw"),
                ("has_forecast", "forecast_mw"),
            )
        )
        residuals = (
            segments.attach(segments.gather(readings, beside=[forecasts]), states)
            .withColumn("residual", residual("load_mw", "forecast_mw"))
            .filter("residual IS NOT NULL AND ts <= frontier")
            .filter("settled_until IS NULL OR ts > settled_until")
        )
        return (
            with_series_aggregates(
                residuals, {"first_residual": min_by("residual", "ts")}
            )
            .withColumn("origin", coalesce("origin", "first_residual"))
            .withColumn("offset", col("residual") - col("origin"))
            .select(
                SEGMENT_COL,
                "offset",
                *StructType.fromDDL(f"{_JOINED_SCHEMA}, {_MOMENTS_SCHEMA}").names,
            )
        )

    @staticmethod
    def _terms() -> dict[str, Column]:
        offset = col("offset")
        return {
            "count": offset.isNotNull().cast("int"),
            "sum": offset,
            "squares": offset * offset,
        }

    def _alerts(self, residuals: DataFrame) -> DataFrame:
        terms = self._terms()
        with_sums = with_running_aggregates(
            residuals.fillna(0, list(terms)),
            **{
                f"new_{name}": RunningAggregate("sum", term, "before")
                for name, term in terms.items()
            },
        )
        count, total, sum_squares = (col(name) + col(f"new_{name}") for name in terms)
        mean = try_divide(total, count)
        stddev = sqrt(try_divide(sum_squares, count) - mean * mean)
        return with_sums.withColumn(
            "residual_z", standardise("offset", mean, stddev)
        ).filter(
            (count >= self.warmup) & exceeds_threshold("residual_z", self.threshold)
        )

    def _add(self, states: DataFrame, residuals: DataFrame) -> DataFrame:
        terms = self._terms()
        increments = residuals.select(
            "series_id", "origin", *(term.alias(name) for name, term in terms.items())
        )
        passthrough_cols = ("oldest_ts", "read_until", "forecast_until", "origin")
        return (
            states.unionByName(increments, allowMissingColumns=True)
            .groupBy("series_id")
            .agg(
                *(F.max(name).alias(name) for name in passthrough_cols),
                *(F.sum(name).alias(name) for name in terms),
            )
        )
