"""Streaming inference with stored forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattwarden.forecasting.inference import forecast
from wattwarden.operators.readings import standardise_readings
from wattwarden.operators.segments import SegmentPlan
from wattwarden.session import run_concurrently
from wattwarden.sources import schemas
from wattwarden.sources.store import Table
from wattwarden.streaming.job import StreamJob
from wattwarden.streaming.state import (
    RECENT_STATE_SCHEMA,
    SeriesState,
    pack_recent_readings,
    split_late_readings,
    unpack_recent_readings,
)

_FORECASTS_SCHEMA = "series_id string, ts timestamp, next_prediction_mw double"


class LiveForecaster(StreamJob):
    """Append a one-step-ahead forecast to ``forecasts`` for each incoming reading.

    ``models`` must all be usable. State is kept only for their series, up to ``seq_len`` readings
    each. A reading no newer than one from an earlier batch goes to ``late``.
    """

    def __init__(self, spark: SparkSession, folder: str, models: DataFrame):
        super().__init__(spark, folder)
        self.models = models
        self.forecasts = Table(spark, f"{folder}/forecasts", _FORECASTS_SCHEMA)
        self.late = Table(spark, f"{folder}/late", schemas.READINGS)
        self._longest_window = models.agg(F.max("seq_len")).first()[0] or 1
        self._state = SeriesState(spark, f"{folder}/state", RECENT_STATE_SCHEMA)

    def process(self, batch: DataFrame, version: int) -> None:
        states, segments = run_concurrently(
            self.spark,
            lambda: self._state.load(batch, version),
            lambda: SegmentPlan.plan(batch, lookback=self._longest_window),
        )
        on_time, late = split_late_readings(
            standardise_readings(batch), states, segments
        )
        seq_lengths = self.models.select("series_id", "seq_len")

        def write_forecasts() -> None:
            # Limit the context to seq_len - 1 readings so that only new readings complete a window.
            context = states.join(seq_lengths, "series_id").withColumn(
                "recent",
                F.filter("recent", lambda reading: reading.age < col("seq_len")),
            )
            readings = unpack_recent_readings(context).unionByName(on_time)
            predictions = forecast(readings, self.models, segments, ahead=True)
            forecasts = predictions.withColumnRenamed(
                "prediction_mw", "next_prediction_mw"
            )
            self.forecasts.append(forecasts, version)

        def save_state() -> None:
            readings = unpack_recent_readings(states).unionByName(on_time)
            self._state.save(
                pack_recent_readings(
                    readings, self._longest_window, segments, seq_lengths
                ),
                version,
            )

        run_concurrently(
            self.spark,
            write_forecasts,
            save_state,
            lambda: self.late.append(late, version),
        )
