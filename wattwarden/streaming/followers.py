"""Batch handlers that maintain tables derived from the live detector's scores.

Each handler is called with a micro-batch's new scores and the version to write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    get,
    lit,
    size,
    unix_date,
    when,
)

from wattwarden.defaults import LONG_STREAK
from wattwarden.functions.clock import epoch_day, utc_date
from wattwarden.functions.numeric import percent
from wattwarden.functions.text import alert_text
from wattwarden.operators.diagnostics import anomalies
from wattwarden.operators.feed import keep_latest
from wattwarden.operators.streaks import find_streaks
from wattwarden.sources.store import DayPartitionedTable, Table

_ALERTS_SCHEMA = "series_id string, ts timestamp, message string"
_DAILY_RATES_SCHEMA = (
    "series_id string, day date, readings bigint, flags bigint, max_abs_z double"
)
_STREAK_SCHEMA = "series_id string, start_ts timestamp, end_ts timestamp, length bigint, is_open boolean"


class Alerts:
    """Append a human-readable alert message for each anomaly."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/alerts", _ALERTS_SCHEMA)

    def __call__(self, scores: DataFrame, version: int) -> None:
        self.table.append(
            anomalies(scores).withColumn("message", alert_text()), version
        )

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self.table.read()


class DailyRates:
    """Maintain reading count, anomaly count and maximum absolute z-score per series and UTC day."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = DayPartitionedTable(
            spark,
            f"{folder}/daily_rates",
            _DAILY_RATES_SCHEMA,
            self._add_up,
            day=unix_date("day"),
        )

    @staticmethod
    def _add_up(partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy("series_id", "day").agg(
            F.sum("readings").alias("readings"),
            F.sum("flags").alias("flags"),
            F.max("max_abs_z").alias("max_abs_z"),
        )

    def __call__(self, scores: DataFrame, version: int) -> None:
        reading_stats = scores.select(
            "series_id",
            utc_date().alias("day"),
            lit(1).alias("readings"),
            col("is_anomaly").alias("flags"),
            F.abs("z_score").alias("max_abs_z"),
        )
        self.table.merge(self._add_up(reading_stats), version)

    def read(self) -> DataFrame:
        """Return the daily statistics with ``flag_pct``, including the current partial day."""
        flag_pct = percent("flags", "readings").alias("flag_pct")
        return self.table.read().select(
            "series_id", "day", "readings", "flags", flag_pct, "max_abs_z"
        )


class StreakNotices:
    """Emit a notice once a streak exceeds ``long_streak`` anomalies and update it until it ends."""

    def __init__(
        self, spark: SparkSession, folder: str, long_streak: int = LONG_STREAK
    ):
        self.long_streak = long_streak
        self.table = DayPartitionedTable(
            spark,
            f"{folder}/streak_notices",
            f"{_STREAK_SCHEMA}, raised_ts timestamp, version bigint",
            lambda notices: keep_latest(
                notices, "version", identity=("series_id", "start_ts")
            ),
            day=epoch_day("start_ts"),
        )
        self._current = Table(
            spark, f"{folder}/streaks", f"{_STREAK_SCHEMA}, opening array<timestamp>"
        )

    def __call__(self, scores: DataFrame, version: int) -> None:
        weighted_flags = self._open_as_rows(version).unionByName(
            scores.select("series_id", "ts", "is_anomaly", lit(1).alias("stands_for"))
        )
        streaks = find_streaks(
            weighted_flags, "is_anomaly", {"rows": col("stands_for")}, self.long_streak
        )
        is_long = col("length") > self.long_streak
        current = streaks.withColumn("length", col("rows")).filter(
            is_long | col("is_open")
        )
        self._current.replace(current, version)
        notices = self._current.read_version(version).filter(is_long)
        notices = notices.withColumns(
            {"raised_ts": get("opening", self.long_streak), "version": lit(version)}
        )
        self.table.merge(notices, version)
        self._current.discard_own_history(before=version)

    def _open_as_rows(self, version: int) -> DataFrame:
        """Explode open streaks into their first anomalies plus a last row weighted for the rest."""
        timestamps = array_union("opening", array("end_ts"))
        omitted_count = when(
            col("ts") == col("end_ts"), col("length") - size(timestamps)
        )
        return (
            self._current.read(before=version)
            .filter("is_open")
            .withColumn("ts", explode(timestamps))
            .select(
                "series_id",
                "ts",
                lit(1).alias("is_anomaly"),
                (1 + omitted_count.otherwise(0)).alias("stands_for"),
            )
        )

    def read(self) -> DataFrame:
        """Return the latest state of each notice."""
        return self.table.read().select(
            "series_id", "start_ts", "raised_ts", "end_ts", "length", "is_open"
        )
