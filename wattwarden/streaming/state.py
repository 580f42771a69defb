"""Per-series state that a streaming job persists across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct

from wattwarden.operators.feed import keep_latest
from wattwarden.operators.segments import SegmentPlan
from wattwarden.session import materialize
from wattwarden.sources.store import MergeOnReadTable

# State schema for jobs that need the latest readings of each series; the latest has age 1.
RECENT_STATE_SCHEMA = "newest_ts timestamp, recent array<struct<ts: timestamp, load_mw: double, age: int>>"


class SeriesState:
    """State store with one row per series. A micro-batch shuffles and rewrites only its own series."""

    def __init__(self, spark: SparkSession, path: str, state_schema: str):
        self._table = MergeOnReadTable(
            spark,
            path,
            f"series_id string, {state_schema}, version bigint",
            lambda df: keep_latest(df, "version", identity=("series_id",)),
            compact_after=8,
        )

    def load(self, batch: DataFrame, version: int) -> DataFrame:
        """Load the state of the batch's series as it was before ``version``."""
        series_ids = batch.select("series_id").distinct()
        return materialize(
            self._table.read(before=version, matching=series_ids).drop("version")
        )

    def save(self, states: DataFrame, version: int) -> None:
        """Upsert the state of the given series, leaving other series unchanged."""
        self._table.merge(states.withColumn("version", lit(version)), version)


def pack_recent_readings(
    readings: DataFrame,
    max_readings: int,
    segments: SegmentPlan,
    seq_lengths: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the latest ``max_readings`` readings per series into ``RECENT_STATE_SCHEMA`` rows.

    If ``seq_lengths`` is given, each series is also limited to its ``seq_len`` in that DataFrame.
    """
    latest_readings = segments.newest(
        readings.select("series_id", "ts", "load_mw"), max_readings
    )
    if seq_lengths is not None:
        latest_readings = latest_readings.join(seq_lengths, "series_id").filter(
            "age <= seq_len"
        )
    return latest_readings.groupBy("series_id").agg(
        F.max("ts").alias("newest_ts"),
        collect_list(struct("ts", "load_mw", "age")).alias("recent"),
    )


def unpack_recent_readings(states: DataFrame) -> DataFrame:
    """Explode ``RECENT_STATE_SCHEMA`` rows into one row per reading."""
    return states.select("series_id", inline("recent")).drop("age")


def split_late_readings(
    readings: DataFrame, states: DataFrame, segments: SegmentPlan
) -> tuple[DataFrame, DataFrame]:
    """Split readings into ``(new, late)`` using each series' ``newest_ts`` in ``states``.

    Readings at or before ``newest_ts`` count as late, including duplicates of earlier readings.
    """
    joined = segments.attach(readings, states.select("series_id", "newest_ts"), "left")
    is_late = (col("ts") <= col("newest_ts")).eqNullSafe(True)
    return tuple(
        joined.filter(condition).select(readings.columns)
        for condition in (~is_late, is_late)
    )
