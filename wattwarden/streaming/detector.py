"""Streaming z-score detectors for time-ordered readings and for the raw feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from wattwarden.defaults import WINDOW, Z_THRESHOLD
from wattwarden.functions.numeric import exceeds_threshold
from wattwarden.operators.feed import filter_valid_deliveries
from wattwarden.operators.readings import standardise_readings
from wattwarden.operators.running import RunningAggregate, with_running_aggregates
from wattwarden.operators.segments import IS_CONTEXT_COL, SegmentPlan
from wattwarden.operators.zscore import with_prior_score, zscore_prior
from wattwarden.session import materialize, run_concurrently
from wattwarden.sources import schemas
from wattwarden.sources.store import Table
from wattwarden.streaming.job import SEED_VERSION, StreamJob
from wattwarden.streaming.state import (
    RECENT_STATE_SCHEMA,
    SeriesState,
    pack_recent_readings,
    split_late_readings,
    unpack_recent_readings,
)

BatchHandler = Callable[[DataFrame, int], None]

_DELIVERIES_SCHEMA = f"arrival_id bigint, {schemas.READINGS}"
_FEED_SCORES_SCHEMA = f"arrival_id bigint, status string, {schemas.SCORES}"


class LiveDetector(StreamJob):
    """Score each incoming reading against its preceding window and append it to ``scores``.

    Each series should arrive in time order across batches; order within a batch does not matter. A
    reading no newer than one from an earlier batch goes to ``late`` and is excluded from windows.
    Each handler in ``followers`` is called with the batch's new scores.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        followers: Sequence[BatchHandler] = (),
        window: int = WINDOW,
        threshold: float = Z_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.followers = followers
        self.window = window
        self.threshold = threshold
        self.scores = Table(spark, f"{folder}/scores", schemas.SCORES)
        self.late = Table(spark, f"{folder}/late", schemas.READINGS)
        self._state = SeriesState(spark, f"{folder}/state", RECENT_STATE_SCHEMA)

    def process(self, batch: DataFrame, version: int) -> None:
        states, segments = run_concurrently(
            self.spark,
            lambda: self._state.load(batch, version),
            lambda: SegmentPlan.plan(batch, lookback=self.window),
        )
        on_time, late = split_late_readings(
            standardise_readings(batch), states, segments
        )
        # State holds at most one window of readings, so they fall in the warm-up and aren't rescored.
        readings = unpack_recent_readings(states).unionByName(on_time)

        def write_scores() -> None:
            scores = zscore_prior(
                readings, self.window, self.threshold, segments=segments
            )
            self.scores.append(scores, version)
            for handler in self.followers:
                handler(self.scores.read_version(version), version)

        def save_state() -> None:
            self._state.save(
                pack_recent_readings(readings, self.window, segments), version
            )

        run_concurrently(
            self.spark,
            write_scores,
            save_state,
            lambda: self.late.append(late, version),
        )


class FeedDetector(StreamJob):
    """Score the raw feed, which is ordered by ``arrival_id`` rather than event time.

    A delivery no newer than an earlier one in its series goes to ``late`` and is excluded from
    windows. The rest go to ``scores``, with a ``status`` of ``warmup`` or ``scored``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: int = WINDOW,
        threshold: float = Z_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.window, self.threshold = window, threshold
        self.scores = Table(spark, f"{folder}/scores", _FEED_SCORES_SCHEMA)
        self.late = Table(spark, f"{folder}/late", _DELIVERIES_SCHEMA)
        self._state = SeriesState(
            spark, f"{folder}/state", f"{RECENT_STATE_SCHEMA}, last_arrival bigint"
        )

    def warm_up(self, history: DataFrame) -> None:
        """Seed the state from historical readings so the first delivery is scored immediately."""
        states = pack_recent_readings(
            history, self.window, SegmentPlan.plan(history, lookback=self.window)
        )
        self._state.save(states.withColumn("last_arrival", lit(None)), SEED_VERSION)

    def deliveries(self) -> DataFrame:
        """Return all processed deliveries with their ``status`` and, where available, score."""
        late = self.late.read().withColumn("status", lit("late"))
        return self.scores.read().unionByName(late, allowMissingColumns=True)

    def process(self, batch: DataFrame, version: int) -> None:
        states = self._state.load(batch, version)
        deliveries = materialize(
            self._mark_late(filter_valid_deliveries(batch), states)
        )
        on_time = deliveries.filter("NOT is_late").drop("is_late")
        segments = SegmentPlan.plan(on_time, lookback=self.window)
        readings = unpack_recent_readings(states).unionByName(
            on_time, allowMissingColumns=True
        )
        last_arrivals = deliveries.groupBy("series_id").agg(
            F.max("arrival_id").alias("last_arrival")
        )
        new_states = pack_recent_readings(readings, self.window, segments).join(
            last_arrivals, "series_id"
        )
        run_concurrently(
            self.spark,
            lambda: self.scores.append(self._score(readings, segments), version),
            lambda: self.late.append(deliveries.filter("is_late"), version),
            lambda: self._state.save(new_states, version),
        )

    @staticmethod
    def _mark_late(batch: DataFrame, states: DataFrame) -> DataFrame:
        """Deduplicate deliveries, drop those already processed, and add ``is_late``."""
        segments = SegmentPlan.plan(batch, order="arrival_id")
        prior_max_ts = RunningAggregate("max", col("ts"), "before")
        ordered = with_running_aggregates(
            segments.gather(batch), order="arrival_id", in_batch=prior_max_ts
        )
        is_late = (col("ts") <= greatest("newest_ts", "in_batch")).eqNullSafe(True)
        return (
            segments.attach(ordered, states.drop("recent"), "left")
            .filter("last_arrival IS NULL OR arrival_id > last_arrival")
            .select(
                "arrival_id", "series_id", "ts", "load_mw", is_late.alias("is_late")
            )
        )

    def _score(self, readings: DataFrame, segments: SegmentPlan) -> DataFrame:
        scored = with_prior_score(
            segments.gather(readings, self.window), segments, self.window
        )
        is_scored = col("is_scored")
        score_cols = {
            **{name: col(name) for name in ("rolling_mean", "rolling_std", "z_score")},
            "is_anomaly": exceeds_threshold("z_score", self.threshold).cast("int"),
        }
        return (
            scored.filter(col("arrival_id").isNotNull() & ~col(IS_CONTEXT_COL))
            .withColumns(
                {name: when(is_scored, value) for name, value in score_cols.items()}
            )
            .withColumn("status", when(is_scored, "scored").otherwise("warmup"))
        )
