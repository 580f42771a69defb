"""Ingest the upstream feed into stored readings: last-write-wins deduplication, refresh and upsert.

A feed has the readings schema plus an ``arrival_id`` that increases with every delivery.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from wattwarden.defaults import REFRESH_AGE_SECONDS
from wattwarden.functions.clock import instant, seconds_between, utc_date
from wattwarden.functions.numeric import finite_or_null
from wattwarden.operators.readings import aggregate_by_timestamp
from wattwarden.operators.segments import SegmentPlan

# 2^16 registers estimate a distinct count to within about 0.4%.
_SKETCH_BITS = 16


def filter_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Drop deliveries with a null series or timestamp, and replace non-finite loads with null."""
    valid_deliveries = feed.filter("series_id IS NOT NULL AND ts IS NOT NULL")
    return valid_deliveries.withColumn("load_mw", finite_or_null("load_mw"))


def keep_latest(
    df: DataFrame, *order_cols: str, identity: tuple[str, ...] = ("series_id", "ts")
) -> DataFrame:
    """Keep the last row by ``order_cols`` for each ``identity`` key, even if its load is null."""
    sort_key = struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    value_cols = [name for name in df.columns if name not in identity]
    return df.groupBy(*identity).agg(
        *(max_by(name, sort_key).alias(name) for name in value_cols)
    )


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery per series and timestamp, with its ``arrival_id``."""
    return keep_latest(
        feed.select("series_id", "ts", "arrival_id", "load_mw"), "arrival_id"
    )


def summarize_delivery_history(feed: DataFrame) -> DataFrame:
    """Return each reading's latest delivery, its delivery count and whether it was revised."""
    latest_load = max_by("load_mw", "arrival_id")
    return feed.groupBy("series_id", "ts").agg(
        F.max("arrival_id").alias("arrival_id"),
        latest_load.alias("load_mw"),
        count_distinct("arrival_id").alias("deliveries"),
        (~latest_load.eqNullSafe(min_by("load_mw", "arrival_id"))).alias("was_revised"),
    )


def get_high_water_marks(readings: DataFrame) -> DataFrame:
    """Return each series' latest timestamp as ``newest_ts``."""
    return readings.groupBy("series_id").agg(F.max("ts").alias("newest_ts"))


def is_refresh_due(
    newest_ts: Column | str, now: datetime, min_age: float = REFRESH_AGE_SECONDS
) -> Column:
    """Check whether the latest reading is at least ``min_age`` seconds old."""
    return seconds_between(newest_ts, instant(now)) >= min_age


def compute_staleness(
    readings: DataFrame, now: datetime, min_age: float = REFRESH_AGE_SECONDS
) -> DataFrame:
    """Return each series' high-water mark, its ``age_seconds`` and an ``is_due`` refresh flag."""
    return get_high_water_marks(readings).withColumns(
        {
            "age_seconds": seconds_between("newest_ts", instant(now)),
            "is_due": is_refresh_due("newest_ts", now, min_age),
        }
    )


def fetch_updates(
    stored: DataFrame,
    feed: DataFrame,
    now: datetime,
    min_age: float = REFRESH_AGE_SECONDS,
) -> DataFrame:
    """Return the deliveries of series due for a refresh, from their high-water mark until ``now``.

    The latest stored timestamp is fetched again, because the source often revises it.
    """
    due_series = (
        compute_staleness(stored, now, min_age)
        .filter("is_due")
        .select("series_id", "newest_ts")
    )
    past_deliveries = feed.filter(col("ts") < instant(now))
    return (
        SegmentPlan.plan(feed)
        .attach(past_deliveries, due_series)
        .filter("ts >= newest_ts")
        .select(*feed.columns)
    )


def append_readings(
    stored: DataFrame, deliveries: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union stored rows and deliveries, keeping duplicates. Stored rows get a null ``arrival_id``."""
    return stored.select("series_id", "ts", "load_mw", *extra_cols).unionByName(
        deliveries.select("series_id", "ts", "load_mw", "arrival_id"),
        allowMissingColumns=True,
    )


def _latest_load() -> Column:
    """Aggregate to the latest delivered load, or the stored load if there is no delivery."""
    delivered_load = max_by("load_mw", "arrival_id")
    return when(count("arrival_id") > 0, delivered_load).otherwise(F.max("load_mw"))


def resolve_arrivals(combined: DataFrame) -> DataFrame:
    """Deduplicate :func:`append_readings` output, preferring the latest delivery to stored rows."""
    return combined.groupBy("series_id", "ts").agg(
        _latest_load().alias("load_mw"), F.max("arrival_id").alias("arrival_id")
    )


def upsert(
    stored: DataFrame,
    deliveries: DataFrame,
    version_col: str | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Merge deliveries into stored readings in a single aggregation.

    ``outcome`` is ``kept`` (stored only), ``inserted`` (delivered only), ``confirmed`` (both, equal
    loads) or ``revised`` (both, different loads). Among stored rows with the same key, the one with
    the highest ``version_col`` is used. Triggers a count unless ``row_count`` is given.
    """
    is_stored = col("arrival_id").isNull()
    if version_col:
        combined = append_readings(stored, deliveries, version_col)
        stored_load = max_by("load_mw", when(is_stored, coalesce(version_col, lit(-1))))
    else:
        combined = append_readings(stored, deliveries)
        stored_load = F.max(when(is_stored, col("load_mw")))
    merged_load = when(bool_and(is_stored), stored_load).otherwise(
        max_by("load_mw", "arrival_id")
    )
    outcome = (
        when(bool_and(is_stored), "kept")
        .when(~bool_or(is_stored), "inserted")
        .when(stored_load.eqNullSafe(merged_load), "confirmed")
        .otherwise("revised")
    )
    row_count = combined.count() if row_count is None else row_count
    return aggregate_by_timestamp(
        combined, row_count, merged_load.alias("load_mw"), outcome.alias("outcome")
    )


def audit_refresh(
    merged: DataFrame, now: datetime, min_age: float = REFRESH_AGE_SECONDS
) -> DataFrame:
    """Audit the result of :func:`upsert` per series. Revisions do not count as new rows."""
    outcome = col("outcome")
    was_stored = outcome != "inserted"
    return merged.groupBy("series_id").agg(
        is_refresh_due(F.max(when(was_stored, col("ts"))), now, min_age).alias(
            "is_due"
        ),
        count_if(was_stored).alias("rows_before"),
        count_if(outcome != "kept").alias("rows_fetched"),
        count_if(outcome == "revised").alias("rows_revised"),
        count("*").alias("rows_after"),
        count_if(~was_stored).alias("rows_new"),
    )


def feed_freshness(
    deliveries: DataFrame, delay_threshold: float = REFRESH_AGE_SECONDS
) -> DataFrame:
    """Return the high-water mark and delivery delays per series of a deduplicated batch or stream."""
    delay = seconds_between("ts", "received_at")
    return deliveries.groupBy("series_id").agg(
        count("*").alias("deliveries"),
        F.max("ts").alias("newest_ts"),
        F.max("received_at").alias("last_received"),
        count_if(delay >= delay_threshold).alias("delayed"),
        F.max(delay).alias("max_delay_seconds"),
    )


def daily_coverage(feed: DataFrame) -> DataFrame:
    """Count rows per day received, and estimate distinct series and readings with HyperLogLog.

    The running total merges one fixed-size sketch per day, so it never rescans the feed.
    """
    daily = feed.groupBy(utc_date("received_at").alias("day")).agg(
        count("*").alias("feed_rows"),
        hll_sketch_agg(xxhash64("series_id"), _SKETCH_BITS).alias("series"),
        hll_sketch_agg(xxhash64("series_id", "ts"), _SKETCH_BITS).alias("readings"),
    )
    cumulative_sketch = hll_union_agg("readings").over(Window.orderBy("day"))
    return daily.select(
        "day",
        "feed_rows",
        hll_sketch_estimate("series").alias("active_series"),
        hll_sketch_estimate("readings").alias("day_readings"),
        hll_sketch_estimate(cumulative_sketch).alias("readings_so_far"),
    )
