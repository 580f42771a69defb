"""Match readings to the time ranges of their series with a sweep line instead of a range join.

A range join compares every reading of a series with every range of that series. Here the endpoints
of each range are sorted together with the readings and the result is derived from running totals,
so the work is proportional to the sum of the two input sizes rather than their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wattwarden.defaults import LOCAL_ZONE
from wattwarden.functions.clock import from_local
from wattwarden.operators.feed import get_latest_deliveries
from wattwarden.operators.running import RunningAggregate, with_running_aggregates
from wattwarden.operators.segments import SEGMENT_COL, SegmentPlan

_OPENS, _CLOSES = 1, -1


def _explode_endpoints(
    ranges: DataFrame, id_col: str, start: Column, stop: Column
) -> DataFrame:
    """Explode each non-empty range ``[start, stop)``, in microseconds, into two endpoint rows."""
    endpoints = array(
        struct(start.alias("at"), lit(_OPENS).alias("edge")),
        struct(stop.alias("at"), lit(_CLOSES).alias("edge")),
    )
    return ranges.filter(col("series_id").isNotNull() & (start < stop)).select(
        "series_id", col(id_col).alias("range_id"), inline(endpoints)
    )


def _interleave_endpoints(points: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Union points and endpoints with a ``place`` sort key; endpoints sort first on timestamp ties."""
    events = points.withColumn("at", unix_micros("ts")).unionByName(
        endpoints, allowMissingColumns=True
    )
    sort_key = struct("at", col("edge").isNull().alias("is_point"), "range_id")
    return events.withColumn("place", sort_key).drop("at")


def _sum_between_endpoints(running_total_col: str) -> Column:
    return F.sum(-col("edge") * col(running_total_col)).alias(running_total_col)


def with_range_bounds(requests: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``range_start`` and ``range_end``: local midnight on ``start_day`` and ``end_day``."""
    return requests.withColumns(
        {
            "range_start": from_local("start_day", zone),
            "range_end": from_local("end_day", zone),
        }
    )


def _request_endpoints(bounded_requests: DataFrame) -> DataFrame:
    return _explode_endpoints(
        bounded_requests,
        "request_id",
        unix_micros("range_start"),
        unix_micros("range_end"),
    )


def extract_ranges(
    feed: DataFrame, requests: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the latest delivery of every reading within at least one requested range."""
    endpoints = _request_endpoints(with_range_bounds(requests, zone))
    segment_plan = SegmentPlan.plan(
        _interleave_endpoints(feed, endpoints), order="place"
    )
    events = segment_plan.label(
        _interleave_endpoints(get_latest_deliveries(feed), endpoints)
    )
    events = with_running_aggregates(
        events, order="place", open_requests=RunningAggregate("sum", col("edge"))
    )
    return events.filter("edge IS NULL AND open_requests > 0").select(
        "series_id", "ts", "load_mw"
    )


def summarize_requests(
    feed: DataFrame, requests: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each request's bounds, status and number of matching readings in the feed."""
    bounded_requests = with_range_bounds(requests, zone)
    events = _interleave_endpoints(
        feed.select("series_id", "ts"), _request_endpoints(bounded_requests)
    )
    ts, edge = col("ts"), col("edge")
    events = with_running_aggregates(
        SegmentPlan.plan(events, order="place").gather(events),
        order="place",
        readings=RunningAggregate("sum", edge.isNull().cast("int")),
        previous_ts=RunningAggregate("max", ts),
        next_ts=RunningAggregate("min", ts, "onward"),
    )
    request_stats = (
        events.filter(edge.isNotNull())
        .groupBy(col("range_id").alias("request_id"))
        .agg(
            _sum_between_endpoints("readings"),
            F.min("next_ts").alias("first_ts"),
            F.max("previous_ts").alias("last_ts"),
        )
    )
    reading_count = col("readings")
    status = (
        when(reading_count > 0, "served")
        .when(reading_count == 0, "empty")
        .otherwise("invalid")
    )
    return bounded_requests.join(request_stats, "request_id", "left").select(
        "request_id",
        "range_start",
        "range_end",
        status.alias("status"),
        coalesce(reading_count, lit(0)).alias("readings"),
        *(
            when(reading_count > 0, col(name)).alias(name)
            for name in ("first_ts", "last_ts")
        ),
    )


def _period_endpoints(periods: DataFrame) -> DataFrame:
    return _explode_endpoints(
        periods, "period_id", unix_micros("start_ts"), unix_micros("end_ts") + 1
    )


def get_period_boundaries(periods: DataFrame) -> DataFrame:
    """Return each period's inclusive start and exclusive end as ``series_id, ts`` rows."""
    return _period_endpoints(periods).select(
        "series_id", timestamp_micros("at").alias("ts")
    )


def sum_by_period(points: DataFrame, periods: DataFrame, *value_cols: str) -> DataFrame:
    """Sum each of ``value_cols`` per period, from ``start_ts`` to ``end_ts`` inclusive."""
    events = with_running_aggregates(
        _interleave_endpoints(
            points.select("series_id", "ts", *value_cols), _period_endpoints(periods)
        ),
        order="place",
        **{name: RunningAggregate("sum", col(name)) for name in value_cols},
    )
    period_totals = (
        events.filter("edge IS NOT NULL")
        .groupBy(col("range_id").alias("period_id"))
        .agg(*map(_sum_between_endpoints, value_cols))
    )
    period_keys = periods.select("period_id", "series_id")
    return period_keys.join(period_totals, "period_id", "left").fillna(
        0, list(value_cols)
    )


def sweep_periods(
    points: DataFrame, periods: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Interleave points and period endpoints by time, adding ``open_periods`` and ``aggregates``.

    Each endpoint has its period's ``range_id`` and an ``edge``: 1 at the start and -1 at the end.
    """
    events = _interleave_endpoints(points, _period_endpoints(periods))
    open_count = RunningAggregate("sum", col("edge"))
    if SEGMENT_COL not in events.columns:
        segment_plan = SegmentPlan.plan(events, order="place")
        events = segment_plan.spread(segment_plan.label(events))
    return with_running_aggregates(
        events, order="place", open_periods=open_count, **aggregates
    )
