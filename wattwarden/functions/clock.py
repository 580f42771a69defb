"""Timestamp parsing and formatting, time zone conversion and calendar fields.

Spark's built-in ``hour`` and ``date_format`` depend on the session time zone. These helpers use
epoch microseconds instead, so a job produces the same UTC result on every cluster.
"""

from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    expr,
    from_utc_timestamp,
    get,
    lit,
    lpad,
    month,
    nullif,
    pmod,
    regexp_extract,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from wattwarden.functions.columns import as_column
from wattwarden.functions.numeric import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_LOCAL_TIME_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})"
# Captures a date, then optional hours and minutes, seconds, and offset. Group defaults follow.
_FLEXIBLE_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d)"
    r"(?:([ T]\d\d:\d\d)(:\d\d(?:\.\d{1,6})?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_FLEXIBLE_TIMESTAMP_DEFAULTS = (None, " 00:00", ":00", "Z")


class Period(NamedTuple):
    """A time range. Naive datetimes are interpreted as UTC."""

    start: datetime
    end: datetime

    def includes(self, ts: Column | str = "ts") -> Column:
        """Return whether ``ts`` is between ``start`` and ``end``, inclusive."""
        return as_column(ts).between(instant(self.start), instant(self.end))


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds, interpreting a naive datetime as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - _EPOCH) // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal for a datetime."""
    return timestamp_micros(lit(epoch_micros(dt)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / SECOND


def epoch_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date as the number of days since the Unix epoch."""
    return floor_div(unix_micros(ts), DAY).cast("int")


def utc_date(ts: Column | str = "ts") -> Column:
    """Return the UTC date."""
    return date_from_unix_date(epoch_day(ts))


def utc_hour(ts: Column | str = "ts") -> Column:
    """Return the UTC hour as an integer from 0 to 23."""
    return (pmod(unix_micros(ts), DAY) / HOUR).cast("int")


def fractional_hour(ts: Column | str = "ts") -> Column:
    """Return the UTC hour plus minutes / 60, ignoring seconds."""
    return utc_hour(ts) + (pmod(unix_micros(ts), HOUR) / MINUTE).cast("int") / 60


def day_of_week(ts: Column | str = "ts") -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(ts))


def week_start(ts: Column | str = "ts") -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return date_sub(utc_date(ts), day_of_week(ts))


def day_name(weekday: Column | str) -> Column:
    """Return the English name for a weekday number."""
    return get(lit(DAY_NAMES), weekday)


def month_name(ts: Column | str = "ts") -> Column:
    """Return the English name of the UTC month."""
    return get(lit(MONTH_NAMES), month(utc_date(ts)) - 1)


def calendar_labels(ts: Column | str = "ts") -> dict[str, Column]:
    """Return day name, hour and month name columns for ``withColumns``."""
    return {
        "day_name": day_name(day_of_week(ts)),
        "hour": utc_hour(ts),
        "month_name": month_name(ts),
    }


def time_features(ts: Column | str = "ts") -> dict[str, Column]:
    """Return the forecaster's calendar features, raw and scaled to [0, 1], for ``withColumns``."""
    hour = fractional_hour(ts)
    weekday = day_of_week(ts)
    return {
        "hour": hour,
        "day_of_week": weekday,
        "hour_norm": hour / 24,
        "dow_norm": weekday / 6,
    }


def to_local(ts: Column | str, zone: str) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    micros = unix_micros(from_utc_timestamp(ts, zone))
    return timestamp_add(
        "MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def from_local(local_ts: Column | str, zone: str) -> Column:
    """Convert a local time in ``zone`` to a timestamp. A date is treated as local midnight."""
    text = as_column(local_ts).cast("timestamp_ntz").cast("string")
    return concat(text, lit(f" {zone}")).cast("timestamp")


def format_local_time(ts: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp as local time truncated to seconds, e.g. ``2025-03-30 03:00:00``."""
    return substring_index(to_local(ts, zone).cast("string"), ".", 1)


def format_timestamp(ts: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp losslessly, e.g. ``2025-03-30 03:00:00+02:00``.

    Non-zero fractional seconds are written with six digits.
    """
    fraction_micros = pmod(unix_micros(ts), SECOND)
    offset = unix_seconds(from_utc_timestamp(ts, zone)) - unix_seconds(ts)
    abs_offset = F.abs(offset)
    return concat_ws(
        "",
        format_local_time(ts, zone),
        when(fraction_micros > 0, _format_padded_field(".", fraction_micros, 6)),
        _format_padded_field(
            when(offset < 0, "-").otherwise("+"), floor_div(abs_offset, 3600)
        ),
        _format_padded_field(":", floor_div(abs_offset, 60) % 60),
        when(abs_offset % 60 > 0, _format_padded_field(":", abs_offset % 60)),
    )


def _format_padded_field(
    separator: Column | str, number: Column, digits: int = 2
) -> Column:
    return concat(lit(separator), lpad(number.cast("string"), digits, "0"))


def parse_instant(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp, returning null for invalid input.

    ``T`` may replace the space, and up to six fractional digits and an offset may follow. Values
    without an offset are interpreted as UTC.
    """
    text = as_column(text)
    with_offset = when(
        text.rlike(rf"\A{_LOCAL_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"\A{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


def parse_flexible_timestamp(text: Column | str) -> Column:
    """Parse a timestamp like :func:`parse_instant`, with the seconds or the entire time optional.

    An offset may also be written as ``+01`` or ``+0100``.
    """
    parts = (
        coalesce(
            nullif(regexp_extract(text, _FLEXIBLE_TIMESTAMP_PATTERN, group), lit("")),
            lit(default),
        )
        for group, default in enumerate(_FLEXIBLE_TIMESTAMP_DEFAULTS, 1)
    )
    return concat(*parts).try_cast("timestamp")
