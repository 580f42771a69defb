"""Filter web captures by the blocklist and allowlist entries in effect at fetch time.

A list is a changelog of timestamped entries. Each entry is valid until the next entry for its
pattern, or until it expires. Each capture is expanded into every pattern that could match its URL,
and an as-of join finds each pattern's entry at fetch time. The join is partitioned by pattern, day
and salt, so neither a hot host nor a frequently updated entry causes skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    last,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    unix_micros,
)

from wattwarden.llm.tables import (
    ScratchSpace,
    quoted_columns,
    explode_salts,
    compute_salt,
    collect_salts,
    temp_column_name,
)

_DAY_MICROS = 86_400_000_000
# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\s]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
)
_RESULT_COLUMNS = ("blocked", "matched_pattern", "category", "listed_since")


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _epoch_day(ts_col: str) -> Column:
    return floor(unix_micros(ts_col) / _DAY_MICROS)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return validity intervals as ``pattern, action, category, valid_from, valid_until``.

    ``entries`` has ``pattern``, ``action`` (``block``, ``allow`` or ``remove``), ``category``,
    ``effective_at`` and ``expires_at``. A pattern is a host, which also matches its subdomains, with
    an optional path, which also matches its subpaths. Intervals are start-inclusive and
    end-exclusive; an open-ended interval has a null end.

    Entries without a host, a known action or a date are ignored; a null expiry never expires.
    Entries with the same pattern and timestamp are deduplicated by precedence: ``block`` before
    ``allow`` before ``remove``, then the latest expiry, then the first category in sort order.
    """
    precedence = array_position(lit(["block", "allow", "remove"]), col("action"))
    expiry = col("expires_at").cast("timestamp").alias("expiry")
    entry = struct(precedence, -unix_micros(expiry), "category", "action", expiry)
    changes = (
        entries.filter((size(_host_labels("pattern")) > 0) & (precedence > 0))
        .groupBy(
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.min(entry).alias("entry"))
        .filter("valid_from IS NOT NULL")
        .withColumn("day", _epoch_day("valid_from"))
    )
    change_days = changes.groupBy("pattern", "day").agg(
        F.min("valid_from").alias("opening")
    )
    next_day_change = lead("opening").over(Window.partitionBy("pattern").orderBy("day"))
    same_day_change = lead("valid_from").over(
        Window.partitionBy("pattern", "day").orderBy("valid_from")
    )
    return (
        changes.join(
            change_days.withColumn("next_day", next_day_change), ["pattern", "day"]
        )
        .withColumn(
            "valid_until", least(coalesce(same_day_change, "next_day"), "entry.expiry")
        )
        .filter(
            "entry.action != 'remove' AND (valid_until IS NULL OR valid_until > valid_from)"
        )
        .select(
            "pattern", "entry.action", "entry.category", "valid_from", "valid_until"
        )
    )


def _explode_lookup_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into its candidate patterns, up to the list's max host and path depths."""
    max_depths = intervals.agg(
        F.max(size(_host_labels("pattern"))), F.max(size(_path_segments("pattern")))
    )
    max_labels, max_segments = (lit(depth or 1) for depth in max_depths.first())
    host_depths = sequence(lit(1), least(size("labels"), max_labels))
    path_depths = sequence(lit(0), least(size("segments"), max_segments))
    host = F.slice("labels", -col("host_depth"), col("host_depth"))
    return (
        fetches.withColumns(
            {"labels": _host_labels("url"), "segments": _path_segments("url")}
        )
        .filter(size("labels") > 0)
        .withColumn("host_depth", explode(host_depths))
        .withColumn("path_depth", explode(path_depths))
        .withColumn(
            "pattern", _build_pattern(host, F.slice("segments", 1, col("path_depth")))
        )
        .select("url", "fetched_at", "pattern", "host_depth", "path_depth")
        .withColumns(
            {"day": _epoch_day("fetched_at"), "salt": compute_salt("url", "fetched_at")}
        )
    )


def _find_lookup_days(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the days on which each listed pattern is looked up, with the lookups' ``salts``."""
    days = lookups.groupBy("pattern", "day").agg(collect_salts())
    return days.join(intervals.select("pattern").distinct(), "pattern")


def _entries_by_day(lookup_days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each lookup day with every ``entry`` that starts on it and the latest earlier entry.

    Entries are forward-filled over one row per day, which avoids joining each day to the full history.
    """
    entry = struct(*intervals.columns).alias("entry")
    dated_entries = intervals.select(
        "pattern", _epoch_day("valid_from").alias("day"), entry
    )
    latest_entry = max_by("entry", "entry.valid_from").alias("entry")
    prior_days_window = (
        Window.partitionBy("pattern")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        lookup_days.join(
            dated_entries.groupBy("pattern", "day").agg(latest_entry),
            ["pattern", "day"],
            "full",
        )
        .withColumn("entry", last("entry", ignorenulls=True).over(prior_days_window))
        .dropna(subset=["salts", "entry"])
    )
    return forward_filled.unionByName(
        lookup_days.join(dated_entries, ["pattern", "day"])
    )


def _as_of_join(lookups: DataFrame, entries_by_day: DataFrame) -> DataFrame:
    """Join each lookup to its pattern's ``entry`` at fetch time, dropping unmatched lookups."""
    time_order = coalesce("entry.valid_from", "fetched_at"), col("entry").isNull()
    as_of_window = Window.partitionBy("pattern", "day", "salt").orderBy(*time_order)
    as_of_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        lookups.unionByName(explode_salts(entries_by_day), allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(as_of_window))
        .filter("url IS NOT NULL AND entry IS NOT NULL")
        .filter("entry.valid_until IS NULL OR fetched_at < entry.valid_until")
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked, matched_pattern, category, listed_since`` to every capture.

    Captures have ``url`` and ``fetched_at``; see ``build_validity_intervals`` for the entry schema.
    Among the entries in effect, the longest host takes precedence, then the longest path. Host
    matching is case-insensitive; scheme, user, port, query and fragment are ignored.

    A capture without a timestamp or a parseable host matches nothing and is not blocked. Duplicate
    captures are preserved. Other columns pass through, except that existing columns with the same
    names as the result columns are replaced.
    """
    scratch = ScratchSpace(captures.sparkSession, "url-filter")
    intervals = scratch.keep(build_validity_intervals(entries))
    fetch_key = col("url").cast("string"), col("fetched_at").cast("timestamp")
    lookups = _explode_lookup_patterns(
        captures.select(*fetch_key).dropna().distinct(), intervals
    )
    lookup_days = scratch.keep(_find_lookup_days(lookups, intervals))
    most_specific_entry = max_by("entry", struct("host_depth", "path_depth"))
    url_col = temp_column_name()
    ts_col = temp_column_name()
    entry_col = temp_column_name()
    matches = _as_of_join(lookups, _entries_by_day(lookup_days, intervals)).groupBy(
        "url", "fetched_at"
    )
    matches = scratch.keep(
        matches.agg(most_specific_entry).toDF(url_col, ts_col, entry_col)
    )
    captures = captures.drop(*_RESULT_COLUMNS)
    join_condition = (fetch_key[0] == col(url_col)) & (fetch_key[1] == col(ts_col))
    return captures.join(matches, join_condition, "left").select(
        *quoted_columns(captures),
        col(entry_col)["action"].eqNullSafe("block").alias("blocked"),
        col(entry_col)["pattern"].alias("matched_pattern"),
        col(entry_col)["category"].alias("category"),
        col(entry_col)["valid_from"].alias("listed_since"),
    )
