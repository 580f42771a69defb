"""DuckDB SQL equivalents of the :mod:`wattwarden.queries.ingest` queries."""

from wattwarden.queries.common_sql import (
    FEED,
    IN_STABLE_WEEK,
    PARSED_LINES,
    MERGED_READINGS,
    NOW,
    READINGS,
    REFRESHED_READINGS,
)

_REQUEST_BOUNDS = """bounds AS (
    SELECT request_id, series_id,
           timezone('Europe/Berlin', start_day::TIMESTAMP) AS range_start,
           timezone('Europe/Berlin', end_day::TIMESTAMP) AS range_end
    FROM fetch_requests
)"""

_NUMBERED_READINGS = f"""{READINGS}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS position,
           count(*) OVER (PARTITION BY series_id) AS total_readings
    FROM readings
)"""

INITIAL_LOAD = f"""WITH {FEED}
SELECT series_id, ts, load_mw FROM winners
WHERE ts >= TIMESTAMPTZ '2025-02-01 00:00:00+01' AND ts < TIMESTAMPTZ '2025-05-01 00:00:00+02'"""

INCREMENTAL_REFRESH = (
    f"WITH {REFRESHED_READINGS} SELECT series_id, ts, load_mw, origin FROM refreshed"
)

UPSERT_READINGS = (
    f"WITH {MERGED_READINGS} SELECT series_id, ts, load_mw, outcome FROM merged"
)

REFRESH_COUNTS = f"""WITH {REFRESHED_READINGS}
SELECT series_id, is_due,
       count(*) FILTER (origin <> 'new') AS rows_before,
       count(*) FILTER (origin <> 'stored') AS rows_fetched,
       count(*) FILTER (origin = 'replaced' AND load_mw IS DISTINCT FROM stored_mw) AS rows_revised,
       count(*) AS rows_after,
       count(*) FILTER (origin = 'new') AS rows_new
FROM refreshed JOIN marks USING (series_id) GROUP BY series_id, is_due"""

STALE_SERIES = f"""
SELECT series_id, max(ts) AS newest_ts,
       strftime(timezone('Europe/Berlin', max(ts)), '%Y-%m-%d %H:%M:%S') AS newest_local,
       (epoch_us({NOW}) - epoch_us(max(ts))) / 1e6 AS age_seconds, age_seconds >= 3600 AS is_due
FROM load_readings GROUP BY series_id"""

LATEST_FEED_READINGS = f"""WITH {FEED}
SELECT series_id, ts, arrival_id, load_mw, count(*) OVER w AS deliveries,
       load_mw IS DISTINCT FROM first_value(load_mw) OVER (w ORDER BY arrival_id) AS was_revised
FROM deliveries WINDOW w AS (PARTITION BY series_id, ts)
QUALIFY arrival_id = max(arrival_id) OVER w"""

EXTRACT_REQUESTED_RANGES = f"""WITH {FEED}, {_REQUEST_BOUNDS}
SELECT series_id, ts, load_mw FROM winners w
WHERE EXISTS (
    SELECT 1 FROM bounds b WHERE b.series_id = w.series_id AND ts >= range_start AND ts < range_end
)"""

FETCH_REQUEST_RECEIPTS = f"""WITH {FEED}, {_REQUEST_BOUNDS}
SELECT request_id, range_start, range_end,
       CASE WHEN b.series_id IS NULL OR (range_start < range_end) IS NOT TRUE THEN 'invalid'
            WHEN count(ts) = 0 THEN 'empty' ELSE 'served' END AS status,
       count(ts) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM bounds b
LEFT JOIN winners w ON b.series_id = w.series_id AND ts >= range_start AND ts < range_end
GROUP BY request_id, b.series_id, range_start, range_end"""

READ_LOAD_FILES = f"WITH {PARSED_LINES} SELECT * FROM valid"

LOAD_FILE_VALIDATION = f"""WITH {PARSED_LINES}, ordered AS (
    SELECT *, lag(ts) OVER (PARTITION BY file_id ORDER BY line_no) AS previous_ts FROM valid
)
SELECT file_id, f.series_id, count(line) AS data_lines,
       count(*) FILTER (reason = 'bad_shape') AS bad_shape,
       count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(*) FILTER (reason = 'bad_load') AS bad_load,
       count(v.ts) AS valid_lines, count(v.ts) - count(load_mw) AS null_loads,
       count(v.ts) - count(DISTINCT v.ts) AS repeated_instants,
       count(*) FILTER (v.ts < previous_ts) AS out_of_order,
       min(v.ts) AS first_ts, max(v.ts) AS last_ts
FROM load_files f LEFT JOIN lines USING (file_id) LEFT JOIN ordered v USING (file_id, line_no)
GROUP BY file_id, f.series_id"""

EXPORT_READINGS_CSV = f"""WITH {READINGS}, walls AS (
    SELECT *, timezone('Europe/Berlin', ts) AS wall,
           if(epoch_us(ts) % 1000000 = 0, '', strftime(ts, '.%f')) AS fraction
    FROM readings
)
SELECT series_id, ts,
       strftime(wall, '%Y-%m-%d %H:%M:%S') || fraction
           || printf('+%02d:00', (epoch_us(wall) - epoch_us(ts)) // 3600000000) AS local_text,
       strftime(ts, '%Y-%m-%d %H:%M:%S') || fraction || '+00:00' AS utc_text, load_mw
FROM walls"""

READINGS_PREVIEW = f"""WITH {_NUMBERED_READINGS}
SELECT series_id, position, ts, load_mw, total_readings FROM numbered WHERE position < 5"""

STABLE_WEEK_READINGS = f"""WITH {_NUMBERED_READINGS}
SELECT series_id, ts, position, load_mw FROM numbered WHERE {IN_STABLE_WEEK}"""

CADENCE_AUDIT = f"""WITH {READINGS}, steps AS (
    SELECT series_id, load_mw, if(cadence_seconds > 0, cadence_seconds, 900) AS cadence,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY series_id ORDER BY ts))) / 1e6
               AS step
    FROM readings LEFT JOIN load_series USING (series_id)
)
SELECT series_id, cadence AS cadence_seconds, count(*) AS readings,
       count(*) - count(load_mw) AS null_loads,
       count(*) FILTER (step > cadence) AS gaps, count(*) FILTER (step < cadence) AS short_steps,
       coalesce(sum(ceil(step / cadence) - 1), 0)::BIGINT AS missing_slots,
       max(step) AS longest_step_seconds
FROM steps GROUP BY series_id, cadence"""

RESAMPLE_QUARTER_HOURS = f"""WITH {READINGS}, slots AS (
    SELECT series_id, floor(epoch_us(ts) / 9e8)::BIGINT AS slot, avg(load_mw) AS mean, count(*) AS n
    FROM readings WHERE load_mw IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, lead(slot) OVER w - slot AS steps, lead(mean) OVER w AS next_mean
    FROM slots WINDOW w AS (PARTITION BY series_id ORDER BY slot)
)
SELECT series_id, to_timestamp(slot * 900) AS slot_ts, mean AS load_mw, n AS readings,
       'measured' AS origin
FROM slots
UNION ALL
SELECT series_id, to_timestamp((slot + k) * 900), mean + (next_mean - mean) * k / steps, 0, 'filled'
FROM gaps JOIN range(1, 5) t(k) ON k < steps AND steps <= 5"""
