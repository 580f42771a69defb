"""DuckDB SQL for the final results of the :mod:`wattwarden.queries.streaming` queries."""

from wattwarden.queries.common_sql import (
    FEED,
    PARSED_LINES,
    MERGED_READINGS,
    READINGS_WITH_FORECASTS,
    READINGS,
    SCORES,
    STREAKS,
    prior_scores_cte,
)

_ON_TIME_DELIVERIES = f"""{FEED}, on_time AS (
    SELECT * FROM deliveries QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY series_id ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)"""

STREAM_ZSCORE_SCORING = f"""WITH {SCORES}
SELECT series_id, ts, load_mw, rolling_mean, rolling_std, z_score, is_anomaly FROM scores"""

STREAM_ALERTS = f"""WITH {SCORES}
SELECT series_id, ts, printf(
           'ANOMALY at %s+00:00 | load=%.0f MW | z=%.2f',
           replace(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
           round_even(load_mw, 0) + 0.0, z_score
       ) AS message
FROM scores WHERE is_anomaly = 1"""

STREAM_LONG_STREAKS = f"""WITH {STREAKS}, marks AS (
    SELECT series_id, max(ts) AS newest_ts FROM readings GROUP BY series_id
)
SELECT series_id, min(ts) AS start_ts, list(ts ORDER BY ts)[4] AS raised_ts, max(ts) AS end_ts,
       count(*) AS length, bool_or(ts = newest_ts) AS is_open
FROM streaks_rows JOIN marks USING (series_id) GROUP BY series_id, streak HAVING count(*) > 3"""

STREAM_DAILY_FLAG_RATES = f"""WITH {SCORES}
SELECT series_id, ts::DATE AS day, count(*) AS readings, sum(is_anomaly)::BIGINT AS flags,
       100 * flags / count(*) AS flag_pct, max(abs(z_score)) AS max_abs_z
FROM scores GROUP BY 1, 2"""

STREAM_ZSCORE_LATE_FEED = f"""WITH {_ON_TIME_DELIVERIES}, {prior_scores_cte("scores", "on_time")}
SELECT arrival_id, d.series_id, d.ts,
       CASE WHEN o.ts IS NULL THEN 'late' WHEN s.ts IS NULL THEN 'warmup' ELSE 'scored' END
           AS status,
       z_score, is_anomaly
FROM deliveries d LEFT JOIN on_time o USING (arrival_id) LEFT JOIN scores s USING (arrival_id)"""

STREAM_ZSCORE_WARM_START = f"""WITH {READINGS}, {_ON_TIME_DELIVERIES}, continued AS (
    SELECT series_id, ts, load_mw, false AS is_new FROM readings
    UNION ALL
    SELECT series_id, ts, load_mw, true FROM on_time o
    WHERE coalesce(ts > (SELECT max(ts) FROM readings r WHERE r.series_id = o.series_id), true)
), {prior_scores_cte("scores", "continued")}
SELECT series_id, ts, load_mw, z_score, is_anomaly FROM scores WHERE is_new"""

STREAM_INGEST_FILES = (
    f"WITH {PARSED_LINES} SELECT series_id, ts, load_mw, file_id FROM latest_lines"
)

STREAM_UPSERT_READINGS = (
    f"WITH {MERGED_READINGS} SELECT series_id, ts, load_mw, arrival_id FROM merged"
)

STREAM_FEED_FRESHNESS = f"""WITH {FEED}, delays AS (
    SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM deliveries
)
SELECT series_id, count(*) AS deliveries, max(ts) AS newest_ts, max(received_at) AS last_received,
       count(*) FILTER (delay >= 3600) AS delayed, max(delay) AS max_delay_seconds
FROM delays GROUP BY series_id"""

STREAM_RESIDUAL_ALERTS = f"""WITH {READINGS_WITH_FORECASTS}
SELECT series_id, ts, load_mw, forecast_mw,
       (residual - avg(residual) OVER w) / stddev_pop(residual) OVER w AS residual_z
FROM pairs WHERE residual IS NOT NULL
WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w >= 72 AND min(residual) OVER w < max(residual) OVER w
        AND abs(residual_z) > 3"""
