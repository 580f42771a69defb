"""Shared DuckDB SQL common table expressions (CTEs) for the reference queries.

They favour simplicity, with one window partition per series, and require a UTC session time zone.
"""

NOW = "TIMESTAMPTZ '2025-05-03 00:00:00+00'"
IN_STABLE_WEEK = "ts BETWEEN TIMESTAMPTZ '2025-03-10 00:00:00+00' AND TIMESTAMPTZ '2025-03-14 00:00:00+00'"

READINGS = """readings AS (
    SELECT DISTINCT series_id, ts, if(isfinite(load_mw), load_mw, NULL) AS load_mw
    FROM load_readings
)"""

FORECASTS = """forecasts AS (
    SELECT DISTINCT series_id, ts, if(isfinite(forecast_mw), forecast_mw, NULL) AS forecast_mw
    FROM load_forecasts
)"""

FEED = """deliveries AS (
    SELECT DISTINCT arrival_id, series_id, ts, received_at,
           if(isfinite(load_mw), load_mw, NULL) AS load_mw
    FROM load_feed WHERE series_id IS NOT NULL AND ts IS NOT NULL
), winners AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY arrival_id DESC) = 1
)"""

MERGED_READINGS = f"""{READINGS}, {FEED}, merged AS (
    SELECT series_id, ts, if(arrival_id IS NULL, r.load_mw, w.load_mw) AS load_mw, arrival_id,
           CASE WHEN arrival_id IS NULL THEN 'kept' WHEN r.ts IS NULL THEN 'inserted'
                WHEN r.load_mw IS NOT DISTINCT FROM w.load_mw THEN 'confirmed'
                ELSE 'revised' END AS outcome
    FROM readings r FULL JOIN winners w USING (series_id, ts)
)"""

REFRESHED_READINGS = f"""{READINGS}, {FEED}, marks AS (
    SELECT series_id, max(ts) AS newest_ts, max(ts) <= {NOW} - INTERVAL 3600 SECOND AS is_due
    FROM readings GROUP BY series_id
), fetched AS (
    SELECT w.* FROM winners w JOIN marks USING (series_id)
    WHERE is_due AND ts >= newest_ts AND ts < {NOW}
), refreshed AS (
    SELECT series_id, ts, if(arrival_id IS NULL, r.load_mw, f.load_mw) AS load_mw,
           CASE WHEN arrival_id IS NULL THEN 'stored' WHEN r.ts IS NULL THEN 'new'
                ELSE 'replaced' END AS origin,
           r.load_mw AS stored_mw
    FROM readings r FULL JOIN fetched f USING (series_id, ts)
)"""

PARSED_LINES = r"""split_files AS (
    SELECT file_id, series_id, regexp_split_to_array(content, '\r?\n') AS texts FROM load_files
), texts AS (
    SELECT file_id, series_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM split_files
), fields AS (
    SELECT *, split_part(line, ',', 2) AS load_text,
           CASE WHEN regexp_full_match(
               split_part(line, ',', 1),
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
           ) THEN try_cast(split_part(line, ',', 1) AS TIMESTAMPTZ) END AS ts
    FROM texts WHERE line_no > 1 AND line <> ''
), lines AS (
    SELECT *, CASE WHEN len(string_split(line, ',')) <> 2 THEN 'bad_shape'
                   WHEN ts IS NULL THEN 'bad_time'
                   WHEN NOT regexp_full_match(load_text, '(-?\d+(\.\d+)?|[nN][aA][nN])?')
                   THEN 'bad_load' END AS reason
    FROM fields
), valid AS (
    SELECT file_id, line_no, series_id, ts,
           nullif(try_cast(load_text AS DOUBLE), 'NaN'::DOUBLE) AS load_mw
    FROM lines WHERE reason IS NULL
), latest_lines AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY file_id DESC, line_no DESC) = 1
)"""


def prior_scores_cte(name: str, source: str, window: int = 72) -> str:
    """Build CTEs that z-score ``source`` against the preceding window, dropping warm-up rows."""
    return f"""{name}_moments AS (
    SELECT *, count(*) OVER w AS earlier, avg(load_mw) OVER w AS rolling_mean,
           CASE WHEN min(load_mw) OVER w < max(load_mw) OVER w THEN stddev_samp(load_mw) OVER w
                WHEN count(load_mw) OVER w > 1 THEN 0 END AS rolling_std
    FROM {source}
    WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)
), {name} AS (
    SELECT *, if(rolling_std > 0, (load_mw - rolling_mean) / rolling_std, 0) AS z_score,
           coalesce(abs(z_score) > 2.5, false)::INT AS is_anomaly
    FROM {name}_moments WHERE earlier = {window}
)"""


def inclusive_scores_cte(name: str, source: str) -> str:
    """Build CTEs that z-score ``source`` against a rolling window including the current row."""
    return f"""{name}_moments AS (
    SELECT series_id, ts, load_mw,
           if(count(load_mw) OVER w = 72, avg(load_mw) OVER w, NULL) AS rolling_mean,
           CASE WHEN count(load_mw) OVER w < 72 THEN NULL
                WHEN min(load_mw) OVER w < max(load_mw) OVER w THEN stddev_samp(load_mw) OVER w
                ELSE 0 END AS rolling_std
    FROM {source} WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS 71 PRECEDING)
), {name} AS (
    SELECT *, (load_mw - rolling_mean) / nullif(rolling_std, 0) AS z_score,
           coalesce(abs(z_score) > 2.5, false) AS is_anomaly
    FROM {name}_moments
)"""


def streaks_cte(name: str, source: str, flag_col: str) -> str:
    """Build CTEs for the ``flag_col`` streaks (``<name>``) and their readings (``<name>_rows``)."""
    return f"""{name}_rows AS (
    SELECT *, sum(1 - {flag_col}) OVER (PARTITION BY series_id ORDER BY ts) AS streak
    FROM {source} QUALIFY {flag_col} = 1
), {name} AS (
    SELECT series_id, streak, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS length
    FROM {name}_rows GROUP BY series_id, streak
)"""


SCORES = f"{READINGS}, {prior_scores_cte('scores', 'readings')}"
STREAKS = f"{SCORES}, {streaks_cte('streaks', 'scores', 'is_anomaly')}"

READINGS_WITH_FORECASTS = f"""{READINGS}, {FORECASTS}, pairs AS (
    SELECT *, load_mw - forecast_mw AS residual FROM readings JOIN forecasts USING (series_id, ts)
)"""

RESIDUALS = f"""{READINGS_WITH_FORECASTS}, standardised AS (
    SELECT *, CASE WHEN min(residual) OVER s < max(residual) OVER s
                   THEN (residual - avg(residual) OVER s) / stddev_pop(residual) OVER s
              END AS residual_z
    FROM pairs WINDOW s AS (PARTITION BY series_id)
), residuals AS (
    SELECT *, coalesce(abs(residual_z) > 3, false)::INT AS is_anomaly FROM standardised
)"""

DETECTOR_COMPARISON = f"""{RESIDUALS}, {prior_scores_cte("scores", "readings")}, compared AS (
    SELECT series_id, ts, r.load_mw, forecast_mw, residual,
           s.is_anomaly AS z_flag, r.is_anomaly AS model_flag
    FROM residuals r JOIN scores s USING (series_id, ts)
)"""

WEEKDAYS = """weekdays AS (
    SELECT d::INT AS day_of_week, dayname(DATE '2024-01-01' + d::INT) AS day_name FROM range(7) t(d)
)"""
