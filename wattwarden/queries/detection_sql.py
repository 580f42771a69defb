"""DuckDB reference SQL for the queries in :mod:`wattwarden.queries.detection`."""

from wattwarden.queries.common_sql import (
    IN_STABLE_WEEK,
    PARSED_LINES,
    MERGED_READINGS,
    READINGS,
    SCORES,
    STREAKS,
    WEEKDAYS,
    inclusive_scores_cte,
    prior_scores_cte,
)

_RANK_IN_SERIES = "row_number() OVER (PARTITION BY series_id ORDER BY round(abs(z_score), 6) DESC, ts)::INT"

ZSCORE_INCLUSIVE = f"WITH {READINGS}, {inclusive_scores_cte('scores', 'readings')} SELECT * FROM scores"

ZSCORE_PRIOR = f"""WITH {SCORES}
SELECT series_id, ts, load_mw, rolling_mean, rolling_std, z_score, is_anomaly FROM scores"""

CSV_ANOMALY_REPORT = f"""WITH {PARSED_LINES}, {inclusive_scores_cte("scores", "latest_lines")}, totals AS (
    SELECT series_id, count(*) AS total_readings, count(*) FILTER (is_anomaly) AS flags
    FROM scores GROUP BY series_id
)
SELECT series_id, {_RANK_IN_SERIES} AS rank, ts, load_mw, z_score, total_readings, flags,
       100 * flags / total_readings AS flag_pct
FROM scores JOIN totals USING (series_id) WHERE is_anomaly QUALIFY rank <= 10"""

APPEND_SCORES_ONCE = f"""WITH {SCORES}, runs AS (
    SELECT *, unnest([1, 2, 3]) AS run_no,
           if(ts < TIMESTAMPTZ '2025-04-01 00:00:00+00', 1, 2) AS appended_by
    FROM scores
)
SELECT series_id, run_no, count(*) FILTER (appended_by = run_no) AS rows_appended,
       count(*) FILTER (appended_by = run_no AND is_anomaly = 1) AS flags_appended,
       count(*) FILTER (appended_by <= run_no) AS rows_stored
FROM runs GROUP BY series_id, run_no"""

BASELINE_FAILURE_REPORT = f"""WITH {STREAKS}, totals AS (
    SELECT series_id, count(*) AS total_readings, sum(is_anomaly)::BIGINT AS flags,
           100 * flags / total_readings AS flag_pct,
           count(*) FILTER ({IN_STABLE_WEEK}) AS stable_readings,
           count(*) FILTER ({IN_STABLE_WEEK} AND is_anomaly = 1) AS stable_flags,
           100 * stable_flags / nullif(stable_readings, 0) AS stable_pct
    FROM scores GROUP BY series_id
), lengths AS (
    SELECT series_id, max(length) AS longest, count(*) FILTER (length > 3) AS sustained
    FROM streaks GROUP BY series_id
)
SELECT totals.*, coalesce(longest, 0) AS longest_streak, coalesce(sustained, 0) AS long_streaks,
       flag_pct < 3 AS meets_target
FROM totals LEFT JOIN lengths USING (series_id)"""

TOP_ANOMALIES_OVERALL = f"""WITH {SCORES}
SELECT row_number() OVER (ORDER BY round(abs(z_score), 6) DESC, ts, series_id)::INT AS rank,
       series_id, ts, load_mw, z_score
FROM scores WHERE is_anomaly = 1 QUALIFY rank <= 10"""

EVENT_TOP_ANOMALIES = f"""WITH cleaned AS (
    SELECT event_id, event_type AS series_id, ts::TIMESTAMPTZ AS ts,
           if(isfinite(value), value, NULL) AS load_mw
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL
), series AS (
    SELECT * FROM cleaned QUALIFY row_number() OVER (
        PARTITION BY series_id, ts ORDER BY event_id DESC, load_mw DESC NULLS LAST
    ) = 1
), {prior_scores_cte("scores", "series")}
SELECT series_id AS event_type, {_RANK_IN_SERIES} AS rank, ts, load_mw AS value, z_score
FROM scores WHERE is_anomaly = 1 QUALIFY rank <= 10"""

LABELLED_ANOMALIES = f"""WITH {SCORES}
SELECT series_id, ts, load_mw, z_score,
       dayname(ts) AS day_name, hour(ts)::INT AS hour, monthname(ts) AS month_name
FROM scores WHERE is_anomaly = 1"""

FLAG_RUN_IDS = f"""WITH {SCORES}, changes AS (
    SELECT *, is_anomaly IS DISTINCT FROM lag(is_anomaly) OVER (PARTITION BY series_id ORDER BY ts)
              AS changed
    FROM scores
)
SELECT series_id, ts, is_anomaly,
       count(*) FILTER (changed) OVER (PARTITION BY series_id ORDER BY ts) AS run_id
FROM changes"""

RANKED_STREAKS = f"""WITH {STREAKS}
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY length DESC, start_ts) AS rank,
       start_ts, end_ts, length
FROM streaks"""

ANOMALIES_BY_WEEKDAY = f"""WITH {SCORES}, {WEEKDAYS}, days AS (
    SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS day_of_week FROM scores
)
SELECT series_id, day_of_week, day_name,
       nullif(count(*) FILTER (is_anomaly = 1 AND isodow(ts) - 1 = day_of_week), 0) AS flags
FROM days JOIN weekdays USING (day_of_week) GROUP BY ALL"""

ANOMALIES_BY_MONTH = f"""WITH {SCORES}
SELECT series_id, monthname(ts) AS month_name, count(*) AS flags
FROM scores WHERE is_anomaly = 1 GROUP BY ALL"""

ANOMALIES_BY_HOUR = f"""WITH {SCORES}
SELECT series_id, hour(ts)::INT AS hour, count(*) AS flags
FROM scores WHERE is_anomaly = 1 GROUP BY ALL"""

CALENDAR_BIAS = f"""WITH {SCORES}, rated AS (
    SELECT *, avg(is_anomaly) OVER (PARTITION BY series_id, hour(ts))
              > 2 * avg(is_anomaly) OVER (PARTITION BY series_id) AS is_peak
    FROM scores
)
SELECT series_id, sum(is_anomaly)::BIGINT AS flags,
       count(*) FILTER (is_anomaly = 1 AND dayname(ts) = 'Monday') AS monday_flags,
       count(*) FILTER (is_anomaly = 1 AND dayname(ts) = 'Sunday') AS sunday_flags,
       monday_flags / nullif(sunday_flags, 0) AS monday_to_sunday,
       coalesce(list_sort(list(DISTINCT hour(ts)::INT) FILTER (is_peak)), []) AS peak_hours,
       100 * count(*) FILTER (is_anomaly = 1 AND is_peak) / nullif(flags, 0) AS peak_share_pct
FROM rated GROUP BY series_id"""

QUIET_PERIOD_RATES = f"""WITH {SCORES}
SELECT period_id, p.series_id, count(ts) AS readings, count(*) FILTER (is_anomaly = 1) AS flags,
       100 * flags / nullif(count(ts), 0) AS flag_pct
FROM quiet_periods p
LEFT JOIN scores s ON p.series_id = s.series_id AND ts BETWEEN start_ts AND end_ts
GROUP BY period_id, p.series_id"""

ZSCORE_VARIANT_AGREEMENT = f"""WITH {SCORES}, {inclusive_scores_cte("inclusive", "readings")}
SELECT series_id, count(*) AS readings,
       count(*) FILTER (p.is_anomaly = 1 AND i.is_anomaly) AS both_flags,
       count(*) FILTER (p.is_anomaly = 1 AND NOT i.is_anomaly) AS prior_only,
       count(*) FILTER (p.is_anomaly = 0 AND i.is_anomaly) AS inclusive_only,
       count(*) FILTER (p.is_anomaly = 0 AND NOT i.is_anomaly) AS neither
FROM scores p JOIN inclusive i USING (series_id, ts) GROUP BY series_id"""

ZSCORE_PARAMETER_SWEEP = f"""WITH {SCORES},
{prior_scores_cte("three_days", "readings", 288)}, {prior_scores_cte("one_week", "readings", 672)},
trials AS (
    SELECT *, unnest([2.5, 3.0])::DOUBLE AS threshold
    FROM (FROM scores UNION ALL FROM three_days UNION ALL FROM one_week)
)
SELECT series_id, earlier::INT AS window_rows, threshold, count(*) AS readings,
       count(*) FILTER (abs(z_score) > threshold) AS flags,
       100 * flags / count(*) AS flag_pct, flag_pct < 3 AS meets_target
FROM trials GROUP BY series_id, earlier, threshold"""

CALIBRATE_ZSCORE_THRESHOLD = f"""WITH {SCORES}, sizes AS (
    SELECT series_id, abs(coalesce(z_score, 0)) AS size FROM scores
)
SELECT series_id, count(*) AS readings,
       list(size ORDER BY size DESC)[(3 * count(*) + 99) // 100] AS threshold,
       count(*) FILTER (size > 2.5) AS default_flags, threshold > 2.5 AS needs_raising
FROM sizes GROUP BY series_id"""

RESCORE_AFTER_CORRECTIONS = f"""WITH {MERGED_READINGS},
{prior_scores_cte("as_stored", "readings")}, {prior_scores_cte("corrected", "merged")}
SELECT series_id, ts, if(a.is_anomaly = 1, 'raised', 'withdrawn') AS change,
       b.z_score AS z_before, a.z_score AS z_after
FROM readings
LEFT JOIN as_stored b USING (series_id, ts) LEFT JOIN corrected a USING (series_id, ts)
WHERE coalesce(b.is_anomaly, 0) <> coalesce(a.is_anomaly, 0)"""

CORRECT_STORED_SCORES = f"""WITH {MERGED_READINGS}, runs(run, until) AS (
    VALUES (0, TIMESTAMPTZ '-infinity'), (1, TIMESTAMPTZ '2025-05-02 00:00:00+00'),
           (2, TIMESTAMPTZ '2025-05-03 00:00:00+00'), (3, TIMESTAMPTZ 'infinity')
), after_runs AS (
    SELECT * FROM (FROM readings UNION ALL BY NAME FROM deliveries)
    JOIN runs ON coalesce(received_at < until, true)
    QUALIFY row_number() OVER (
        PARTITION BY run, series_id, ts ORDER BY arrival_id IS NULL, arrival_id DESC
    ) = 1
), changes AS (
    SELECT series_id, ts, run FROM after_runs WINDOW w AS (PARTITION BY series_id, ts ORDER BY run)
    QUALIFY lag(run) OVER w IS NULL OR lag(load_mw) OVER w IS DISTINCT FROM load_mw
), last_runs AS (
    SELECT series_id, ts,
           max(max(run)) OVER (PARTITION BY series_id ORDER BY ts ROWS 72 PRECEDING)
           AS scored_in_run
    FROM changes GROUP BY series_id, ts
), {prior_scores_cte("scores", "merged")}
SELECT series_id, ts, load_mw, z_score, is_anomaly, scored_in_run
FROM scores JOIN last_runs USING (series_id, ts)"""

AREA_FLAG_ROLLUP = f"""WITH {SCORES}, located AS (
    SELECT *, coalesce(area_code, 'UNKNOWN') AS code,
           unnest(['area_month', 'area', 'total']) AS level
    FROM scores LEFT JOIN load_series USING (series_id)
)
SELECT level, if(level = 'total', 'ALL', code) AS area,
       if(level = 'area_month', strftime(ts, '%Y-%m'), 'ALL') AS month,
       count(DISTINCT series_id) AS series_count, count(*) AS readings,
       sum(is_anomaly)::BIGINT AS flags, 100 * flags / count(*) AS flag_pct
FROM located GROUP BY 1, 2, 3"""

AREA_INCIDENTS = f"""WITH {STREAKS}, swept AS (
    SELECT *, coalesce(start_ts > max(end_ts) OVER (
               PARTITION BY area_code ORDER BY start_ts, series_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens
    FROM streaks JOIN load_series USING (series_id) WHERE area_code IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY area_code ORDER BY start_ts) AS incident FROM swept
)
SELECT area_code, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS streaks,
       count(DISTINCT series_id) AS series_count, sum(length)::BIGINT AS flags
FROM numbered GROUP BY area_code, incident"""

SEASONAL_PROFILE_DETECTOR = f"""WITH {READINGS}, expected AS (
    SELECT *, avg(load_mw) OVER (PARTITION BY series_id, isodow(ts), hour(ts)) AS expected_mw
    FROM readings WHERE load_mw IS NOT NULL
), spread AS (
    SELECT *, stddev_pop(load_mw - expected_mw) OVER (PARTITION BY series_id) AS deviation
    FROM expected
)
SELECT series_id, ts, load_mw, expected_mw, (load_mw - expected_mw) / deviation AS residual_z
FROM spread WHERE deviation >= 1e-6 AND abs(residual_z) > 3"""
