"""DuckDB reference SQL for the queries in :mod:`wattwarden.queries.comparison`."""

from wattwarden.queries.common_sql import (
    DETECTOR_COMPARISON,
    IN_STABLE_WEEK,
    READINGS_WITH_FORECASTS,
    RESIDUALS,
    WEEKDAYS,
    streaks_cte,
)


def _divide_half_even(dividend: str, divisor: str) -> str:
    """Build SQL that rounds a non-negative quotient to the nearest integer, with ties to even."""
    quotient = f"(({dividend}) // ({divisor}))"
    remainder = f"(({dividend}) % ({divisor}))"
    return f"({quotient} + (2 * {remainder} + {quotient} % 2 > ({divisor}))::INT)"


def _format_rate(flag_count: str, reading_count: str) -> str:
    return f"printf('%.2f%%', {_divide_half_even(f'10000 * {flag_count}', f'nullif({reading_count}, 0)')} / 100)"


_COMPARISON_TOTALS = f"""{DETECTOR_COMPARISON},
{streaks_cte("z_streaks", "compared", "z_flag")},
{streaks_cte("model_streaks", "compared", "model_flag")},
tally AS (
    SELECT series_id, count(*) AS total_readings,
           sum(z_flag)::BIGINT AS z_flags, sum(model_flag)::BIGINT AS model_flags,
           sum(z_flag * model_flag)::BIGINT AS both_flags,
           count(*) FILTER ({IN_STABLE_WEEK}) AS stable_readings,
           count(*) FILTER ({IN_STABLE_WEEK} AND z_flag = 1) AS z_stable,
           count(*) FILTER ({IN_STABLE_WEEK} AND model_flag = 1) AS model_stable,
           count(*) FILTER (isodow(ts) = 1 AND z_flag = 1) AS z_monday,
           count(*) FILTER (isodow(ts) = 1 AND model_flag = 1) AS model_monday,
           (SELECT coalesce(max(length), 0) FROM z_streaks s WHERE s.series_id = c.series_id)
               AS z_longest,
           (SELECT coalesce(max(length), 0) FROM model_streaks s WHERE s.series_id = c.series_id)
               AS model_longest
    FROM compared c GROUP BY series_id
)"""


def _scorecard_cells(detector: str) -> str:
    return f"""unnest([
        {detector}_flags::VARCHAR,
        {_format_rate(f"{detector}_flags", "total_readings")},
        {_format_rate(f"{detector}_stable", "stable_readings")},
        {detector}_longest::VARCHAR,
        printf('%d Mon vs %d avg', {detector}_monday, {detector}_flags // 7)
    ])"""


RESIDUAL_DETECTOR = f"WITH {RESIDUALS} SELECT * FROM residuals"

RESIDUAL_BAND = f"""WITH {READINGS_WITH_FORECASTS}, banded AS (
    SELECT *, 3 * stddev_samp(residual) OVER (PARTITION BY series_id) AS band
    FROM pairs WHERE residual IS NOT NULL
)
SELECT series_id, count(*) AS residuals, avg(residual) AS residual_mean,
       stddev_pop(residual) AS residual_std, -max(band) AS band_lower, max(band) AS band_upper,
       count(*) FILTER (abs(residual) > band) AS outside_band
FROM banded GROUP BY series_id"""

RANKED_RESIDUAL_ANOMALIES = f"""WITH {RESIDUALS}
SELECT series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY round(abs(residual_z), 6) DESC, ts)
           AS rank,
       ts, load_mw, forecast_mw, residual, residual_z
FROM residuals WHERE is_anomaly = 1"""

WEEKLY_RESIDUAL_DRIFT = f"""WITH {RESIDUALS}
SELECT series_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS residuals,
       avg(residual) AS bias_mw, sqrt(avg(residual * residual)) AS rmse_mw,
       sum(is_anomaly)::BIGINT AS flags, 100 * flags / count(*) AS flag_pct
FROM residuals WHERE residual IS NOT NULL GROUP BY 1, 2"""

COMPARISON_SUMMARY = f"""WITH {_COMPARISON_TOTALS}
SELECT series_id, total_readings, z_flags, model_flags,
       100 * z_flags / total_readings AS z_pct, 100 * model_flags / total_readings AS model_pct,
       both_flags, z_flags - both_flags AS z_only, model_flags - both_flags AS model_only,
       100 * z_stable / nullif(stable_readings, 0) AS z_stable_pct,
       100 * model_stable / nullif(stable_readings, 0) AS model_stable_pct,
       z_longest, model_longest
FROM tally"""

DETECTOR_DISAGREEMENTS = f"""WITH {DETECTOR_COMPARISON}
SELECT series_id, ts, load_mw, forecast_mw, if(z_flag = 1, 'z_only', 'model_only') AS verdict
FROM compared WHERE z_flag <> model_flag"""

WEEKDAY_COMPARISON = f"""WITH {DETECTOR_COMPARISON}, {WEEKDAYS}, days AS (
    SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS day_of_week FROM compared
)
SELECT series_id, day_of_week, day_name,
       count(*) FILTER (z_flag = 1 AND isodow(ts) - 1 = day_of_week) AS z_flags,
       count(*) FILTER (model_flag = 1 AND isodow(ts) - 1 = day_of_week) AS model_flags
FROM days JOIN weekdays USING (day_of_week) GROUP BY ALL"""

STREAK_CONFIRMATION = f"""WITH {DETECTOR_COMPARISON}, {streaks_cte("streaks", "compared", "z_flag")}
SELECT series_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS length,
       sum(model_flag)::BIGINT AS model_flags, model_flags > 0 AS confirmed
FROM streaks_rows GROUP BY series_id, streak HAVING count(*) > 3"""

DASHBOARD_HEADLINE = f"""WITH {_COMPARISON_TOTALS}, reduced AS (
    SELECT *, greatest(z_flags, 1) AS baseline, baseline - model_flags AS removed FROM tally
)
SELECT series_id, format('{{:,}}', total_readings) AS readings_text, z_flags, model_flags,
       {_format_rate("z_flags", "total_readings")} AS z_rate_text,
       {_format_rate("model_flags", "total_readings")} AS model_rate_text,
       100 * (1 - model_flags / baseline) AS reduction_pct,
       (sign(removed) * {_divide_half_even("100 * abs(removed)", "baseline")}) || '%' AS reduction_text
FROM reduced"""

DASHBOARD_CHART_POINTS = f"""WITH {DETECTOR_COMPARISON}
SELECT series_id, date_trunc('hour', ts) AS from_ts, count(*) AS readings,
       min(load_mw) AS min_load_mw, max(load_mw) AS max_load_mw,
       min(residual) AS min_residual, max(residual) AS max_residual,
       sum(z_flag)::BIGINT AS z_flags, sum(model_flag)::BIGINT AS model_flags
FROM compared GROUP BY 1, 2"""

DASHBOARD_SCORECARD = f"""WITH {_COMPARISON_TOTALS}
SELECT series_id,
       unnest([
           'Total anomalies flagged', 'Flag rate', 'FP rate (stable week)',
           'Longest false alarm streak', 'Day-of-week bias (Mon vs avg)'
       ]) AS metric,
       {_scorecard_cells("z")} AS zscore_cell, {_scorecard_cells("model")} AS model_cell
FROM tally"""
