"""DuckDB SQL for the :mod:`wattwarden.queries.forecasting` queries that need no neural network."""

from wattwarden.queries.common_sql import FORECASTS, READINGS

_SCALERS = f"""{READINGS}, scalers AS (
    SELECT series_id, count(load_mw) AS n_loads, min(load_mw) AS data_min, max(load_mw) AS data_max,
           if(data_max = data_min, 1, data_max - data_min) AS data_range
    FROM readings GROUP BY series_id
)"""

_FEATURES = f"""{_SCALERS}, inputs AS (
    SELECT series_id, ts, hour(ts) + minute(ts) / 60 AS hour, (isodow(ts) - 1)::INT AS day_of_week,
           hour / 24 AS hour_norm, day_of_week / 6 AS dow_norm,
           (load_mw - data_min) / data_range AS load_scaled,
           [load_scaled, hour_norm, dow_norm]::FLOAT[] AS features
    FROM readings JOIN scalers USING (series_id)
)"""

_BATCHED = """splits AS (
    SELECT *, if(
               row_number() OVER (PARTITION BY series_id ORDER BY ts)
                   <= 4 * count(*) OVER (PARTITION BY series_id) // 5,
               'train', 'val'
           ) AS split
    FROM examples
), batched AS (
    SELECT *, (row_number() OVER (PARTITION BY series_id, split ORDER BY ts) - 1) // 32 AS batch_id
    FROM splits
)"""

FIT_MINMAX_SCALER = f"WITH {_SCALERS} SELECT * FROM scalers"

FEATURE_VECTORS = f"WITH {_FEATURES} SELECT * FROM inputs"

SCALE_WITH_STORED_RANGE = """WITH scalers AS (
    SELECT series_id, data_min, data_max, if(data_max = data_min, 1, data_max - data_min) AS width
    FROM model_checkpoints WHERE isfinite(data_min) AND isfinite(data_max) AND data_min <= data_max
), winners AS (
    SELECT series_id, ts, if(isfinite(load_mw), load_mw, NULL) AS load_mw
    FROM load_feed WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY arrival_id DESC) = 1
)
SELECT series_id, ts, load_mw, (load_mw - data_min) / width AS load_scaled,
       load_scaled * width + data_min AS load_restored,
       coalesce(load_mw NOT BETWEEN data_min AND data_max, false) AS out_of_range
FROM winners JOIN scalers USING (series_id)"""

SLIDING_SEQUENCES = f"""WITH {_FEATURES}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS n,
           features[1]::DOUBLE + features[2]::DOUBLE + features[3]::DOUBLE AS total
    FROM inputs
)
SELECT series_id, ts, first_value(ts) OVER w AS first_ts, features[1] AS label,
       first_value(features) OVER w AS oldest, last_value(features) OVER w AS newest,
       sum(n * total) OVER w - (n - 673) * sum(total) OVER w AS weighted_sum
FROM numbered
WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 672 PRECEDING AND 1 PRECEDING)
QUALIFY count(total) OVER w = 672 AND total IS NOT NULL"""

CHRONOLOGICAL_BATCHES = f"""WITH {READINGS}, examples AS (
    SELECT * FROM readings
    QUALIFY count(load_mw) OVER (PARTITION BY series_id ORDER BY ts ROWS 672 PRECEDING) = 673
), {_BATCHED}
SELECT series_id, split, batch_id, count(*) AS examples, min(ts) AS first_ts, max(ts) AS last_ts
FROM batched GROUP BY ALL"""

FORECAST_LOSS = f"""WITH {_SCALERS}, {FORECASTS}, warm AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY ts) > 672
), examples AS (
    SELECT series_id, ts, pow((load_mw - forecast_mw) / data_range, 2) AS square
    FROM warm JOIN forecasts USING (series_id, ts) JOIN scalers USING (series_id)
    WHERE square IS NOT NULL
), {_BATCHED}, batch_errors AS (
    SELECT series_id, split, batch_id, count(*) AS size, avg(square) AS error
    FROM batched GROUP BY ALL
)
SELECT series_id, split, sum(size)::BIGINT AS examples, count(*) AS batches,
       sum(size * error) / sum(size) AS mse, avg(error) AS loss
FROM batch_errors GROUP BY ALL"""

BEST_EPOCH = """WITH logged AS (
    SELECT DISTINCT series_id, run_id, epoch, if(isfinite(val_loss), val_loss, NULL) AS loss
    FROM epoch_losses
), judged AS (
    SELECT *, coalesce(loss < coalesce(min(loss) OVER (
               PARTITION BY series_id, run_id ORDER BY epoch
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 'infinity'::DOUBLE), false) AS improves
    FROM logged
), patience AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (
               PARTITION BY series_id, run_id ORDER BY epoch ROWS 6 PRECEDING
           ) = 7 AS gives_up
    FROM judged
), seen AS (
    SELECT * FROM patience QUALIFY epoch <= coalesce(
        min(epoch) FILTER (gives_up) OVER (PARTITION BY series_id, run_id), epoch
    )
)
SELECT series_id, run_id, max(epoch) FILTER (improves) AS best_epoch, min(loss) AS best_val_loss,
       max(epoch) AS stop_epoch, bool_or(gives_up) AS stopped_early
FROM seen GROUP BY ALL"""

PUBLISH_CHECKPOINTS = """WITH listed AS (
    SELECT *, hidden_size::HUGEINT AS h, [
               layers[1].w_ih, layers[1].w_hh, layers[1].b_ih, layers[1].b_hh,
               layers[2].w_ih, layers[2].w_hh, layers[2].b_ih, layers[2].b_hh,
               out_weights, [out_bias]
           ] AS parts
    FROM model_checkpoints
), checked AS (
    SELECT series_id, flatten(parts)::DOUBLE[] AS weights,
           CASE WHEN NOT coalesce(
                    seq_len > 0 AND h > 0 AND len(layers) = 2
                    AND [coalesce(len(part), -1)::HUGEINT FOR part IN parts]
                        = [12 * h, 4 * h * h, 4 * h, 4 * h,
                           4 * h * h, 4 * h * h, 4 * h, 4 * h, h, 1],
                    false
                ) THEN 'bad_shape'
                WHEN len([w FOR w IN weights IF isfinite(w)]) < len(weights) THEN 'bad_weights'
                WHEN isfinite(data_min) AND isfinite(data_max) AND data_min <= data_max THEN 'ok'
                ELSE 'bad_scaler' END AS status
    FROM listed
)
SELECT series_id, status, if(status = 'ok', len(weights), NULL) AS n_params,
       if(status = 'ok', sqrt(list_sum([w * w FOR w IN weights])), NULL) AS weight_norm
FROM checked"""
