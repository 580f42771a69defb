"""DDL schemas for the input tables and the tables that the jobs maintain."""

READINGS = "series_id string, ts timestamp, load_mw double"
FORECASTS = "series_id string, ts timestamp, forecast_mw double"
FEED = f"arrival_id bigint, {READINGS}, received_at timestamp"
FILES = "file_id bigint, series_id string, file_name string, content string"
SERIES_REGISTRY = (
    "series_id string, series_name string, area_code string, cadence_seconds int, "
    "seq_len int, hidden_size int, max_epochs int"
)
REQUESTS = "request_id bigint, series_id string, start_day date, end_day date"
QUIET_PERIODS = "period_id bigint, series_id string, start_ts timestamp, end_ts timestamp, note string"
EPOCH_LOSSES = (
    "run_id bigint, series_id string, epoch int, train_loss double, val_loss double"
)
EVENTS = "event_id bigint, ts timestamp, event_type string, value double"

MODELS = (
    "series_id string, seq_len int, hidden_size int, data_min double, data_max double, "
    "layers array<struct<"
    "w_ih: array<float>, w_hh: array<float>, b_ih: array<float>, b_hh: array<float>>>, "
    "out_weights array<float>, out_bias float"
)
SHARED_MODEL = "seq_len int, hidden_size int, weights array<float>"
SCALER_RANGES = "series_id string, data_min double, data_max double"
SCALERS = "series_id string, n_loads bigint, data_min double, data_max double, data_range double"
SCORES = f"{READINGS}, rolling_mean double, rolling_std double, z_score double, is_anomaly int"
COMPARISON = (
    f"{READINGS}, hour double, day_of_week int, hour_norm double, dow_norm double, "
    "load_scaled double, lstm_prediction double, residual double, residual_z double, "
    "lstm_anomaly int, zscore_anomaly int, lstm_streak bigint, z_streak bigint"
)
FORECAST_COMPARISON = (
    f"{READINGS}, forecast_mw double, residual double, residual_z double, "
    "z_flag int, model_flag int"
)
SCORECARD = "series_id string, metric string, zscore_cell string, model_cell string"
FILE_READINGS = f"file_id bigint, line_no bigint, {READINGS}"
QUARANTINED_LINES = (
    "file_id bigint, line_no bigint, series_id string, reason string, line string"
)
