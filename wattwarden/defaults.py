"""Default settings for the detectors, the forecaster and the reports."""

from datetime import datetime

from wattwarden.functions.clock import Period

# Rolling z-score detector: window size in rows and anomaly threshold in standard deviations.
WINDOW = 72
Z_THRESHOLD = 2.5

# Residual detector: anomaly threshold in standard deviations.
RESIDUAL_THRESHOLD = 3.0

# Forecaster: sequence length (one week of 15-minute readings) and model hyperparameters.
SEQ_LEN = 672
HIDDEN_SIZE = 64
MAX_EPOCHS = 50
PATIENCE = 7
TRAIN_FRACTION = 0.8
BATCH_SIZE = 32
LEARNING_RATE = 1e-3
COSINE_HALF_PERIOD = 30
WEIGHT_DECAY = 1e-4
DROPOUT = 0.2
MAX_GRADIENT_NORM = 1.0

# Ingestion: local time zone, expected sampling interval and the age at which a series is refreshed.
LOCAL_ZONE = "Europe/Berlin"
CADENCE_SECONDS = 900
REFRESH_AGE_SECONDS = 3600

# Reports: streaks longer than LONG_STREAK rows count as sustained, and a detector should flag less
# than TARGET_FLAG_PCT percent of its readings.
LONG_STREAK = 3
TOP_K = 10
TARGET_FLAG_PCT = 3

# A working week (UTC) known to contain no real anomalies, so every flag in it is a false positive.
STABLE_WEEK = Period(datetime(2025, 3, 10), datetime(2025, 3, 14))
