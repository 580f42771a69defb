"""Queries for the LSTM forecaster: features, examples, training, inference and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from wattwarden.forecasting import inference, sequences, shared
from wattwarden.forecasting.checkpoints import usable_models
from wattwarden.forecasting.training import Training
from wattwarden.operators import features, losses
from wattwarden.operators.feed import get_latest_deliveries, upsert
from wattwarden.operators.segments import SegmentPlan
from wattwarden.operators.zscore import zscore_prior
from wattwarden.plans import comparison, models
from wattwarden.plans.backtest import walk_forward
from wattwarden.plans.monitoring import MonitoringRun
from wattwarden.plans.retraining import retrain_drifted
from wattwarden.queries import NOW
from wattwarden.session import new_run_folder, run_concurrently
from wattwarden.sources import schemas
from wattwarden.sources.inputs import Inputs
from wattwarden.sources.store import Table, publish


def fit_minmax_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a min-max scaler per series, write the scalers and read them back."""
    table = Table(spark, new_run_folder(spark, "scalers"), schemas.SCALERS)
    table.replace(features.fit_minmax(Inputs(spark, folder).readings()))
    return table.read()


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the forecaster's three input features for each reading."""
    return features.build_features(Inputs(spark, folder).readings()).select(
        "series_id",
        "ts",
        "hour",
        "day_of_week",
        "hour_norm",
        "dow_norm",
        "load_scaled",
        "features",
    )


def scale_with_stored_range(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stored scalers to new readings and flag loads outside the fitted range."""
    inputs = Inputs(spark, folder)
    feed = inputs.feed()
    scaled = features.apply_scalers(
        get_latest_deliveries(feed), inputs.checkpoints(), SegmentPlan.plan(feed)
    )
    return scaled.select(
        "series_id", "ts", "load_mw", "load_scaled", "load_restored", "out_of_range"
    )


def sliding_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build all week-long training sequences and return a checksum for each."""
    return sequences.summarize_sequences(Inputs(spark, folder).readings())


def chronological_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the chronological training and validation batches of each series."""
    examples = features.example_readings(Inputs(spark, folder).readings())
    return features.describe_batches(features.split_and_batch(examples))


def forecast_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the supplied forecasts per split using the training loss function."""
    inputs = Inputs(spark, folder)
    return losses.compute_split_losses(inputs.readings(), inputs.forecasts())


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply early stopping to logged training runs to select the best epoch."""
    return losses.early_stopping(Inputs(spark, folder).epoch_losses())


def publish_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the supplied checkpoints, store the valid ones and quarantine the rest."""
    checkpoints = Inputs(spark, folder).checkpoints()
    run_folder = new_run_folder(spark, "publish")
    return models.admission_report(*models.admit_models(checkpoints, run_folder))


def forecast_with_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one-step-ahead forecasts using each series' stored model."""
    inputs = Inputs(spark, folder)
    model_store, _ = models.admit_models(
        inputs.checkpoints(), new_run_folder(spark, "forecast")
    )
    return inference.forecast(inputs.readings(), model_store.read())


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the stored models and supplied forecasts against two naive baselines."""
    inputs = Inputs(spark, folder)
    valid_models = usable_models(inputs.checkpoints())
    return inference.backtest(inputs.readings(), inputs.forecasts(), valid_models)


def compare_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the comparison table from stored scores and models, and read it back."""
    inputs = Inputs(spark, folder)
    run_folder = new_run_folder(spark, "compare")
    readings = inputs.readings()
    scores_table = Table(spark, f"{run_folder}/scores", schemas.SCORES)
    (model_store, _), _ = run_concurrently(
        spark,
        lambda: models.admit_models(inputs.checkpoints(), run_folder),
        lambda: scores_table.replace(zscore_prior(readings)),
    )
    table = comparison.comparison_table(spark, f"{run_folder}/comparison")
    comparison.replace_comparison(
        table, readings, model_store.read(), scores_table.read()
    )
    return table.read()


def _prepare_training(spark: SparkSession, folder: str, run_folder: str) -> Training:
    inputs = Inputs(spark, folder)
    training = Training(spark, run_folder)
    training.prepare(inputs.readings(), inputs.register())
    return training


def train_forecasters(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model per registered series and write its scaler, best weights and loss curves."""
    run_folder = new_run_folder(spark, "training")
    training = _prepare_training(spark, folder, run_folder)
    training.run()
    run_concurrently(
        spark,
        lambda: training.publish(f"{run_folder}/models"),
        lambda: publish(training.scalers(), f"{run_folder}/scalers"),
        lambda: publish(training.curves(), f"{run_folder}/loss_curves"),
    )
    return training.summary()


def training_loss_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Train for one epoch, resume from the saved state and return the per-epoch losses."""
    run_folder = new_run_folder(spark, "training")
    _prepare_training(spark, folder, run_folder).run(last_epoch=1)
    resumed_training = Training(spark, run_folder)
    resumed_training.run()
    return resumed_training.curves()


def learned_residual_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model per series, predict its historical readings and flag large residuals."""
    run_folder = new_run_folder(spark, "training")
    training = _prepare_training(spark, folder, run_folder)
    training.run()
    trained_models = training.publish(f"{run_folder}/models")
    return models.flag_with_models(
        Inputs(spark, folder).readings(), trained_models
    ).select(
        "series_id",
        "ts",
        "load_mw",
        "split",
        "prediction_mw",
        "residual_z",
        "is_anomaly",
    )


def train_shared_forecaster(spark: SparkSession, folder: str) -> DataFrame:
    """Train a single model on all series and report its hold-out error per series."""
    return shared.train_shared(
        Inputs(spark, folder).readings(), new_run_folder(spark, "shared")
    )


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """For each month, train on earlier data only and compare model flags with z-score flags."""
    inputs = Inputs(spark, folder)
    return walk_forward(
        inputs.readings(), inputs.register(), new_run_folder(spark, "backtest")
    )


def retrain_on_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed, detect model drift and retrain the affected series' models."""
    inputs = Inputs(spark, folder)
    run_folder = new_run_folder(spark, "retrain")
    readings_table = Table(spark, f"{run_folder}/readings", schemas.READINGS)
    (model_store, _), _ = run_concurrently(
        spark,
        lambda: models.admit_models(inputs.checkpoints(), run_folder),
        lambda: readings_table.replace(upsert(inputs.readings(), inputs.feed())),
    )
    return retrain_drifted(
        readings_table.read(), inputs.register(), model_store, run_folder
    )


def full_monitoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh, score, train, compare and report, then return output counts per series."""
    pipeline = MonitoringRun(spark, folder, new_run_folder(spark, "monitoring"), NOW)
    pipeline.run()
    return pipeline.summary()
