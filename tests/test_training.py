"""Tests for model training: validation loss, learning rate schedule and early stopping."""

import math
import time
import tracemalloc

import numpy as np
import pytest
from tests.compare import assert_rows, rows_by_series, connect_duckdb
from wattwarden.queries.forecasting_sql import CHRONOLOGICAL_BATCHES

# Two of the edge-case series exceed this row count, so they are trained block by block.
BLOCK_ROWS = 350


@pytest.fixture(scope="module")
def results(on_small):
    return on_small.start(
        "train_forecasters",
        "training_loss_curves",
        "learned_residual_anomalies",
        "train_shared_forecaster",
    )


def test_most_models_beat_mean_baseline(results):
    models = results["train_forecasters"].to_pandas()
    assert (models.best_val_loss < models.baseline_loss).mean() > 0.5
    assert models.n_params.max() == 51_009


def test_loss_curves_follow_lr_schedule_and_early_stopping(results):
    series_config = connect_duckdb(results.folder).sql(
        "SELECT series_id, max_epochs FROM load_series"
    )
    max_epochs = dict(series_config.fetchall())
    models = rows_by_series(results["train_forecasters"])
    loss_decreased = []
    curves = (
        results["training_loss_curves"]
        .to_pandas()
        .sort_values("epoch")
        .groupby("series_id")
    )
    assert curves.groups.keys() == models.keys()
    for series_id, curve in curves:
        best_epoch = int(curve.val_loss.argmin()) + 1
        assert list(curve.epoch) == list(
            range(1, min(best_epoch + 7, max_epochs[series_id]) + 1)
        )
        assert (
            list(curve.epoch[curve.is_best])
            == [best_epoch]
            == [models[series_id]["best_epoch"]]
        )
        assert curve.val_loss.min() == models[series_id]["best_val_loss"]
        expected_lrs = [
            0.0005 * (1 + math.cos(math.pi * (epoch - 1) / 30)) for epoch in curve.epoch
        ]
        assert list(curve.learning_rate) == pytest.approx(expected_lrs)
        loss_decreased.append(curve.train_loss.iloc[-1] < curve.train_loss.iloc[0])
    assert np.mean(loss_decreased) >= 0.8


def test_trained_models_have_low_anomaly_rate(results):
    rows = results["learned_residual_anomalies"].to_pandas()
    models = results["train_forecasters"]
    assert 0 < rows.is_anomaly.mean() < 0.03
    split_sizes = rows.groupby(["series_id", "split"]).size()
    for series_id, model in rows_by_series(models).items():
        assert (split_sizes[series_id, "train"], split_sizes[series_id, "val"]) == (
            model["n_train"],
            model["n_val"],
        )


def test_shared_model_beats_mean_baseline_on_validation_set(results):
    metrics = results["train_shared_forecaster"]
    expected_sizes = connect_duckdb(results.folder).sql(
        f"""SELECT series_id, sum(examples) FILTER (split = 'train') AS n_train,
                   sum(examples) FILTER (split = 'val') AS n_val
            FROM ({CHRONOLOGICAL_BATCHES}) GROUP BY series_id HAVING n_train > 0"""
    )
    assert_rows(
        metrics.select(["series_id", "n_train", "n_val"]), expected_sizes.fetchall()
    )
    metrics = metrics.to_pandas()
    assert metrics.val_mse @ metrics.n_val < metrics.baseline_mse @ metrics.n_val / 2
