"""End-to-end tests for the batch jobs and the CLI."""

import numpy as np
import pyarrow as pa
import pytest
from tests.compare import (
    make_series_df,
)
from wattwarden import cli
from wattwarden.operators.zscore import zscore_prior
from wattwarden.queries.ingest_sql import INCREMENTAL_REFRESH, INITIAL_LOAD
from wattwarden.sources.store import Table
from wattwarden.streaming.followers import Alerts


def test_dashboard_exits_when_comparison_table_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table"):
        cli.main(["dashboard", str(tmp_path)], spark)


def persistence_model(series_id: str) -> dict:
    """Build a synthetic model whose forecast approximately equals the previous reading."""

    def make_layer(weights: list[float]) -> dict:
        w_ih = np.outer([0, 0, 1, 0], weights).ravel().tolist()
        gate_biases = [20.0, -20.0, 0.0, 20.0]
        return {"w_ih": w_ih, "w_hh": [0.0] * 4, "b_ih": gate_biases, "b_hh": [0.0] * 4}

    metadata = {
        "series_id": series_id,
        "seq_len": 3,
        "hidden_size": 1,
        "data_min": 0.0,
        "data_max": 1100.0,
    }
    layers = [make_layer([2.0**-7, 0.0, 0.0]), make_layer([1.0])]
    return metadata | {"layers": layers, "out_weights": [2.0**7], "out_bias": 0.0}


@pytest.fixture
def csv_with_one_spike(tmp_path):
    loads = enumerate([100 + minute % 3 for minute in range(90)] + [777])
    lines = [
        f"2025-03-10 0{1 + n // 60}:{n % 60:02}:00+01:00,{load}" for n, load in loads
    ]
    (tmp_path / "load.csv").write_text(
        "\n".join(["timestamp,load_mw", *lines, "total,9867"])
    )
    return str(tmp_path / "load.csv")


def test_detect_reports_anomalies_and_rejected_csv_lines(
    spark, csv_with_one_spike, capsys
):
    cli.main(["detect", csv_with_one_spike, "--window", "20"], spark)
    stdout = capsys.readouterr().out
    assert "|1   |2025-03-10 01:30:00|777.0" in stdout
    assert "Rejected 1 lines" in stdout and "|total|9867|bad_time|" in stdout


def test_analyse_runs_end_to_end_on_single_csv(spark, csv_with_one_spike, tmp_path):
    small_model_args = ["--seq-len", "3", "--hidden-size", "2", "--max-epochs", "1"]
    cli.main(
        ["analyse", csv_with_one_spike, str(tmp_path / "out"), *small_model_args], spark
    )
    headline = spark.read.parquet(f"{tmp_path}/out/dashboard/headline/v*").first()
    assert headline[:4] == ("load", "19", 1, 1)


def test_watch_processes_available_files(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "live")
    make_series_df(spark, load_mw=[10.0, 12, 14, 30, 14]).write.parquet(input_dir)
    cli.main(["watch", input_dir, output_dir, "--window", "3"], spark)
    (alert,) = Alerts(spark, output_dir).read().collect()
    assert alert.message == "ANOMALY at 2025-03-10 00:45:00+00:00 | load=30 MW | z=9.00"
