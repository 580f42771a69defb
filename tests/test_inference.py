"""Tests for building the input sequences used in model inference."""

import numpy as np
import pytest
from tests.compare import make_series_df
from wattwarden.forecasting.sequences import build_sequences


def test_builds_complete_sequences_and_skips_null_loads(spark):
    loads = [0.0, 1.0, 2.0, 3.0, 4.0, None, 5.0, 6.0, 7.0, 8.0]
    rows = (
        build_sequences(make_series_df(spark, load_mw=loads), seq_len=3)
        .toArrow()
        .sort_by("ts")
    )
    assert rows["label"].to_pylist() == [3 / 8, 4 / 8, 1.0]
    expected = [
        [[loads[n] / 8, n / 96, 0] for n in range(end - 3, end)] for end in (3, 4, 9)
    ]
    np.testing.assert_array_equal(rows["sequence"].to_pylist(), np.float32(expected))
