"""Build training examples as full input sequences for use with other ML frameworks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from wattwarden.defaults import SEQ_LEN
from wattwarden.forecasting.blocks import (
    examples_of,
    features_of,
    pack_blocks,
    records,
    spread_blocks,
)
from wattwarden.forecasting.lstm import INPUTS
from wattwarden.operators.features import load_extremes
from wattwarden.operators.segments import SegmentPlan

_EXAMPLE_SCHEMA = "series_id string, ts timestamp, first_ts timestamp, label float"
SEQUENCES_SCHEMA = f"{_EXAMPLE_SCHEMA}, sequence array<array<float>>"
SEQUENCE_SUMMARY_SCHEMA = (
    f"{_EXAMPLE_SCHEMA}, oldest array<float>, newest array<float>, weighted_sum double"
)

_BLOCK_ROWS = 16_384
_VECTORS_PER_BATCH = 250_000


def build_sequences(
    readings: DataFrame,
    seq_len: int = SEQ_LEN,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    schema: str = SEQUENCES_SCHEMA,
) -> DataFrame:
    """Return one row per example, with a ``sequence`` of ``seq_len`` feature vectors, oldest first.

    ``ts`` and ``label`` come from the reading that follows the sequence, and ``first_ts`` from the
    first reading in it. Examples with a missing load are skipped.

    Sequences are ``seq_len`` times the size of the readings. If given, ``batch_fn`` is applied to
    each batch in the task that built it, and only its result, which must match ``schema``, is
    returned to Spark.
    """

    def expand_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in records(batch):
                yield from (
                    map(batch_fn, _iter_sequence_batches(block))
                    if batch_fn
                    else _iter_sequence_batches(block)
                )

    segment_plan = SegmentPlan.plan(readings)
    blocks = pack_blocks(readings, seq_len, _BLOCK_ROWS, segment_plan)
    blocks_with_scaler = segment_plan.attach(blocks, load_extremes(readings))
    return spread_blocks(blocks_with_scaler, segment_plan).mapInArrow(
        expand_blocks, schema
    )


def summarize_sequences(readings: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Reduce each sequence to its first and last vectors and an order-sensitive checksum."""
    return build_sequences(readings, seq_len, _summarize_batch, SEQUENCE_SUMMARY_SCHEMA)


def _to_list_array(values: np.ndarray) -> pa.Array:
    """Convert each row of a NumPy array to an Arrow list, or a list of lists for a 3-D array."""
    nested = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, width, np.int32), nested
        )
    return nested


def _iter_sequence_batches(block) -> Iterator[pa.RecordBatch]:
    features = features_of(block).astype(np.float32)
    example_indices = examples_of(block)
    timestamps = pa.array(block.micros, pa.timestamp("us", "UTC"))
    batch_size = max(_VECTORS_PER_BATCH // block.seq_len, 1)
    for start in range(0, len(example_indices), batch_size):
        label_indices = example_indices[start : start + batch_size]
        window_starts = label_indices - block.seq_len
        windows = sliding_window_view(features, (block.seq_len, INPUTS))[
            window_starts, 0
        ]
        yield pa.record_batch(
            {
                "series_id": pa.repeat(block.series_id, len(label_indices)),
                "ts": timestamps.take(label_indices),
                "first_ts": timestamps.take(window_starts),
                "label": features[label_indices, 0],
                "sequence": _to_list_array(windows),
            }
        )


def _summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    sequences = (
        batch["sequence"].flatten().flatten().to_numpy().reshape(len(batch), -1, INPUTS)
    )
    position_weights = np.repeat(np.arange(1.0, sequences.shape[1] + 1), INPUTS)
    checksums = sequences.reshape(len(batch), -1) @ position_weights
    return (
        batch.drop_columns("sequence")
        .append_column("oldest", _to_list_array(sequences[:, 0]))
        .append_column("newest", _to_list_array(sequences[:, -1]))
        .append_column("weighted_sum", pa.array(checksums))
    )
