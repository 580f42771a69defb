"""Backtest a streaming job by replaying historical data in batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, unix_micros
from pyspark.sql.types import TimestampType

from wattwarden.streaming.job import StreamJob, read_file_stream

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, order_col: str, parts: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``parts`` consecutive ranges of ``order_col``, of roughly equal size."""
    is_timestamp = isinstance(df.schema[order_col].dataType, TimestampType)
    sort_key = unix_micros(order_col) if is_timestamp else col(order_col)
    quantiles = [part / parts for part in range(1, parts)]
    bounds = df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    batches = []
    for low, high in zip([None, *bounds], [*bounds, None]):
        above_low = df if low is None else df.filter(sort_key > low)
        batches.append(
            above_low if high is None else above_low.filter(sort_key <= high)
        )
    return batches


def replay(job: StreamJob, batches: Sequence[DataFrame]) -> None:
    """Write each batch to the job's input folder and run the job until it has caught up.

    The stream stops after each batch and restarts from its checkpoint for the next, as it
    would under a scheduler.
    """
    input_folder = f"{job.folder}/inbox"
    for batch in batches:
        batch.write.mode("append").parquet(input_folder)
        job.catch_up(read_file_stream(job.spark, input_folder, batch.schema))
