"""Shared base for streaming jobs: file sources, checkpoints and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattwarden.session import session_settings

SEED_VERSION = 0


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream the files arriving in ``folder``, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in one folder.

    Micro-batch n writes version n + 1 of each table and reads the state from before that version.
    If Spark replays the batch after a failure, committed writes are skipped and the rest produce
    the same output, so no rows are lost or duplicated. The tables are therefore tied to the
    checkpoint: use a new folder to start from scratch. ``settings`` holds session configuration
    that applies only to this job's query.
    """

    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`process`."""
        return stream

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, every ``interval`` (e.g. ``"1 minute"``) or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch, batch_id: self.process(batch, SEED_VERSION + 1 + batch_id)
            )
            .trigger(**trigger)
        )
        with session_settings(self.spark, self.settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()
