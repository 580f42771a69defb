"""Streaming ingestion jobs. All of them accept out-of-order input."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattwarden.operators.feed import (
    feed_freshness,
    keep_latest,
    get_latest_deliveries,
    resolve_arrivals,
    filter_valid_deliveries,
)
from wattwarden.operators.readings import deduplicate_readings
from wattwarden.session import materialize, run_concurrently
from wattwarden.sources import landing, schemas
from wattwarden.sources.store import DayPartitionedTable, MergeOnReadTable, Table
from wattwarden.streaming.job import SEED_VERSION, StreamJob

_STATUS_SCHEMA = (
    "series_id string, deliveries bigint, newest_ts timestamp, last_received timestamp, "
    "delayed bigint, max_delay_seconds double"
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class FileIngest(StreamJob):
    """Upsert landed CSV files into ``readings`` and append rejected lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, manifest: DataFrame):
        super().__init__(spark, folder)
        self.manifest = manifest
        self.readings = DayPartitionedTable(
            spark, f"{folder}/readings", schemas.FILE_READINGS, landing.latest_lines
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", schemas.QUARANTINED_LINES
        )

    def process(self, batch: DataFrame, version: int) -> None:
        lines = materialize(
            landing.parse_lines(landing.join_file_manifest(batch, self.manifest))
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.merge(
                landing.latest_lines(landing.filter_valid_lines(lines)), version
            ),
            lambda: self.quarantine.append(
                landing.filter_rejected_lines(lines), version
            ),
        )


class FeedUpsert(StreamJob):
    """Upsert the feed into ``readings``, accepting arbitrarily late deliveries and revisions."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = DayPartitionedTable(
            spark,
            f"{folder}/readings",
            f"{schemas.READINGS}, arrival_id bigint",
            resolve_arrivals,
        )

    def seed(self, history: DataFrame) -> None:
        """Initialise the table from historical readings, unless it already exists."""
        seed_readings = deduplicate_readings(history).withColumn(
            "arrival_id", lit(None)
        )
        self.readings.replace(seed_readings, SEED_VERSION)

    def process(self, batch: DataFrame, version: int) -> None:
        self.readings.merge(
            get_latest_deliveries(filter_valid_deliveries(batch)), version
        )


def _deduplicate_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, as streaming dedup has no map-side step for heavy duplicates."""
    for batch in batches:
        yield from pa.table(batch).group_by(batch.schema.names).aggregate(
            []
        ).to_batches()


class FeedFreshness(StreamJob):
    """Track each series' high-water mark and delivery delays in ``status``.

    A duplicate delivery can arrive at any time, so every ``arrival_id`` is retained in state. The
    RocksDB state store keeps them on disk rather than on the executor heap.
    """

    settings = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.status = MergeOnReadTable(
            spark,
            f"{folder}/status",
            _STATUS_SCHEMA,
            lambda updates: keep_latest(updates, "deliveries", identity=("series_id",)),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        deliveries = filter_valid_deliveries(stream).drop("load_mw")
        deliveries = deliveries.mapInArrow(_deduplicate_map_side, deliveries.schema)
        return feed_freshness(deliveries.dropDuplicates(["arrival_id"]))

    def process(self, batch: DataFrame, version: int) -> None:
        if self.status.has(version):
            # A replayed batch must still be fully consumed for the state store to commit.
            batch.write.format("noop").mode("append").save()
        self.status.merge(batch, version)
