"""Readers for the input tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattwarden.functions.numeric import finite_or_null
from wattwarden.operators.feed import filter_valid_deliveries
from wattwarden.sources import schemas


@dataclass(frozen=True)
class Inputs:
    """A folder of ``<table>.parquet`` files or directories. Non-finite values are read as null."""

    spark: SparkSession
    folder: str

    @classmethod
    def create(cls, readings_df: DataFrame, folder: str, **settings: int) -> "Inputs":
        """Create an input folder from readings, with an empty feed and uniform series settings."""
        spark = readings_df.sparkSession
        readings_df.write.parquet(f"{folder}/load_readings.parquet")
        spark.createDataFrame([], schemas.FEED).write.parquet(
            f"{folder}/load_feed.parquet"
        )
        inputs = cls(spark, folder)
        registry_df = inputs.readings().select("series_id").distinct()
        registry_df = registry_df.withColumns(
            {name: lit(value) for name, value in settings.items()}
        )
        registry_df.write.parquet(f"{folder}/load_series.parquet")
        return inputs

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def readings(self) -> DataFrame:
        """Read historical readings. Rows sharing a series and timestamp are exact duplicates."""
        return self._table("load_readings", schemas.READINGS).withColumn(
            "load_mw", finite_or_null("load_mw")
        )

    def forecasts(self) -> DataFrame:
        """Read external forecasts. Rows sharing a series and timestamp are exact duplicates."""
        return self._table("load_forecasts", schemas.FORECASTS).withColumn(
            "forecast_mw", finite_or_null("forecast_mw")
        )

    def feed(self) -> DataFrame:
        """Read deliveries with a series and timestamp. ``arrival_id`` gives the arrival order."""
        return filter_valid_deliveries(self._table("load_feed", schemas.FEED))

    def files(self) -> DataFrame:
        """Read delivered CSV files with their full content. ``file_id`` gives the arrival order."""
        return self._table("load_files", schemas.FILES)

    def register(self) -> DataFrame:
        """Read the registry: one row per series with its grid area, cadence and training settings."""
        return self._table("load_series", schemas.SERIES_REGISTRY)

    def requests(self) -> DataFrame:
        """Read source extract requests, whose ranges are whole days in local time."""
        return self._table("fetch_requests", schemas.REQUESTS)

    def quiet_periods(self) -> DataFrame:
        """Read the time ranges that operators marked as free of real events."""
        return self._table("quiet_periods", schemas.QUIET_PERIODS)

    def checkpoints(self) -> DataFrame:
        """Read externally supplied model checkpoints, which are not yet validated."""
        return self._table("model_checkpoints", schemas.MODELS)

    def epoch_losses(self) -> DataFrame:
        """Read the per-epoch loss logs of previous training runs."""
        return self._table("epoch_losses", schemas.EPOCH_LOSSES)

    def events(self) -> DataFrame:
        """Read events with a non-null type and timestamp. Timestamps are interpreted as UTC."""
        return (
            self._table("events", schemas.EVENTS)
            .filter("event_type IS NOT NULL AND ts IS NOT NULL")
            .withColumn("value", finite_or_null("value"))
        )
