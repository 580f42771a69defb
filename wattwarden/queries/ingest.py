"""Queries for ingesting, exporting and validating readings."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wattwarden.defaults import LOCAL_ZONE, STABLE_WEEK
from wattwarden.functions.clock import format_timestamp, format_local_time
from wattwarden.operators import feed, ranges, readings
from wattwarden.plans import ingest
from wattwarden.queries import NOW
from wattwarden.session import new_run_folder
from wattwarden.sources import landing, schemas
from wattwarden.sources.csv import CsvTable
from wattwarden.sources.inputs import Inputs

FIRST_EXTRACT = tuple(
    datetime(2025, month, 1, tzinfo=ZoneInfo(LOCAL_ZONE)) for month in (2, 5)
)


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load February to April of the feed into a new CSV readings table and read it back."""
    table = CsvTable(
        spark, new_run_folder(spark, "initial-load"), schemas.READINGS, LOCAL_ZONE
    )
    ingest.load_history(Inputs(spark, folder).feed(), table, *FIRST_EXTRACT)
    return table.read()


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a copy of the stored readings; ``origin`` marks rows as stored, new or replaced."""
    inputs = Inputs(spark, folder)
    table = ingest.StoredReadings(spark, new_run_folder(spark, "refresh"))
    ingest.refresh(table.start_from(inputs.readings()), inputs.feed(), NOW)
    outcome = col("outcome")
    origin = when(outcome == "kept", "stored").when(outcome == "inserted", "new")
    return (
        table.outcomes()
        .withColumn("origin", origin.otherwise("replaced"))
        .drop("outcome")
    )


def upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the full feed into a copy of the stored readings, including late corrections."""
    inputs = Inputs(spark, folder)
    table = ingest.StoredReadings(spark, new_run_folder(spark, "upsert"))
    table.start_from(inputs.readings()).deliver(inputs.feed())
    return table.outcomes()


def refresh_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the refresh and return before, fetched, revised and after row counts per series."""
    inputs = Inputs(spark, folder)
    stored_df = inputs.readings()
    merged_df = feed.upsert(
        stored_df, feed.fetch_updates(stored_df, inputs.feed(), NOW)
    )
    return feed.audit_refresh(merged_df, NOW)


def stale_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest timestamp of each series, its age, and whether a refresh is due."""
    newest_local = format_local_time("newest_ts", LOCAL_ZONE).alias("newest_local")
    staleness_df = feed.compute_staleness(Inputs(spark, folder).readings(), NOW)
    return staleness_df.select(
        "series_id", "newest_ts", newest_local, "age_seconds", "is_due"
    )


def latest_feed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed, keeping the latest delivery per series and timestamp."""
    return feed.summarize_delivery_history(Inputs(spark, folder).feed())


def approx_feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate daily series counts, with daily and cumulative reading counts."""
    return feed.daily_coverage(Inputs(spark, folder).feed())


def extract_requested_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated source readings that fall within any requested range."""
    inputs = Inputs(spark, folder)
    return ranges.extract_ranges(inputs.feed(), inputs.requests())


def fetch_request_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each extract request: its bounds and the source readings within them."""
    inputs = Inputs(spark, folder)
    return ranges.summarize_requests(inputs.feed(), inputs.requests())


def read_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the CSV files to a landing folder, store their valid lines and quarantine the rest."""
    files_df = Inputs(spark, folder).files()
    run_folder = new_run_folder(spark, "import")
    landing.write_landing_files(files_df, f"{run_folder}/landing")
    valid_df, _ = ingest.import_files(f"{run_folder}/landing", files_df, run_folder)
    return valid_df


def load_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return a data quality report for each delivered CSV file."""
    return landing.validate_files(Inputs(spark, folder).files())


def export_readings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the readings as CSV in local time with UTC offsets, and read the export back."""
    export = ingest.export_csv(
        Inputs(spark, folder).readings(), new_run_folder(spark, "export")
    )
    return export.read_with_text().select(
        "series_id",
        "ts",
        col("timestamp").alias("local_text"),
        format_timestamp("ts").alias("utc_text"),
        "load_mw",
    )


def readings_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five readings and the row count of each series, as a post-load check."""
    return readings.preview(Inputs(spark, folder).readings())


def stable_week_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings in ``STABLE_WEEK``, each with its position in the full history."""
    week_df = readings.time_slice(Inputs(spark, folder).readings(), STABLE_WEEK)
    return week_df.select("series_id", "ts", "position", "load_mw")


def cadence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count gaps, intervals shorter than the cadence and null loads per series."""
    inputs = Inputs(spark, folder)
    return readings.audit_cadence(inputs.readings(), inputs.register())


def resample_quarter_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each series to 15-minute averages, interpolating short gaps."""
    return readings.resample(Inputs(spark, folder).readings())
