"""Write delivered CSV files to a landing folder and parse them line by line.

Each file holds one series: a header, which is ignored, followed by ``time,load`` lines. Files in
the landing folder are named ``<file_id>.csv``; a manifest table maps each file to its series.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    explode,
    get,
    last,
    lit,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    trim,
    when,
)

from wattwarden.functions.clock import parse_flexible_timestamp, parse_instant
from wattwarden.functions.columns import prevent_filter_pushdown
from wattwarden.functions.numeric import finite_or_null
from wattwarden.operators.feed import keep_latest
from wattwarden.session import hadoop_path, materialize, get_task_count

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

CHUNK_LINES = 20_000
REJECT_REASONS = ("bad_shape", "bad_time", "bad_load")


class ParsingRules(NamedTuple):
    """A timestamp parser, a check for numeric loads and a regex that matches missing values."""

    instant: Callable[[Column], Column]
    is_number: Callable[[Column], Column]
    no_value: str


# Intentionally strict, for machine-generated files: no padding, abbreviated times or exponents.
STRICT_RULES = ParsingRules(
    parse_instant, lambda load: load.rlike(r"\A-?\d+(\.\d+)?\z"), r"\A(?i:nan)?\z"
)
# For manually exported files.
LENIENT_RULES = ParsingRules(
    lambda time: parse_flexible_timestamp(trim(time)),
    lambda load: (
        load.rlike(r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z")
        & finite_or_null(load.try_cast("double")).isNotNull()
    ),
    r"\A *+(?i:nan|na|n/a|null)? *\z",
)


def _resolve_arrow_path(spark: SparkSession, folder: str) -> str:
    """Return the Arrow URI for ``folder``, using Spark's default file system if it has no scheme."""
    file_system, jvm_path = hadoop_path(spark, folder)
    uri_parts = urlsplit(file_system.makeQualified(jvm_path).toUri().toASCIIString())
    return uri_parts._replace(
        scheme={"s3a": "s3"}.get(uri_parts.scheme, uri_parts.scheme)
    ).geturl()


def write_landing_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to a file from the executors and return the file count.

    Each file is written to a temporary path and renamed once complete, so a stream can safely watch
    the folder and task retries are idempotent. Null content is written as an empty file.
    """
    uri = _resolve_arrow_path(files_df.sparkSession, folder)
    file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
    file_system.create_dir(root)

    def write_partition(batches):
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer() if content.is_valid else b"")
                file_system.move(temp_path, f"{root}/{file_id}.csv")
            yield pa.record_batch({"file_id": batch["file_id"]})

    return (
        files_df.select("file_id", "content")
        .mapInArrow(write_partition, "file_id bigint")
        .count()
    )


def join_file_manifest(binary_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Left-join ``binaryFile`` rows to the manifest to get ``file_id, series_id, content``."""
    file_id = regexp_extract("path", r"/(-?\d+)\.csv\z", 1).try_cast("bigint")
    files_df = binary_df.select(file_id.alias("file_id"), col("content").cast("string"))
    # Without coalescing, Spark starts a task for every few dozen files, however small they are.
    files_df = files_df.coalesce(get_task_count(manifest_df.sparkSession))
    return files_df.join(manifest_df.select("file_id", "series_id"), "file_id", "left")


def read_landing_files(folder: str, manifest_df: DataFrame) -> DataFrame:
    """Read the files in a landing folder as ``file_id, series_id, content``."""
    binary_df = (
        manifest_df.sparkSession.read.format("binaryFile")
        .schema(FILE_SCHEMA)
        .load(folder)
    )
    return join_file_manifest(binary_df, manifest_df)


def _split_into_chunks(files_df: DataFrame, chunk_lines: int) -> DataFrame:
    """Split files into chunks of lines and repartition them to avoid skew from file sizes."""
    lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
    return (
        files_df.select("file_id", "series_id", lines.alias("lines"))
        .selectExpr(
            "*", f"explode(sequence(0, array_size(lines) - 1, {chunk_lines})) AS chunk"
        )
        .withColumn("is_whole_file", array_size("lines") <= chunk_lines)
        .withColumn("lines", F.slice("lines", col("chunk") + 1, chunk_lines))
        .repartition(get_task_count(files_df.sparkSession), "file_id", "chunk")
    )


def parse_lines(
    files_df: DataFrame,
    chunk_lines: int = CHUNK_LINES,
    rules: ParsingRules = STRICT_RULES,
) -> DataFrame:
    """Parse each non-empty line after the header into a typed row.

    Rejected lines keep their raw text and get a ``reason``. ``line_no`` is 1-based and counts the
    header and empty lines. Fields are assumed to be unquoted.
    """
    line = col("line")
    time = get("fields", 0)
    load = get("fields", 1)
    parsed_df = (
        _split_into_chunks(files_df, chunk_lines)
        .select("*", posexplode("lines").alias("index", "line"))
        .withColumn("line_no", F.expr("chunk + index + 1L"))
        .filter("line_no > 1 AND line != ''")
        .withColumn("fields", split(line, ",", 3))
        .withColumns({"ts": rules.instant(time), "is_number": rules.is_number(load)})
    )
    reason = (
        when(col("series_id").isNull(), "unlisted_file")
        .when(size("fields") != 2, "bad_shape")
        .when(col("ts").isNull(), "bad_time")
        .when(~(col("is_number") | load.rlike(rules.no_value)), "bad_load")
    )
    return prevent_filter_pushdown(parsed_df, "ts", "is_number").select(
        "file_id",
        "chunk",
        "is_whole_file",
        "line_no",
        "series_id",
        "ts",
        when(col("is_number"), finite_or_null(load.try_cast("double"))).alias(
            "load_mw"
        ),
        reason.alias("reason"),
        when(reason.isNotNull(), line).alias("line"),
    )


def filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid readings."""
    return lines_df.filter("reason IS NULL").select(
        "file_id", "line_no", "series_id", "ts", "load_mw"
    )


def filter_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    rejected_df = lines_df.filter("reason IS NOT NULL")
    return rejected_df.select("file_id", "line_no", "series_id", "reason", "line")


def latest_lines(valid_df: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the last line from the latest file."""
    return keep_latest(valid_df, "file_id", "line_no")


def validate_files(files_df: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Count rejects by reason, null loads, and duplicate and out-of-order timestamps per file."""

    def previous_non_null(column: str, window: WindowSpec) -> Column:
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    count_exprs = {
        "data_lines": "count(*)",
        **{reason: f"count_if(reason = '{reason}')" for reason in REJECT_REASONS},
        "valid_lines": "count(ts)",
        "null_loads": "count_if(ts IS NOT NULL AND load_mw IS NULL)",
        "repeated_instants": "count(ts) - size(collect_set(ts))",
        "out_of_order": "count_if(ts < previous_ts)",
    }
    chunk_window = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    chunks_df = materialize(
        parse_lines(files_df, chunk_lines)
        .withColumn("ts", F.expr("if(reason IS NULL, ts, NULL)"))
        .withColumn("previous_ts", previous_non_null("ts", chunk_window))
        .groupBy("file_id", "chunk", "is_whole_file")
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
            F.expr("min_by(ts, if(ts IS NULL, NULL, line_no)) AS opening_ts"),
            F.expr("max_by(ts, if(ts IS NULL, NULL, line_no)) AS closing_ts"),
            F.expr("collect_set(ts) AS instants"),
        )
    )

    file_window = Window.partitionBy("file_id").orderBy("chunk")
    starts_out_of_order = (
        col("opening_ts") < previous_non_null("closing_ts", file_window)
    ).eqNullSafe(True)
    chunk_stats_df = chunks_df.withColumns(
        {"first_ts": array_min("instants"), "last_ts": array_max("instants")}
    ).withColumn("out_of_order", col("out_of_order") + starts_out_of_order.cast("int"))
    cross_chunk_duplicates_df = (
        chunks_df.filter("NOT is_whole_file")
        .select("file_id", explode("instants").alias("ts"))
        .groupBy("file_id", "ts")
        .agg(F.expr("count(*) - 1 AS repeated_instants"))
    )
    report_df = (
        chunk_stats_df.unionByName(cross_chunk_duplicates_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return (
        files_df.select("file_id", "series_id")
        .join(report_df, "file_id", "left")
        .fillna(0, [*count_exprs])
    )
