"""Spark session configuration and helpers for the jobs' shared scratch folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These only affect performance and cleanup; no result depends on a session setting.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Sorting or hashing this many readings takes at most about 1 GB of memory per task.
MAX_TASK_ROWS = 2_500_000
TASK_ROWS_SETTING = "spark.wattwarden.taskRows"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("wattwarden")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder shared by the whole cluster"
            )
        folder = tempfile.mkdtemp(prefix="wattwarden-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the tables of one run."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, as Spark resolves them."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the overridden values on exit."""
    original_values = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if original_values[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_values[key])


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages that Spark would otherwise coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should sort or hash."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(MAX_TASK_ROWS)))


def estimate_shuffle_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed to shuffle ``row_count`` rows.

    Spark coalesces small partitions but does not add more.
    """
    parallelism = get_task_count(spark)
    return parallelism * max(
        -(-row_count // (parallelism * get_max_task_rows(spark))), 1
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
