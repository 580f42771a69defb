"""Tests for table storage: versioning, atomic writes, compaction and run folders."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tests.compare import collect_ordered, make_series_df
from wattwarden.operators.feed import keep_latest
from wattwarden.queries.ingest_sql import LOAD_FILE_VALIDATION, READ_LOAD_FILES
from wattwarden.session import hadoop_path, new_run_folder
from wattwarden.sources.store import DayPartitionedTable, MergeOnReadTable, Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "id bigint")


def ids(df) -> list[int]:
    return collect_ordered(df, "id", "id")


def test_replace_and_append(spark, table):
    assert (table.version(), ids(table.read())) == (None, [])
    table.append(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert ids(table.read()) == [0, 10, 11]
    assert ids(table.read(before=1)) == [0, 1]
    assert ids(table.read_version(2)) == [0]


def test_versioned_append_is_idempotent(spark, table):
    for version in (5, 5, 4):
        table.append(spark.range(1), version)
    assert (table.version(), ids(table.read())) == (5, [0])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"), 1
        )
    assert ids(table.read()) == [0, 1, 2]
    table.replace(spark.range(1), 1)
    assert ids(table.read()) == [0]


def test_history_cleanup_keeps_versions_from_other_writers(spark, table):
    Table(spark, table.path, table.schema).replace(spark.range(1))
    for _ in range(3):
        table.replace(spark.range(2))
    table.discard_own_history(before=3)
    assert sorted(folder.name[:2] for folder in Path(table.path).glob("v*")) == [
        "v0",
        "v2",
        "v3",
    ]


def test_compaction_preserves_merge_on_read_results(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    table = MergeOnReadTable(
        spark, str(tmp_path), "id bigint, total bigint", sum_by_id, compact_after=2
    )
    for version in (1, 2, 3, 3, 4, 5):
        table.merge(spark.range(version).withColumn("total", lit(1)), version)
    assert collect_ordered(table.read(), "total", "id") == [5, 4, 3, 2, 1]
    assert len(list(tmp_path.glob("v*"))) == 3


def test_append_compaction_preserves_every_version(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint", compact_after=3)
    for version in range(8):
        table.append(spark.range(version, version + 1), version)
        assert ids(table.read_version(version)) == [version]
        assert ids(table.read(before=version)) == list(range(version))
    folder_prefixes = sorted(
        folder.name.rpartition("-")[0] for folder in tmp_path.glob("v*")
    )
    assert folder_prefixes == ["v2-packed", "v5-packed", "v6-added", "v7-added"]


def test_append_cost_is_independent_of_version_count(spark, table, monkeypatch):
    accessed_paths = []

    def hadoop_path_spy(session, path):
        accessed_paths.append(path)
        return hadoop_path(session, path)

    def count_append_path_accesses(version: int) -> int:
        accessed_paths.clear()
        Table(spark, table.path, table.schema).append(spark.range(1), version)
        assert table.path not in accessed_paths
        return len(accessed_paths)

    table.append(spark.range(1), 0)
    monkeypatch.setattr("wattwarden.sources.files.hadoop_path", hadoop_path_spy)
    baseline_count = count_append_path_accesses(1)
    for version in range(2, 10_000):
        Path(table.path, f"v{version}-added-0").mkdir()
    assert count_append_path_accesses(10_000) == baseline_count


def test_day_partitioned_table_compacts_only_modified_partitions(spark, tmp_path):
    schema = "series_id string, ts timestamp, n bigint"
    table = DayPartitionedTable(
        spark, str(tmp_path), schema, lambda df: keep_latest(df, "n"), 2
    )
    table.replace(make_series_df(spark, n=[0] * 192))
    (tuesday_file,) = table.read(days=[20158]).inputFiles()
    for version in (1, 2, 2, 3, 4):
        table.merge(make_series_df(spark, n=[version] * (5 - version)), version)
    assert collect_ordered(table.read(), "n") == [4, 3, 2, 1] + [0] * 188
    assert collect_ordered(table.read(before=4), "n")[:5] == [3, 3, 2, 1, 0]
    assert tuesday_file in table.read().inputFiles() and table.days_written_since(
        0
    ) == {20157}
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first = new_run_folder(spark, "run")
    second = new_run_folder(spark, "run")
    assert first != second
    assert second.startswith(checkpoint_dir or spark.sparkContext.getCheckpointDir())
