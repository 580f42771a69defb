"""Versioned tables with atomic overwrites and idempotent appends.

``mode("overwrite")`` deletes a table before it writes the new one, and a retried ``mode("append")``
duplicates its rows. Each write therefore goes to its own folder under the table path, and is
committed only once Spark has written its ``_SUCCESS`` marker. Concurrent writers are not supported.

The ``_LATEST`` file points to the newest commit and each commit points to its predecessor, so
version lookup cost is independent of history length. Folders are listed only after a failed write.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, count, lit
from pyspark.sql.types import StructType

from wattwarden.functions.clock import DAY, epoch_day
from wattwarden.operators.readings import aggregate_by_timestamp
from wattwarden.operators.sieve import sieve
from wattwarden.session import hadoop_path, estimate_shuffle_partitions
from wattwarden.sources import files

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-(whole|added)-[0-9a-f]+")
_EPOCH_DAY_COL = "epoch_day"
# Below this many rows per file, shuffling by day is cheaper than writing many small files.
MIN_FILE_ROWS = 2000
# Stored rows are matched to changes in the same series using three-hour buckets.
CHANGE_BUCKET_SIZE = DAY // 8
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _CommitMetadata(NamedTuple):
    """Metadata stored in each commit folder.

    ``origin`` is the version of the last overwrite, ``loose`` counts the appends since the last
    compaction, and ``days`` lists a :class:`DayPartitionedTable`'s live folders from prior commits.
    """

    name: str
    version: int
    previous: str | None
    origin: int
    loose: int
    days: dict[str, list[str]]


class Table:
    """A Parquet table with versioned writes.

    A write is skipped if the table has already reached its ``version``, so passing a micro-batch
    id or a scheduled run time makes a job idempotent. Every ``compact_after`` appends are compacted
    into one folder, which is excluded from later compactions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        compact_after: int = 64,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.compact_after = compact_after
        self._own_writes: list[_CommitMetadata] = []

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if the table does not exist."""
        latest = self._latest()
        return latest and latest.version

    def has(self, version: int) -> bool:
        """Return whether the table has reached ``version``."""
        latest = self.version()
        return latest is not None and latest >= version

    def was_replaced_since(self, version: int | None) -> bool:
        """Return whether the table was overwritten after ``version``; always true for ``None``."""
        return version is None or self._latest().origin > version

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one ``before`` the latest version; empty if missing."""
        return self._scan([commit.name for commit in self._live(before)])

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written by ``version``, which should be the latest version."""
        commit = self._latest(before=version + 1)
        return self._scan([commit.name] if commit and commit.version == version else [])

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if commit := self._next_write("whole", version):
            self._commit(commit._replace(origin=commit.version, loose=0), rows)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows``, leaving existing rows unchanged."""
        if not (commit := self._next_write("added", version)):
            return
        if commit.loose <= self.compact_after:
            self._commit(commit, rows)
            return
        uncompacted = list(islice(self._newest_first(), commit.loose - 1))
        name = f"v{uncompacted[0].version}-packed-{uuid.uuid4().hex}"
        compacted = uncompacted[0]._replace(
            name=name, previous=uncompacted[-1].previous
        )
        self._store(compacted, self._scan([prior.name for prior in uncompacted]))
        self._commit(commit._replace(previous=name, loose=1), rows)
        self._discard_own(lambda prior: prior in uncompacted)

    def discard_own_history(self, before: int) -> None:
        """Delete commits written by this instance that ``read(before)`` no longer needs."""
        if retained := self._latest(before):
            self._discard_own(lambda commit: commit.version < retained.origin)

    def _discard_own(self, is_obsolete: Callable[[_CommitMetadata], bool]) -> None:
        for commit in list(filter(is_obsolete, self._own_writes)):
            file_system, folder = hadoop_path(self.spark, f"{self.path}/{commit.name}")
            file_system.delete(folder, True)
            self._own_writes.remove(commit)

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder, mode="append")

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _scan(self, names: list[str]) -> DataFrame:
        if names:
            return self._load([f"{self.path}/{name}" for name in names])
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*null_cols).limit(0)

    def _next_write(
        self, write_type: str, version: int | None
    ) -> _CommitMetadata | None:
        """Build the next commit's metadata; return ``None`` if ``version`` is already reached."""
        latest = self._latest() or _CommitMetadata(None, -1, None, -1, 0, {})
        version = latest.version + 1 if version is None else version
        if version <= latest.version:
            return None
        name = f"v{version}-{write_type}-{uuid.uuid4().hex}"
        return _CommitMetadata(
            name, version, latest.name, latest.origin, latest.loose + 1, {}
        )

    def _store(self, commit: _CommitMetadata, rows: DataFrame) -> None:
        folder = f"{self.path}/{commit.name}"
        files.write_text(self.spark, f"{folder}/_WRITE", json.dumps(commit._asdict()))
        self._save(rows.select(self.schema.names).to(self.schema.toNullable()), folder)
        self._own_writes.append(commit)

    def _commit(self, commit: _CommitMetadata, rows: DataFrame) -> None:
        # Update the pointer first, so it may reference an incomplete write but never a stale one.
        files.write_text(self.spark, f"{self.path}/_LATEST", commit.name)
        self._store(commit, rows)

    def _complete(self, name: str | None) -> _CommitMetadata | None:
        if name and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
            return _CommitMetadata(
                **json.loads(files.read_text(self.spark, f"{self.path}/{name}/_WRITE"))
            )
        return None

    def _newest_first(self, before: int | None = None) -> Iterator[_CommitMetadata]:
        commit = self._complete(files.read_text(self.spark, f"{self.path}/_LATEST"))
        if commit is None:
            matches = filter(
                None,
                map(
                    _VERSION_FOLDER_PATTERN.fullmatch,
                    files.list_folder(self.spark, self.path),
                ),
            )
            names = (
                match[0] for match in sorted(matches, key=lambda match: -int(match[1]))
            )
            commit = next(filter(None, map(self._complete, names)), None)
        while commit:
            if before is None or commit.version < before:
                yield commit
            commit = self._complete(commit.previous)

    def _latest(self, before: int | None = None) -> _CommitMetadata | None:
        return next(self._newest_first(before), None)

    def _live(self, before: int | None = None) -> Iterator[_CommitMetadata]:
        """Yield the snapshot's commits, newest first, back to and including the last overwrite."""
        for commit in self._newest_first(before):
            yield commit
            if commit.version == commit.origin:
                return


class MergeOnReadTable(Table):
    """A table that supports frequent small merges without a full rewrite each time.

    A merge writes only the changes. Reads apply them to the existing rows with ``combine``, and
    after ``compact_after`` merges the combined result overwrites the table. This suits tables with
    a few rows per series; use :class:`DayPartitionedTable` for those that grow with the readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema, compact_after)
        self.combine = combine

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the merged rows, optionally filtered to the keys in ``matching``."""
        rows = super().read(before)
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        return self.combine(rows).select(self.schema.names)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply ``changes``, at most once per version."""
        live_folders = [commit.name for commit in self._live()]
        if len(live_folders) < self.compact_after:
            self.append(changes, version)
        else:
            all_rows = self._scan(live_folders).unionByName(
                changes.select(*self.schema.names)
            )
            self.replace(self.combine(all_rows), version)
            self.discard_own_history(before=self.version())


class DayPartitionedTable(Table):
    """A merge-on-read table partitioned by ``day``, which defaults to the epoch day of ``ts``.

    A merge writes only the changes. Changed partitions are merged with ``combine`` on read, and
    compacted every ``compact_after`` merges. Other partitions are neither shuffled nor rewritten.
    The rows within a single write must already be combined. They are shuffled by day unless the
    caller passes ``dense``: see :func:`has_dense_day_partitions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
        day: Column | None = None,
    ):
        super().__init__(spark, path, schema, compact_after)
        self.combine = combine
        self.day = epoch_day() if day is None else day
        self._days_in = lru_cache(maxsize=2)(self._list_days)

    def read(
        self, before: int | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the merged rows, optionally pruning partitions to the epoch days in ``days``."""
        partitions = self._folders(before, days)
        unchanged = self._scan(
            [folders[0] for folders in partitions if len(folders) == 1]
        )
        return unchanged.unionByName(self._folded(partitions).select(self.schema.names))

    def layers(
        self, days: Collection[int] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the partitions' base rows and later delta rows, without merging them."""
        return self._layers(self._folders(None, days))

    def replace(
        self, rows: DataFrame, version: int | None = None, dense: bool = False
    ) -> None:
        """Overwrite the table with ``rows``."""
        super().replace(rows if dense else self._by_day(rows), version)

    def append(
        self, rows: DataFrame, version: int | None = None, dense: bool = False
    ) -> None:
        """Merge ``rows``, at most once per version."""
        if not (commit := self._next_write("added", version)):
            return
        layout = self._layout()
        if commit.loose >= self.compact_after:
            changes = rows.select(self.schema.names)
            rows = self.combine(self._unfolded(layout.values()).unionByName(changes))
            layout = {
                day: folders for day, folders in layout.items() if len(folders) == 1
            }
            commit, dense = commit._replace(loose=0), False
        self._commit(
            commit._replace(days=layout), rows if dense else self._by_day(rows)
        )

    merge = append

    def days_written_since(self, version: int) -> set[int]:
        """Return the epoch days that have files written after ``version``."""
        latest_by_day = {
            day: _VERSION_FOLDER_PATTERN.match(folders[-1])
            for day, folders in self._layout().items()
        }
        return {
            int(day) for day, match in latest_by_day.items() if int(match[1]) > version
        }

    def _folders(
        self, before: int | None, days: Collection[int] | None
    ) -> list[list[str]]:
        layout = self._layout(before).items()
        return [folders for day, folders in layout if days is None or int(day) in days]

    def _layers(self, days: Collection[list[str]]) -> tuple[DataFrame, DataFrame]:
        delta_folders = [name for folders in days for name in folders[1:]]
        return self._scan([folders[0] for folders in days]), self._scan(delta_folders)

    def _folded(self, days: Collection[list[str]]) -> DataFrame:
        return self.combine(self._unfolded(days))

    def _unfolded(self, days: Collection[list[str]]) -> DataFrame:
        return self._scan(
            [name for folders in days if len(folders) > 1 for name in folders]
        )

    def _list_days(self, name: str) -> list[str]:
        entries = files.list_folder(self.spark, f"{self.path}/{name}")
        return [
            entry.partition("=")[2]
            for entry in entries
            if entry.startswith(_EPOCH_DAY_COL)
        ]

    def _layout(self, before: int | None = None) -> dict[str, list[str]]:
        """Map each day to the folders that hold its rows."""
        if not (commit := self._latest(before)):
            return {}
        new_folders = {
            day: f"{commit.name}/{_EPOCH_DAY_COL}={day}"
            for day in self._days_in(commit.name)
        }
        return commit.days | {
            day: [*commit.days.get(day, []), new_folders[day]] for day in new_folders
        }

    def _by_day(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(self.schema.names).to(self.schema.toNullable())
        return rows.withColumn(_EPOCH_DAY_COL, self.day).hint(
            "rebalance", _EPOCH_DAY_COL
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        with_day = rows.withColumn(_EPOCH_DAY_COL, self.day)
        with_day.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            folder, mode="append", partitionBy=_EPOCH_DAY_COL
        )


class TimeSeriesTable(DayPartitionedTable):
    """A day-partitioned table keyed by series and timestamp, merged using ``aggregates``.

    In a large fleet every partition has changes, so only rows close to a change are shuffled.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, *aggregates: Column
    ):
        super().__init__(
            spark, path, schema, lambda rows: self.fold(rows, rows.count())
        )
        self.aggregates = aggregates

    def fold(self, row_versions: DataFrame, estimated_rows: int) -> DataFrame:
        """Aggregate about ``estimated_rows`` row versions into one row per series and timestamp."""
        return aggregate_by_timestamp(row_versions, estimated_rows, *self.aggregates)

    def _folded(self, days: Collection[list[str]]) -> DataFrame:
        if not (
            changed_partitions := [folders for folders in days if len(folders) > 1]
        ):
            return self._scan([])
        base, deltas = self._layers(changed_partitions)
        candidates, unaffected = sieve(base, deltas, CHANGE_BUCKET_SIZE)
        return unaffected.unionByName(
            self.fold(candidates.union(deltas), base.union(deltas).count())
        )


def has_dense_day_partitions(rows: DataFrame) -> bool:
    """Return whether each task would average more than ``MIN_FILE_ROWS`` rows per day."""
    num_rows, num_days = rows.agg(
        count("*"), approx_count_distinct(epoch_day())
    ).first()
    return num_rows > MIN_FILE_ROWS * num_days * estimate_shuffle_partitions(
        rows.sparkSession, num_rows
    )


def collect_epoch_days(rows: DataFrame, ts_col: str = "ts") -> set[int]:
    """Collect the distinct epoch days in ``rows``. The date range keeps the result small."""
    return {day for (day,) in rows.select(epoch_day(ts_col)).distinct().collect()}


def publish(rows: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Overwrite the report at ``path`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows, version)
    return table.read()
