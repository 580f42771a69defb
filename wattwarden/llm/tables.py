"""Scratch tables and join helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from wattwarden.session import hadoop_path, new_run_folder, session_settings

# A group's salts are stored as a 64-bit mask. Adaptive query execution handles any remaining skew.
NUM_SALTS = 64
# Caps the broadcast size of the id bitmap, at 16 bytes per row.
MAX_BITMAP_ROWS = 1 << 19
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchSpace:
    """Stores one operator call's intermediate tables in a new directory shared by all executors."""

    def __init__(
        self,
        spark: SparkSession,
        purpose: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = options or {}
        self.folder = new_run_folder(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, freeing its upstream shuffle files."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with session_settings(self.spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**self.options).parquet(path, compression="zstd")
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def replace(self, table: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may depend on ``table``, then delete ``table``."""
        new_table = self.keep(df)
        self.release(table)
        return new_table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``. They must not be read afterwards."""
        for table in tables:
            file_system, path = hadoop_path(self.spark, self._paths.pop(table))
            file_system.delete(path, True)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``. Texts are shuffled only if there are duplicate ids."""
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    row = struct(*quoted_columns(docs))
    max_row = max_by(row, struct("text", to_json(row))).alias("row")
    return docs.groupBy("doc_id").agg(max_row).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with null texts replaced by ``""``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text.alias("text"))
    )


def compute_salt(*columns: str) -> Column:
    """Hash ``columns`` to a salt in ``[0, NUM_SALTS)`` to spread a group across partitions."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int")


def collect_salts() -> Column:
    """Aggregate a group's ``salt`` values into a ``salts`` bitmask."""
    return expr("bit_or(shiftleft(1L, salt))").alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each row once for every ``salt`` set in its ``salts`` bitmask."""
    used_salts = expr(
        f"filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    return groups.withColumn("salt", explode(used_salts)).drop("salts")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    at_least: int = 2,
    **aggs: Column,
) -> DataFrame:
    """Add ``group_size`` and ``aggs`` to each row, dropping groups smaller than ``at_least``.

    Unlike a window function, this never sends a whole group to one task: groups are pre-aggregated,
    then joined back on a key salted by ``salt_cols``.
    """
    salted = df.withColumn("salt", compute_salt(*salt_cols))
    agg_cols = [agg.alias(name) for name, agg in aggs.items()]
    groups = salted.groupBy(*keys).agg(
        collect_salts(), count("*").alias("group_size"), *agg_cols
    )
    groups = explode_salts(groups.filter(col("group_size") >= at_least))
    return salted.join(groups, [*keys, "salt"]).drop("salt")


def split_by_id_bitmap(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into possible matches for ``ids`` and non-matches.

    The ids are hashed into a broadcast bitmap of at most ``MAX_BITMAP_ROWS`` rows. A denser bitmap
    passes more false positives to the subsequent exact join, but never changes that join's result.
    """
    slot_col = temp_column_name()
    bits_col = temp_column_name()
    id_slot = expr(f"pmod(shiftright(bigint(doc_id), 6), {MAX_BITMAP_ROWS})")
    id_bit = expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = ids.groupBy(id_slot.alias(slot_col)).agg(bit_or(id_bit).alias(bits_col))
    joined = docs.join(broadcast(bitmap), id_slot == col(slot_col), "left")
    is_set = coalesce(col(bits_col).bitwiseAND(id_bit) != 0, lit(False))
    return joined.filter(is_set).drop(slot_col, bits_col), joined.filter(~is_set).drop(
        slot_col, bits_col
    )


def _join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` using a shuffle hash join.

    Findings grow with the corpus, so they are never broadcast. A hash join avoids sorting texts.
    """
    return docs.join(findings.hint("shuffle_hash"), "doc_id", how)


def prefiltered_inner_join(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join on ``doc_id``, filtering out most unmatched documents before the shuffle."""
    return _join_findings(split_by_id_bitmap(docs, findings)[0], findings, "inner")


def attach(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join on ``doc_id``, bypassing the shuffle for most documents without findings."""
    candidates, unmatched = split_by_id_bitmap(docs, findings)
    added_fields = [field for field in findings.schema if field.name != "doc_id"]
    null_cols = {field.name: lit(None).cast(field.dataType) for field in added_fields}
    return _join_findings(candidates, findings, "left").unionByName(
        unmatched.withColumns(null_cols)
    )


def prefiltered_anti_join(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti join on ``doc_id``, bypassing the shuffle for most unmatched documents."""
    candidates, unmatched = split_by_id_bitmap(docs, ids)
    return unmatched.unionByName(
        _join_findings(candidates, ids.select("doc_id"), "left_anti")
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
