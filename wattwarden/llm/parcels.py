"""Shuffle NumPy records between shards as batched binary messages.

Corpus statistics produce about one record per token. As Spark rows they would need several times
the corpus size in shuffle space, so the records a task sends to a shard are packed into binary
payloads. Replies list their records in request order, so they need no join keys.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from wattwarden.llm.arrays import from_binary, is_run_start, to_binary
from wattwarden.session import get_task_count

MESSAGE_SCHEMA = (
    "kind string, shard long, sender long, part long, records binary, amount long"
)
MESSAGE_BYTES = 1 << 13
SHARDS_PER_TASK = 6
# Payloads are unique and mostly hashes, so dictionary encoding and heavy compression don't help.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}
MessageBatches = Iterator[pa.RecordBatch]


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each hash key."""
    return (keys % num_shards).astype(np.min_scalar_type(num_shards))


class RecordType(NamedTuple):
    """A named record type backed by a NumPy structured dtype."""

    name: str
    dtype: np.dtype

    def records(self, *fields: np.ndarray | float) -> np.ndarray:
        """Build a structured array from field values given in dtype order."""
        records = np.empty(len(fields[0]), self.dtype)
        for name, values in zip(self.dtype.names, fields, strict=True):
            records[name] = values
        return records

    def post(
        self, records: np.ndarray, target_shards: np.ndarray | int, sender: int
    ) -> pa.RecordBatch:
        """Pack records into messages for their target shards, preserving order within a shard."""
        shard_ids = np.broadcast_to(target_shards, len(records))
        if np.ndim(target_shards) and (shard_ids[1:] < shard_ids[:-1]).any():
            order = np.argsort(shard_ids, kind="stable")
            records = records.take(order)
            shard_ids = shard_ids[order]
        is_message_start = is_run_start(shard_ids)
        is_message_start[:: MESSAGE_BYTES // self.dtype.itemsize] = True
        starts = np.flatnonzero(is_message_start)
        payloads = to_binary(records, np.append(starts, len(records)))
        return _build_message_batch(
            self.name, shard_ids[starts], sender, payloads, None
        )

    def within(self, messages: DataFrame) -> DataFrame:
        """Filter ``messages`` to this record type."""
        return messages.filter(col("kind") == self.name)


def kind(name: str, /, **fields: str | tuple) -> RecordType:
    """Define a record type from field names and their NumPy dtypes."""
    return RecordType(name, np.dtype(list(fields.items())))


def _build_message_batch(
    name: str, shard_ids, sender: int, payloads: pa.Array, amount: int | None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "kind": pa.repeat(name, len(payloads)),
            "shard": np.asarray(shard_ids, np.int64),
            "sender": np.full(len(payloads), sender, np.int64),
            "part": np.arange(len(payloads)),
            "records": payloads,
            "amount": pa.repeat(pa.scalar(amount, pa.int64()), len(payloads)),
        }
    )


def make_subtotal_message(name: str, amount: int) -> pa.RecordBatch:
    """Build a message with one shard's subtotal, to be aggregated by ``sum_subtotals``."""
    return _build_message_batch(name, [0], 0, pa.nulls(1, pa.binary()), int(amount))


def sum_subtotals(messages: DataFrame) -> Counter[str]:
    """Sum the subtotal messages by name."""
    sums = messages.filter("amount IS NOT NULL").groupBy("kind").sum("amount")
    return Counter(dict(sums.collect()))


def columns_to_messages(df: DataFrame) -> DataFrame:
    """Unpivot binary columns into messages to each row's ``shard``, with column names as kinds."""
    return df.unpivot("shard", None, "kind", "records").selectExpr(
        "kind",
        "shard",
        "shard AS sender",
        "0L AS part",
        "records",
        "bigint(NULL) AS amount",
    )


class Wave(NamedTuple):
    """A subset of the shards. Running waves in turn limits shuffle space to what one wave needs."""

    number: int
    waves: int

    @classmethod
    def all(cls, num_waves: int) -> list["Wave"]:
        """Return the waves that together cover every shard."""
        return [cls(number, num_waves) for number in range(num_waves)]

    def places(self, shard_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the ``shard_ids`` in this wave, for use inside a task."""
        return np.flatnonzero(shard_ids % self.waves == self.number)

    def of_table(self, messages: DataFrame) -> DataFrame:
        """Filter ``messages`` to the shards in this wave."""
        return messages.filter(pmod("shard", lit(self.waves)) == self.number)


class Inbox:
    """The messages received by one shard."""

    def __init__(self, table: pa.Table):
        self.shard: int = table["shard"][0].as_py()
        self._kinds = table["kind"]
        self._senders = table["sender"].to_numpy()
        self._parts = table["part"].to_numpy()
        payloads = table["records"]
        self._cells = (
            payloads.chunk(0) if payloads.num_chunks == 1 else payloads.combine_chunks()
        )

    def _places(self, record_type: RecordType) -> np.ndarray:
        indices = np.flatnonzero(pc.equal(self._kinds, record_type.name).to_numpy())
        return indices[np.lexsort((self._parts[indices], self._senders[indices]))]

    def read(self, record_type: RecordType) -> np.ndarray:
        """Return all records of a type, ordered by sender and then by send order."""
        return from_binary(
            self._cells.take(self._places(record_type)), record_type.dtype
        )

    def senders(self, record_type: RecordType) -> np.ndarray:
        """Return the sender of each record returned by ``read``."""
        indices = self._places(record_type)
        payload_sizes = pc.binary_length(self._cells)
        counts = payload_sizes.take(indices).to_numpy() // record_type.dtype.itemsize
        return np.repeat(self._senders[indices], counts)

    def replies(
        self, record_type: RecordType, request_shards: np.ndarray
    ) -> np.ndarray:
        """Return the reply to each record sent to ``request_shards``, in request order."""
        indices = np.empty(len(request_shards), np.int64)
        indices[np.argsort(request_shards, kind="stable")] = np.arange(
            len(request_shards)
        )
        return self.read(record_type).take(indices)


def deliver(
    handler: Callable[[Inbox], MessageBatches], num_shards: int, *message_dfs: DataFrame
) -> DataFrame:
    """Shuffle messages to their shards and return the messages ``handler`` emits for each shard."""
    return gather(
        lambda inbox: pa.Table.from_batches(handler(inbox)),
        MESSAGE_SCHEMA,
        num_shards,
        *message_dfs,
    )


def gather(
    handler: Callable[[Inbox], pa.Table],
    schema: str,
    num_shards: int,
    *message_dfs: DataFrame,
) -> DataFrame:
    """Shuffle messages to their shards and return the rows ``handler`` produces for each shard.

    Each task sorts all of its messages, so the task count scales with ``num_shards``, the number of
    shards that receive messages.
    """
    messages = reduce(DataFrame.union, message_dfs)
    num_tasks = -(-num_shards // SHARDS_PER_TASK)
    if num_tasks > get_task_count(messages.sparkSession):
        messages = messages.repartition(num_tasks, "shard")
    return messages.groupBy("shard").applyInArrow(
        lambda table: handler(Inbox(table)), schema
    )
