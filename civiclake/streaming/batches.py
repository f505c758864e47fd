"""Helpers for starting streams that write each micro-batch to tables exactly once.

On restart, Spark replays the last uncommitted batch. Tables record each batch ID in the same commit
as its rows, so handlers can detect and skip batches that are already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civiclake.session import default_setting
from civiclake.sources.tables import DayPartitionedTable
from civiclake.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> dict[str, int]:
        """The progress marker that records this batch as committed."""
        return {self.stream_id: self.number}

    def is_in(self, table: DayPartitionedTable) -> bool:
        """Return whether this batch is already committed to `table`."""
        return table.marks.get(self.stream_id, -1) >= self.number

    def append_once(self, table: DayPartitionedTable, df: DataFrame) -> None:
        """Append `df` idempotently, skipping the write if this batch is already committed to `table`."""
        if not self.is_in(table):
            table.append(df, self.marks)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[Warehouse, MicroBatch], None],
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to `handler`, resuming from the checkpoint for `name`.

    The query stops after processing all available data. Restart it with a new `stream_df` to pick up later commits.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(warehouse, MicroBatch(batch_df, f"{name} {query_id}", batch_id))

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (warehouse.root / "streams" / name).uri)
        .trigger(availableNow=True)
        .foreachBatch(handle_batch)
    )
    # Late data is never dropped, so state grows without bound and must be stored off-heap.
    with default_setting(
        stream_df.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        return writer.start()
