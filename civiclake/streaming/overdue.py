"""Streaming job that tracks requests that missed their due date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civiclake.functions.days import NO_DAYS, DaySet
from civiclake.functions.wallclock import epoch_micros
from civiclake.operators.merge import stage_merge
from civiclake.session import briefly_materialized
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming.batches import MicroBatch, start_stream


def maintain_overdue(warehouse: Warehouse, bronze: DataFrame) -> StreamingQuery:
    """Maintain `overdue`: the 'open' or 'closed_late' requests that were due before the current event time.

    Event time is the latest creation time seen. Each request uses its latest due date and earliest closed date,
    so a later row can remove it from the table. `deadlines` stores both, partitioned by due day, so a batch
    only recomputes the partitions affected by its requests or by the advance in event time.
    """
    requests_df = (
        bronze.filter("unique_key IS NOT NULL")
        .groupBy("unique_key")
        .agg(
            F.max("due_date").alias("due_date"),
            F.min("closed_date").alias("first_closed"),
            F.max(epoch_micros("created_date")).alias("created"),
        )
    )
    return start_stream(requests_df, warehouse, "overdue", _upsert_overdue_batch)


def _upsert_overdue_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Upsert the changed requests and recompute the affected `overdue` partitions. This is idempotent."""
    deadlines = warehouse.deadlines
    overdue = warehouse.overdue
    prev_ts = overdue.marks.get("clock")
    with briefly_materialized(batch.rows, warehouse.spark) as updates_df:
        (event_ts,) = updates_df.agg(
            F.greatest(F.max("created"), F.lit(prev_ts))
        ).first()
        txn = stage_merge(
            deadlines,
            updates_df.filter("due_date IS NOT NULL").drop("created"),
            "unique_key",
        )
    if event_ts is not None:
        elapsed_days = (
            NO_DAYS
            if event_ts == prev_ts
            else DaySet.between(_day(prev_ts), _day(event_ts))
        )
        overdue_df = (
            txn.after(elapsed_days | txn.days)
            .filter(epoch_micros("due_date") < event_ts)
            .filter("first_closed IS NULL OR first_closed > due_date")
            .selectExpr("*", "if(first_closed IS NULL, 'open', 'closed_late') AS state")
        )
        overdue.replace(overdue_df, elapsed_days | txn.days, {"clock": event_ts})
    txn.commit()


def _day(micros: int | None) -> date | None:
    return None if micros is None else date(1970, 1, 1) + timedelta(microseconds=micros)
