"""Streaming counts of distinct requests per hour, borough and agency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civiclake.functions.days import DaySet, collect_distinct_days
from civiclake.functions.wallclock import truncate_to_hour
from civiclake.layers.silver import HAS_KEY_AND_CREATED_DATE
from civiclake.operators.tally import sum_by_key
from civiclake.session import briefly_materialized
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming.batches import MicroBatch, start_stream

_GROUP_KEYS = ("hour_start", "borough", "agency")


def maintain_hourly_volume(warehouse: Warehouse, bronze: DataFrame) -> StreamingQuery:
    """Maintain exact counts in `hourly_volume` despite duplicate and late-arriving rows.

    The state tracks the first and last batch time for each request in each group, and a request is counted only
    when the two are equal. Deduplication uses an aggregation because `dropDuplicates` would shuffle all
    duplicates of a row to a single task.
    """
    events_df = bronze.filter(HAS_KEY_AND_CREATED_DATE).withColumns(
        {
            "hour_start": truncate_to_hour("created_date"),
            "batch_time": F.current_timestamp(),
        }
    )
    deduped_df = events_df.groupBy(*_GROUP_KEYS, "unique_key").agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return start_stream(deduped_df, warehouse, "hourly_volume", _update_hourly_volume)


def _update_hourly_volume(warehouse: Warehouse, batch: MicroBatch) -> None:
    table = warehouse.hourly_volume
    new_counts_df = sum_by_key(
        _GROUP_KEYS,
        batch.rows.filter("is_new").selectExpr(*_GROUP_KEYS, "1 AS requests"),
    )
    # Even a replayed batch must be evaluated, because that is what commits its state.
    with briefly_materialized(new_counts_df, warehouse.spark) as increments_df:
        if not batch.is_in(table):
            days = DaySet.of(collect_distinct_days(increments_df, "hour_start"))
            table.replace(
                sum_by_key(_GROUP_KEYS, table.read(days), increments_df),
                days,
                batch.marks,
            )
