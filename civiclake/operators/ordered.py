"""Window calculations over groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions.wallclock import DAY, HOUR, epoch_micros
from civiclake.session import get_shuffle_partitions


class RunningAggregate(NamedTuple):
    """`F.sum`, `F.min` or `F.max` of `value` over a group's preceding rows, or its following rows if `later` is set."""

    aggregate: Callable[[str], Column]
    value: Column
    later: bool = False


def time_block(spark: SparkSession, time_column: str) -> Column:
    """Bucket a wall-clock timestamp into a block for `with_running_aggregates`.

    Blocks span at most an hour, less on larger clusters, so even one day of one key has a block per shuffle partition.
    """
    return F.floor(
        epoch_micros(time_column) / min(HOUR, DAY // get_shuffle_partitions(spark))
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates that exclude the current row; they are null when the window frame is empty.

    `block` splits each group into contiguous ranges of the sort order, e.g. with `time_block`. Blocks are
    scanned in parallel, each seeded with one extra row that carries over the totals of the other blocks.
    """
    values = {name: spec.value for name, spec in aggregates.items()}
    rows = rows.withColumns({**values, "_block": block, "_is_data": F.lit(True)})
    block_totals_df = rows.groupBy(*keys, "_block").agg(
        *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
    )
    carryover_df = _scan(block_totals_df, keys, [], ["_block"], aggregates)
    carryover_df = carryover_df.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in aggregates)
    ).withColumn("_is_data", F.lit(False))
    combined_df = rows.unionByName(carryover_df, allowMissingColumns=True)
    return (
        _scan(combined_df, [*keys, "_block"], ["_is_data"], order, aggregates)
        .filter("_is_data")
        .drop("_block", "_is_data")
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_prefix: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_window(descending: bool):
        direction = F.desc if descending else F.asc
        window = Window.partitionBy(*keys).orderBy(
            *order_prefix, *map(direction, order)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    return rows.withColumns(
        {
            name: spec.aggregate(name).over(build_window(spec.later))
            for name, spec in aggregates.items()
        }
    )
