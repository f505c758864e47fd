"""Corpus-wide aggregation over hash keys too numerous to shuffle as one row per key.

Texts are partitioned into numbered blocks. Each block pre-aggregates its keys, so even a hot key contributes
at most one entry per block. A key's high bits select a bucket and only its low 32 bits are shuffled, packed
into one binary value per block and bucket. Each bucket merges the partial aggregates and sends the results
back to the blocks, but only for the few keys that pass a filter.

Two keys in a bucket can collide and are then aggregated as one. Use the results for pruning or routing,
never as proof of a match.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from civiclake.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    pack_binary,
    radix_argsort,
    unpack_binary,
)

MeasureValues = Mapping[str, np.ndarray]


def block_count(spark: SparkSession, total_bytes: int | None, block_bytes: int) -> int:
    """Return the number of blocks needed to bound the block size and use every core."""
    return max(
        (total_bytes or 0) // block_bytes + 1, spark.sparkContext.defaultParallelism
    )


class Aggregator(NamedTuple):
    """A measure's reduce function (`np.add`, `np.minimum` or `np.maximum`). Sums saturate at the dtype's maximum."""

    total: np.ufunc
    dtype: type


class KeyAggregation(NamedTuple):
    """Two-phase aggregation by key. `matters` maps per-measure totals to a mask of the keys to return to blocks."""

    name: str
    buckets: int
    measures: Mapping[str, Aggregator]
    matters: Callable[[MeasureValues], np.ndarray]

    @property
    def schema(self) -> str:
        """The DDL schema shared by partial and final aggregates."""
        binary_fields = ", ".join(f"{name} BINARY" for name in ["tags", *self.measures])
        return f"census STRING, block BIGINT, bucket BIGINT, {binary_fields}"

    def report(
        self, block: int, hashes: np.ndarray, **values: np.ndarray | int
    ) -> pa.Table:
        """Compute a block's partial aggregates from its `hashes` and each measure's value per hash."""
        keys = self._keys(hashes)
        order = radix_argsort(keys.astype(np.uint32))
        order = order[radix_argsort(keys[order] >> 32)]
        group_starts = np.flatnonzero(run_start_mask(keys[order]))
        totals = self._totals(values, order, group_starts)
        keys = keys[order[group_starts]]
        bucket_starts = np.flatnonzero(run_start_mask(keys >> 32))
        columns = {"tags": keys.astype(np.uint32), **totals}
        return self._table(
            np.full(len(bucket_starts), block),
            keys[bucket_starts] >> 32,
            columns,
            np.append(bucket_starts, len(keys)),
        )

    def answers(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates and return, per `block`, the global totals of its keys that pass `matters`."""

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            tags, offsets = unpack_binary(bucket["tags"], np.uint32)
            order = radix_argsort(tags)
            is_group_start = run_start_mask(tags[order])
            totals = self._totals(
                self._values(bucket), order, np.flatnonzero(is_group_start)
            )
            group_ids = np.empty(len(tags), np.int64)
            group_ids[order] = np.cumsum(is_group_start) - 1
            mask = self.matters(totals)[group_ids]
            columns = {
                "tags": tags[mask],
                **{name: total[group_ids[mask]] for name, total in totals.items()},
            }
            offsets = lengths_to_offsets(mask)[offsets]
            return self._table(
                bucket["block"], bucket["bucket"], columns, offsets
            ).filter(np.diff(offsets) > 0)

        # Repartition here so that all later passes over the blocks reuse the same shuffle.
        return (
            partials_df.groupBy("bucket")
            .applyInArrow(aggregate_bucket, self.schema)
            .repartition("block")
        )

    def look_up(
        self, aggregates: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, MeasureValues]:
        """Return a mask of the block's `hashes` found in `aggregates`, and their totals (0 if not found)."""
        aggregates = aggregates.filter(pc.equal(aggregates["census"], self.name))
        tags, offsets = unpack_binary(aggregates["tags"], np.uint32)
        keys = np.repeat(aggregates["bucket"].to_numpy(), np.diff(offsets)) << 32 | tags
        indices = pc.index_in(self._keys(hashes), pa.array(keys))
        found = indices.is_valid().to_numpy(False)
        indices = indices.drop_null().to_numpy()
        totals = {
            name: np.zeros(len(hashes), measure.dtype)
            for name, measure in self.measures.items()
        }
        for name, values in self._values(aggregates).items():
            totals[name][found] = values[indices]
        return found, totals

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % np.uint64(self.buckets << 32)).view(np.int64)

    def _values(self, table: pa.Table) -> MeasureValues:
        return {
            name: unpack_binary(table[name], measure.dtype)[0]
            for name, measure in self.measures.items()
        }

    def _totals(
        self, values: MeasureValues, order: np.ndarray, group_starts: np.ndarray
    ) -> MeasureValues:
        totals = {}
        for name, (ufunc, dtype) in self.measures.items():
            unclipped = ufunc.reduceat(
                np.broadcast_to(values[name], len(order))[order],
                group_starts,
                dtype=np.int64,
            )
            totals[name] = unclipped.clip(max=np.iinfo(dtype).max).astype(dtype)
        return totals

    def _table(
        self, blocks, buckets, columns: MeasureValues, offsets: np.ndarray
    ) -> pa.Table:
        packed = {
            name: pack_binary(values, offsets).cast(pa.binary())
            for name, values in columns.items()
        }
        return pa.table(
            {
                "census": pa.repeat(self.name, len(blocks)),
                "block": blocks,
                "bucket": buckets,
                **packed,
            }
        )
