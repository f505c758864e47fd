"""Exact substring deduplication with suffix arrays (Lee et al., "Deduplicating Training Data Makes Language
Models Better", 2022).

A byte is removed if it lies in a window that also occurs in a document with a smaller ID. The corpus is partitioned
into blocks once. `passages` extracts candidate duplicates and routes identical windows to the same shard. Each
shard builds a suffix array, in which identical windows are adjacent, and emits the spans to remove from each block.
Hashes are used only for routing and pruning; every match is byte-exact.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.llm.arrays import (
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    pack_binary,
    row_sums,
    offsets_to_row_indices,
)
from civiclake.llm.census import block_count
from civiclake.llm.corpus import null_to_empty
from civiclake.llm.passages import (
    PASSAGE_SCHEMA,
    DocumentBlock,
    Stretches,
    build_anchor_aggregation,
    deduplicate_passages,
    trim_unique_windows,
)
from civiclake.llm.spill import SpillableArray, allocate_zeros
from civiclake.llm.suffix_array import iter_chunks, suffix_array
from civiclake.llm.texts import Spans, Texts
from civiclake.operators.joins import null_safe_join
from civiclake.session import materialize

_MIN_WINDOW = 16
# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 32
_REPEATS_SCHEMA = "block BIGINT, start BIGINT, end BIGINT"
_OCCURRENCE_DTYPE = np.dtype([(name, np.int64) for name in ("block", "end", "doc_id")])

_BlockFinalizer = Callable[[DocumentBlock, Spans], pa.Table]


class SubstringDedup(NamedTuple):
    """Removes every byte covered by a `window`-byte substring that also occurs in a document with a smaller ID.

    Matches never cross document boundaries and are evaluated against the original input. Duplicates within a
    document, or between rows with the same ID, are kept. Null text is treated as empty, and rows with a null ID
    are excluded from matching. Duplicate input rows each produce an output row, however many there are.

    The other settings affect only performance: `block_bytes` is the text size per block, `shard_bytes` the corpus
    size per shard, `memory_bytes` the spill threshold per array or queue, and `crowd` the document count at which
    an anchor is treated as a hot key.
    """

    window: int = 50
    block_bytes: int = 4 << 20
    shard_bytes: int = 24 << 20
    memory_bytes: int = 24 << 20
    crowd: int = 256

    def spans(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_bytes`, the maximal `removed` byte spans and the `kept` bytes for each input row."""

        def build_span_table(block: DocumentBlock, removed: Spans) -> pa.Table:
            text_starts = block.texts.offsets[offsets_to_row_indices(removed.offsets)]
            spans = pa.StructArray.from_arrays(
                [removed.starts - text_starts, removed.ends - text_starts],
                ["start", "end"],
            )
            columns = [
                np.diff(block.texts.offsets),
                to_list_array(spans, removed.offsets),
                _remove_spans(block.texts, removed),
            ]
            return pa.table(
                [block.rows["doc_id"], *columns],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

        schema = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
        return self._apply(
            documents.select("doc_id", "text"),
            build_span_table,
            StructType.fromDDL(schema),
        )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate substrings from `text`, preserving all rows and columns. Null text stays null.

        Partially matched characters are removed entirely, so the text remains valid UTF-8.
        """

        def rewrite_text(block: DocumentBlock, removed: Spans) -> pa.Table:
            deduplicated = _remove_spans(
                block.texts, _align_to_char_boundaries(block.texts, removed)
            ).to_pylist()
            is_null = block.rows["text"].is_null().to_numpy()
            texts = pa.array(
                [text.decode(errors="replace") for text in deduplicated],
                pa.string(),
                mask=is_null,
            )
            return block.rows.set_column(
                block.rows.column_names.index("text"), "text", texts
            ).select(aliases)

        aliases = [
            name if name in ("doc_id", "text") else f"_{i}"
            for i, name in enumerate(documents.columns)
        ]
        renamed = documents.toDF(*aliases)
        return self._apply(renamed, rewrite_text, renamed.schema).toDF(
            *documents.columns
        )

    def _apply(
        self, documents: DataFrame, finalize: _BlockFinalizer, schema: StructType
    ) -> DataFrame:
        """Run the deduplication, avoiding skew from heavily duplicated rows.

        Rows with the same ID and text hash to the same block, so only one representative of each large group is
        processed, and its result is joined back to the whole group.
        """
        if self.window < _MIN_WINDOW:
            raise ValueError(f"the window must have at least {_MIN_WINDOW} bytes")
        row_hash = F.xxhash64("doc_id", "text")
        row_bytes = F.octet_length(null_to_empty("text")) + _ROW_BYTES
        is_skewed = F.sum(row_bytes) - F.max(row_bytes) > self.block_bytes // 4
        sizes = documents.groupBy(row_hash.alias("hash")).agg(
            is_skewed.alias("is_mass"),
            F.when(is_skewed, F.max(row_bytes))
            .otherwise(F.sum(row_bytes))
            .alias("n_bytes"),
        )
        total_bytes, has_skew = sizes.agg(
            F.sum("n_bytes"), F.bool_or("is_mass")
        ).first()
        if not has_skew:
            return self._in_blocks(documents, total_bytes, finalize, schema)

        def finalize_with_skew_key(block: DocumentBlock, removed: Spans) -> pa.Table:
            return finalize(block, removed).append_column("mass", block.rows["mass"])

        skewed_hashes = materialize(sizes.where("is_mass").select("hash"))
        join_condition = row_hash == F.col("hash")
        skewed_rows = documents.join(skewed_hashes, join_condition, "left_semi")
        skewed_rows = skewed_rows.withColumn(
            "mass", F.concat_ws(" ", "doc_id", F.sha2("text", 256))
        )
        representatives = materialize(skewed_rows.dropDuplicates(["mass"]))
        reduced_input = documents.join(
            skewed_hashes, join_condition, "left_anti"
        ).unionByName(representatives, allowMissingColumns=True)
        keyed_schema = StructType([*schema]).add("mass", "string")
        results = materialize(
            self._in_blocks(
                reduced_input, total_bytes, finalize_with_skew_key, keyed_schema
            )
        )

        passthrough_cols = documents.drop("doc_id", "text").columns
        representative_results = materialize(
            results.where("mass IS NOT NULL").drop(*passthrough_cols)
        )
        skewed_results = null_safe_join(
            skewed_rows.select("mass", *passthrough_cols),
            representative_results,
            ["mass"],
        )
        return results.where("mass IS NULL").unionByName(skewed_results).drop("mass")

    def _in_blocks(
        self,
        documents: DataFrame,
        total_bytes: int | None,
        finalize: _BlockFinalizer,
        schema: StructType,
    ) -> DataFrame:
        """Build one query whose four passes over the blocks reuse a single shuffle of the text."""
        spark = documents.sparkSession
        arrow_schema = to_arrow_schema(schema)
        window = self.window
        hot_threshold = self.crowd
        search = _SuffixSearch(self.window, self.memory_bytes)
        num_blocks = block_count(spark, total_bytes, self.block_bytes)
        anchor_agg = build_anchor_aggregation("anchors", num_blocks // 2 + 1)
        window_agg = build_anchor_aggregation("windows", num_blocks // 2 + 1)

        def split_by_frequency(
            rows: pa.Table, stats: pa.Table
        ) -> tuple[DocumentBlock, Stretches, np.ndarray, Stretches]:
            """Return the block, its shared cold spans, their shard keys and the individual windows of its hot spans."""
            block = DocumentBlock(rows, window)
            anchor_spans = block.stretches()
            is_shared, totals = anchor_agg.look_up(stats, anchor_spans.anchors)
            is_hot = totals["holders"] >= hot_threshold
            is_cold = is_shared & ~is_hot
            return (
                block,
                anchor_spans.at(is_cold),
                totals["home"][is_cold],
                block.single_windows(anchor_spans.at(is_hot)),
            )

        def emit_anchor_stats(rows: pa.Table) -> pa.Table:
            block = DocumentBlock(rows, window)
            return block.report(anchor_agg, block.stretches())

        def emit_window_stats(rows: pa.Table, stats: pa.Table) -> pa.Table:
            block, _, _, hot_windows = split_by_frequency(rows, stats)
            return block.report(window_agg, hot_windows)

        def extract_passages(rows: pa.Table, stats: pa.Table) -> pa.Table:
            block, cold_spans, shard_keys, hot_windows = split_by_frequency(rows, stats)
            is_shared, totals = window_agg.look_up(stats, hot_windows.anchors)
            hot_passages = block.passages(
                hot_windows.at(is_shared), totals["home"][is_shared], single=True
            )
            return pa.concat_tables(
                [block.passages(cold_spans, shard_keys), hot_passages]
            )

        def apply_removals(rows: pa.Table, duplicate_spans: pa.Table) -> pa.Table:
            block = DocumentBlock(rows, window)
            removed = _merge_spans(
                block.texts,
                duplicate_spans["start"].to_numpy(),
                duplicate_spans["end"].to_numpy(),
            )
            return finalize(block, removed).cast(arrow_schema)

        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        blocks = documents.withColumns(
            {"doc_id": F.col("doc_id").cast("long"), "block": block_id}
        ).groupBy("block")

        def cogroup_blocks(
            other: DataFrame, func: Callable, output_schema: StructType | str
        ) -> DataFrame:
            return blocks.cogroup(other.groupBy("block")).applyInArrow(
                func, output_schema
            )

        shared_anchors = anchor_agg.answers(
            blocks.applyInArrow(emit_anchor_stats, anchor_agg.schema)
        )
        shared_windows = window_agg.answers(
            cogroup_blocks(shared_anchors, emit_window_stats, window_agg.schema)
        )
        passages = cogroup_blocks(
            shared_anchors.union(shared_windows), extract_passages, PASSAGE_SCHEMA
        )
        shards = passages.repartition(
            block_count(spark, total_bytes, self.shard_bytes), "home"
        )
        duplicate_spans = shards.sortWithinPartitions("home").mapInArrow(
            search.repeats_in_shard, _REPEATS_SCHEMA
        )
        return cogroup_blocks(duplicate_spans, apply_removals, schema)


class _SuffixSearch(NamedTuple):
    """Searches one shard's passages for the duplicate spans to remove from each block."""

    window: int
    memory_bytes: int

    def repeats_in_shard(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        data, passage_ends, occurrences = (
            SpillableArray(dtype, self.memory_bytes)
            for dtype in (np.uint8, np.int64, _OCCURRENCE_DTYPE)
        )
        total_bytes = 0
        for batch in batches:
            passages = deduplicate_passages(
                trim_unique_windows(pa.table(batch).drop_null(), self.window)
            )
            for rows in (pa.table(batch), passages):
                yield from rows.select(["block", "start", "end"]).filter(
                    rows["passage"].is_null()
                ).to_batches()
            # Randomize the order: consecutive similar passages form periodic text, which slows induced sorting to
            # one suffix at a time.
            passages = passages.take(
                np.random.default_rng(0).permutation(len(passages))
            ).drop_null()
            texts = Texts.of(passages["passage"])
            data.append(texts.data)
            passage_ends.append(total_bytes + texts.offsets[1:])
            occurrences.append(
                np.rec.fromarrays(
                    [passages[name] for name in _OCCURRENCE_DTYPE.names],
                    _OCCURRENCE_DTYPE,
                )
            )
            total_bytes += len(texts.data)
        passage_ends = passage_ends.finish()
        occurrences = occurrences.finish()
        is_duplicate = self._repeated_windows(
            data.finish(), passage_ends, occurrences["doc_id"]
        )
        for chunk in iter_chunks(total_bytes):
            window_starts = np.flatnonzero(is_duplicate[chunk]) + chunk.start
            starts, ends = merge_spans(window_starts, window_starts + 1)
            passage_idx = np.searchsorted(passage_ends, starts, side="right")
            shift = occurrences["end"][passage_idx] - passage_ends[passage_idx]
            columns = [
                occurrences["block"][passage_idx],
                starts + shift,
                ends + shift + self.window - 1,
            ]
            yield pa.record_batch(columns, ["block", "start", "end"])

    def _repeated_windows(
        self, data: np.ndarray, passage_ends: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the byte offsets whose window also occurs in a passage with a smaller document ID."""
        suffixes, lcp = suffix_array(data, self.window, self.memory_bytes)

        def iter_matching_windows() -> (
            Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
        ):
            """Yield groups, positions and document IDs of suffixes sharing a full in-passage window with a neighbour."""
            group_offset = 0
            for chunk in iter_chunks(len(suffixes)):
                is_group_start = np.append(
                    lcp[chunk.start : chunk.stop + 1] < self.window, True
                )[: chunk.stop - chunk.start + 1]
                has_match = ~(is_group_start[:-1] & is_group_start[1:])
                groups = (
                    group_offset + np.cumsum(is_group_start[:-1] & has_match) - 1
                )[has_match]
                group_offset += np.count_nonzero(is_group_start[:-1] & has_match)
                positions = suffixes[chunk][has_match].astype(np.int64)
                passage_idx = np.searchsorted(passage_ends, positions, side="right")
                in_bounds = positions + self.window <= passage_ends[passage_idx]
                yield groups[in_bounds], positions[in_bounds], doc_ids[
                    passage_idx[in_bounds]
                ]

        min_doc_ids = allocate_zeros(len(data) // 2, np.int64, self.memory_bytes)
        min_doc_ids[:] = np.iinfo(np.int64).max
        for groups, _, window_doc_ids in iter_matching_windows():
            np.minimum.at(min_doc_ids, groups, window_doc_ids)
        is_duplicate = allocate_zeros(len(data), bool, self.memory_bytes)
        for groups, positions, window_doc_ids in iter_matching_windows():
            is_duplicate[positions] = window_doc_ids > min_doc_ids[groups]
        return is_duplicate


def _merge_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans without crossing document boundaries."""
    rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    starts, ends = merge_spans(starts + rows, ends + rows)
    offsets = np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
    rows = offsets_to_row_indices(offsets)
    return Spans(starts - rows, ends - rows, offsets)


def _align_to_char_boundaries(texts: Texts, spans: Spans) -> Spans:
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    starts, ends = spans.starts, spans.ends
    while is_continuation[starts].any() or is_continuation[ends].any():
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return _merge_spans(texts, starts, ends)


def _remove_spans(texts: Texts, spans: Spans) -> pa.Array:
    deltas = np.zeros(len(texts.data) + 1, np.int8)
    deltas[spans.starts] += 1
    deltas[spans.ends] -= 1
    lengths = np.diff(texts.offsets) - row_sums(
        spans.ends - spans.starts, spans.offsets
    )
    return pack_binary(
        texts.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0],
        lengths_to_offsets(lengths),
    )
