"""Extract candidate duplicate passages from a block of documents, keyed so that matches reach the same shard.

Every window has an anchor: the minimum hash of its fixed-length substrings (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Equal windows have equal anchors, so a window whose anchor appears in no other document is
unique, and the rest can be shuffled on one partition key (`home`) per anchor. The key is derived from one of the
anchor's documents, so adjacent anchors usually share it and their windows are shuffled as a single passage.

An anchor found in very many documents would skew its partition with all their different contexts. Its windows
are recounted individually, each with its own hash as the anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from civiclake.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    merge_spans,
    mix64,
    nullify_where,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    radix_argsort,
)
from civiclake.llm.census import KeyAggregation, Aggregator
from civiclake.llm.suffix_array import iter_chunks
from civiclake.llm.texts import Texts

# Each row covers bytes `start .. end - 1` of a block. A null `passage` marks them as a confirmed duplicate.
PASSAGE_SCHEMA = (
    "home BIGINT, block BIGINT, start BIGINT, end BIGINT, doc_id BIGINT, passage BINARY"
)

# Number of candidate substrings for each window's anchor, which yields one anchor per 12 bytes.
_ANCHOR_CHOICES = 23
# Passages are also split at content-defined boundaries, so near duplicates produce identical interior chunks.
_MEAN_PASSAGE_WINDOWS = 256
_MAX_PASSAGE_WINDOWS = 1024
# Only periodic text keeps the same anchor for longer than this. Split at this length, its chunks are mostly identical.
_MAX_PERIODIC_WINDOWS = 48


def build_anchor_aggregation(name: str, num_buckets: int) -> KeyAggregation:
    """Build an aggregation that counts the documents per anchor and picks one of them as its partition key."""
    aggregators = {
        "holders": Aggregator(np.add, np.uint16),
        "home": Aggregator(np.minimum, np.uint32),
    }
    return KeyAggregation(
        name, num_buckets, aggregators, lambda totals: totals["holders"] > 1
    )


class Stretches(NamedTuple):
    """Runs of consecutive windows: those starting at `starts[i] .. ends[i] - 1` share `anchors[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def at(self, index: np.ndarray) -> "Stretches":
        return Stretches(*(column[index] for column in self))


class DocumentBlock:
    """The rows (block, doc_id, text, ...) of one block, sorted so that byte positions are the same in every pass."""

    def __init__(self, rows: pa.Table, window: int):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = Texts.of(self.rows["text"])
        self._ids = self.rows["doc_id"].drop_null().to_numpy()
        self._window = window
        self._choices = min(_ANCHOR_CHOICES, window // 2)

    def stretches(self) -> Stretches:
        """Return all windows of documents with a non-null id, grouped into runs that share an anchor."""
        offsets = self.texts.offsets[: len(self._ids) + 1]
        octets = self.texts.octets()
        num_windows = max(0, offsets[-1] - self._window + 1)
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[offsets] = is_boundary[
            np.maximum(offsets[1:] - self._window + 1, offsets[:-1])
        ] = True
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for chunk in iter_chunks(num_windows):
            min_hashes = self._anchors(
                octets[chunk.start : chunk.stop + self._window - 8]
            )
            run_starts = np.flatnonzero(run_start_mask(min_hashes) | is_boundary[chunk])
            starts.append(run_starts + chunk.start)
            anchors.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        runs = Stretches(
            starts, np.append(starts, num_windows)[1:], np.concatenate(anchors)
        )
        return runs.at(starts + self._window <= offsets[self.row_at(starts) + 1])

    def single_windows(self, runs: Stretches) -> Stretches:
        """Expand `runs` into individual windows, each anchored by the hash of all its bytes."""
        starts = concat_ranges(runs.starts, runs.ends - runs.starts)
        octets = self.texts.octets()
        hashes = np.zeros(len(starts), np.uint64)
        for offset in _uint64_read_offsets(self._window):
            hashes = mix64(hashes + octets[starts + offset])
        return Stretches(starts, starts + 1, hashes)

    def report(self, census: KeyAggregation, runs: Stretches) -> pa.Table:
        """Report this block's (anchor, document) pairs to an aggregation from `build_anchor_aggregation`."""
        order = radix_argsort(runs.anchors.astype(np.uint32))
        anchors = runs.anchors[order]
        row_indices = self.row_at(runs.starts)[order]
        is_first = run_start_mask(anchors) | run_start_mask(row_indices)
        partition_keys = mix64(self._ids.view(np.uint64) + GOLDEN_GAMMA).astype(
            np.uint32
        )
        return census.report(
            self.number,
            anchors[is_first],
            holders=1,
            home=partition_keys[row_indices[is_first]],
        )

    def passages(
        self, runs: Stretches, partition_keys: np.ndarray, single: bool = False
    ) -> pa.Table:
        """Merge adjacent runs (or `single` windows) with the same partition key into `PASSAGE_SCHEMA` rows."""
        runs_per_passage = (
            _MEAN_PASSAGE_WINDOWS
            if single
            else 2 * _MEAN_PASSAGE_WINDOWS // (self._choices + 1)
        )
        is_start = run_start_mask(partition_keys) | (
            run_start_mask(runs.anchors) & (runs.anchors % runs_per_passage == 0)
        )
        is_periodic = runs.ends - runs.starts > _MAX_PERIODIC_WINDOWS
        is_start[1:] |= (
            (runs.starts[1:] != runs.ends[:-1]) | is_periodic[1:] | is_periodic[:-1]
        )
        starts, ends = runs.starts[is_start], runs.ends[np.roll(is_start, -1)]
        max_windows = np.where(
            is_periodic[is_start], _MAX_PERIODIC_WINDOWS, _MAX_PASSAGE_WINDOWS
        )
        chunk_counts = (ends - starts - 1) // max_windows + 1
        starts, ends, max_windows = (
            np.repeat(column, chunk_counts) for column in (starts, ends, max_windows)
        )
        starts += concat_ranges(0, chunk_counts) * max_windows
        ends = np.minimum(ends, starts + max_windows) + self._window - 1
        columns = {
            "home": np.repeat(partition_keys[is_start], chunk_counts).astype(np.int64),
            "block": np.full(len(starts), self.number),
            "start": starts,
            "end": ends,
            "doc_id": self._ids[self.row_at(starts)],
            "passage": _extract_substrings(self.texts, starts, ends),
        }
        return deduplicate_passages(pa.table(columns))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, side="right") - 1

    def _anchors(self, octets: np.ndarray) -> np.ndarray:
        min_hashes = _string_hashes(octets, self._window - self._choices + 1)
        covered = 1
        while step := min(covered, self._choices - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return min_hashes


def trim_unique_windows(passages: pa.Table, window: int) -> pa.Table:
    """Drop windows that occur only once in a batch of `PASSAGE_SCHEMA` rows sorted by partition key (`home`).

    The first and last keys may have more passages in other batches, so their passages are not trimmed.
    """
    texts = Texts.of(passages["passage"])
    keys = passages["home"].to_numpy()
    counts = np.diff(texts.offsets) - window + 1
    window_starts = concat_ranges(texts.offsets[:-1], counts)
    codes = (
        pa.array(_string_hashes(texts.octets(), window)[window_starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    window_starts = window_starts[
        (np.bincount(codes)[codes] > 1)
        | np.repeat((keys == keys[:1]) | (keys == keys[-1:]), counts)
    ]
    starts, ends = merge_spans(window_starts, window_starts + 1)
    row_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
    ends = ends + window - 1
    shifts = (passages["start"].to_numpy() - texts.offsets[:-1])[row_indices]
    return _replace_columns(
        passages.take(row_indices),
        start=starts + shifts,
        end=ends + shifts,
        passage=_extract_substrings(texts, starts, ends),
    )


def deduplicate_passages(passages: pa.Table) -> pa.Table:
    """Pre-aggregate `PASSAGE_SCHEMA` rows: mark a passage as a duplicate if a lower `doc_id` has an identical one."""
    codes = (
        passages["passage"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    doc_ids = passages["doc_id"].to_numpy()
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    # Confirmed duplicates only pass through a shard, so any partition key works.
    partition_keys = np.where(is_duplicate, passages["start"], passages["home"])
    return _replace_columns(
        passages,
        home=partition_keys,
        passage=nullify_where(passages["passage"], is_duplicate),
    )


def _replace_columns(table: pa.Table, **columns) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )


def _extract_substrings(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    substrings = [
        texts.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pack_binary(
        np.concatenate([texts.data[:0], *substrings]), lengths_to_offsets(ends - starts)
    ).cast(pa.binary())


def _string_hashes(octets: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes."""
    octets, (last_offset, *other_offsets) = (
        mix64(octets.copy()),
        _uint64_read_offsets(length)[::-1],
    )
    hashes = octets[last_offset:].copy()
    for offset in other_offsets:
        hashes *= GOLDEN_GAMMA
        hashes += octets[offset : offset + len(hashes)]
    return hashes


def _uint64_read_offsets(length: int) -> list[int]:
    """Return the start offsets of the eight-byte reads that cover `length` bytes."""
    return [*range(0, length - 8, 8), length - 8]
