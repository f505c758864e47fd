"""Word shingle sets and the signatures used to find candidate pairs in a set similarity join.

The shingle space is hash-partitioned into segments, with more segments for larger size bands. If two sets
differ in at most d shingles and d + 1 units are allocated across the segments, some segment has fewer
differences than units. A segment with one unit therefore probes for sets with the same subset in that segment,
and one with two units also probes for those one deletion away (Deng, Li, Wen and Feng, "An Efficient Partition
Based Method for Exact Set Similarity Joins", 2015).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from civiclake.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    radix_argsort,
)
from civiclake.llm.texts import Spans, Texts, window_codes, window_hashes


class PackedSets(NamedTuple):
    """Sets stored as one flat array with offsets. Each set's members are sorted and distinct."""

    members: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


class Segments(NamedTuple):
    """Sets partitioned into segments, once per size band that could contain a match of equal or greater size.

    Per partitioning: its set index (`owners`), whether it is in the set's `own_band`, and its segment `offsets`.
    Per segment: the hash `sums` that identify its subset, and the `member_offsets` into `members`.
    """

    owners: np.ndarray
    own_band: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray
    member_offsets: np.ndarray
    members: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.member_offsets)

    def segment_owners(self) -> np.ndarray:
        return np.repeat(self.owners, np.diff(self.offsets))

    def subsets(self) -> np.ndarray:
        """Return the signature of each segment's subset."""
        return mix64(self.sums)

    def deletions(self) -> np.ndarray:
        """Return, for each member, the signature of its segment's subset with that member removed."""
        return mix64(np.repeat(self.sums, self.sizes()) - self.members)

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return inverted index keys and set indices. Subsets are keyed by signature, deletions by its bitwise complement."""
        set_indices = self.segment_owners()
        return np.append(self.subsets(), ~self.deletions()), np.append(
            set_indices, np.repeat(set_indices, self.sizes())
        )


class JaccardSimilarity(NamedTuple):
    """Two texts are similar if their sets of `width`-word shingles have a Jaccard index of at least `percent`.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than `width` words has
    a single shingle containing all of them. A text with no words has no shingles and never matches.
    """

    percent: int = 80
    width: int = 5

    def holds(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def max_distance(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of shingles by which a set can differ from a similar set."""
        return size * (100 - self.percent) // self.percent

    def max_distance_down(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of shingles by which a set can differ from a similar set of equal or smaller size."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def hashed_sets(self, texts: Texts) -> PackedSets:
        """Build shingle sets of 64-bit hashes, which are consistent across tasks."""
        batches = [
            self._sets(batch, Texts.hashes, window_hashes) for batch in texts.portions()
        ]
        members, sizes = zip(*((batch.members, batch.sizes) for batch in batches))
        return PackedSets(
            np.concatenate(members), lengths_to_offsets(np.concatenate(sizes))
        )

    def exact_sets(self, texts: Texts) -> PackedSets:
        """Build shingle sets of small, collision-free integer codes, which are comparable only within `texts`."""
        return self._sets(texts, Texts.codes, window_codes)

    def segments(self, sets: PackedSets) -> Segments:
        """Partition the output of `hashed_sets` into segments. Band b covers set sizes in (2^(b-1), 2^b]."""
        sizes = sets.sizes
        min_band, max_band = (
            np.frexp(size - 1)[1].astype(np.int64)
            for size in (sizes, 100 * sizes // self.percent)
        )
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_indices = np.repeat(np.arange(len(sizes)), band_counts)
        bands = concat_ranges(min_band, band_counts)
        # Use a third more segments than the pigeonhole principle requires, so the most common ones can be skipped.
        segment_counts = self.max_distance(1 << bands) * 4 // 3 + 1
        offsets, sizes = lengths_to_offsets(segment_counts), sizes[set_indices]
        members = sets.members[concat_ranges(sets.offsets[set_indices], sizes)]
        # Segments are hash ranges, so each segment's members are already contiguous.
        segment_ids = (members >> 33).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31
        member_offsets = lengths_to_offsets(
            np.bincount(
                segment_ids + np.repeat(offsets[:-1], sizes), minlength=offsets[-1]
            )
        )
        sums = np.diff(np.append(np.uint64(0), np.cumsum(members))[member_offsets])
        sums += mix64(
            concat_ranges(bands << 40, segment_counts).view(np.uint64) + GOLDEN_GAMMA
        )
        return Segments(
            set_indices,
            bands == min_band[set_indices],
            offsets,
            sums,
            member_offsets,
            members,
        )

    def allocate(
        self,
        segments: Segments,
        sizes: np.ndarray,
        first_costs: np.ndarray,
        second_costs: np.ndarray,
    ) -> np.ndarray:
        """Allocate 0, 1 or 2 units per segment, at the lowest cost that finds all similar sets of equal or smaller size.

        `first_costs` and `second_costs` give the cost of each segment's two units: the number of index entries read.
        """
        eligible = np.flatnonzero(
            np.repeat(segments.own_band, np.diff(segments.offsets))
        )
        costs = np.append(
            first_costs[eligible], np.maximum(first_costs, second_costs)[eligible]
        )
        units = np.tile(eligible, 2)[radix_argsort(np.minimum(costs, 0xFFFFFFFF))]
        set_indices = segments.segment_owners()
        units = units[radix_argsort(set_indices[units])]
        rank = concat_ranges(0, np.bincount(set_indices[units]))
        return np.bincount(
            units[rank <= self.max_distance_down(sizes)[set_indices[units]]],
            minlength=len(first_costs),
        )

    def _sets(
        self,
        texts: Texts,
        encode_words: Callable[[Texts, Spans], np.ndarray],
        encode_windows: Callable,
    ) -> PackedSets:
        texts = texts.lower()
        words = texts.words()
        counts = np.diff(words.offsets)
        values = encode_words(texts, words) + 1
        # Zero-pad between texts so that a short text still yields one full-width shingle.
        starts = words.offsets + np.arange(len(texts) + 1) * (self.width - 1)
        padded = np.zeros(starts[-1], values.dtype)
        padded[concat_ranges(starts[:-1], counts)] = values
        counts = np.where(counts > 0, np.maximum(counts - self.width + 1, 1), 0)
        shingles = encode_windows(padded, self.width)[
            concat_ranges(starts[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles) | run_start_mask(
            offsets_to_row_indices(offsets)
        )
        return PackedSets(shingles[is_first], lengths_to_offsets(is_first)[offsets])
