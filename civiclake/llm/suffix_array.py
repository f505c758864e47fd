"""Build suffix and longest common prefix (LCP) arrays by induced sorting with disk-backed priority queues.

The seeds are the leftmost S-type (LMS) suffixes. Once they are sorted, an ascending scan induces the L-type
suffixes and a descending scan induces the S-type suffixes. The LMS suffixes are sorted by running the same
two scans on the LMS substrings, then recursively sorting the reduced text of their ranks
(Nong, Zhang and Chan, 2009). As in Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in
External Memory" (2013), each scan uses a priority queue: popping a suffix pushes the suffix that starts
one position earlier, together with its LCP.

Entries are popped in batches, limited so that no induced entry sorts before one in the batch. Text-sized
arrays spill to disk above the memory budget and are processed in chunks; symbols are read from the mapped text.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from civiclake.llm.arrays import run_start_mask
from civiclake.llm.spill import SpillingQueue, SpillableArray, allocate_zeros

# A queue payload packs the suffix position in the high bits and the LCP in this many low bits.
_PREFIX_BITS = 15
_COMPARE_BATCH_SIZE = 16
_INFINITY = 1 << 62
_CHUNK = 1 << 16


def suffix_array(
    data: np.ndarray, depth: int, memory_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the bytes in `data` and the LCP of each suffix with its predecessor.

    LCP values are capped at `depth`. No single array or queue uses more than `memory_bytes` of memory.
    """
    if len(data) >= 1 << 32 or not 0 < depth < 1 << _PREFIX_BITS:
        raise ValueError(
            "the text must be shorter than 4 GiB, and the depth between 1 and 32,767"
        )
    if not len(data):
        return np.empty(0, np.uint32), np.empty(0, np.uint16)
    text = _Text(len(data), np.uint8, memory_bytes)
    text.symbols[:] = data
    return text.sorted_suffixes(depth)


def iter_chunks(size: int, start: int = 0) -> Iterator[slice]:
    """Yield slices of at most `_CHUNK` elements that cover `start .. size - 1`."""
    return (
        slice(offset, min(offset + _CHUNK, size))
        for offset in range(start, size, _CHUNK)
    )


class _Text:
    """The input text for one recursion level."""

    def __init__(self, size: int, dtype: type, memory_bytes: int):
        padded = allocate_zeros(size + _COMPARE_BATCH_SIZE, dtype, memory_bytes)
        self.symbols = padded[:size]
        self._ahead = sliding_window_view(padded, _COMPARE_BATCH_SIZE)
        self._greatest = 0
        self._memory = memory_bytes

    def sorted_suffixes(self, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
        self._greatest = int(self.symbols.max())
        lms_positions = self._valleys()
        lms_order, reduced_text, num_distinct = self._name_substrings(lms_positions)
        if num_distinct < len(lms_positions):
            lms_order, _ = reduced_text.sorted_suffixes()
        for chunk in iter_chunks(len(lms_order)):
            lms_order[chunk] = lms_positions[lms_order[chunk]]
        del lms_positions, reduced_text
        return self._induce(lms_order, depth)

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct comparison, capped at `limit`."""
        limit = np.minimum(limit, len(self.symbols) - np.maximum(left, right))
        lcp = np.zeros(len(left), np.int64)
        pending = np.flatnonzero(limit > 0)
        while pending.size:
            offsets = lcp[pending]
            mismatches = (
                self._ahead[left[pending] + offsets]
                != self._ahead[right[pending] + offsets]
            )
            num_matched = mismatches.argmax(axis=1)
            num_matched[(num_matched == 0) & ~mismatches[:, 0]] = _COMPARE_BATCH_SIZE
            lcp[pending] = offsets + num_matched
            pending = pending[
                (num_matched == _COMPARE_BATCH_SIZE)
                & (offsets + num_matched < limit[pending])
            ]
        return np.minimum(lcp, limit)

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions, where the symbol decreases and the next change is an increase."""
        lms_positions = SpillableArray(np.uint32, self._memory)
        change_points = np.empty(0, np.int64)
        for chunk in iter_chunks(len(self.symbols), start=1):
            is_change = (
                self.symbols[chunk] != self.symbols[chunk.start - 1 : chunk.stop - 1]
            )
            change_points = np.append(
                change_points[-1:], np.flatnonzero(is_change) + chunk.start
            )
            is_increase = self.symbols[change_points] > self.symbols[change_points - 1]
            lms_positions.append(
                change_points[:-1][~is_increase[:-1] & is_increase[1:]]
            )
        return lms_positions.finish()

    def _name_substrings(
        self, lms_positions: np.ndarray
    ) -> tuple[np.ndarray, "_Text", int]:
        """Sort the LMS substrings and return their sorted indices, the reduced text of ranks and the distinct count."""
        lms_lookup = allocate_zeros(len(self.symbols), np.uint32, self._memory)
        for chunk in iter_chunks(len(lms_positions)):
            lms_lookup[lms_positions[chunk]] = np.arange(chunk.start, chunk.stop) + 1
        order, _ = self._induce(lms_positions)
        lms_order = SpillableArray(np.uint32, self._memory)
        reduced_text = _Text(len(lms_positions), np.uint32, self._memory)
        starts = np.zeros(1, np.int64)
        lengths = np.zeros(1, np.int64)
        num_distinct = 0
        for chunk in iter_chunks(len(order)):
            indices = lms_lookup[order[chunk]]
            indices = indices[indices > 0].astype(np.int64) - 1
            starts = np.append(starts[-1], lms_positions[indices])
            # The last substring runs to the end of the text. It gets length 1 here, which no other substring has.
            lengths = np.append(
                lengths[-1],
                lms_positions[np.minimum(indices + 1, len(lms_positions) - 1)]
                - starts[1:]
                + 1,
            )
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new = self.common_prefixes(starts[:-1], starts[1:], limits) < lengths[1:]
            reduced_text.symbols[indices] = num_distinct + np.cumsum(is_new) - 1
            num_distinct += int(is_new.sum())
            lms_order.append(indices)
        return lms_order.finish(), reduced_text, num_distinct

    def _induce(
        self, seeds: np.ndarray, depth: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce the order of all suffixes from the seed order, with LCP values capped at `depth`."""
        size = len(self.symbols)
        queue = SpillingQueue(self._memory)
        self._push(queue, np.array([size - 1]), 0, upwards=True, is_seed=False)
        for chunk in iter_chunks(len(seeds)):
            positions = seeds[chunk].astype(np.int64)
            prev_positions = np.append(seeds[chunk.start - 1], positions[:-1])
            self._push(
                queue,
                positions,
                depth and self.common_prefixes(prev_positions, positions, depth),
                upwards=True,
            )

        l_suffixes = SpillableArray(np.uint32, self._memory)
        lcp = SpillableArray(np.uint16, self._memory)
        for keys, positions, batch_lcp in self._scan(queue, depth, upwards=True):
            is_induced = keys & 1 == 0
            l_suffixes.append(positions[is_induced])
            lcp.append(batch_lcp[is_induced])
        lcp.append([0])
        l_suffixes = l_suffixes.finish()[::-1]
        lcp = lcp.finish()[:0:-1]
        for chunk in iter_chunks(len(l_suffixes)):
            self._push(
                queue, l_suffixes[chunk].astype(np.int64), lcp[chunk], upwards=False
            )

        order = allocate_zeros(size, np.uint32, self._memory)
        lcp = allocate_zeros(size, np.uint16, self._memory)
        for _, positions, batch_lcp in self._scan(queue, depth, upwards=False):
            size -= len(positions)
            order[size : size + len(positions)] = positions[::-1]
            # In the descending scan, each entry holds its LCP with the next suffix in sorted order.
            next_lcp = lcp[size + 1 : size + 1 + len(positions)]
            next_lcp[:] = batch_lcp[::-1][: len(next_lcp)]
        return order, lcp

    def _keys(self, positions: np.ndarray, upwards: bool) -> np.ndarray:
        symbols = self.symbols[positions].astype(np.int64)
        return (symbols if upwards else self._greatest - symbols) << 1

    def _push(
        self,
        queue: SpillingQueue,
        positions: np.ndarray,
        lcp,
        upwards: bool,
        is_seed: bool = True,
    ) -> None:
        """Enqueue suffixes. Within a symbol's bucket, induced suffixes sort before seeds."""
        queue.push(
            self._keys(positions, upwards) + is_seed, positions << _PREFIX_BITS | lcp
        )

    def _scan(
        self, queue: SpillingQueue, depth: int, upwards: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Drain the queue, yielding keys, positions and each suffix's LCP with the previously popped suffix."""
        lcp_tracker = _LcpTracker(self, depth) if depth else None
        batch_size = 64
        while len((batch := queue.peek(batch_size)).keys):
            positions = batch.payloads >> _PREFIX_BITS
            new_keys = self._keys(positions - 1, upwards)
            new_keys[(new_keys < batch.keys) | (positions == 0)] = _INFINITY
            count = np.count_nonzero(batch.keys <= np.minimum.accumulate(new_keys))
            queue.drop(count)
            keys = batch.keys[:count]
            positions = positions[:count]
            lcp = batch.payloads[:count] & ((1 << _PREFIX_BITS) - 1)
            inducers = (new_keys[:count] != _INFINITY).nonzero()[0]
            payloads = (positions[inducers] - 1) << _PREFIX_BITS
            if lcp_tracker:
                lcp_tracker.mend_seams(keys, positions, lcp)
                payloads |= lcp_tracker.induce(
                    lcp, inducers, self.symbols[positions[inducers] - 1]
                )
            queue.push(new_keys[inducers], payloads)
            yield keys, positions, lcp
            batch_size = min(_CHUNK, 32 + batch_size // 2 + count)


class _LcpTracker:
    """Tracks LCP values during one byte-level scan (Fischer, "Inducing the LCP-Array", 2011).

    The LCP of two suffixes pushed consecutively into the same bucket is one plus the minimum LCP of the
    entries popped between their inducing suffixes.
    """

    def __init__(self, text: _Text, depth: int):
        self._text = text
        self._depth = depth
        self._least_since_push = np.zeros(256, np.uint16)
        self._last_key = -1
        self._last_position = len(text.symbols)

    def mend_seams(
        self, keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Recompute the LCP of each key's first entry directly, since it has no predecessor with the same key."""
        if (
            boundaries := np.flatnonzero(keys != np.append(self._last_key, keys[:-1]))
        ).size:
            prev_positions = np.where(
                boundaries > 0, positions[boundaries - 1], self._last_position
            )
            lcp[boundaries] = self._text.common_prefixes(
                prev_positions, positions[boundaries], self._depth
            )
        self._last_key, self._last_position = keys[-1], positions[-1]

    def induce(
        self, lcp: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCP values of the suffixes that a batch's `inducers` push into the buckets for `symbols`."""
        symbol_order = np.argsort(symbols, kind="stable")
        inducers = inducers[symbol_order]
        symbols = symbols[symbol_order]
        lcp = np.append(lcp, self._depth).astype(np.uint16)
        is_first = run_start_mask(symbols)
        is_last = np.roll(is_first, -1)
        min_lcp = np.minimum.reduceat(lcp, inducers + 1)
        min_since_push = self._least_since_push
        min_lcp = np.roll(min_lcp, 1)
        min_lcp[is_first] = np.minimum(
            min_since_push[symbols[is_first]],
            np.minimum.accumulate(lcp)[inducers[is_first]],
        )
        np.minimum(min_since_push, lcp.min(), out=min_since_push)
        min_since_push[symbols[is_last]] = np.minimum.accumulate(lcp[::-1])[::-1][
            inducers[is_last] + 1
        ]
        induced_lcp = np.empty(len(inducers), np.int64)
        induced_lcp[symbol_order] = np.minimum(min_lcp + 1, self._depth)
        return induced_lcp
