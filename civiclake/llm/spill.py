"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these are written to the executor's local directory and belong to one task attempt.
They are anonymous and deleted once no longer referenced, so retries do not depend on them.
"""

import os
import tempfile
from typing import BinaryIO, NamedTuple

import numpy as np

from civiclake.llm.arrays import radix_argsort

_MERGE_FAN_IN = 8
_SAMPLES_PER_REFILL = 16
_PEEKS_PER_REFILL = 4


def _create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def allocate_zeros(size: int, dtype: type, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds `memory_bytes`."""
    if size * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(size, dtype)
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillableArray:
    """An append-only array that spills to disk once it exceeds `memory_bytes`."""

    def __init__(self, dtype: np.dtype | type, memory_bytes: int):
        self._dtype = dtype
        self._room = memory_bytes
        self._held = bytearray()
        self._file = None

    def append(self, values: np.ndarray) -> None:
        self._held += np.asarray(values, self._dtype).tobytes()
        if len(self._held) > self._room:
            self._file = self._file or _create_spill_file()
            self._file.write(self._held)
            self._held, self._room = bytearray(), 0

    def finish(self) -> np.ndarray:
        if not self._file:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r+"))


class Items(NamedTuple):
    keys: np.ndarray
    payloads: np.ndarray

    def at(self, index: slice | np.ndarray) -> "Items":
        return Items(self.keys[index], self.payloads[index])


_NO_ITEMS = Items(np.empty(0, np.int64), np.empty(0, np.int64))
_ITEM_BYTES = 16


class SpillingQueue:
    """A priority queue of 64-bit payloads with keys below 2^32. Items with equal keys are returned in FIFO order.

    Operations are vectorized. The smallest items are kept in a small, sorted front buffer. The rest are stored in
    sorted runs, oldest first, which are merged and spilled to disk whenever they exceed `memory_bytes`.
    """

    def __init__(self, memory_bytes: int):
        self._capacity = max(1, memory_bytes // _ITEM_BYTES)
        self._front = _NO_ITEMS
        self._front_size = 0
        self._horizon = 0
        self._put_back: list[Items] = []
        self._unsorted: list[Items] = []
        self._in_memory: list[Items] = []
        self._on_disk: list[Items] = []
        self._held = 0
        self.spills = 0

    def push(self, keys: np.ndarray, payloads: np.ndarray) -> None:
        items = Items(keys, payloads)
        if len(self._front.keys) > _PEEKS_PER_REFILL * self._front_size:
            self._shorten_front()
        if (below_cutoff := keys < self._horizon).any():
            combined = _joined([self._front, items.at(below_cutoff)])
            self._front, items = combined.at(
                combined.keys.argsort(kind="stable")
            ), items.at(~below_cutoff)
        if len(items.keys):
            self._unsorted.append(items)
            self._held += len(items.keys)
        if self._held > self._capacity:
            self._spill()

    def peek(self, count: int) -> Items:
        """Return up to `count` of the smallest items in key order. The result is empty only if the queue is."""
        self._front_size = max(_SAMPLES_PER_REFILL, _PEEKS_PER_REFILL * count)
        if not len(self._front.keys):
            self._refill(self._front_size)
        return self._front.at(slice(count))

    def drop(self, count: int) -> None:
        """Remove the first `count` items returned by `peek`."""
        self._front = self._front.at(slice(count, None))

    def _shorten_front(self) -> None:
        """Shrink the front buffer to suit the current batch size, since insertion cost grows with its length."""
        self._put_back.insert(0, self._front.at(slice(self._front_size, None)))
        self._front, self._horizon = (
            self._front.at(slice(self._front_size)),
            self._front.keys[self._front_size],
        )

    def _spill(self) -> None:
        merged = _merged(self._in_memory + self._unsorted)
        spilled = allocate_zeros(
            2 * len(merged.keys), np.int64, memory_bytes=0
        ).reshape(2, -1)
        spilled[0], spilled[1] = merged
        self._on_disk.append(Items(*spilled))
        self._in_memory, self._unsorted, self._held = [], [], 0
        self.spills += 1

    def _refill(self, size: int) -> None:
        if self._unsorted:
            self._sort_new_items()
        if not (runs := self._put_back + self._on_disk + self._in_memory):
            return
        step = size // _SAMPLES_PER_REFILL
        samples = np.sort(
            np.concatenate([run.keys[step - 1 : size : step] for run in runs])
        )
        has_enough_samples = len(samples) >= _SAMPLES_PER_REFILL
        self._horizon = (
            samples[_SAMPLES_PER_REFILL - 1]
            if has_enough_samples
            else max(run.keys[-1] for run in runs)
        )
        heads = []
        for tier in (self._put_back, self._on_disk, self._in_memory):
            for i, run in enumerate(tier):
                # Take all keys below the cutoff, but only the oldest `size` equal to it: ties may dominate the queue.
                lower_bound, upper_bound = run.keys.searchsorted(
                    (self._horizon, self._horizon + 1)
                ).tolist()
                count = min(upper_bound, lower_bound + size)
                size -= count - lower_bound
                heads.append(run.at(slice(count)))
                tier[i] = run.at(slice(count, None))
            tier[:] = [run for run in tier if len(run.keys)]
        self._held = sum(len(run.keys) for run in self._in_memory)
        self._front = _merged(heads)

    def _sort_new_items(self) -> None:
        """Sort pending items into a run. If there are many runs, also merge in the most recent ones of similar size."""
        batches, self._unsorted = self._unsorted, []
        if len(self._in_memory) >= _MERGE_FAN_IN:
            size = sum(len(batch.keys) for batch in batches)
            while self._in_memory and len(self._in_memory[-1].keys) <= 2 * size:
                batches.insert(0, self._in_memory.pop())
                size = max(size, len(batches[0].keys))
        self._in_memory.append(_merged(batches))


def _joined(batches: list[Items]) -> Items:
    return Items(*map(np.concatenate, zip(*batches)))


def _merged(batches: list[Items]) -> Items:
    combined = _joined(batches)
    return combined.at(radix_argsort(combined.keys))
