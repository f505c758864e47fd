import heapq
import os
import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm.spill import SpillingQueue
from civiclake.llm.suffix_array import suffix_array
from tests.llm.samples import prose

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 3]), max_size=40
).map(b"".join)


@given(
    st.binary(max_size=80) | REPETITIVE_BYTES,
    st.sampled_from([1, 4, 50]),
    st.sampled_from([(5, 128), (999, 1 << 20)]),
)
@settings(deadline=None, max_examples=150)
def test_suffix_and_lcp_arrays_match_brute_force(data, depth, limits):
    chunk_size, memory_bytes = limits
    with patch("civiclake.llm.suffix_array._CHUNK", chunk_size):
        suffix_starts, lcp = suffix_array(
            np.frombuffer(data, np.uint8), depth, memory_bytes
        )
    suffixes = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in suffix_starts] == suffixes
    assert lcp.tolist() == [
        min(depth, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]


def test_text_exceeding_memory_budget_is_sorted_with_bounded_memory():
    data = np.frombuffer(prose(random.Random(0), 300).encode() * 3, np.uint8)
    in_memory = suffix_array(data, 50, 1 << 30)
    # Warm up: the first spill imports modules, which must not count towards peak memory.
    suffix_array(data[:999], 50, 256)
    with patch("civiclake.llm.suffix_array._CHUNK", 512):
        tracemalloc.start()
        on_disk = suffix_array(data, 50, 32 << 10)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(map(np.array_equal, in_memory, on_disk))
    assert peak_bytes < sum(result.nbytes for result in on_disk)


@pytest.mark.parametrize("memory_bytes", [400, 1 << 20])
def test_spilling_queue_pops_by_key_then_insertion_order(memory_bytes):
    rng = random.Random(0)
    queue = SpillingQueue(memory_bytes)
    heap = []
    num_pushed = 0
    for step in range(900):
        keys = [
            rng.choice([7, rng.randrange(30)])
            for _ in range(rng.randrange(20) * (step < 200))
        ]
        queue.push(np.array(keys, np.int64), np.arange(len(keys)) + num_pushed)
        for key in keys:
            heapq.heappush(heap, (key, num_pushed))
            num_pushed += 1
        head = queue.peek(rng.randint(1, 9))
        assert len(head.keys) or not heap
        assert list(zip(*head)) == [heapq.heappop(heap) for _ in head.keys]
        queue.drop(len(head.keys))
    assert not heap
    assert bool(queue.spills) == (memory_bytes == 400)
