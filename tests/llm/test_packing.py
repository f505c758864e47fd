import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.errors import PySparkException

from civiclake.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_sequences,
    training_costs,
)
from tests.builders import values
from tests.llm.samples import sort_rows, with_conflicting_columns

COSTS = training_costs([16, 32, 64], model_width=32, overhead=2)


def make_lengths_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, n_tokens INT")


def test_assigns_item_to_best_fitting_bin():
    placements, _ = pack_best_fit([3, 6, 7], {10: 1})
    assert placements == [(0, 7), (1, 0), (0, 0)]


def test_opens_most_cost_effective_bin_for_remaining_items():
    costs = {8: 8, 16: 12}
    assert pack_best_fit([4, 4, 4, 4], costs)[1] == [16]
    assert pack_best_fit([4, 4], costs)[1] == [8]
    assert pack_best_fit([4, 4, 4, 4], {8: 8, 16: 20})[1] == [8, 8]


def test_shrinks_bin_to_fit_contents():
    assert pack_best_fit([6, 6, 6], {12: 12, 16: 13}) == (
        [(1, 0), (0, 6), (0, 0)],
        [12, 12],
    )


def test_packs_each_token_once_with_high_utilization(spark):
    rng = random.Random(0)
    rows = [(doc_id, int(rng.lognormvariate(2.5, 1)) + 1) for doc_id in range(3000)]
    rows += [
        (3000, 0),
        (3001, None),
        (None, 7),
        (3002, 64),
        (3003, 6400),
        (5, 9),
        (5, 9),
    ]
    plan = pack_sequences(
        with_conflicting_columns(make_lengths_df(spark, rows)),
        COSTS,
        pieces_per_shard=700,
    ).collect()

    expected_chunks = [
        (doc_id, start, min(64, (n_tokens or 0) - start))
        for doc_id, n_tokens in rows
        for start in range(0, n_tokens or 1, 64)
    ]
    assert Counter(chunk[:3] for chunk in plan) == Counter(expected_chunks)
    assert {chunk.doc_id for chunk in plan if chunk.sequence_id is None} == {3000, 3001}
    packed_chunks = sorted(
        (chunk for chunk in plan if chunk.n_tokens), key=lambda chunk: chunk[3:]
    )
    total_capacity = 0
    for (_, length), sequence in groupby(packed_chunks, lambda chunk: chunk[3:5]):
        used_tokens = 0
        for chunk in sequence:
            assert chunk.position == used_tokens
            used_tokens += chunk.n_tokens
        assert length == min(capacity for capacity in COSTS if capacity >= used_tokens)
        total_capacity += length
    assert sum(chunk.n_tokens for chunk in plan) > 0.98 * total_capacity

    assert values(
        pack_sequences(make_lengths_df(spark, rows[::-1]), COSTS, 700)
    ) == sort_rows(map(tuple, plan))


def test_fills_sequences_with_token_ids_and_padding(spark):
    documents_df = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5, 6]), (2, [7]), (3, [])], "doc_id BIGINT, ids ARRAY<INT>"
    )
    plan_df = pack_sequences(
        documents_df.selectExpr("doc_id", "size(ids) AS n_tokens"), {4: 1}
    )
    sequences_df = fill_sequences(plan_df, documents_df, padding_id=0)
    assert values(sequences_df, "ids", "positions") == [
        ([1, 2, 3, 4], [0]),
        ([5, 6, 7, 0], [0, 2]),
    ]


def test_distributes_duplicate_rows_evenly_across_shards(spark):
    rows = [(None, 9)] * 995 + [(1, 20)] * 3
    plan = pack_sequences(
        make_lengths_df(spark, rows), COSTS, pieces_per_shard=100
    ).collect()
    assert Counter((chunk.doc_id, chunk.n_tokens) for chunk in plan) == Counter(rows)
    counts_by_shard = Counter(
        chunk.sequence_id % 10 for chunk in plan if chunk.doc_id is None
    )
    assert sorted(counts_by_shard.values()) == [99] * 5 + [100] * 5


def test_fill_accepts_duplicate_rows_and_null_ids_but_rejects_conflicting_ids(spark):
    def pack_and_fill(rows):
        documents_df = spark.createDataFrame(rows, "doc_id BIGINT, ids ARRAY<INT>")
        plan_df = pack_sequences(
            documents_df.selectExpr("doc_id", "size(ids) AS n_tokens"), {3: 1}
        )
        return values(fill_sequences(plan_df, documents_df, padding_id=0), "ids")

    rows = [(1, [1, 2]), (1, [1, 2]), (None, [3, 4]), (1, None)]
    assert pack_and_fill(rows) == [[1, 2, 0], [1, 2, 0], [3, 4, 0]]
    with pytest.raises(PySparkException, match="share an id"):
        pack_and_fill([(1, [1, 2]), (1, [3, 4])])


def test_empty_input_returns_empty_plan_and_empty_costs_raise(spark):
    assert pack_sequences(make_lengths_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        pack_sequences(make_lengths_df(spark, []), {})
