"""Test the generic operators against brute-force implementations in plain Python."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civiclake.operators.components import connected_components
from civiclake.operators.dedup import replicate_rows
from civiclake.operators.ordered import RunningAggregate, with_running_aggregates
from civiclake.operators.percentiles import exact_percentiles
from civiclake.operators.proximity import (
    ProximityThreshold,
    find_latest_neighbours,
    with_chain_id,
)
from tests.builders import values

REACH = ProximityThreshold(distance=5, duration=10)


def make_df(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


def group_by_label(node_labels) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return set(map(frozenset, members.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        if labels[a] != labels[b]:
            labels = {
                node: labels[a] if label == labels[b] else label
                for node, label in labels.items()
            }
    return group_by_label(labels.items())


def make_random_events(extent: int) -> list[tuple]:
    """Generate sorted (t, id, kind, x, y) events, a third of them at the origin, where four grid tiles meet."""
    rng = random.Random(extent)
    events = []
    for key in rng.sample(range(-500, 500), 900):
        point = (
            (0, 0)
            if key % 3 == 0
            else (rng.randint(-extent, extent), rng.randint(-extent, extent))
        )
        events.append((rng.randint(-60, 60), key, rng.choice("aab"), *point))
    return sorted(events)


def find_neighbour_pairs(events) -> list[tuple]:
    return [
        (earlier, later)
        for earlier, later in combinations(events, 2)
        if earlier[2] == later[2]
        and later[0] - earlier[0] <= REACH.duration
        and math.dist(earlier[3:], later[3:]) <= REACH.distance
    ]


@pytest.mark.parametrize("extent", [8, 20, 40, 300])
@pytest.mark.parametrize("blocks", [1, 7, 40])
def test_latest_neighbours(spread_over, extent, blocks):
    events = make_random_events(extent)
    latest_neighbours = {
        later: earlier for earlier, later in find_neighbour_pairs(events)
    }
    expected = [
        (a[1], b[1], a[0] - b[0], round(math.dist(a[3:], b[3:]), 6))
        for a, b in latest_neighbours.items()
    ]
    result_df = find_latest_neighbours(
        make_df(spread_over(blocks), "t id kind x y", events), REACH
    )
    assert values(
        result_df, "id", "earlier_id", "duration", "round(distance, 6)"
    ) == sorted(expected)


def test_simultaneous_events_link_across_blocks_but_not_across_time_gap(spark):
    simultaneous_events = [(0, key, "a", 0, 0) for key in range(500)]
    later_events = [
        (10, 500, "a", 0, 0),
        (21, 501, "a", 0, 0),
        (22, 502, "a", 0, 0),
        (23, 503, "a", 3, 4),
    ]
    result_df = find_latest_neighbours(
        make_df(spark, "t id kind x y", simultaneous_events + later_events), REACH
    )
    assert values(result_df, "id", "earlier_id") == [
        (key, key - 1) for key in range(1, 504) if key != 501
    ]


@pytest.mark.parametrize("extent", [14, 40])
def test_chain_ids_match_connected_components(spark, extent):
    events = make_random_events(extent)
    expected = find_connected_components(
        [event[1] for event in events],
        [(a[1], b[1]) for a, b in find_neighbour_pairs(events)],
    )
    assert (
        group_by_label(
            values(
                with_chain_id(make_df(spark, "t id kind x y", events), REACH),
                "id",
                "chain",
            )
        )
        == expected
    )


def test_interior_point_of_bounding_box_links_when_no_other_is_in_time_window(spark):
    events = [
        (0, 1, "a", 3, 0),
        (9, 2, "a", 2, 0),
        (5, 3, "a", 1, 0),
        (19, 4, "a", 7, 0),
        (19, 5, "a", 3, 7),
    ]
    chains = group_by_label(
        values(
            with_chain_id(make_df(spark, "t id kind x y", events), REACH), "id", "chain"
        )
    )
    assert chains == {frozenset([1, 2, 3, 4]), frozenset([5])}


def test_connected_components_on_graph_too_large_for_one_task(spread_over):
    rng = random.Random(0)
    path = rng.sample(range(400), 400)
    star_edges = [(-1, leaf) for leaf in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [*zip(path, path[1:]), *star_edges, *random_edges, (5000, 5000)]

    actual = values(
        connected_components(
            make_df(spread_over(3), "a b", edges), edges_per_share=150
        ),
        "node",
        "component",
    )

    nodes = sorted({node for edge in edges for node in edge})
    assert [node for node, _ in actual] == nodes
    assert group_by_label(actual) == find_connected_components(nodes, edges)


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(0)
    rows = [
        (key, time, rng.randint(-9, 9))
        for key in (None, 1)
        for time in sorted(rng.sample(range(300), 60))
    ]
    result_df = with_running_aggregates(
        make_df(spark, "key time value", rows),
        keys=["key"],
        order=["time"],
        block=F.expr("time DIV 10"),
        before=RunningAggregate(F.sum, F.col("value")),
        after=RunningAggregate(F.max, F.col("value"), later=True),
    )
    expected = []
    for key, time, _ in rows:
        preceding = [
            value
            for other_key, other_time, value in rows
            if other_key == key and other_time < time
        ]
        following = [
            value
            for other_key, other_time, value in rows
            if other_key == key and other_time > time
        ]
        expected.append(
            (
                key,
                time,
                sum(preceding) if preceding else None,
                max(following, default=None),
            )
        )
    assert values(result_df, "key", "time", "before", "after") == expected


def test_exact_percentiles(spark):
    rng = random.Random(0)
    samples = {
        None: [
            rng.choice(
                [0, 7, -(10**15), rng.randrange(10**12), 10**9 + rng.randrange(9)]
            )
            for _ in range(777)
        ],
        "dense": [2**62 + rng.randrange(2 ** rng.randrange(1, 55)) for _ in range(300)],
        "extremes": [-(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1],
        "one": [5],
        "ten": list(range(-5, 5)),
    }
    percentiles = {"p1": 1, "p50": 50, "p70": 70, "p90": 90, "p100": 100}
    df = make_df(
        spark,
        "key value",
        [(key, value) for key, sample in samples.items() for value in [*sample, None]],
    )
    assert values(exact_percentiles(df, ["key"], "value", percentiles)) == [
        (
            key,
            len(sample),
            *(
                sorted(sample)[math.ceil(p * len(sample) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, sample in samples.items()
    ]


def test_rows_are_replicated_in_chunks(spark):
    replicated_df = replicate_rows(
        make_df(spark, "key times", [(1, 1), (2, 4), (3, 9)]), "times", chunk_rows=4
    )
    assert values(replicated_df, "key") == [1] + [2] * 4 + [3] * 9
