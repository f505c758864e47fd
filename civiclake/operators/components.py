"""Connected components by iterative local contraction.

Each task merges the nodes connected by its chunk of edges, and the remaining edges between merged
nodes form the next, smaller graph. Representatives are chosen by a hash that is reseeded on each
iteration, so even a long chain shrinks by a constant factor each time (Łącki, Mirrokni and Włodarczyk,
"Connected Components at Scale via Local Contractions", 2018).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import null_safe_join
from civiclake.session import materialize


def connected_components(
    edges: DataFrame, edges_per_share: int = 1_000_000
) -> DataFrame:
    """Label each integer `node` in `edges` (a, b) with its `component`, identified by a representative node.

    The graph is contracted across all cores until no edges remain. Each task holds about `edges_per_share`
    edges in memory at a time.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while (num_edges := edges.count()) or not mappings:
        # The graph shrinks quickly, and using fewer partitions lets each task contract more of it.
        num_partitions = max(
            num_edges // edges_per_share + 1,
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        mappings.append(
            materialize(
                _contract_graph(
                    edges, num_partitions, edges_per_share, seed=len(mappings)
                ).coalesce(num_partitions)
            )
        )
        relabeled = _map_to_components(
            _map_to_components(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a <> b")
        edges = materialize(
            relabeled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
            .coalesce(num_partitions)
        )
    components = mappings.pop()
    while mappings:
        components = _map_to_components(mappings.pop(), "component", components)
    return components


def _contract_graph(
    edges: DataFrame, num_partitions: int, edges_per_share: int, seed: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_share:
                yield _local_components(chunk)
                chunk = []
        if chunk:
            yield _local_components(chunk)

    # Range partitioning colocates nearby node ids while still splitting the edges of a high-degree node.
    partitioned = (
        edges.repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
        .coalesce(num_partitions)
    )
    ranked = partitioned.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    local_components = ranked.mapInArrow(
        contract_partition, "node BIGINT, component BIGINT, rank BIGINT"
    )
    return local_components.groupBy("node").agg(
        F.min_by("component", "rank").alias("component")
    )


def _map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unmatched nodes unchanged."""
    mapping = components.selectExpr(f"node AS {column}", "component AS _target")
    return (
        null_safe_join(df, mapping, [column], "left")
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )


def _local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable within this chunk of edges."""
    a, b, rank_a, rank_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    ranks = np.concatenate([rank_a, rank_b])[first_indices]
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.RecordBatch.from_pydict(
        {"node": nodes, "component": nodes[root], "rank": ranks[root]}
    )
