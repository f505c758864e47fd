"""The exact stage of the Jaccard join, which finds all matches between sets not yet in the same component.

A first key aggregation measures the posting lists, and each set allocates its probes to the shortest ones. Lists
within a single component are free, so a large group of already connected duplicates needs no probes. A second
aggregation assigns the sets on each probed list to the same candidate group as the sets probing it. Groups are
split into tiles of bounded size. Each text is shuffled once to each of its tiles, where the index is probed and
candidates are verified; only matches are emitted as rows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    unpack_binary,
)
from civiclake.llm.census import KeyAggregation, Aggregator, block_count
from civiclake.llm.shingle_sets import JaccardSimilarity
from civiclake.llm.texts import Texts
from civiclake.operators.joins import null_safe_join
from civiclake.session import materialize

_NO_HOST = np.iinfo(np.int64).max
_COMPONENT_AGGREGATORS = {
    "low": Aggregator(np.minimum, np.int64),
    "high": Aggregator(np.maximum, np.int64),
}
_GROUP_MEMBER_SCHEMA = (
    "host BIGINT, set_id BIGINT, component BIGINT, text STRING, probes BINARY"
)
_PAIR_COLUMNS = ["a", "b", "n_shared", "n_union"]


def find_component_edges(
    sets: DataFrame, similarity: JaccardSimilarity, block_bytes: int, tile_bytes: int
) -> DataFrame:
    """Return edges (a, b) between the components of `sets` (set_id, component, text) that connect all similar sets.

    Candidate groups are keyed by the smallest component id involved, so large components should have small ids.
    """
    return _run_tiled_join(
        sets, similarity, block_bytes, tile_bytes, _spanning_edges, "a BIGINT, b BIGINT"
    )


def find_similar_pairs(
    sets: DataFrame, similarity: JaccardSimilarity, block_bytes: int, tile_bytes: int
) -> DataFrame:
    """Return each similar pair of `sets` (set_id, text) once, as `a` < `b` with shingle counts `n_shared` and `n_union`."""
    singletons = sets.withColumn("component", F.col("set_id"))
    schema = ", ".join(f"{name} BIGINT" for name in _PAIR_COLUMNS)
    return _run_tiled_join(
        singletons, similarity, block_bytes, tile_bytes, _similar_pairs, schema
    ).distinct()


def _run_tiled_join(
    sets: DataFrame,
    similarity: JaccardSimilarity,
    block_bytes: int,
    tile_bytes: int,
    join_tile: Callable,
    schema: str,
) -> DataFrame:
    num_blocks = block_count(
        sets.sparkSession,
        sets.agg(F.sum(F.octet_length("text"))).first()[0],
        block_bytes,
    )
    group_members = materialize(
        _build_candidate_groups(sets, similarity, num_blocks).coalesce(num_blocks)
    )
    tiles = _split_into_tiles(group_members, tile_bytes, num_blocks).groupBy(
        "host", "tile_row", "tile_column"
    )
    matches = tiles.applyInArrow(lambda tile: join_tile(tile, similarity), schema)
    return matches.coalesce(num_blocks * (block_bytes // tile_bytes + 1))


class _IndexLookups(NamedTuple):
    """Keys of posting lists that span components, each paired with a set that is on the list or probes it."""

    keys: np.ndarray
    owners: np.ndarray
    # The candidate group proposed by a probing set; `_NO_HOST` for a set that is only on the list.
    hosts: np.ndarray


def _build_candidate_groups(
    sets: DataFrame, similarity: JaccardSimilarity, num_blocks: int
) -> DataFrame:
    """Return one row per set and candidate group (`host`), with the set's `probes` in that group."""
    length_agg = KeyAggregation(
        "lengths",
        num_blocks,
        {
            "subsets": Aggregator(np.add, np.uint32),
            "deletions": Aggregator(np.add, np.uint32),
            **_COMPONENT_AGGREGATORS,
        },
        lambda totals: (totals["low"] != totals["high"]) & (totals["subsets"] > 0),
    )
    probe_agg = KeyAggregation(
        "probed",
        num_blocks,
        {"host": Aggregator(np.minimum, np.int64), **_COMPONENT_AGGREGATORS},
        lambda totals: (totals["low"] != totals["high"]) & (totals["host"] != _NO_HOST),
    )

    def emit_lengths(block: pa.Table) -> pa.Table:
        segments = similarity.segments(similarity.hashed_sets(Texts.of(block["text"])))
        keys, set_indices = segments.postings()
        is_subset = np.arange(len(keys)) < len(segments.sums)
        components = block["component"].to_numpy()[set_indices]
        values = {
            "subsets": is_subset,
            "deletions": ~is_subset,
            "low": components,
            "high": components,
        }
        return length_agg.report(
            block["block"][0].as_py(), np.where(is_subset, keys, ~keys), **values
        )

    def emit_probes(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        keys, set_indices, hosts = _plan_lookups(
            block, length_agg, aggregates, similarity
        )
        components = block["component"].to_numpy()[set_indices]
        return probe_agg.report(
            block["block"][0].as_py(), keys, host=hosts, low=components, high=components
        )

    def assign_groups(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        keys, set_indices, proposed_hosts = _plan_lookups(
            block, length_agg, aggregates, similarity
        )
        is_active, totals = probe_agg.look_up(aggregates, keys)
        order = np.flatnonzero(is_active)[
            np.lexsort((totals["host"][is_active], set_indices[is_active]))
        ]
        keys = keys[order]
        set_indices = set_indices[order]
        hosts = totals["host"][order]
        is_probe = proposed_hosts[order] != _NO_HOST
        run_starts = np.flatnonzero(run_start_mask(set_indices) | run_start_mask(hosts))
        probes = pack_binary(
            keys[is_probe],
            lengths_to_offsets(is_probe)[np.append(run_starts, len(keys))],
        ).cast(pa.binary())
        rows = block.select(["set_id", "component", "text"]).take(
            set_indices[run_starts]
        )
        return rows.add_column(0, "host", pa.array(hosts[run_starts])).append_column(
            "probes", probes
        )

    blocks = sets.withColumn(
        "block", F.pmod(F.xxhash64("set_id"), F.lit(num_blocks))
    ).groupBy("block")
    lengths_df = length_agg.answers(
        blocks.applyInArrow(emit_lengths, length_agg.schema)
    )
    probes_df = probe_agg.answers(
        blocks.cogroup(lengths_df.groupBy("block")).applyInArrow(
            emit_probes, probe_agg.schema
        )
    )
    aggregates_df = lengths_df.unionByName(probes_df, allowMissingColumns=True)
    return blocks.cogroup(aggregates_df.groupBy("block")).applyInArrow(
        assign_groups, _GROUP_MEMBER_SCHEMA
    )


def _plan_lookups(
    block: pa.Table,
    length_agg: KeyAggregation,
    aggregates: pa.Table,
    similarity: JaccardSimilarity,
) -> _IndexLookups:
    """Return the posting lists that contain a block's sets, and those they probe under the cheapest allocation."""
    sets = similarity.hashed_sets(Texts.of(block["text"]))
    segments = similarity.segments(sets)
    subsets = segments.subsets()
    deletions = segments.deletions()
    sizes = segments.sizes()
    subset_found, subset_totals = length_agg.look_up(aggregates, subsets)
    deletion_found, deletion_totals = length_agg.look_up(aggregates, deletions)

    num_equal = np.maximum(subset_totals["subsets"].astype(np.int64) - 1, 0)
    num_larger = subset_totals["deletions"]
    num_smaller = row_sums(deletion_totals["subsets"], segments.member_offsets)
    allocation = similarity.allocate(
        segments, sets.sizes, num_equal, num_larger + num_smaller
    )

    set_indices = segments.segment_owners()
    member_set_indices = np.repeat(set_indices, sizes)
    is_shared = subset_found & (sizes > 0)
    hosts = _medians(
        subset_totals["low"][is_shared],
        set_indices[is_shared],
        block["component"].to_numpy(),
    )
    no_hosts = np.full(len(block), _NO_HOST)
    lookup_specs = [
        (subsets, set_indices, subset_found, no_hosts),
        (~deletions, member_set_indices, deletion_found, no_hosts),
        (subsets, set_indices, (allocation > 0) & (num_equal > 0), hosts),
        (~subsets, set_indices, (allocation > 1) & (num_larger > 0), hosts),
        (
            deletions,
            member_set_indices,
            np.repeat(allocation > 1, sizes) & deletion_found,
            hosts,
        ),
    ]
    columns = zip(
        *(
            (keys[mask], rows[mask], host[rows[mask]])
            for keys, rows, mask, host in lookup_specs
        )
    )
    return _IndexLookups(*map(np.concatenate, columns))


def _medians(
    values: np.ndarray, set_indices: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    """Return the lower median of each set's values. Near-duplicates share most posting lists, so their medians agree."""
    counts = np.bincount(set_indices, minlength=len(defaults))
    medians = defaults.copy()
    median_positions = (lengths_to_offsets(counts)[:-1] + (counts - 1) // 2)[counts > 0]
    medians[counts > 0] = values[np.lexsort((values, set_indices))[median_positions]]
    return medians


def _split_into_tiles(
    group_members: DataFrame, tile_bytes: int, num_partitions: int
) -> DataFrame:
    """Split each candidate group into chunks, and create a tile for each pair of chunks that can yield a new match.

    Chunks are ordered by kind: the host component, then other sets that probe, then sets that are only probed.
    No tile is needed for two chunks of the first kind or two of the last.
    """
    kind_expr = (
        "CASE WHEN component = host THEN 0 WHEN length(probes) > 0 THEN 1 ELSE 2 END"
    )
    classified_df = group_members.selectExpr("*", f"{kind_expr} AS kind")
    size_in_tiles = F.octet_length("text") / tile_bytes
    chunk_counts = (
        F.ceil(2 * F.sum(F.when(F.col("kind") == kind, size_in_tiles).otherwise(0)))
        for kind in range(3)
    )
    layouts = classified_df.groupBy("host").agg(
        F.array(*chunk_counts).alias("chunks"), F.sum(size_in_tiles).alias("tiles")
    )
    chunked_df = null_safe_join(
        classified_df,
        materialize(layouts.filter("tiles > 1").coalesce(num_partitions)),
        ["host"],
        "left",
    ).selectExpr(
        "*",
        "pmod(xxhash64(set_id), chunks[kind]) + array(0, chunks[0], chunks[0] + chunks[1])[kind] AS chunk",
        "if(kind = 0, chunks[0], 0) AS first",
        "chunks[0] + chunks[1] + if(kind = 2, 0, chunks[2]) - 1 AS last",
    )
    paired_chunks_expr = "CASE WHEN chunks IS NULL THEN array(NULL) WHEN first <= last THEN sequence(first, last) END"
    return chunked_df.selectExpr(
        "*", f"explode({paired_chunks_expr}) AS other"
    ).selectExpr(
        *group_members.columns,
        "least(chunk, other) AS tile_row",
        "greatest(chunk, other) AS tile_column",
        "chunk",
    )


def _spanning_edges(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return a tile's spanning edges, merging components as they match to skip verifying further pairs between them."""
    components = tile["component"].to_numpy().copy()
    edges = []
    for query, matches, _, _ in _iter_verified_matches(tile, similarity, components):
        merged_ids = np.append(np.unique(components[matches]), components[query])
        edges += [
            (merged_ids.min(), component)
            for component in merged_ids
            if component != merged_ids.min()
        ]
        components[np.isin(components, merged_ids)] = merged_ids.min()
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _similar_pairs(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    set_ids = tile["set_id"].to_numpy()
    pairs = [np.empty((len(_PAIR_COLUMNS), 0), np.int64)]
    for query, matches, n_shared, n_union in _iter_verified_matches(
        tile, similarity, set_ids
    ):
        endpoints = set_ids[query], set_ids[matches]
        pairs.append(
            np.stack(
                [np.minimum(*endpoints), np.maximum(*endpoints), n_shared, n_union]
            )
        )
    return pa.table(list(np.hstack(pairs)), _PAIR_COLUMNS)


def _iter_verified_matches(
    tile: pa.Table, similarity: JaccardSimilarity, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Index the tile's sets, probe the index, and count the shingles shared with each candidate in another component.

    For each query set with matches, yields its row index, those of its matches, and the intersection and union sizes.
    The caller may merge `components` in place between iterations.
    """
    texts = Texts.of(tile["text"])
    keys, set_indices = similarity.segments(similarity.hashed_sets(texts)).postings()
    order = np.argsort(keys)
    keys = keys[order]
    set_indices = set_indices[order]
    probes, probe_offsets = unpack_binary(tile["probes"], np.uint64)
    list_starts = np.searchsorted(keys, probes)
    list_lengths = np.searchsorted(keys, probes, side="right") - list_starts

    sets = similarity.exact_sets(texts)
    sizes = sets.sizes
    is_in_query = np.zeros(sets.members.max(initial=0) + 1, bool)
    # Shingles that occur in only one set of the tile cannot be part of any intersection.
    is_shared = np.bincount(sets.members)[sets.members] > 1
    shingles = sets.members[is_shared]
    offsets = lengths_to_offsets(is_shared)[sets.offsets]
    max_overlap = np.diff(offsets)
    chunks = tile["chunk"].fill_null(0).to_numpy()
    on_diagonal = tile["tile_row"][0].as_py() == tile["tile_column"][0].as_py()

    for query in np.flatnonzero(np.diff(probe_offsets)).tolist():
        probe_slice = slice(*probe_offsets[query : query + 2])
        candidates = np.flatnonzero(
            np.bincount(
                set_indices[
                    concat_ranges(list_starts[probe_slice], list_lengths[probe_slice])
                ]
            )
        )
        candidates = candidates[
            (components[candidates] != components[query])
            & (on_diagonal | (chunks[candidates] != chunks[query]))
            & (sizes[candidates] <= sizes[query])
            & similarity.holds(
                np.minimum(max_overlap[candidates], max_overlap[query]),
                sizes[candidates],
                sizes[query],
            )
        ]
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        is_in_query[query_shingles] = True
        n_shared = row_sums(
            is_in_query[
                shingles[concat_ranges(offsets[candidates], max_overlap[candidates])]
            ],
            lengths_to_offsets(max_overlap[candidates]),
        )
        is_in_query[query_shingles] = False
        if (
            is_similar := similarity.holds(n_shared, sizes[candidates], sizes[query])
        ).any():
            matches = candidates[is_similar]
            n_shared = n_shared[is_similar]
            yield query, matches, n_shared, sizes[matches] + sizes[query] - n_shared
