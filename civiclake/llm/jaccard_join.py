"""Near-duplicate detection using the connected components of an exact Jaccard join on word shingles.

1. Deduplicate identical texts into one set.
2. Count segment subsets and prune every set with more unique segments than a similar set could differ in.
   This eliminates most of a corpus.
3. Verify each remaining set against a few pivots, which are typical sets that it shares a segment with. This
   connects most of each large group in time linear in its size.
4. Use `jaccard_index` to find all edges still missing between the resulting components.

Grouping only needs spanning edges. `jaccard_self_join` skips step 3 and returns every similar pair.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.arrays import (
    run_start_mask,
    to_list_array,
    nullify_where,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)
from civiclake.llm.census import KeyAggregation, Aggregator, block_count
from civiclake.llm.corpus import null_to_empty
from civiclake.llm.jaccard_index import find_component_edges, find_similar_pairs
from civiclake.llm.shingle_sets import Segments, JaccardSimilarity
from civiclake.llm.texts import Texts
from civiclake.operators.components import connected_components
from civiclake.operators.joins import null_safe_join
from civiclake.session import default_setting, materialize

_BLOCKING_KEYS_PER_BAND = 3
_DIGEST_CACHE_SIZE = 200_000
_SET_ID_BITS = 56
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = 4 << 20,
    tile_bytes: int = 1 << 19,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the group) for each row of `documents`.

    Null text is treated as empty, and a text without words forms its own group. Duplicate rows are preserved.
    A row with a null id connects others like any row, but never supplies a group's id. Other columns are ignored.
    `block_bytes` and `tile_bytes` limit how much text a task holds at a time, and never change the result.
    """
    return _assign_duplicate_groups(
        documents, similarity, block_bytes, tile_bytes
    ).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = 4 << 20,
    tile_bytes: int = 1 << 19,
) -> DataFrame:
    """Keep the row with the smallest id from each of the `near_duplicate_groups`, with all its columns.

    Texts without words are all kept, deduplicated by id and text.
    """
    groups = _assign_duplicate_groups(documents, similarity, block_bytes, tile_bytes)
    representatives = (
        groups.filter("doc_id <=> component_id")
        .groupBy("component", "doc_id")
        .agg(F.min("digest").alias("digest"))
    )
    join_key = F.concat_ws(" ", "doc_id", F.hex("digest")).alias("key")
    keyed_df = documents.select(
        "doc_id", _text_digest().alias("digest"), F.struct("*").alias("row")
    ).select(join_key, "row")
    # The window limit is also applied before the shuffle, so heavily duplicated rows do not skew a single task.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.hash(F.col("row").cast("string")))
    )
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated_df.join(
        representatives.select(join_key), "key", "left_semi"
    ).select("row.*")


class JaccardJoinResult(NamedTuple):
    """The full result of a Jaccard join. Identical texts form one class and are never paired with each other.

    `members` has each row's `doc_id`, `class_id` and `n_links` (the number of other rows it is similar to).
    `pairs` has one row per pair of similar classes: `class_a` < `class_b`, their smallest ids `doc_id_a` and
    `doc_id_b`, the intersection and union shingle counts `n_shared` and `n_union`, and their ratio `jaccard`.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_self_join(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = 4 << 20,
    tile_bytes: int = 1 << 19,
) -> JaccardJoinResult:
    """Return all similar pairs underlying `near_duplicate_groups`. See that function for edge cases and parameters.

    Cost scales with the number of pairs, which is quadratic in the size of a group of distinct but similar texts.
    Class ids are only meaningful within one result.
    """
    with default_setting(documents.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        members, sets, num_blocks = _build_members_and_sets(
            documents, similarity, block_bytes
        )
        candidates = sets.filter("text IS NOT NULL").select("set_id", "text")
        pairs = materialize(
            find_similar_pairs(candidates, similarity, block_bytes // 2, tile_bytes)
        )

    class_lookup = sets.selectExpr("digest", "set_id AS class_id", "n_shingles")
    doc_classes = materialize(
        null_safe_join(members, class_lookup, ["digest"]).select(
            "doc_id", "class_id", "n_shingles"
        )
    )
    classes = doc_classes.filter("n_shingles > 0").groupBy("class_id")
    classes = materialize(
        classes.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    )
    for side in "ab":
        side_classes = classes.toDF(f"class_{side}", f"doc_id_{side}", f"rows_{side}")
        pairs = null_safe_join(
            pairs.withColumnRenamed(side, f"class_{side}"),
            side_classes,
            [f"class_{side}"],
        )

    cross_class_counts = pairs.selectExpr(
        "stack(2, class_a, rows_b, class_b, rows_a) AS (class_id, others)"
    )
    match_counts = cross_class_counts.union(classes.selectExpr("class_id", "rows - 1"))
    doc_match_counts = null_safe_join(
        doc_classes,
        match_counts.groupBy("class_id").agg(F.sum("others").alias("n_links")),
        ["class_id"],
        "left",
    )
    pair_columns = ["class_a", "class_b", "doc_id_a", "doc_id_b", "n_shared", "n_union"]
    return JaccardJoinResult(
        doc_match_counts.selectExpr(
            "doc_id", "class_id", "coalesce(n_links, 0) AS n_links"
        ),
        pairs.selectExpr(*pair_columns, "n_shared / n_union AS jaccard"),
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _assign_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity,
    block_bytes: int,
    tile_bytes: int,
) -> DataFrame:
    # Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    with default_setting(documents.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        members, sets, num_blocks = _build_members_and_sets(
            documents, similarity, block_bytes
        )
        candidates = sets.filter("text IS NOT NULL")
        pivot_components = _renumber_components_by_size(
            connected_components(_links_to_pivots(candidates, similarity, num_blocks)),
            num_blocks,
        )
        labelled_candidates = (
            _with_component(candidates, pivot_components)
            .select("set_id", "component", "text")
            .coalesce(num_blocks)
        )
        merges = connected_components(
            find_component_edges(
                labelled_candidates, similarity, block_bytes // 2, tile_bytes
            )
        )
        merges = materialize(
            merges.selectExpr("node AS component", "component AS merged").coalesce(
                num_blocks
            )
        )

    components = null_safe_join(
        _with_component(sets, pivot_components), merges, ["component"], "left"
    )
    components = components.selectExpr(
        "digest", "n_shingles", "coalesce(merged, component) AS component"
    )
    doc_components = materialize(
        null_safe_join(members, components, ["digest"]).coalesce(num_blocks)
    )
    groups = doc_components.filter("n_shingles > 0").groupBy("component")
    representatives = groups.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    ).filter("size > 1")
    joined_df = null_safe_join(
        doc_components,
        materialize(representatives.coalesce(num_blocks)),
        ["component"],
        "left",
    )
    return joined_df.withColumn("component_id", F.coalesce("first_id", "doc_id"))


def _build_members_and_sets(
    documents: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return each row's `doc_id` and `digest`, the output of `_build_candidate_sets`, and the number of text blocks."""
    if not 0 < similarity.percent <= 100 or similarity.width < 1:
        raise ValueError(
            "the similarity must lie between 1 and 100 percent, and shingles need a word"
        )
    texts = documents.select("doc_id", _text_digest().alias("digest"), "text")
    members = materialize(
        texts.select("doc_id", "digest", F.octet_length("text").alias("n_bytes"))
    )
    num_blocks = block_count(
        documents.sparkSession, members.agg(F.sum("n_bytes")).first()[0], block_bytes
    )
    # No step uses more tasks than there are blocks: most shuffle a few bytes per document, or only the candidates.
    sets = materialize(
        _build_candidate_sets(texts.drop("doc_id"), similarity, num_blocks).coalesce(
            num_blocks
        )
    )
    return members.drop("n_bytes"), sets, num_blocks


def _build_candidate_sets(
    texts: DataFrame, similarity: JaccardSimilarity, num_blocks: int
) -> DataFrame:
    """Return one row per distinct text, with `text` set to null unless a similar text may exist."""
    subset_agg = KeyAggregation(
        "subsets",
        num_blocks // 2 + 1,
        {"holders": Aggregator(np.add, np.uint16)},
        lambda totals: totals["holders"] > 1,
    )

    def segment_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, Segments]:
        """Return the block's distinct texts, their set sizes and their segments."""
        block = block.sort_by("digest")
        block = block.filter(run_start_mask(block["digest"].to_numpy()))
        sets = similarity.hashed_sets(Texts.of(block["text"]))
        return block, sets.sizes, similarity.segments(sets)

    def emit_subsets(block: pa.Table) -> pa.Table:
        _, _, segments = segment_block(block)
        return subset_agg.report(
            block["block"][0].as_py(),
            segments.subsets()[segments.sizes() > 0],
            holders=1,
        )

    def mark_candidates(block: pa.Table, aggregates: pa.Table) -> pa.Table:
        block, sizes, segments = segment_block(block)
        subsets = segments.subsets()
        is_nonempty = segments.sizes() > 0
        is_shared, totals = subset_agg.look_up(aggregates, subsets)
        can_match = (
            row_sums(is_nonempty & ~is_shared, segments.offsets)
            <= similarity.max_distance(sizes)[segments.owners]
        )
        is_candidate = np.bincount(segments.owners[can_match], minlength=len(block)) > 0

        band_indices = offsets_to_row_indices(segments.offsets)
        set_indices = segments.segment_owners()
        key_indices = np.flatnonzero(is_nonempty & is_shared & can_match[band_indices])
        key_indices = key_indices[
            np.lexsort((subsets[key_indices], band_indices[key_indices]))
        ]
        key_indices = key_indices[
            concat_ranges(0, np.bincount(band_indices[key_indices]))
            < _BLOCKING_KEYS_PER_BAND
        ]
        log_frequency_sums = np.bincount(
            set_indices[is_nonempty],
            np.log1p(totals["holders"][is_nonempty]),
            len(block),
        )
        columns = {
            "digest": block["digest"],
            "set_id": np.arange(len(block)) * num_blocks + block["block"][0].as_py(),
            "n_shingles": sizes,
            "text": nullify_where(block["text"], ~is_candidate),
            "hooks": to_list_array(
                subsets[key_indices].view(np.int64),
                lengths_to_offsets(
                    np.bincount(set_indices[key_indices], minlength=len(block))
                ),
            ),
            "typicality": log_frequency_sums
            / np.maximum(
                np.bincount(set_indices[is_nonempty], minlength=len(block)), 1
            ),
        }
        return pa.table(columns)

    prefiltered_df = texts.mapInArrow(_drop_recent_duplicates, texts.schema)
    blocks = prefiltered_df.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(num_blocks))
    ).groupBy("block")
    aggregates_df = subset_agg.answers(
        blocks.applyInArrow(emit_subsets, subset_agg.schema)
    )
    schema = "digest BINARY, set_id BIGINT, n_shingles BIGINT, text STRING, hooks ARRAY<BIGINT>, typicality DOUBLE"
    return blocks.cogroup(aggregates_df.groupBy("block")).applyInArrow(
        mark_candidates, schema
    )


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side before the shuffle by dropping texts that this task has recently emitted."""
    seen = set()
    for batch in batches:
        if len(seen) > _DIGEST_CACHE_SIZE:
            seen.clear()
        index_by_digest = {
            digest: index
            for index, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(index_by_digest)
        yield batch.take(pa.array(index_by_digest.values(), pa.int64()))


def _links_to_pivots(
    candidates: DataFrame, similarity: JaccardSimilarity, num_partitions: int
) -> DataFrame:
    """Verify each set against the pivot (most typical set) of each of its blocking keys, and return the matches.

    A set's blocking keys (`hooks`) are its shared subsets with the smallest signatures.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            sets = similarity.exact_sets(
                Texts.of(pa.concat_arrays([pairs["text_a"], pairs["text_b"]]))
            )
            pair_shingle_keys = np.sort(
                offsets_to_row_indices(sets.offsets) % len(pairs) << 32 | sets.members
            )
            n_shared = np.bincount(
                pair_shingle_keys[~run_start_mask(pair_shingle_keys)] >> 32,
                minlength=len(pairs),
            )
            yield pairs.select(["a", "b"]).filter(
                similarity.holds(n_shared, *sets.sizes.reshape(2, -1))
            )

    keyed_df = candidates.selectExpr(
        "set_id AS b", "n_shingles", "typicality", "explode(hooks) AS hook"
    )
    pivots = keyed_df.groupBy("hook").agg(
        F.max(F.struct("typicality", "b", "n_shingles")).alias("pivot")
    )
    size_columns = "n_shingles, pivot.n_shingles"
    pair_filter = f"b <> pivot.b AND 100 * least({size_columns}) >= {similarity.percent} * greatest({size_columns})"
    pairs = (
        null_safe_join(keyed_df, pivots.coalesce(num_partitions), ["hook"])
        .filter(pair_filter)
        .selectExpr("pivot.b AS a", "b")
    )
    pairs = pairs.coalesce(num_partitions).distinct()
    for side in "ba":
        texts = candidates.selectExpr(f"set_id AS {side}", f"text AS text_{side}")
        # A left join never broadcasts the pairs. Broadcasting would put all of a pivot's pairs in one task, causing skew.
        pairs = null_safe_join(pairs.coalesce(num_partitions), texts, [side], "left")
    return pairs.coalesce(num_partitions).mapInArrow(verify_pairs, "a BIGINT, b BIGINT")


def _renumber_components_by_size(
    components: DataFrame, num_partitions: int
) -> DataFrame:
    """Renumber components so that larger ones sort before smaller ones, and all sort before singletons."""
    components = materialize(components.coalesce(num_partitions))
    with_sizes_df = null_safe_join(
        components,
        components.groupBy("component").count().coalesce(num_partitions),
        ["component"],
    )
    component_expr = (
        f"component - shiftleft(ceil(log2(count)), {_SET_ID_BITS}) AS component"
    )
    return materialize(
        with_sizes_df.selectExpr("node AS set_id", component_expr).coalesce(
            num_partitions
        )
    )


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
