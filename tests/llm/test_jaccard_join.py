import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from civiclake.llm.jaccard_index import find_component_edges
from civiclake.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_self_join,
    near_duplicate_groups,
)
from civiclake.llm.shingle_sets import JaccardSimilarity
from civiclake.llm.texts import Texts
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.test_operators import find_connected_components


def shingles(text: str | None, width: int = 5) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    } - {()}


def find_similar_pairs(
    sets: list[set], threshold_percent: int = 80
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicates on both sides of the threshold, a long transitive chain, and prefixes spanning every size band."""
    rng = random.Random(0)
    base_text = prose(rng, 6)
    tokens = words(rng, 400)
    line = prose(rng, 1)
    return [
        *(apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(120)),
        *(" ".join(tokens[start : start + 49]) for start in range(0, 200, 5)),
        *(
            " ".join(tokens[300 : 300 + length])
            for length in [*range(1, 14), 20, 24, 30, 36, 44, 55]
        ),
        *(f"{line} {' '.join(words(rng, rng.randrange(12)))}" for _ in range(60)),
        *(
            apply_random_edits(rng, text, num_edits)
            for text in [prose(rng, 2) for _ in range(30)]
            for num_edits in (0, 1)
        ),
    ]


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(), JaccardSimilarity(45, 1), JaccardSimilarity(100, 2)],
)
def test_arbitrary_allocation_has_no_false_negatives(similarity):
    texts = make_near_duplicate_texts()
    rng = np.random.default_rng(0)
    hashed_sets = similarity.hashed_sets(Texts.of(pa.array(texts)))
    segments = similarity.segments(hashed_sets)
    allocation = similarity.allocate(
        segments,
        hashed_sets.sizes,
        *rng.integers(0, [[99], [9]], (2, len(segments.sums))),
    )
    (posting_keys, posting_set_ids), segment_set_ids = (
        segments.postings(),
        segments.segment_owners(),
    )

    def is_candidate_pair(probe_id: int, indexed_id: int) -> bool:
        exact_mask = (segment_set_ids == probe_id) & (allocation > 0)
        deletion_mask = (segment_set_ids == probe_id) & (allocation > 1)
        deletion_keys = segments.deletions()[np.repeat(deletion_mask, segments.sizes())]
        probe_keys = {
            *segments.subsets()[exact_mask],
            *~segments.subsets()[deletion_mask],
            *deletion_keys,
        }
        return not probe_keys.isdisjoint(posting_keys[posting_set_ids == indexed_id])

    shingle_sets = [shingles(text, similarity.width) for text in texts]
    assert hashed_sets.sizes.tolist() == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    pairs = [
        pair
        for edge in find_similar_pairs(shingle_sets, similarity.percent)
        for pair in permutations(edge)
    ]
    assert all(
        is_candidate_pair(a, b)
        for a, b in pairs[:: len(pairs) // 600 + 1]
        if hashed_sets.sizes[a] >= hashed_sets.sizes[b]
    )


def test_index_components_match_brute_force_with_small_tiles(spark):
    texts = make_near_duplicate_texts()
    sets_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id AS set_id", "doc_id AS component", "text"
    )
    edges = values(
        find_component_edges(
            sets_df, JaccardSimilarity(), block_bytes=20_000, tile_bytes=12_000
        )
    )
    assert find_connected_components(
        range(len(texts)), edges
    ) == find_connected_components(
        range(len(texts)), find_similar_pairs([*map(shingles, texts)])
    )


def test_groups_match_brute_force(spark):
    texts = [
        *make_near_duplicate_texts(),
        *EDGE_CASE_TEXTS * 2,
        "Crew came É",
        "crew\tCAME É",
        "crew came é",
    ]
    rows = [*zip(random.Random(0).sample(range(-500, 500), len(texts)), texts)]
    rows += [
        rows[0],
        (rows[1][0], "same id, other text"),
        (None, texts[130]),
        (None, "no id"),
    ]
    shingle_sets = [shingles(text) for _, text in rows]

    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows)), tile_bytes=30_000
    )

    expected = []
    for component in find_connected_components(
        range(len(rows)), find_similar_pairs(shingle_sets)
    ):
        min_doc_id = min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        expected += [
            (rows[index][0], len(shingle_sets[index]), min_doc_id)
            for index in component
        ]
    assert values(groups_df) == sort_rows(expected)


def test_pairs_and_link_counts_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    rows = [
        *enumerate(
            [*texts, *texts[:9], *EDGE_CASE_TEXTS * 2, "Crew came É", "crew\tCAME É"]
        )
    ]
    rows += [rows[0], (None, texts[130])]
    shingle_sets = [shingles(text) for _, text in rows]
    first_id_by_text = {}
    for doc_id, text in rows:
        first_id_by_text.setdefault(text, doc_id)
    edges = find_similar_pairs(shingle_sets)

    members_df, pairs_df = jaccard_self_join(
        with_conflicting_columns(make_documents_df(spark, rows)), tile_bytes=12_000
    )

    link_counts = Counter(index for edge in edges for index in edge)
    assert values(members_df, "doc_id", "n_links") == sort_rows(
        [(doc_id, link_counts[index]) for index, (doc_id, _) in enumerate(rows)]
    )
    assert members_df.select("class_id").distinct().count() == len(
        {text or "" for _, text in rows}
    )
    canonical_pairs = {
        tuple(sorted(first_id_by_text[rows[index][1]] for index in edge))
        for edge in edges
    }
    overlaps = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in canonical_pairs
        if a != b
    ]
    id_exprs = [f"{func}(doc_id_a, doc_id_b)" for func in ("least", "greatest")]
    assert values(pairs_df, *id_exprs, "n_shared", "n_union", "jaccard") == sort_rows(
        [
            (a, b, n_shared, n_union, n_shared / n_union)
            for a, b, n_shared, n_union in overlaps
        ]
    )


def test_empty_input_returns_no_members_or_pairs(spark):
    assert [df.count() for df in jaccard_self_join(make_documents_df(spark, []))] == [
        0,
        0,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = prose(random.Random(0))
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (None, text),
        (4, None),
        (5, ""),
        (5, ""),
        (None, "alone"),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (2, text),
        (4, None),
        (5, ""),
    ]
    assert deduplicated_df.dtypes == documents_df.dtypes
