import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import DataFrame

from civiclake.llm.simhash import (
    NEAR_DUPLICATE_RADIUS,
    _screened,
    compute_fingerprints,
    find_near_duplicates,
    find_near_pairs,
    compute_neighbourhoods,
    compute_set_fingerprints,
)
from tests.builders import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    prose,
    has_no_python_udfs,
    with_conflicting_columns,
)
from tests.stages import recorded_shuffles

# The initial seed used by Spark's `xxhash64`.
SEED = 42


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(first: int, second: int) -> int:
    return ((first ^ second) % (1 << 64)).bit_count()


def simhash(text: str) -> int:
    words, votes = [
        word.encode() for word in re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    ], [0] * 64
    for start in range(max(1, len(words) - 4)):
        shingle, hashed = words[start : start + 5], SEED
        for word in shingle:
            hashed = xxhash.xxh64_intdigest(word, hashed)
        weight = min(8, -(-sum(map(len, shingle)) // 5))
        votes = [
            vote + (weight if hashed >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def make_fingerprints_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, fingerprint BIGINT")


def test_fingerprints_match_weighted_simhash_and_preserve_similarity(spark, capsys):
    rng = random.Random(0)
    text = prose(rng, 60)
    rows = [
        *enumerate(
            [text, apply_random_edits(rng, text, 2), prose(rng, 60), *EDGE_CASE_TEXTS]
        ),
        (None, "one"),
        (0, text),
        (0, "b"),
    ]
    result_df = compute_fingerprints(
        with_conflicting_columns(make_documents_df(spark, rows))
    )

    assert values(result_df) == sort_rows(
        (doc_id, simhash(text or "")) for doc_id, text in set(rows)
    )
    original, edited, unrelated = (simhash(text) for _, text in rows[:3])
    assert distance(original, edited) < 8 and distance(original, unrelated) > 20
    assert has_no_python_udfs(find_near_pairs(result_df), capsys)


@pytest.mark.parametrize("radius, blocks", [(3, 6), (5, 7)])
def test_block_tables_find_each_pair_within_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    centres = [0, *(rng.getrandbits(64) for _ in range(9))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(600)
    ]
    rows = [
        (doc_id, to_signed_int64(rng.choice(centres) ^ mask))
        for doc_id, mask in enumerate(flip_masks)
    ]
    fingerprints_df = make_fingerprints_df(spark, rows)
    distinct = sorted({value for _, value in rows})

    expected_pairs = [
        (a, b, distance(a, b))
        for a, b in combinations(distinct, 2)
        if distance(a, b) <= radius
    ]
    assert values(find_near_pairs(fingerprints_df, radius, blocks)) == expected_pairs
    assert (
        values(find_near_pairs(fingerprints_df, radius, blocks, chunk_size=3))
        == expected_pairs
    )
    neighbours = {
        centre: [doc_id for doc_id, value in rows if distance(centre, value) <= radius]
        for centre in distinct
    }
    assert values(compute_neighbourhoods(fingerprints_df, radius, blocks)) == [
        (centre, len(ids) - 1, ids[0]) for centre, ids in neighbours.items()
    ]


def compute_set_simhash(text: str) -> list[int]:
    words = [word.encode() for word in re.findall(r"[^\x20\x09-\x0D]+", text.lower())]
    shingles = set()
    for start in range(max(1, len(words) - 4)):
        hashed = SEED
        for word in words[start : start + 5]:
            hashed = xxhash.xxh64_intdigest(word, hashed)
        shingles.add(to_signed_int64(hashed))
    features = [*shingles] if len(shingles) % 2 else [*shingles, min(shingles)]
    seeds = [
        xxhash.xxh64_intdigest(feature.to_bytes(8, "little", signed=True), SEED)
        for feature in features
    ]
    parts = []
    for part in range(8):
        hashes = [
            xxhash.xxh64_intdigest(part.to_bytes(4, "little"), seed) for seed in seeds
        ]
        votes = [sum(hashed >> bit & 1 for hashed in hashes) for bit in range(64)]
        parts.append(
            to_signed_int64(
                sum(
                    1 << bit
                    for bit, vote in enumerate(votes)
                    if 2 * vote > len(features)
                )
            )
        )
    return parts


def test_set_fingerprints_match_unweighted_simhash_for_varied_and_duplicate_rows(spark):
    # Synthetic texts of varying length.
    long_text = prose(random.Random(0), 200)
    texts = [
        *(long_text[:length] for length in (30, 2111, 2112, 2113, 5000)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, long_text),
        (0, long_text),
        (0, None),
        (0, ""),
    ]

    result_df = compute_set_fingerprints(
        with_conflicting_columns(make_documents_df(spark, rows * 3).repartition(4))
    )

    assert values(result_df) == sort_rows(
        (doc_id, compute_set_simhash(text or "")) for doc_id, text in set(rows)
    )


def test_short_documents_shuffle_text_instead_of_vote_counts(spark):
    rng = random.Random(0)
    documents_df = make_documents_df(
        spark, [(doc_id, prose(rng, 10)[:200]) for doc_id in range(500)]
    )
    with recorded_shuffles(spark) as shuffles:
        assert len(compute_set_fingerprints(documents_df).collect()) == 500
    assert 0 < sum(shuffle.size for shuffle in shuffles) / 500 < 600


def test_lsh_tables_count_each_near_duplicate_once(spark, capsys):
    # Synthetic texts with random edits.
    rng = random.Random(0)
    originals = [prose(rng, 6) for _ in range(12)]
    texts = [
        *(
            apply_random_edits(rng, text, edits)
            for text in originals
            for edits in (0, 0, 1, 2, 3, 40)
        ),
        *EDGE_CASE_TEXTS,
    ]
    computed_df = compute_set_fingerprints(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    )
    rows = values(computed_df)
    fingerprints_df = spark.createDataFrame(
        [*rows, (-1, None)], "doc_id BIGINT, set_fingerprint ARRAY<BIGINT>"
    )

    neighbours = {
        tuple(a): [
            doc_id
            for doc_id, b in rows
            if sum(map(distance, a, b)) <= NEAR_DUPLICATE_RADIUS
        ]
        for _, a in rows
    }
    assert neighbours[tuple(rows[0][1])] == [0, 1, 2, 3, 4]
    assert values(find_near_duplicates(fingerprints_df, chunk_size=3)) == sorted(
        ([*a], len(ids) - 1, ids[0]) for a, ids in neighbours.items()
    )
    assert has_no_python_udfs(computed_df, capsys)


def make_similar_fingerprints(
    rng: random.Random, count: int, flip_counts: range
) -> list[int]:
    """Generate 512-bit fingerprints by flipping random bits of a shared centre."""
    centre = rng.getrandbits(512)
    return [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(512), rng.choice(flip_counts)))
        for _ in range(count)
    ]


def parts_of(bits: int) -> list[int]:
    return [to_signed_int64((bits >> shift) % (1 << 64)) for shift in range(0, 512, 64)]


def make_set_fingerprints_df(spark, fingerprints: list[int]):
    return spark.createDataFrame(
        [*enumerate(map(parts_of, fingerprints))],
        "doc_id BIGINT, set_fingerprint ARRAY<BIGINT>",
    )


def brute_force_near_duplicates(fingerprints: list[int]) -> list[tuple]:
    neighbours = {
        a: [
            doc_id
            for doc_id, b in enumerate(fingerprints)
            if (a ^ b).bit_count() <= NEAR_DUPLICATE_RADIUS
        ]
        for a in fingerprints
    }
    return sorted((parts_of(a), len(ids) - 1, ids[0]) for a, ids in neighbours.items())


def test_pairs_within_dense_cluster_are_exact_without_lsh_tables(spark):
    rng = random.Random(0)
    fingerprints = [
        *make_similar_fingerprints(rng, 400, range(30, 90)),
        *make_similar_fingerprints(rng, 2000, range(1, 57)),
    ]
    fingerprints += fingerprints[::7]

    result_df = find_near_duplicates(
        make_set_fingerprints_df(spark, fingerprints), miss_rate=0.9, chunk_size=64
    )
    assert values(result_df) == brute_force_near_duplicates(fingerprints)


def test_pairs_across_cluster_boundary_and_outside_clusters_are_counted_once(spark):
    rng = random.Random(1)
    fingerprints = make_similar_fingerprints(rng, 150, range(1, 20))
    bit_order = rng.sample(range(512), 512)
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in bit_order[:length])
        for length in range(0, 512, 20)
    ]
    fingerprints += [
        bits for _ in range(10) for bits in make_similar_fingerprints(rng, 4, range(50))
    ]

    assert values(
        find_near_duplicates(
            make_set_fingerprints_df(spark, fingerprints), chunk_size=1
        )
    ) == brute_force_near_duplicates(fingerprints)


def test_cluster_missed_by_sampling_is_counted_by_lsh_tables(spark, monkeypatch):
    monkeypatch.setattr("civiclake.llm.simhash._CROWD_SAMPLE", 1)
    fingerprints = make_similar_fingerprints(random.Random(2), 600, range(30, 90))

    assert values(
        find_near_duplicates(
            make_set_fingerprints_df(spark, fingerprints), chunk_size=4096
        )
    ) == brute_force_near_duplicates(fingerprints)


@pytest.fixture
def searched(monkeypatch) -> list[DataFrame]:
    """Capture the buckets DataFrame from each pass over the LSH tables."""
    bucket_dfs = []

    def record_buckets(buckets_df: DataFrame, radius: int) -> DataFrame:
        bucket_dfs.append(buckets_df)
        return _screened(buckets_df, radius)

    monkeypatch.setattr("civiclake.llm.simhash._screened", record_buckets)
    return bucket_dfs


def test_fingerprints_just_outside_radius_produce_no_candidate_pairs(spark, searched):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(512) for _ in range(20)]
    outside_radius = [
        bits
        ^ sum(1 << bit for bit in rng.sample(range(512), NEAR_DUPLICATE_RADIUS + 1))
        for bits in fingerprints
    ]
    fingerprints += [
        *outside_radius,
        fingerprints[0] ^ (1 << NEAR_DUPLICATE_RADIUS) - 1,
    ]

    assert values(
        find_near_duplicates(make_set_fingerprints_df(spark, fingerprints))
    ) == brute_force_near_duplicates(fingerprints)
    assert (
        sum(
            _screened(buckets_df, NEAR_DUPLICATE_RADIUS).count()
            for buckets_df in searched
        )
        == 1
    )


def test_comparisons_grow_subquadratically_between_powers_of_two(spark, searched):
    def count_comparisons(num_fingerprints: int) -> int:
        rng = random.Random(num_fingerprints)
        searched.clear()
        find_near_duplicates(
            make_set_fingerprints_df(
                spark, [rng.getrandbits(512) for _ in range(num_fingerprints)]
            )
        )
        bucket_sizes = (
            size
            for buckets_df in searched
            for (size,) in buckets_df.selectExpr("size(members)").collect()
        )
        return sum(size * (size - 1) // 2 for size in bucket_sizes)

    assert count_comparisons(8100) < count_comparisons(4100) * (8100 / 4100) ** 1.6


def test_dense_cluster_with_small_share_of_corpus_is_counted_separately(
    spark, monkeypatch, searched
):
    monkeypatch.setattr("civiclake.llm.simhash._CROWD_SAMPLE", 32)
    rng = random.Random(4)
    fingerprints = [
        *make_similar_fingerprints(rng, 150, range(20, 90)),
        *(rng.getrandbits(512) for _ in range(2000)),
    ]

    assert values(
        find_near_duplicates(make_set_fingerprints_df(spark, fingerprints))
    ) == brute_force_near_duplicates(fingerprints)
    assert (
        sum(
            _screened(buckets_df, NEAR_DUPLICATE_RADIUS).count()
            for buckets_df in searched
        )
        == 0
    )


def test_empty_table_and_null_fingerprints_produce_no_pairs(spark):
    assert (
        compute_neighbourhoods(
            compute_fingerprints(make_documents_df(spark, []))
        ).count()
        == 0
    )
    assert (
        find_near_pairs(
            make_fingerprints_df(spark, [(1, None), (2, None), (3, 0)])
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        find_near_pairs(make_fingerprints_df(spark, []), radius=6, blocks=6)
