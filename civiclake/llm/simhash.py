"""SimHash fingerprinting and near-duplicate search, using only built-in Spark expressions.

Each of the 64 bits is a weighted majority vote over a text's terms: a term adds its weight if its hash has that bit
set and subtracts it otherwise (Charikar, 2002). Two fingerprints within a small Hamming distance match on most of their
blocks, so an equi-join on one hash table per combination of blocks finds all such pairs (Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling", 2007).

This works for almost identical texts. At a Jaccard similarity of 0.8, 15% of the bits differ, and 64 bits cannot
distinguish that from chance in a large corpus. `compute_set_fingerprints` therefore produces 512 bits, which
`find_near_duplicates` searches with bit-sampling locality-sensitive hashing (LSH).
"""

import math
import random
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.corpus import null_to_empty, sample_training_rows
from civiclake.operators.joins import null_safe_join
from civiclake.session import default_setting, materialize, get_shuffle_partitions

BITS = 64
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of 64-bit parts in a set fingerprint.
PARTS = 8
# Sets with Jaccard similarity 0.8 have cosine similarity of at least 8/9, so they differ in 78 +/- 8 of 512 bits.
NEAR_DUPLICATE_RADIUS = 112

# Each 64-bit sum packs the vote counts for two bits, one in each half.
_LANES = 32
_BOTH_HALVES = 1 << _LANES | 1
_LOW_HALF = (1 << _LANES) - 1
_MAX_WEIGHT = 8
# Size of the vote sums for one set fingerprint, independent of text length.
_VOTE_BYTES = PARTS * (_LANES + 1) * 8
# Unweighted votes are pre-aggregated in batches small enough for a 4-bit counter.
_NIBBLE_MAX = 15
_EVERY_FOURTH_BIT = 0x1111111111111111

_TABLES_PER_PASS = 16
# Each set of tables mixes two key lengths, so the average key length can grow by fractions of a bit.
_TABLES_PER_SET = 8
_KEYS_PER_CHUNK = 16
# A cell is the coarse LSH bucket used as the shuffle key. Key bits are allocated to cells until a pass has enough
# parallelism for a Spark cluster, then to subtables until a cell fills a task.
_LEAST_CELL_BITS = 4
_MOST_SUBTABLE_BITS = 9
# Recall of a cell's subtables for pairs exactly at the radius. Additional tables compensate for the misses.
_SUBTABLE_TARGET_RECALL = 0.6
_ENTRIES_PER_TASK = 400_000
_PAIRS_PER_BATCH = 65_536
# Unrelated fingerprints already differ by 160 +/- 9 bits over this many parts.
_PREFILTER_PARTS = 5

# A cluster (the `crowd` column) is a group of similar fingerprints large enough to detect in a sample.
# Smaller groups are handled by the LSH tables.
_CROWD_SAMPLE = 4096
_MIN_SAMPLED_MEMBERS = 8
_MAX_CLUSTERS = 64
_MEMBER_COLUMNS_SQL = f"centre, rows, id, {', '.join(f'fingerprint[{part}] AS part_{part}' for part in range(PARTS))}"
_HAMMING_DISTANCE_SQL = " + ".join(
    f"bit_count(a.part_{part} ^ b.part_{part})" for part in range(PARTS)
)


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_size: int = 5
) -> DataFrame:
    """Return `keys` and a 64-bit `fingerprint` for each distinct combination of keys and `text` in `documents`.

    Terms are lowercased shingles of `shingle_size` words; a shorter text yields one shingle. Each occurrence is weighted
    1 to 8 by its mean word length, since long words are rarer and more informative. Null texts and texts without words
    get fingerprint 0. Null keys are preserved, duplicate rows are deduplicated, and other columns are ignored.
    Votes are aggregated map-side, so the shuffle moves 264 bytes per document.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    tokenized = _words(documents, keys).toDF(*key_cols, "text_hash", "words")
    slices_sql = ", ".join(
        f"slice(words, {i + 1}, greatest(size(words) - {shingle_size - 1}, 1))"
        for i in range(shingle_size)
    )
    word_cols = [f"word_{i}" for i in range(shingle_size)]
    shingles = tokenized.selectExpr(
        *key_cols,
        "text_hash",
        f"inline_outer(arrays_zip({slices_sql})) AS ({', '.join(word_cols)})",
    )
    length_sql = " + ".join(f"nvl(octet_length({col}), 0)" for col in word_cols)
    terms = shingles.selectExpr(
        *key_cols,
        "text_hash",
        f"xxhash64({', '.join(word_cols)}) AS hash",
        f"least(({length_sql} + {shingle_size - 1}) DIV {shingle_size}, {_MAX_WEIGHT}) AS weight",
    )
    vote_exprs = [
        f"(shiftright(hash, {bit}) & {_BOTH_HALVES}) * weight" for bit in range(_LANES)
    ]
    return (
        _majority_vote_bits(terms, [*key_cols, "text_hash"], vote_exprs)
        .drop("text_hash")
        .toDF(*keys, "fingerprint")
    )


def compute_set_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_size: int = 5
) -> DataFrame:
    """Like `compute_fingerprints`, but return a 512-bit `set_fingerprint` as an array of `PARTS` longs.

    Each distinct shingle gets one vote regardless of length or frequency, so Hamming distance tracks Jaccard similarity.
    The shingle with the smallest hash breaks ties. Null texts and texts without words share one fingerprint.

    Each document is shuffled in the smaller of two forms, so `documents` is scanned twice. Long texts are aggregated
    map-side into 2,112 bytes of vote sums. Short texts are shuffled as is and aggregated within a single task.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    texts = documents.select(*keys, "text").toDF(*key_cols, "text")
    is_long = F.octet_length(null_to_empty("text")) > _VOTE_BYTES
    # Salt with the input partition ID to avoid skew from duplicate rows; their identical parts are deduplicated below.
    salt_cols = {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    # These tasks hold both the partial and the final aggregates, so each gets half as many texts.
    num_partitions = 2 * get_shuffle_partitions(documents.sparkSession)
    short_texts = (
        texts.filter(~is_long)
        .withColumns(salt_cols)
        .repartition(num_partitions, *key_cols, *salt_cols)
    )
    short_parts = _compute_set_fingerprint_parts(
        short_texts, [*key_cols, *salt_cols], shingle_size
    ).drop(*salt_cols)
    parts = _compute_set_fingerprint_parts(
        texts.filter(is_long), key_cols, shingle_size
    ).unionByName(short_parts)
    fingerprints = parts.groupBy(*key_cols, "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("part", "bits")))["bits"]
    )
    return fingerprints.drop("text_hash").toDF(*keys, "set_fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6, chunk_size: int = 1024
) -> DataFrame:
    """Return each pair of distinct `fingerprint` values within `radius` bits once, as `a` < `b` with their `distance`.

    Duplicate and null fingerprints are dropped. There are C(blocks, radius) hash tables, each keyed on
    (blocks - radius) / blocks of the bits. Choose `blocks` so that the key space exceeds the number of fingerprints:
    the default 20 tables with 32-bit keys suit a few billion. A pair is emitted only by the first table it collides in.

    Near-duplicates cause key skew. Each hot key is split into chunks of about `chunk_size` fingerprints, and each pair
    of chunks gets its own join key, which distributes the comparisons without changing the result.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than the radius, and at most 64")
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    masks = [
        _to_signed(sum(subset)) for subset in combinations(block_masks, blocks - radius)
    ]
    masks_sql = f"array({', '.join(f'{mask}L' for mask in masks)})"
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    entries = distinct.selectExpr(
        "fingerprint", f"posexplode({masks_sql}) AS (table, mask)"
    )
    chunked = _assign_chunk_pairs(
        entries.selectExpr("table", "fingerprint & mask AS key", "fingerprint"),
        chunk_size,
    )
    left = chunked.filter("own <= other").selectExpr(
        "table", "key", "own AS low", "other AS high", "fingerprint AS a"
    )
    right = chunked.filter("own >= other").selectExpr(
        "table", "key", "other AS low", "own AS high", "fingerprint AS b"
    )
    first_table = (
        f"array_position(transform({masks_sql}, mask -> (a ^ b) & mask), 0L) - 1"
    )
    is_new_pair = f"(low < high OR a < b) AND bit_count(a ^ b) <= {radius} AND table = {first_table}"
    pairs = left.join(right, ["table", "key", "low", "high"]).filter(is_new_pair)
    return pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "bit_count(a ^ b) AS distance"
    )


def compute_neighbourhoods(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Summarize the neighbours within `radius` bits of each distinct value in `fingerprints` (doc_id, fingerprint).

    For a row with that fingerprint, `n_links` counts the other rows within the radius, and `first_near_id` is the
    smallest ID among them and the row itself. Exact duplicates are counted without generating pairs. For edited
    copies, use `find_near_duplicates`.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("rows"), F.min("doc_id").alias("id")
        )
    )
    edges = find_near_pairs(distinct, radius, blocks).selectExpr(
        "stack(2, a, b, b, a) AS (centre, fingerprint)"
    )
    neighbours = null_safe_join(edges, distinct, ["fingerprint"]).selectExpr(
        "centre AS fingerprint", "rows", "id"
    )
    neighbourhoods = distinct.unionByName(neighbours).groupBy("fingerprint")
    return neighbourhoods.agg(
        (F.sum("rows") - 1).alias("n_links"), F.min("id").alias("first_near_id")
    )


def find_near_duplicates(
    fingerprints: DataFrame,
    radius: int = NEAR_DUPLICATE_RADIUS,
    miss_rate: float = 1e-3,
    chunk_size: int = 1024,
) -> DataFrame:
    """Like `compute_neighbourhoods`, but for (doc_id, set_fingerprint) rows. Null fingerprints are dropped.

    The default radius matches texts with Jaccard similarity of at least 0.8, half of those at 0.64 and few below 0.5.
    Key length scales with the corpus, so each LSH bucket holds about `chunk_size` / 16 fingerprints. Enough tables are
    used to miss a pair exactly at the radius with probability at most `miss_rate`; that probability drops steeply for
    closer pairs. At the default radius, the cost is roughly O(n^1.4) in the corpus size.
    Tables are searched in batches, and pairs are counted without being materialized.

    Members of a large cluster of similar fingerprints would collide in many tables. These clusters are detected in a
    sample of 4,096 of the fingerprints that share long keys, and their internal links are counted exactly in a separate
    step. The sample only determines how a pair is counted: every fingerprint is still indexed in every table to find
    matches outside its cluster.
    """
    if not (0 <= radius < PARTS * BITS // 2 and 0 < miss_rate < 1):
        raise ValueError(
            "the radius must be less than half of the bits, and the miss rate between 0 and 1"
        )
    with default_setting(fingerprints.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        grouped = fingerprints.filter("set_fingerprint IS NOT NULL").groupBy(
            F.col("set_fingerprint").alias("fingerprint")
        )
        counts = grouped.agg(F.count("*").alias("rows"), F.min("doc_id").alias("id"))
        distinct = materialize(
            counts.withColumn("centre", F.monotonically_increasing_id())
        )
        num_fingerprints = distinct.count()
        members = materialize(_assign_clusters(distinct, num_fingerprints, radius))
        tables = _sample_table_masks(
            math.log2(max(1, _KEYS_PER_CHUNK * num_fingerprints / chunk_size)),
            radius,
            miss_rate,
        )
        pass_starts = range(0, len(tables), _TABLES_PER_PASS)
        cross_cluster = [
            materialize(
                _find_cross_cluster_matches(
                    members, num_fingerprints, tables, start, radius, chunk_size
                )
            )
            for start in pass_starts
        ]
        intra_cluster = materialize(
            _find_intra_cluster_matches(members.filter("crowd > 0"), radius, chunk_size)
        )
    unclustered = members.filter("crowd = 0").select("centre", "rows", "id")
    neighbourhoods = reduce(
        DataFrame.unionByName, [unclustered, intra_cluster, *cross_cluster]
    ).groupBy("centre")
    totals = neighbourhoods.agg(
        (F.sum("rows") - 1).alias("n_links"), F.min("id").alias("first_near_id")
    )
    return distinct.join(totals, "centre").selectExpr(
        "fingerprint AS set_fingerprint", "n_links", "first_near_id"
    )


def _words(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tokenize each document, returning `keys`, a hash of the text and its lowercased words."""
    words = F.array_remove(
        F.split(F.lower(null_to_empty("text")), r"[\x20\x09-\x0D]"), ""
    )
    # Exploding a single-element array stops the optimizer from re-evaluating the split for each use of the words.
    return documents.select(*keys, F.xxhash64("text"), F.explode(F.array(words)))


def _compute_set_fingerprint_parts(
    documents: DataFrame, keys: Sequence[str], shingle_size: int
) -> DataFrame:
    """Compute the `bits` of each set fingerprint `part`, grouped by `keys` and `text_hash`."""
    group_cols = [*keys, "text_hash"]
    starts_sql = f"sequence(1, greatest(size(words) - {shingle_size - 1}, 1))"
    shingles_sql = f"array_distinct(transform({starts_sql}, start -> xxhash64(slice(words, start, {shingle_size}))))"
    shingle_sets = (
        _words(documents, keys)
        .toDF(*group_cols, "words")
        .selectExpr(*group_cols, f"explode(array({shingles_sql})) AS shingles")
    )
    tie_break_sql = "if(size(shingles) % 2 = 0, concat(shingles, array(array_min(shingles))), shingles) AS voters"
    batches_sql = f"transform(sequence(1, size(voters), {_NIBBLE_MAX}), start -> slice(voters, start, {_NIBBLE_MAX}))"
    batches = shingle_sets.selectExpr(*group_cols, tie_break_sql).selectExpr(
        *group_cols, f"explode({batches_sql}) AS ballot"
    )
    bit_counts = _add_bit_counts(
        batches.selectExpr("*", f"explode(sequence(0, {PARTS - 1})) AS part")
    )
    vote_exprs = [
        f"shiftright(tally_{bit % 4}, {bit - bit % 4}) & {0xF * _BOTH_HALVES}"
        for bit in range(_LANES)
    ]
    return _majority_vote_bits(bit_counts, [*group_cols, "part"], vote_exprs)


def _add_bit_counts(batches: DataFrame) -> DataFrame:
    """Add the `weight` of each shingle batch (`ballot`) and the number of its hashes for `part` that set each bit.

    Full adders count all 64 bit positions in parallel. `tally_n` packs 4-bit counts for positions n, n + 4 and so on.
    """
    operands = [f"hash_{i}" for i in range(_NIBBLE_MAX)]
    hash_exprs = (
        f"if(size(ballot) > {i}, xxhash64(get(ballot, {i}), part), 0L) AS {col}"
        for i, col in enumerate(operands)
    )
    batches, bit_planes = batches.selectExpr("*", *hash_exprs), []
    while operands:
        carries = []
        while len(operands) > 1:
            a, b, c, *operands = operands
            batches = batches.selectExpr(
                "*",
                f"{a} ^ {b} ^ {c} AS {a}_sum",
                f"{a} & {b} | {c} & ({a} | {b}) AS {a}_up",
            )
            operands.append(f"{a}_sum")
            carries.append(f"{a}_up")
        bit_planes, operands = bit_planes + operands, carries

    def pack_counts_sql(bit: int) -> str:
        masked_planes = (
            f"shiftright({plane}, {bit}) & {_EVERY_FOURTH_BIT}" for plane in bit_planes
        )
        return f"{' | '.join(f'shiftleft({bits}, {shift})' for shift, bits in enumerate(masked_planes))} AS tally_{bit}"

    return batches.selectExpr(
        "*", "size(ballot) AS weight", *map(pack_counts_sql, range(4))
    )


def _majority_vote_bits(
    terms: DataFrame, keys: Sequence[str], vote_exprs: Sequence[str]
) -> DataFrame:
    """Group by `keys` and set the `bits` backed by over half the `weight`. `vote_exprs` gives a row's votes per lane."""
    lane_sums = (
        F.expr(f"sum({lane}) AS ones_{bit}") for bit, lane in enumerate(vote_exprs)
    )
    votes = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *lane_sums)
    bit_weights = (
        f"shiftright(ones_{bit % _LANES}, {bit - bit % _LANES}) & {_LOW_HALF}"
        for bit in range(BITS)
    )
    bit_exprs = (
        f"if(2 * ({weight}) > total, {_to_signed(1 << bit)}L, 0L)"
        for bit, weight in enumerate(bit_weights)
    )
    return votes.selectExpr(*keys, f"{' | '.join(bit_exprs)} AS bits")


def _sample_table_masks(
    key_bits: float, radius: int, miss_rate: float
) -> list[list[str]]:
    """Return each LSH table's cell mask followed by its subtable masks. A key combines cell and subtable bits.

    Keys average `key_bits` bits. With a single key length, the number of comparisons would grow quadratically
    between each doubling of the corpus.
    """
    bit_match_prob = 1 - radius / (PARTS * BITS)
    rng = random.Random(0)

    def sample_mask(num_bits: int) -> str:
        mask = sum({1 << bit for bit in rng.choices(range(PARTS * BITS), k=num_bits)})
        return _array_literal(np.frombuffer(mask.to_bytes(8 * PARTS, "little"), "<i8"))

    tables, miss_prob = [], 1.0
    while miss_prob > miss_rate:
        for i in range(_TABLES_PER_SET):
            num_bits = int(key_bits + i / _TABLES_PER_SET)
            cell_bits = min(
                num_bits, max(_LEAST_CELL_BITS, num_bits - _MOST_SUBTABLE_BITS)
            )
            subtable_match_prob = bit_match_prob ** (num_bits - cell_bits)
            num_subtables = _required_trials(
                subtable_match_prob, 1 - _SUBTABLE_TARGET_RECALL
            )
            tables.append(
                [
                    sample_mask(cell_bits),
                    *(sample_mask(num_bits - cell_bits) for _ in range(num_subtables)),
                ]
            )
            miss_prob *= 1 - bit_match_prob**cell_bits * (
                1 - (1 - subtable_match_prob) ** num_subtables
            )
            if not miss_prob:
                break
    return tables


def _required_trials(success_prob: float, miss_rate: float) -> int:
    return (
        1
        if success_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-success_prob))
    )


def _find_cross_cluster_matches(
    members: DataFrame,
    num_fingerprints: int,
    masks: Sequence[Sequence[str]],
    start: int,
    radius: int,
    chunk_size: int,
) -> DataFrame:
    """Run one LSH pass from table `start` to find matches outside each fingerprint's cluster.

    For each fingerprint ID (`centre`), return the total `rows` and minimum `id` of matches that no earlier key found.
    Each fingerprint is shuffled to its cell once per table, then grouped by each subtable key within that task.
    """
    table_structs = (
        f"struct({table} AS table, {mask} AS mask, array({', '.join(submasks)}) AS submasks)"
        for table, (mask, *submasks) in enumerate(masks[: start + _TABLES_PER_PASS])
    )
    tables_sql = f"array({', '.join(table_structs)})"
    key_sql = f"xxhash64({', '.join(f'fingerprint[{part}] & mask[{part}]' for part in range(PARTS))})"
    entries = members.selectExpr(
        "*", f"inline(slice({tables_sql}, {start + 1}, {_TABLES_PER_PASS}))"
    )
    cell_size = (2 * chunk_size << _MOST_SUBTABLE_BITS) // _KEYS_PER_CHUNK
    chunked = _assign_chunk_pairs(
        entries.selectExpr(*members.columns, "table", f"{key_sql} AS key"), cell_size
    )

    cell_cols = ["table", "key", "low", "high"]
    num_entries = num_fingerprints * sum(
        len(table) - 1 for table in masks[start : start + _TABLES_PER_PASS]
    )
    num_partitions = max(
        get_shuffle_partitions(members.sparkSession), num_entries // _ENTRIES_PER_TASK
    )
    cells = chunked.selectExpr(
        "*", "least(own, other) AS low", "greatest(own, other) AS high"
    ).repartition(num_partitions, *cell_cols)
    packed = cells.selectExpr(
        "*", f"struct(crowd, {_MEMBER_COLUMNS_SQL}, own) AS member"
    )
    keyed = packed.selectExpr(
        "*", f"posexplode({tables_sql}[table].submasks) AS (subtable, mask)"
    )
    members_by_cluster = F.expr("sort_array(collect_list(member)) AS members")
    buckets = keyed.groupBy(F.expr(f"{key_sql} AS subkey"), "subtable", *cell_cols).agg(
        members_by_cluster
    )

    def build_collision_sql(mask: str) -> str:
        return " AND ".join(
            f"((a.part_{part} ^ b.part_{part}) & {mask}[{part}]) = 0"
            for part in range(PARTS)
        )

    earlier_submasks = (
        "if(seen.table < table, seen.submasks, slice(seen.submasks, 1, subtable))"
    )
    in_earlier_subtable = (
        f"exists({earlier_submasks}, mask -> {build_collision_sql('mask')})"
    )
    is_seen = f"exists({tables_sql}, seen -> seen.table <= table AND {build_collision_sql('seen.mask')} AND {in_earlier_subtable})"
    is_new = f"(low = high OR a.own != b.own) AND NOT {is_seen}"
    # Use a flag: a filter would be pushed down into `_screened`, which Spark could then no longer compile.
    pairs = _screened(buckets, radius).selectExpr("a", "b", f"{is_new} AS is_new")
    edges = pairs.selectExpr(
        "is_new",
        "stack(2, a.centre, b.rows, b.id, b.centre, a.rows, a.id) AS (centre, rows, id)",
    )
    agg_exprs = ("sum(if(is_new, rows, 0)) AS rows", "min(if(is_new, id, NULL)) AS id")
    return edges.groupBy("centre").agg(*map(F.expr, agg_exprs))


def _screened(buckets: DataFrame, radius: int) -> DataFrame:
    """Return the pairs (`a`, `b`) of each bucket's `members` that are within `radius` and do not share a cluster.

    Members are sorted by cluster. Each is compared with those before its cluster, or with all earlier members if it
    is unclustered. Before a pair is built, a prefilter on the first parts rejects unrelated texts, and the full
    distance rejects texts that only share a passage.
    """

    def count_candidates_sql(cluster: str, position: str) -> str:
        return (
            f"if({cluster} = 0, {position}, int(array_position(crowds, {cluster})) - 1)"
        )

    prefilter_parts = range(_PREFILTER_PARTS)
    max_candidates_sql = (
        f"{count_candidates_sql('array_max(crowds)', 'size(crowds) - 1')} AS most"
    )
    candidate_buckets = (
        buckets.selectExpr("*", "members.crowd AS crowds")
        .selectExpr("*", max_candidates_sql)
        .filter("most > 0")
    )
    with_candidates = candidate_buckets.withColumn(
        "crowds", F.expr("slice(crowds, 1, most + 1)")
    ).selectExpr(
        "*",
        f"int({_PAIRS_PER_BATCH} DIV most) + 1 AS step",
        "filter(members, (member, seat) -> seat < most) AS others",
        *(
            f"slice(members.part_{part}, 1, most) AS others_{part}"
            for part in prefilter_parts
        ),
    )
    # All pairs generated from one row are buffered in memory, so large buckets are compared in batches.
    batches_sql = "transform(sequence(1, size(members), step), start -> slice(members, start, step))"
    batches = with_candidates.selectExpr(
        "*", f"posexplode({batches_sql}) AS (number, strip)"
    )
    exploded = batches.selectExpr("*", "posexplode(strip) AS (seat, a)")
    with_counts = exploded.selectExpr(
        "*", f"{count_candidates_sql('a.crowd', 'number * step + seat')} AS partners"
    ).filter("partners > 0")
    candidate_pairs = with_counts.selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS partner"
    )
    prefix_distance = " + ".join(
        f"bit_count(a.part_{part} ^ others_{part}[partner])" for part in prefilter_parts
    )
    full_distance = " + ".join(
        f"bit_count(a.part_{part} ^ others[partner].part_{part})"
        for part in range(PARTS)
    )
    matches = candidate_pairs.filter(
        f"{prefix_distance} <= {radius} AND {full_distance} <= {radius}"
    )
    return matches.selectExpr(
        "table",
        "subtable",
        "low",
        "high",
        "inline(array(struct(a, others[partner] AS b)))",
    )


def _assign_clusters(
    fingerprints: DataFrame, num_fingerprints: int, radius: int
) -> DataFrame:
    """Add the cluster ID (`crowd`, 0 if unclustered) and `is_core`, true within half the radius of the centroid.

    Clusters extend to `radius`. More distant texts have few links into the cluster, which LSH finds more cheaply.
    """
    sample = sample_training_rows(
        materialize(_find_cluster_candidates(fingerprints, num_fingerprints)),
        _CROWD_SAMPLE,
        "fingerprint",
    ).collect()
    centroids = _find_cluster_centroids(
        np.array([row.fingerprint for row in sample], np.int64).view(np.uint64), radius
    )
    hamming_sql = " + ".join(
        f"bit_count(fingerprint[{part}] ^ middle[{part}])" for part in range(PARTS)
    )
    distances_sql = f"transform(cast(array({', '.join(centroids)}) AS ARRAY<ARRAY<BIGINT>>), middle -> {hamming_sql}) AS gaps"
    return fingerprints.selectExpr("*", distances_sql).selectExpr(
        *fingerprints.columns,
        f"if(array_min(gaps) <= {radius}, array_position(gaps, array_min(gaps)), 0) AS crowd",
        f"array_min(gaps) <= {radius // 2} AS is_core",
    )


def _find_cluster_candidates(
    fingerprints: DataFrame, num_fingerprints: int
) -> DataFrame:
    """Return the fingerprints that share a long key with many others, which is rare for unrelated texts.

    Sampling from all fingerprints would miss increasingly large clusters as the corpus grows.
    """
    parts = fingerprints.selectExpr(
        "fingerprint", "posexplode(fingerprint) AS (part, bits)"
    )
    keyed = parts.selectExpr(
        "fingerprint",
        "part",
        f"bits & {(2 << num_fingerprints.bit_length()) - 1}L AS key",
    )
    frequent_keys = (
        keyed.groupBy("part", "key")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLED_MEMBERS)
    )
    return (
        null_safe_join(keyed, materialize(frequent_keys), ["part", "key"])
        .select("fingerprint")
        .distinct()
    )


def _find_cluster_centroids(sample: np.ndarray, radius: int) -> list[str]:
    """Return the centroids (bitwise majorities) of the largest near-duplicate clusters in `sample` as SQL literals.

    Only part of a sparse cluster lies within `radius` of any one member, so each cluster is recentred until it stops
    growing. Treating its parts as separate clusters would leave all links between them to the LSH tables.
    """

    def find_neighbours(fingerprints: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.bitwise_count(fingerprints ^ centroid).sum(axis=1) <= radius
        )

    def compute_centroid(cluster: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.unpackbits(cluster.view(np.uint8), axis=1).mean(axis=0) > 0.5
        ).view(np.uint64)

    clusters = []
    while len(sample):
        indices = find_neighbours(sample, sample[0])
        while (
            1
            < len(indices)
            < len(
                recentred := find_neighbours(sample, compute_centroid(sample[indices]))
            )
        ):
            indices = recentred
        if len(indices) >= _MIN_SAMPLED_MEMBERS:
            clusters.append(sample[indices])
        sample = np.delete(sample, indices, axis=0)
    largest = sorted(clusters, key=len, reverse=True)[:_MAX_CLUSTERS]
    return [
        _array_literal(compute_centroid(cluster).view(np.int64)) for cluster in largest
    ]


def _find_intra_cluster_matches(
    members: DataFrame, radius: int, chunk_size: int
) -> DataFrame:
    """For each `centre`, return the total `rows` and minimum `id` within `radius` in its cluster, including itself.

    All core members are within `radius` of each other, so one aggregation counts their links. The remaining pairs are
    compared in tiles of about `chunk_size` members, producing one row per member and tile. This step is quadratic in
    the size of a sparse cluster.
    """
    core = members.filter("is_core")
    agg_exprs = [F.sum("rows").alias("rows"), F.min("id").alias("id")]
    core_matches = null_safe_join(
        core.select("crowd", "centre"),
        F.broadcast(core.groupBy("crowd").agg(*agg_exprs)),
        ["crowd"],
    )

    group_cols = ["crowd", "is_core"]
    tile_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / chunk_size).alias("tiles")
    )
    tile_key = F.expr(
        "struct(crowd, is_core, pmod(xxhash64(fingerprint), tiles) AS number) AS tile"
    )
    by_tile = null_safe_join(members, F.broadcast(tile_counts), group_cols).groupBy(
        tile_key
    )
    tiles = materialize(
        by_tile.agg(F.expr(f"collect_list(struct({_MEMBER_COLUMNS_SQL})) AS members"))
    )
    other_tiles = tiles.toDF("other", "partners")
    join_condition = F.expr(
        "tile.crowd = other.crowd AND NOT (tile.is_core AND other.is_core)"
    )
    tile_pairs = (
        tiles.select("tile")
        .join(other_tiles.select("other"), join_condition)
        .join(tiles, "tile")
    )
    joined = tile_pairs.repartition(
        get_shuffle_partitions(members.sparkSession), "other"
    ).join(other_tiles, "other")
    tile_matches = joined.selectExpr(
        f"inline(transform(members, a -> aggregate(filter(partners, b -> {_HAMMING_DISTANCE_SQL} <= {radius}), "
        "struct(a.centre AS centre, 0L AS rows, bigint(NULL) AS id), "
        "(so_far, b) -> struct(a.centre AS centre, so_far.rows + b.rows AS rows, least(so_far.id, b.id) AS id))))"
    )
    return (
        tile_matches.unionByName(core_matches.drop("crowd"))
        .groupBy("centre")
        .agg(*agg_exprs)
    )


def _array_literal(parts: np.ndarray) -> str:
    return f"array({', '.join(f'{part}L' for part in parts)})"


def _assign_chunk_pairs(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each entry a chunk (`own`) and replicate it per chunk of its key (`other`). Nearly all keys have one."""
    chunk_counts = entries.groupBy("table", "key").agg(
        F.ceil(F.count("*") / chunk_size).alias("chunks")
    )
    with_counts = null_safe_join(
        entries,
        materialize(chunk_counts.filter("chunks > 1")),
        ["table", "key"],
        "left",
    ).fillna({"chunks": 1})
    return with_counts.selectExpr(
        *entries.columns,
        "pmod(xxhash64(fingerprint), chunks) AS own",
        "explode(sequence(0L, chunks - 1)) AS other",
    )


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)
