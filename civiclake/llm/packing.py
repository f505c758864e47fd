"""Best-fit packing of documents into training sequences of several allowed lengths.

Pieces are placed longest first, each in the open sequence where it fits most tightly. If none has room, a new
sequence is opened at the length with the lowest expected cost per token. Finally, each sequence is resized to
the cheapest length that fits its contents (Friesen and Langston, "Variable Sized Bin Packing", 1986; Ding et
al., "Fewer Truncations Improve Language Modeling", 2024).

Only lengths are shuffled. They are hash-partitioned into shards of bounded size, each a representative sample of
all lengths, so packing shards independently wastes little more than one sequence per shard. Duplicate rows are
aggregated into counts, which are distributed evenly across the shards.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import null_safe_join
from civiclake.session import materialize

DEFAULT_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PIECE_COLUMNS = ["doc_id", "token_start", "n_tokens"]
_PLAN_SCHEMA = "doc_id BIGINT, token_start BIGINT, n_tokens BIGINT, sequence_id BIGINT, sequence_length BIGINT, position BIGINT"


def training_costs(
    lengths: Sequence[int], model_width: int = 4096, overhead: int = 64
) -> dict[int, float]:
    """Estimate the transformer cost of each sequence length, in tokens: fixed overhead plus token and attention costs."""
    return {
        length: overhead + length * (1 + length / (6 * model_width))
        for length in lengths
    }


def pack_sequences(
    documents: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Build a packing plan for `documents` (doc_id, n_tokens); `costs` maps each allowed length to its cost.

    Returns one row per piece: the `n_tokens` tokens of `doc_id` starting at `token_start` go at `position` in
    sequence `sequence_id` of length `sequence_length`. Only documents over the maximum length are split, into
    full-length pieces and a remainder. A document with no tokens (0 or null) gets a row with null sequence
    columns. Duplicate rows and null ids are packed normally, other columns are ignored, and row order has no effect.
    """
    costs = dict(training_costs(DEFAULT_LENGTHS) if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    token_counts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "greatest(bigint(n_tokens), 0) AS total"
    )
    pieces = token_counts.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(total - 1, 0), {max_length}L)) AS token_start",
    )
    pieces = pieces.selectExpr(
        "doc_id", "token_start", f"least(total - token_start, {max_length}) AS n_tokens"
    )
    piece_counts = materialize(pieces.groupBy(*_PIECE_COLUMNS).count())
    num_shards = (
        piece_counts.agg(F.sum("count")).first()[0] or 0
    ) // pieces_per_shard + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        sort_keys = [
            (key, "ascending") for key in ("n_tokens", "doc_id", "token_start")
        ]
        shard = (
            shard.select(_PIECE_COLUMNS)
            .take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
            .sort_by(sort_keys)
        )
        placements, bin_lengths = pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        columns = {
            "sequence_id": [
                placement and placement[0] * num_shards + shard_id
                for placement in placements
            ],
            "sequence_length": [
                placement and bin_lengths[placement[0]] for placement in placements
            ],
            "position": [placement and placement[1] for placement in placements],
        }
        for name, values in columns.items():
            shard = shard.append_column(name, pa.array(values, pa.int64()))
        return shard

    sharded = piece_counts.selectExpr(
        "*", f"explode(sequence(0L, least(count, {num_shards}) - 1)) AS turn"
    ).selectExpr(
        *_PIECE_COLUMNS,
        f"(pmod(xxhash64({', '.join(_PIECE_COLUMNS)}), {num_shards}) + turn) % {num_shards} AS shard",
        f"(count - turn - 1) DIV {num_shards} + 1 AS copies",
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLAN_SCHEMA)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[tuple[int, int] | None], list[int]]:
    """Bin-pack `sizes` (sorted ascending). Return each item's (bin, position), or None for size 0, and the bin lengths."""
    prefix_sums = [0, *accumulate(sizes)]
    placements, bin_loads, open_bins, total_free_space = [None] * len(sizes), [], [], 0

    def cost_per_token(length: int, item_index: int) -> float:
        gap = length - sizes[item_index]
        # Of the smaller items that fit the gap, only what the open bins cannot absorb is available to fill it.
        spare_tokens = (
            prefix_sums[bisect_right(sizes, gap, hi=item_index)] - total_free_space
        )
        return costs[length] / (sizes[item_index] + min(gap, max(0, spare_tokens)))

    for item_index in reversed(range(bisect_right(sizes, 0), len(sizes))):
        size = sizes[item_index]
        if (best_fit_index := bisect_left(open_bins, (size,))) < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost_per_token(length, item_index), length)
                for length in costs
                if length >= size
            )
            bin_index = len(bin_loads)
            bin_loads.append(0)
            total_free_space += free_space
        placements[item_index] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += size
        total_free_space -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return placements, [
        min((cost, length) for length, cost in costs.items() if length >= load)[1]
        for load in bin_loads
    ]


def fill_sequences(plan: DataFrame, documents: DataFrame, padding_id: int) -> DataFrame:
    """Build token sequences by applying a `pack_sequences` plan to `documents` (doc_id, ids).

    Returns each `sequence_id` with its padded `ids` and the start `positions` of its pieces. Duplicate rows each
    fill their own slot, and the join on `doc_id` is null-safe. Documents that share an id but have different tokens
    raise an error, because the plan cannot distinguish them.
    """
    piece = F.struct(
        "position",
        F.slice("ids", F.col("token_start") + 1, F.col("n_tokens")).alias("ids"),
    )
    tokens = documents.select("doc_id", "ids").filter("size(ids) > 0").distinct()
    joined = null_safe_join(plan.filter("sequence_id IS NOT NULL"), tokens, ["doc_id"])
    sequences = joined.groupBy("sequence_id", "sequence_length").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("n_tokens").alias("used"),
    )
    padding = F.array_repeat(F.lit(padding_id), F.expr("int(sequence_length - used)"))
    has_id_conflict = F.size(F.array_distinct("pieces.position")) < F.size("pieces")
    conflict_error = F.raise_error(F.lit("documents with different tokens share an id"))
    ids = F.when(has_id_conflict, conflict_error).otherwise(
        F.concat(F.flatten("pieces.ids"), padding)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.position").alias("positions")
    )
