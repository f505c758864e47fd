"""Exact spatiotemporal neighbour search that avoids enumerating all neighbour pairs.

Events have a unique `id`, a `kind`, a time `t` and coordinates `x` and `y`. All except `kind` are integers.

- A *cell* is a grid square small enough that any two events in it are within the distance threshold.
- A *slice* is a time bucket as long as the duration threshold.
- A *box* groups the events with the same kind, cell and slice, which are therefore all neighbours.
- A *tile* is a square of cells. Rows are shuffled by tile and replicated only near tile boundaries.
- A *block* is one shuffle partition of the events, range-partitioned by time and id to stay balanced under skew.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.operators.components import connected_components
from civiclake.operators.joins import null_safe_join
from civiclake.session import materialize, get_shuffle_partitions

_BOX_KEYS = ("kind", "slice", "cell_x", "cell_y")
_TILE_KEYS = ("kind", "slice", "tile_x", "tile_y")
_BLOCK_TILE_KEYS = ("kind", "block", "tile_x", "tile_y")
_TILE_SIDE_IN_CELLS = 8

# Maps each side of a box to (perpendicular axis, sort order of points from that side inwards, opposite side).
_SIDES = {
    "west": ("x", F.asc, "east"),
    "east": ("x", F.desc, "west"),
    "south": ("y", F.asc, "north"),
    "north": ("y", F.desc, "south"),
}


@dataclass(frozen=True)
class ProximityThreshold:
    """Two events of the same kind are neighbours if they are at most `distance` and at most `duration` apart."""

    distance: int
    duration: int

    @property
    def cell_side(self) -> int:
        """The largest side length that keeps a cell's opposite corners within `distance`."""
        return math.isqrt(self.distance**2 // 2) + 1

    @property
    def cell_steps(self) -> list[tuple[int, int]]:
        """The (dx, dy) offsets from a cell to all cells that can contain a neighbour, including itself."""
        gaps = {
            offset: max(0, (abs(offset) - 1) * self.cell_side + 1)
            for offset in range(-2, 3)
        }
        return [
            (dx, dy)
            for dx, dy in product(gaps, gaps)
            if gaps[dx] ** 2 + gaps[dy] ** 2 <= self.distance**2
        ]


class _Bounds(NamedTuple):
    """SQL expressions for the inclusive bounds of a rectangle."""

    left: str
    right: str
    bottom: str
    top: str


def find_latest_neighbours(
    events_df: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Find each event's latest preceding neighbour in (t, id) order, omitting events that have none.

    Returns id, earlier_id, duration and distance. Within any cell, an event can be the latest neighbour of only
    the next event in that cell, since all later ones have that event as a more recent neighbour. Each event is
    therefore replicated to the surrounding cells and compared once per cell, regardless of cell density.

    Blocks are scanned in parallel, each extended with the next event of every cell, replicated from later blocks.
    """
    # Range boundaries are sampled, so materialize the blocks to keep them consistent across uses.
    events_df = events_df.select("id", "kind", "t", "x", "y")
    partitioned_df = events_df.repartitionByRange(
        get_shuffle_partitions(events_df.sparkSession), "t", "id"
    )
    block_events_df = _assign_boxes(
        materialize(partitioned_df.withColumn("block", F.spark_partition_id())),
        threshold,
    ).drop("slice")
    tiled_df = _replicate_to_tiles(
        block_events_df, _point_bounds(""), threshold.distance, threshold
    ).withColumn("borrowed", F.lit(False))
    lookahead_df = _replicate_to_tiles(
        _replicate_to_earlier_blocks(block_events_df, threshold),
        _point_bounds(""),
        0,
        threshold,
    )
    pairs_df = _find_pairs_by_cell(
        tiled_df.unionByName(lookahead_df.withColumn("borrowed", F.lit(True))),
        threshold,
    )
    latest_df = pairs_df.groupBy("id").agg(
        F.max(F.struct("earlier_t", "earlier_id", "duration", "squared")).alias("pair")
    )
    return latest_df.selectExpr(
        "id", "pair.earlier_id", "pair.duration", "sqrt(pair.squared) AS distance"
    )


def with_chain_id(events_df: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Add `chain`, the id of the connected component formed by transitively linking neighbouring events.

    The graph has one node per box, and an edge between nearby boxes that contain a pair of neighbours.
    """
    box_events_df = _assign_boxes(events_df, threshold)
    boxes_df = materialize(_summarize_boxes(box_events_df))
    components_df = connected_components(_build_box_edges(boxes_df, threshold))
    chains_df = boxes_df.join(components_df, "node", "left").selectExpr(
        *_BOX_KEYS, "coalesce(component, node) AS chain"
    )
    return null_safe_join(box_events_df, chains_df, _BOX_KEYS).select(
        *events_df.columns, "chain"
    )


def _replicate_to_earlier_blocks(
    block_events_df: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Replicate the first event per cell and block to the earlier blocks where it may be that cell's next event."""
    spans = sorted(
        block_events_df.groupBy("block")
        .agg(F.min("t").alias("start"), F.max("t").alias("end"))
        .collect()
    )
    end_times = [span.end for span in spans]
    boundaries = {
        "block": [span.block for span in spans[1:]],
        "latest": [end + threshold.duration for end in end_times[:-1]],
        "reaches": [
            spans[bisect_left(end_times, span.start - threshold.duration)].block
            for span in spans[1:]
        ],
    }
    # One row per shuffle partition, so it is small enough to broadcast.
    boundaries_df = block_events_df.sparkSession.createDataFrame(
        pa.table(boundaries, pa.schema(dict.fromkeys(boundaries, pa.int64())))
    )
    cell_keys = ("kind", "cell_x", "cell_y")
    candidates_df = block_events_df.join(F.broadcast(boundaries_df), "block").filter(
        "t <= latest"
    )
    first_events_df = candidates_df.groupBy(*cell_keys, "block", "reaches").agg(
        F.min(F.struct("t", "id", "x", "y")).alias("event")
    )
    start_block = F.greatest(
        "reaches", F.lag("block").over(Window.partitionBy(*cell_keys).orderBy("block"))
    )
    lookahead_df = first_events_df.withColumn("since", start_block)
    return lookahead_df.selectExpr(
        *cell_keys, "event.*", "explode(sequence(since, block - 1)) AS block"
    )


def _find_pairs_by_cell(
    tiled_df: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Pair each event with the next event in each of its candidate cells, keeping only neighbour pairs."""
    descending_window = Window.partitionBy(
        *_BLOCK_TILE_KEYS, "cell_x", "cell_y"
    ).orderBy(F.desc("t"), F.desc("id"))
    cell_event = F.when(F.col("at_home"), F.struct("t", "id", "x", "y"))
    next_cell_event = F.last(cell_event, ignorenulls=True).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _expand_to_candidate_cells(tiled_df, threshold)
        .withColumn("next", next_cell_event)
        .filter("NOT borrowed")
        .withColumn(
            "squared", F.expr(_squared_distance_sql("next.x - x", "next.y - y"))
        )
        .selectExpr(
            "next.id",
            "t AS earlier_t",
            "id AS earlier_id",
            "next.t - t AS duration",
            "squared",
        )
        .filter(
            f"duration <= {threshold.duration} AND squared <= {threshold.distance**2}"
        )
    )


def _expand_to_candidate_cells(
    tiled_df: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Emit each event for its own cell (`at_home`) and for every cell where it could be the latest neighbour."""
    in_tile = " AND ".join(
        f"{_floor_div_sql(f'cell_{axis}', _TILE_SIDE_IN_CELLS)} = tile_{axis}"
        for axis in "xy"
    )

    # Skip expansion if there is no next event, or if the next event supersedes this one at the same coordinates.
    location = F.struct("x", "y")
    should_expand = ~F.col("borrowed") & (
        F.lead(location).over(Window.partitionBy(*_BLOCK_TILE_KEYS).orderBy("t", "id"))
        != location
    )
    offsets_sql = f"inline(if(roams, array{tuple(threshold.cell_steps)}, array((0, 0)))) AS (step_x, step_y)"
    cell_exprs = {
        "cell_x": "cell_x + step_x",
        "cell_y": "cell_y + step_y",
        "at_home": "step_x = 0 AND step_y = 0",
    }
    candidates_df = tiled_df.withColumn("roams", should_expand).selectExpr(
        "*", offsets_sql
    )
    candidates_df = candidates_df.withColumns(
        {name: F.expr(sql) for name, sql in cell_exprs.items()}
    )

    cell_side = threshold.cell_side
    cell_bounds = _Bounds(
        *(
            f"(cell_{axis} * {cell_side} + {offset})"
            for axis in "xy"
            for offset in (0, cell_side - 1)
        )
    )
    return candidates_df.filter(
        f"{in_tile} AND {_within_distance_sql(_point_bounds(''), cell_bounds, threshold)}"
    )


def _summarize_boxes(box_events_df: DataFrame) -> DataFrame:
    """Return each box's `node` id, its bounds in space and time (`span`), and its boundary points per side (`edges`).

    A point is dominated, and pruned for a side, if points closer to that side on the same grid line have events
    at least as early and at least as late: any neighbour it has on that side is also a neighbour of one of them.
    """
    points_df = box_events_df.groupBy(*_BOX_KEYS, "x", "y").agg(
        F.min("id").alias("id"), F.min("t").alias("first"), F.max("t").alias("last")
    )
    points_df = points_df.repartition(*_BOX_KEYS)
    for side, (axis, direction, _) in _SIDES.items():
        line_window = Window.partitionBy(
            *_BOX_KEYS, "y" if axis == "x" else "x"
        ).orderBy(direction(axis))
        preceding_window = line_window.rowsBetween(Window.unboundedPreceding, -1)
        is_dominated = (F.min("first").over(preceding_window) <= F.col("first")) & (
            F.max("last").over(preceding_window) >= F.col("last")
        )
        points_df = points_df.withColumn(
            side,
            F.when(is_dominated, None).otherwise(F.struct("x", "y", "first", "last")),
        )
    bounds_sql = "min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1, min(first) AS first, max(last) AS last"
    return points_df.groupBy(*_BOX_KEYS).agg(
        F.min("id").alias("node"),
        F.struct(*(F.collect_list(side).alias(side) for side in _SIDES)).alias("edges"),
        F.expr(f"struct({bounds_sql}) AS span"),
    )


def _build_box_edges(boxes_df: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Build the graph edges (a, b). Each box is compared with at most one box per cell in its slice and in the next."""
    expanded_df = boxes_df.selectExpr(
        "* EXCEPT (slice)", "stack(2, slice, false, slice + 1, true) AS (slice, ahead)"
    )
    left_df = _replicate_to_tiles(
        expanded_df, _span_bounds("span"), threshold.distance, threshold
    )
    right_df = _replicate_to_tiles(boxes_df, _span_bounds("span"), 0, threshold)
    candidate_pairs_df = left_df.selectExpr(
        *_TILE_KEYS, "ahead", "node AS a", "edges AS edges_a", "span AS span_a"
    ).join(
        right_df.selectExpr(
            *_TILE_KEYS, "node AS b", "edges AS edges_b", "span AS span_b"
        ),
        list(_TILE_KEYS),
    )
    spans_within_distance = _within_distance_sql(
        _span_bounds("span_a"), _span_bounds("span_b"), threshold
    )
    return candidate_pairs_df.filter(
        f"(ahead OR a < b) AND {spans_within_distance} AND {_has_neighbours_sql(threshold)}"
    ).select("a", "b")


def _has_neighbours_sql(threshold: ProximityThreshold) -> str:
    """Build a SQL predicate for whether box a and box b, in the same or next slice, contain a pair of neighbours.

    Only boundary points on facing sides are compared, excluding those beyond the threshold from the other box's
    bounds. The search stops at the first pair. Boxes in the same cell can use any side, since only time matters.
    """

    def build_proximity_sql(
        earlier: str, earlier_bounds: _Bounds, later: str, later_bounds: _Bounds
    ) -> str:
        within_duration = f"{later}.first - {earlier}.last <= {threshold.duration}"
        return f"{within_duration} AND {_within_distance_sql(earlier_bounds, later_bounds, threshold)}"

    is_near_a = build_proximity_sql(
        "span_a", _span_bounds("span_a"), "other", _point_bounds("other.")
    )
    is_near_b = build_proximity_sql(
        "spot", _point_bounds("spot."), "span_b", _span_bounds("span_b")
    )
    are_neighbours = build_proximity_sql(
        "spot", _point_bounds("spot."), "other", _point_bounds("other.")
    )
    side_conditions = {
        "east": "span_b.x0 > span_a.x1",
        "west": "span_b.x1 < span_a.x0",
        "north": "span_b.y0 > span_a.y1",
    }
    side_cases_a = " ".join(
        f"WHEN {condition} THEN edges_a.{side}"
        for side, condition in side_conditions.items()
    )
    side_cases_b = " ".join(
        f"WHEN {condition} THEN edges_b.{_SIDES[side][2]}"
        for side, condition in side_conditions.items()
    )
    search_sql = f"exists(CASE {side_cases_a} ELSE edges_a.south END, spot -> {is_near_b} AND exists(others, other -> {are_neighbours}))"
    return f"exists(array(filter(CASE {side_cases_b} ELSE edges_b.north END, other -> {is_near_a})), others -> {search_sql})"


def _assign_boxes(events_df: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    return events_df.selectExpr(
        "*",
        f"{_floor_div_sql('x', threshold.cell_side)} AS cell_x",
        f"{_floor_div_sql('y', threshold.cell_side)} AS cell_y",
        f"{_floor_div_sql('t', threshold.duration)} AS slice",
    )


def _replicate_to_tiles(
    df: DataFrame, bounds: _Bounds, margin: int, threshold: ProximityThreshold
) -> DataFrame:
    """Replicate each row to the tiles (at most four) within `margin` of its `bounds`."""
    tile_side = threshold.cell_side * _TILE_SIDE_IN_CELLS
    for name, low, high in (
        ("tile_x", bounds.left, bounds.right),
        ("tile_y", bounds.bottom, bounds.top),
    ):
        first_tile = _floor_div_sql(f"bigint({low}) - {margin}", tile_side)
        last_tile = _floor_div_sql(f"bigint({high}) + {margin}", tile_side)
        df = df.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS {name}"
        )
    return df


def _point_bounds(prefix: str) -> _Bounds:
    return _Bounds(f"{prefix}x", f"{prefix}x", f"{prefix}y", f"{prefix}y")


def _span_bounds(name: str) -> _Bounds:
    return _Bounds(f"{name}.x0", f"{name}.x1", f"{name}.y0", f"{name}.y1")


def _within_distance_sql(a: _Bounds, b: _Bounds, threshold: ProximityThreshold) -> str:
    gap_x = f"greatest(0L, {a.left} - {b.right}, {b.left} - {a.right})"
    gap_y = f"greatest(0L, {a.bottom} - {b.top}, {b.bottom} - {a.top})"
    return f"{_squared_distance_sql(gap_x, gap_y)} <= {threshold.distance**2}"


def _squared_distance_sql(dx: str, dy: str) -> str:
    return f"bigint({dx}) * ({dx}) + bigint({dy}) * ({dy})"


def _floor_div_sql(value: str, divisor: int) -> str:
    return f"({value} - pmod({value}, {divisor}L)) DIV {divisor}L"
