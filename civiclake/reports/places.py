"""Geospatial reports: borough imputation, grid density and hotspot detection."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.measures import most_frequent
from civiclake.layers.silver import ID
from civiclake.operators.components import connected_components
from civiclake.operators.joins import null_safe_join
from civiclake.schema import NULL_MARKER
from civiclake.session import materialize

X_COLUMN = "vl_x_coordinate_state_plane"
Y_COLUMN = "vl_y_coordinate_state_plane"

# Non-null placeholder values for an unknown borough.
UNKNOWN_BOROUGHS = ("", "Unspecified", NULL_MARKER)

_CELL_KEYS = ["cell_x", "cell_y"]
_NEIGHBOURHOOD_OFFSETS = list(product((-1, 0, 1), repeat=2))


def borough_from_zip(silver: DataFrame) -> DataFrame:
    """Propose the ZIP code's most frequent borough for each row missing one, with its share of known rows as support."""
    is_unknown = F.isnull("cd_borough") | F.col("cd_borough").isin(*UNKNOWN_BOROUGHS)
    borough_counts = (
        silver.filter(~is_unknown & F.isnotnull("cd_incident_zip"))
        .groupBy("cd_incident_zip", "cd_borough")
        .count()
    )
    zip_lookup = borough_counts.groupBy("cd_incident_zip").agg(
        most_frequent("cd_borough", "count").alias("proposed_borough"),
        (F.max("count") / F.sum("count")).alias("support"),
    )
    missing_borough = silver.filter(is_unknown).select(
        ID, "cd_incident_zip", "cd_borough"
    )
    return null_safe_join(missing_borough, zip_lookup, ["cd_incident_zip"], "left")


def grid_density(silver: DataFrame, cell_size_feet: int = 1000) -> DataFrame:
    """Compute the request count, 3x3 neighbourhood total and top complaint type for each non-empty grid cell."""
    type_counts = (
        _assign_grid_cells(silver, cell_size_feet)
        .groupBy(*_CELL_KEYS, "nm_complaint_type")
        .count()
    )
    cells = type_counts.groupBy(*_CELL_KEYS).agg(
        F.sum("count").alias("requests"),
        most_frequent("nm_complaint_type", "count").alias("top_type"),
    )
    zero_offset_filter = "FILTER (WHERE step_x = 0 AND step_y = 0)"
    density = (
        _replicate_by_offsets(cells, _NEIGHBOURHOOD_OFFSETS)
        .groupBy(*_CELL_KEYS)
        .agg(
            F.expr(f"max(requests) {zero_offset_filter} AS requests"),
            F.sum("requests").alias("requests_around"),
            F.expr(f"max(top_type) {zero_offset_filter} AS top_complaint_type"),
        )
    )
    return density.filter("requests IS NOT NULL")


def hotspot_regions(silver: DataFrame, cell_size_feet: int = 1000) -> DataFrame:
    """Find the cells with more requests than the mean non-empty cell and label each with its connected region.

    Cells are adjacent if they share a side or corner. A region is identified by its smallest (cell_x, cell_y).
    """
    cells = materialize(
        _assign_grid_cells(silver, cell_size_feet)
        .groupBy(*_CELL_KEYS)
        .agg(F.count("*").alias("requests"))
    )
    floored_mean = cells.selectExpr("sum(requests) DIV greatest(count(*), 1)").scalar()
    node_id = F.expr("shiftleft(bigint(cell_x), 32) + cell_y")
    dense_cells = cells.filter(F.col("requests") > floored_mean).withColumn(
        "node", node_id
    )
    forward_neighbours = _replicate_by_offsets(
        dense_cells, [offset for offset in _NEIGHBOURHOOD_OFFSETS if offset > (0, 0)]
    ).selectExpr(*_CELL_KEYS, "node AS a")
    components = connected_components(
        forward_neighbours.join(
            dense_cells.selectExpr(*_CELL_KEYS, "node AS b"), _CELL_KEYS
        )
    )
    region_id = F.coalesce("component", "node").alias("region")
    labelled_cells = dense_cells.join(components, "node", "left").select(
        *_CELL_KEYS, "requests", region_id
    )
    regions = labelled_cells.groupBy("region").agg(
        F.min_by("cell_x", F.struct(*_CELL_KEYS)).alias("region_x"),
        F.min_by("cell_y", F.struct(*_CELL_KEYS)).alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum("requests").alias("region_requests"),
    )
    return null_safe_join(labelled_cells, regions, ["region"]).drop("region")


def _assign_grid_cells(silver: DataFrame, cell_size_feet: int) -> DataFrame:
    cell_exprs = [
        f"int(floor({coordinate} / {cell_size_feet})) AS {name}"
        for coordinate, name in zip((X_COLUMN, Y_COLUMN), _CELL_KEYS)
    ]
    return silver.filter(
        f"{X_COLUMN} IS NOT NULL AND {Y_COLUMN} IS NOT NULL"
    ).selectExpr("*", *cell_exprs)


def _replicate_by_offsets(
    cells: DataFrame, offsets: list[tuple[int, int]]
) -> DataFrame:
    """Replicate each row once per offset, shifting its cell coordinates by that offset."""
    replicated = cells.selectExpr(
        "*", f"inline(array({', '.join(map(str, offsets))})) AS (step_x, step_y)"
    )
    return replicated.withColumns(
        {"cell_x": F.expr("cell_x + step_x"), "cell_y": F.expr("cell_y + step_y")}
    )
