"""Cluster request locations into compact service zones for crew placement."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.reports.places import X_COLUMN, Y_COLUMN
from civiclake.session import materialize

Point = tuple[float, float]

_MAX_ITERATIONS = 100


def service_zones(
    silver: DataFrame, num_zones: int = 20, tolerance: float = 0.015, seed: int = 1
) -> DataFrame:
    """Return each distinct point with its request count and the `zone_id` and coordinates of its nearest centre.

    Uses k-means weighted by request count. No zone is empty, and the distance from each centre to its
    zone's mean is at most `tolerance` times the spatial standard deviation of all requests.
    """
    coordinates_df = silver.selectExpr(f"{X_COLUMN} AS x", f"{Y_COLUMN} AS y").dropna()
    points_df = materialize(
        coordinates_df.groupBy("x", "y").agg(F.count("*").alias("requests"))
    )
    centres = [
        (float(x), float(y)) for x, y, _ in sorted(points_df.take(num_zones + 1))
    ]
    if len(centres) > num_zones:
        (stddev,) = coordinates_df.selectExpr("sqrt(var_pop(x) + var_pop(y))").first()
        centres = _refine_centres(
            points_df,
            _fit_k_means(points_df, num_zones, tolerance * stddev, seed),
            num_zones,
            tolerance * stddev,
        )
    return _assigned(points_df, centres or [(0.0, 0.0)]).drop("squared")


def _fit_k_means(
    points_df: DataFrame, num_zones: int, max_shift: float, seed: int
) -> list[Point]:
    if num_zones == 1:
        return [(0.0, 0.0)]
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points_df
    )
    model = KMeans(
        k=num_zones,
        weightCol="requests",
        tol=max_shift,
        maxIter=_MAX_ITERATIONS,
        seed=seed,
    ).fit(features_df)
    return [(float(x), float(y)) for x, y in model.clusterCenters()]


def _refine_centres(
    points_df: DataFrame, centres: list[Point], num_zones: int, max_shift: float
) -> list[Point]:
    """Iterate until the centres converge and no zone is empty, since MLlib guarantees neither.

    The first check usually passes. Empty or missing zones are reseeded at the farthest points of the widest zones.
    """
    mean = F.struct(
        *(F.expr(f"sum(double({axis}) * requests) / sum(requests)") for axis in "xy")
    ).alias("mean")
    farthest = F.expr("max(struct(squared, double(x), double(y))) AS farthest")
    for _ in range(_MAX_ITERATIONS):
        zone_stats = (
            _assigned(points_df, centres)
            .groupBy("zone_id")
            .agg(mean, farthest)
            .collect()
        )
        if len(zone_stats) == num_zones and all(
            math.dist(zone.mean, centres[zone.zone_id]) <= max_shift
            for zone in zone_stats
        ):
            return centres
        outliers = sorted(
            (zone.farthest for zone in zone_stats if zone.farthest.squared > 0),
            reverse=True,
        )
        centres = sorted(tuple(zone.mean) for zone in zone_stats) + [
            (x, y) for _, x, y in outliers[: num_zones - len(zone_stats)]
        ]
    raise RuntimeError(
        f"the zones did not settle within {_MAX_ITERATIONS} steps; allow a larger tolerance"
    )


def _assigned(points_df: DataFrame, centres: list[Point]) -> DataFrame:
    xs, ys = (
        f"array({', '.join(f'{value}D' for value in axis)})" for axis in zip(*centres)
    )
    distances_sql = ", ".join(
        f"(x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D)" for x, y in centres
    )
    nearest_df = points_df.selectExpr(
        "*", f"array({distances_sql}) AS distances"
    ).selectExpr(
        *points_df.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS zone_id",
        "array_min(distances) AS squared",
    )
    return nearest_df.selectExpr(
        "*", f"{xs}[zone_id] AS centre_x", f"{ys}[zone_id] AS centre_y"
    )
