"""Silver layer: the latest version of each request, with standardized column names."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.wallclock import day_of, in_silver_window
from civiclake.operators.dedup import (
    deduplicate_on_latest_day,
    deduplicate_by_key,
    total_order,
)
from civiclake.schema import NULL_MARKER, SILVER_NAMES, TEXT_COLUMNS

ID = "id_service_request"

# Versions of a request usually share a creation time, so the last action and closing times break
# ties. Ordering by the remaining columns makes deduplication deterministic.
RECENCY_COLUMNS = ("dt_created", "dt_resolution_action_updated", "dt_closed")
VERSION_ORDER = total_order(
    [name for name in SILVER_NAMES.values() if name != ID], RECENCY_COLUMNS
)

# Bronze columns whose null marker is replaced with null in silver.
NULL_MARKER_COLUMNS = ("facility_type",)

# Predicate for bronze rows that have both a request key and a creation time.
HAS_KEY_AND_CREATED_DATE = "unique_key IS NOT NULL AND created_date IS NOT NULL"

# Helper column that `deduplicate_for_merge` can use to partition and sort its output.
CREATION_DAY = "_creation_day"


def clear_null_markers(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Replace values that are exactly 'N/A' with null, by default in all bronze string columns."""
    return df.withColumns(
        {name: F.expr(f"nullif({name}, '{NULL_MARKER}')") for name in columns}
    )


def standardize(
    bronze: DataFrame,
    marker_columns: Sequence[str] = NULL_MARKER_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply silver column names and clear null markers in `marker_columns`. `keep` lists passthrough columns."""
    cleaned = clear_null_markers(bronze, marker_columns)
    return cleaned.selectExpr(
        *(f"{name} AS {silver_name}" for name, silver_name in SILVER_NAMES.items()),
        *keep,
    )


def with_process_time(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add `dt_process` as a literal, so that it is identical across rows and task retries."""
    return df.withColumn("dt_process", F.lit(run_time or datetime.now(UTC)))


def deduplicate_for_merge(
    bronze: DataFrame, partition_by_day: bool = False, existing: DataFrame | None = None
) -> DataFrame:
    """Deduplicate bronze rows to match the result of merging them into silver day by day, in date order.

    Within the silver window, keep the latest row per key and one null-key row per day.
    With `partition_by_day`, range-partition and sort the output by an added `CREATION_DAY` column, and exclude
    requests that have a later creation day in the `existing` silver rows.
    """
    keys = ["unique_key", "_keyless_day"]
    null_key_day = F.when(F.isnull("unique_key"), day_of("created_date"))
    candidates = bronze.filter(in_silver_window("created_date")).withColumn(
        "_keyless_day", null_key_day
    )
    if existing is not None:
        existing = (
            existing.dropna(subset=ID)
            .select(ID, F.lit(None), day_of("dt_created"))
            .toDF(*keys, CREATION_DAY)
        )
    return _get_latest_per_key(candidates, keys, partition_by_day, existing)


def get_latest_versions(bronze: DataFrame) -> DataFrame:
    """Return the latest row per request with a key and creation time, using silver names but no window filter."""
    return _get_latest_per_key(bronze.filter(HAS_KEY_AND_CREATED_DATE), ["unique_key"])


def get_latest_timestamps(bronze: DataFrame) -> DataFrame:
    """Return the id, recency and agency columns of `get_latest_versions`, reading only those six from bronze.

    Versions are ordered by these columns first, so the other 38 cannot change the result.
    """
    projected = (
        bronze.filter(HAS_KEY_AND_CREATED_DATE)
        .withColumnsRenamed(SILVER_NAMES)
        .select(ID, *RECENCY_COLUMNS, "cd_agency", "nm_agency")
    )
    return deduplicate_by_key(projected, [ID], RECENCY_COLUMNS)


def filter_newer_versions(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep `versions` of existing requests whose action time is later than that of all silver rows with their id."""
    latest_actions = silver.groupBy(ID).agg(
        F.max("dt_resolution_action_updated").alias("known_action")
    )
    candidates = versions.filter("dt_resolution_action_updated IS NOT NULL")
    is_newer = "known_action IS NULL OR dt_resolution_action_updated > known_action"
    return candidates.join(latest_actions, ID).filter(is_newer).drop("known_action")


def _get_latest_per_key(
    bronze: DataFrame,
    keys: Sequence[str],
    partition_by_day: bool = False,
    existing: DataFrame | None = None,
) -> DataFrame:
    bronze_names = {silver_name: name for name, silver_name in SILVER_NAMES.items()}
    recency_columns = [bronze_names[name] for name in RECENCY_COLUMNS]
    if not partition_by_day:
        return standardize(deduplicate_by_key(bronze, keys, recency_columns))
    bronze_with_day = bronze.withColumn(CREATION_DAY, day_of("created_date"))
    return standardize(
        deduplicate_on_latest_day(
            bronze_with_day, keys, CREATION_DAY, recency_columns, existing
        ),
        keep=[CREATION_DAY],
    )
