"""Named queries that run the audits against a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.audits import comparisons, landing, tables
from civiclake.layers.silver import ID
from civiclake.operators.data_tests import DataTests, Suite
from civiclake.operators.key_tests import find_failing_keys
from civiclake.sources.dataset import BRONZE, SILVER, SOURCE, Dataset

# Default data tests for the layers of a snapshot.
LAYER_TESTS: Suite = {
    SOURCE: {"unique_key": ["unique", "not_null"]},
    BRONZE: {"unique_key": ["unique", "not_null"], "created_date": ["not_null"]},
    SILVER: {
        ID: [
            "unique",
            "not_null",
            {"relationships": {"to": BRONZE, "field": "unique_key"}},
        ],
        "dt_created": ["not_null"],
        "nm_status": [
            {
                "accepted_values": [
                    "Open",
                    "Assigned",
                    "In Progress",
                    "Pending",
                    "Closed",
                ]
            }
        ],
    },
}


def landed_page_audit(
    spark: SparkSession, data_dir: str, page_limit: int = 100
) -> DataFrame:
    """Check the landing area for unreadable, stale and missing pages."""
    return landing.page_audit(Dataset(spark, data_dir).pages, page_limit)


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing partition for missing and unknown fields."""
    return landing.schema_drift(Dataset(spark, data_dir).pages)


def landed_page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that were landed more than once."""
    return landing.page_overlap(Dataset(spark, data_dir).pages)


def bronze_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries a load would accept or reject, per landing partition and rejection reason."""
    return landing.load_preview(Dataset(spark, data_dir).pages)


def rerun_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from request creation to last update, per agency."""
    return tables.rerun_lookback(Dataset(spark, data_dir).bronze)


def day_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records inside and outside the extract and silver time windows, per day."""
    return tables.day_window_gaps(Dataset(spark, data_dir).source)


def bronze_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicates, conflicting versions and null keys in bronze, per day."""
    return tables.duplicate_audit(Dataset(spark, data_dir).bronze)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column for nulls, distinct values, null markers and maximum string length."""
    return tables.column_profile(Dataset(spark, data_dir).bronze)


def silver_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver ids that fail the `unique` or `not_null` test, with their row counts."""
    return find_failing_keys(Dataset(spark, data_dir).silver, ID)


def silver_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows with implausible timestamps, statuses or coordinates, per agency."""
    return tables.value_checks(Dataset(spark, data_dir).silver)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily record counts across the source, landing, bronze and silver layers."""
    dataset = Dataset(spark, data_dir)
    return comparisons.layer_reconciliation(
        dataset.source, dataset.pages, dataset.bronze, dataset.silver
    )


def source_silver_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that are missing or stale in silver, or deleted from the source."""
    dataset = Dataset(spark, data_dir)
    return comparisons.source_silver_diff(dataset.source, dataset.silver)


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that merging bronze would apply to silver."""
    dataset = Dataset(spark, data_dir)
    return comparisons.preview_silver_changes(dataset.bronze, dataset.silver)


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging bronze would change each agency's daily metrics."""
    dataset = Dataset(spark, data_dir)
    return comparisons.gold_restatement(dataset.bronze, dataset.silver)


def declared_data_tests(
    spark: SparkSession, data_dir: str, suite: Suite = LAYER_TESTS
) -> DataFrame:
    """Return failure counts for each data test declared on the source, bronze and silver tables."""
    dataset = Dataset(spark, data_dir)
    return DataTests(
        suite, {SOURCE: dataset.source, BRONZE: dataset.bronze, SILVER: dataset.silver}
    ).results()
