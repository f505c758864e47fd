"""Query entry points that run each report against a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.reports import (
    backlog,
    estimates,
    history,
    outcomes,
    places,
    repeats,
    speed,
    volume,
)
from civiclake.sources.dataset import Dataset


def gold_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the gold measures by week and month."""
    return volume.period_rollup(Dataset(spark, data_dir).silver)


def gold_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold measures with subtotals for every combination of dimensions, for dashboards."""
    return volume.dimension_totals(Dataset(spark, data_dir).silver)


def top_complaints_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent complaint types per borough and month."""
    return volume.top_complaints(Dataset(spark, data_dir).silver)


def rolling_week_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's rolling seven-day volume with the previous seven days."""
    return volume.rolling_week_trend(Dataset(spark, data_dir).silver)


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly requests by reporting channel."""
    return volume.channel_mix(Dataset(spark, data_dir).silver)


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's request distribution by hour of the week, for shift planning."""
    return volume.hour_of_week_profile(Dataset(spark, data_dir).silver)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a complaint type's volume spikes above its trailing two-week baseline."""
    return volume.volume_spikes(Dataset(spark, data_dir).silver)


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of hours to close."""
    return speed.resolution_percentiles(Dataset(spark, data_dir).silver)


def board_service_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each community board's resolution time with the citywide mean for the same complaint types."""
    return speed.board_service_gap(Dataset(spark, data_dir).silver)


def closure_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each agency's requests still open by age in days."""
    return speed.closure_curve(Dataset(spark, data_dir).silver)


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily opened, closed and backlog counts per agency."""
    return backlog.open_backlog(Dataset(spark, data_dir).silver)


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open requests by agency, borough and age band."""
    return backlog.backlog_aging(Dataset(spark, data_dir).silver)


def due_date_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requests were closed by their due date."""
    return backlog.due_date_compliance(Dataset(spark, data_dir).silver)


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status history with validity intervals."""
    return history.status_history(Dataset(spark, data_dir).bronze)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between request statuses, including reopenings."""
    return history.status_transitions(Dataset(spark, data_dir).bronze)


def agency_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by first and last agency to show how often they are reassigned."""
    return history.agency_handoffs(Dataset(spark, data_dir).bronze)


def repeat_complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated complaints about the same tax lot into episodes."""
    return repeats.complaint_episodes(Dataset(spark, data_dir).silver)


def recurrence_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a complaint recurs within 30 days of closure."""
    return repeats.recurrence_after_close(Dataset(spark, data_dir).silver)


def nearby_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that are likely duplicates of a recent nearby request."""
    return repeats.nearby_duplicates(Dataset(spark, data_dir).silver)


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests into incidents so that each underlying problem can be counted once."""
    return repeats.incident_clusters(Dataset(spark, data_dir).silver)


def borough_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a borough from the ZIP code for each request missing one."""
    return places.borough_from_zip(Dataset(spark, data_dir).silver)


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request density on a 1000-foot grid."""
    return places.grid_density(Dataset(spark, data_dir).silver)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge high-density grid cells into contiguous regions."""
    return places.hotspot_regions(Dataset(spark, data_dir).silver)


def resolution_outcome_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each agency's resolution descriptions into outcomes such as fixed, nothing found or no access."""
    return outcomes.outcome_groups(Dataset(spark, data_dir).silver)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of hours to close per month and borough."""
    return estimates.resolution_percentiles(Dataset(spark, data_dir).silver)


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses account for a significant share of all requests (heavy hitters)."""
    return estimates.frequent_addresses(Dataset(spark, data_dir).silver)


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requests and tax lots by day, week and month from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    return estimates.refresh_distinct_counts(
        dataset.trial_warehouse().daily_sketches, dataset.bronze
    )
