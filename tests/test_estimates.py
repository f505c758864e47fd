"""Compare approximate aggregates with exact results, using inputs large enough to exceed sketch capacity."""

import math

import pytest

from civiclake.functions.days import DaySet
from civiclake.layers.duckdb_sql import HOURS
from civiclake.reports import queries
from civiclake.reports.estimates import refresh_distinct_counts
from civiclake.schema import BRONZE_SCHEMA, SILVER_NAMES, SILVER_SCHEMA
from civiclake.sources.dataset import BRONZE, SILVER
from tests.builders import DAY, EVE, make_bronze_df, bronze_row, values, write_snapshot
from tests.compare import fetch_sql_rows
from tests.odd_snapshot import write_edge_case_snapshot


def write_large_snapshot(spark, folder) -> str:
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "id DIV 2 AS unique_key",
        "TIMESTAMP_NTZ'2025-04-27 00:00:00' + make_dt_interval(int(id % 7)) AS created_date",
        "created_date + make_dt_interval(0, 0, pmod(hash(id), 90000) - 1000) AS closed_date",
        "if(id % 3 = 0, 1, id) AS bbl",
        "string(if(id % 4 = 0, -(100000 DIV (pmod(hash(id), 100000) + 1)), id)) AS incident_address",
    )
    df.to(BRONZE_SCHEMA).write.parquet(f"{folder}/{BRONZE}.parquet")
    df.withColumnsRenamed(SILVER_NAMES).to(SILVER_SCHEMA).write.parquet(
        f"{folder}/{SILVER}.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module", params=["sample", "large", "odd", "empty"])
def folder(request, spark, sample_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{sample_root}/sf0.1"
    snapshot_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "large":
        return write_large_snapshot(spark, snapshot_dir)
    return (
        write_edge_case_snapshot(snapshot_dir)
        if request.param == "odd"
        else write_snapshot(snapshot_dir)
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = fetch_sql_rows(
        """SELECT period, date_trunc(period, created_date)::DATE, agency,
                  count(*), count(DISTINCT unique_key), count(DISTINCT bbl)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM bronze_requests)
           WHERE created_date IS NOT NULL GROUP BY ALL""",
        folder,
    )
    estimates = {
        row[:3]: row[3:]
        for row in values(queries.approx_distinct_requests(spark, folder))
    }
    assert len(estimates) == len(exact)
    for period, start, agency, row_count, *exact_counts in exact:
        reported_row_count, *approx_counts = estimates[period, start, agency]
        assert reported_row_count == row_count
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_weekly_counts_are_merged_from_stored_daily_sketches(spark, warehouse):
    for day, keys in {EVE: [1, 2], DAY: [2, 3]}.items():
        bronze_df = make_bronze_df(spark, *(bronze_row(key, day=day) for key in keys))
        period_counts_df = refresh_distinct_counts(
            warehouse.daily_sketches, bronze_df, DaySet.only(day)
        )
    assert values(
        period_counts_df.filter("period_type = 'week'"),
        "row_count",
        "approx_requests",
        "approx_lots",
    ) == [(4, 3, 0)]


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact = fetch_sql_rows(
        f"""SELECT date_trunc('month', dt_created)::DATE, cd_borough, list_sort(list({HOURS}))
            FROM silver_requests WHERE dt_closed IS NOT NULL GROUP BY ALL""",
        folder,
    )
    estimates = {
        row[:2]: row[2:]
        for row in values(queries.approx_resolution_percentiles(spark, folder))
    }
    assert len(estimates) == len(exact)
    for month, borough, hours in exact:
        count, *approx_percentiles = estimates[month, borough]
        assert count == len(hours)
        assert approx_percentiles == sorted(approx_percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), approx_percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                hours[max(min_rank, 1) - 1]
                <= estimate
                <= hours[min(max_rank, count) - 1]
            )


def test_frequent_addresses_include_all_heavy_hitters_and_exclude_rare_ones(
    spark, folder
):
    address_counts_sql = "SELECT nm_incident_address, cd_borough, count(*) FROM silver_requests WHERE nm_incident_address <> ''"
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(f"{address_counts_sql} GROUP BY ALL", folder)
    }
    total = sum(exact.values())

    estimates = values(queries.approx_frequent_addresses(spark, folder))

    assert {row[:2] for row in estimates} >= {
        address_key for address_key, count in exact.items() if count >= 0.001 * total
    }
    for address, borough, estimate, reported_total in estimates:
        assert (
            exact[address, borough]
            >= 0.0005 * total
            >= abs(estimate - exact[address, borough])
        )
        assert reported_total == total
