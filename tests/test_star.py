from civiclake.functions.days import DaySet
from civiclake.layers.duckdb_sql import HOURS
from civiclake.layers.silver import ID
from civiclake.plans import queries
from civiclake.plans.star import join_facts_to_dimensions, load_star
from civiclake.schema import STAR_DIMENSIONS
from tests.builders import DAY, EVE, make_silver_df, silver_row, values
from tests.compare import assert_matches_sql
from tests.odd_snapshot import write_edge_case_snapshot


def test_joining_on_surrogate_keys_reconstructs_every_silver_row(spark, tmp_path):
    snapshot_dir = write_edge_case_snapshot(tmp_path)
    star_df = queries.request_star_schema(spark, snapshot_dir)

    dimension_columns = [
        column for columns in STAR_DIMENSIONS.values() for column in columns
    ]
    fact_columns_sql = (
        f"{ID}, dt_created::DATE AS dt_reference, {HOURS} AS vl_hours_to_close"
    )
    surrogate_keys = [f"id_{name}" for name in STAR_DIMENSIONS]
    assert_matches_sql(
        star_df.drop(*surrogate_keys),
        f"SELECT {fact_columns_sql}, {', '.join(dimension_columns)} FROM silver_requests",
        snapshot_dir,
    )
    rows = star_df.collect()
    for key, (first_column, second_column) in zip(
        surrogate_keys, STAR_DIMENSIONS.values()
    ):
        members = {(row[key], row[first_column], row[second_column]) for row in rows}
        assert (
            len(members)
            == len({member[0] for member in members})
            == len({member[1:] for member in members})
        )


def test_incremental_load_preserves_surrogate_keys_and_other_partitions(
    spark, warehouse
):
    warehouse.silver.append(
        make_silver_df(spark, silver_row(1, day=EVE, cd_agency="Z"), silver_row(2))
    )
    load_star(warehouse)
    before = values(warehouse.dimensions["agency"].read())

    warehouse.silver.replace(
        make_silver_df(spark, silver_row(2, cd_agency="A")), DaySet.only(DAY)
    )
    load_star(warehouse, DaySet.only(DAY))

    after = values(warehouse.dimensions["agency"].read())
    assert after[:-1] == before and after[-1][1] == "A"
    assert warehouse.dimensions["place"].read().count() == 1
    assert values(join_facts_to_dimensions(warehouse), ID, "cd_agency") == [
        (1, "Z"),
        (2, "A"),
    ]
