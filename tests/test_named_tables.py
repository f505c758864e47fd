"""Test registering the layers as tables in the session catalog."""

import uuid
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from civiclake.functions.days import ALL_DAYS, DaySet
from civiclake.plans.publish import publish_day, publish_gold
from civiclake.schema import TEXT
from civiclake.sources.named_tables import NamedTable
from civiclake.sources.tables import Transaction
from civiclake.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    EVE,
    SimulatedCrash,
    make_bronze_df,
    bronze_row,
    make_silver_df,
    silver_row,
    values,
)


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


def test_catalog_table_returns_only_current_committed_rows(spark, warehouse, database):
    catalog_warehouse = Warehouse(warehouse.root, database)
    assert not catalog_warehouse.gold.exists()
    catalog_warehouse.silver.append(
        make_silver_df(spark, silver_row(1, day=EVE), silver_row(2))
    )
    publish_gold(catalog_warehouse)
    for status in ("Assigned", "Closed"):
        reopened_warehouse = Warehouse(warehouse.root)
        reopened_warehouse.silver.replace(
            make_silver_df(spark, silver_row(2, nm_status=status)), DaySet.only(DAY)
        )
        publish_day(reopened_warehouse, DAY)
    Transaction(catalog_warehouse.silver).write(
        make_silver_df(spark, silver_row(9)), replacing=ALL_DAYS
    )

    assert spark.catalog.tableExists(f"{database}.gold")
    assert values(spark.table(f"{database}.gold"), "_day", "nm_status") == [
        (EVE, None),
        (DAY, "Closed"),
    ]
    assert values(spark.table(f"{database}.silver"), "id_service_request") == [1, 2]


def test_next_job_repairs_dropped_or_stale_catalog_table(spark, warehouse, database):
    catalog_warehouse = Warehouse(warehouse.root, database)
    table_name = f"{database}.bronze"
    catalog_warehouse.bronze.append(
        make_bronze_df(spark, bronze_row(1), {"unique_key": 2})
    )
    with patch.object(NamedTable, "show", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        catalog_warehouse.bronze.replace(make_bronze_df(spark, {"unique_key": 3}))

    reopened_warehouse = Warehouse(warehouse.root)
    reopened_warehouse.bronze.add_columns([StructField("note", TEXT)])
    reopened_warehouse.bronze.append(
        make_bronze_df(spark, bronze_row(4)).withColumn("note", F.lit("new"))
    )
    assert values(spark.table(table_name), "unique_key", "note") == [
        (3, None),
        (4, "new"),
    ]

    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert Warehouse(warehouse.root).bronze.exists()
    assert values(spark.table(table_name), "unique_key") == [3, 4]


def test_unrelated_table_with_same_name_is_not_overwritten(spark, warehouse, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(1).write.saveAsTable(f"{database}.gold")
    with pytest.raises(FileExistsError):
        Warehouse(warehouse.root, database)
    assert values(spark.table(f"{database}.gold")) == [(0,)]
    assert Warehouse(warehouse.root).database is None
