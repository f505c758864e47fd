from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from civiclake.functions.days import ALL_DAYS, DaySet
from civiclake.schema import BRONZE_SCHEMA, TEXT
from civiclake.session import (
    briefly_materialized,
    default_setting,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from civiclake.sources.files import Folder
from civiclake.sources.tables import Transaction
from civiclake.sources.versions import ConcurrentWriteError
from civiclake.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    EVE,
    NEXT_DAY,
    make_bronze_df,
    bronze_row,
    values,
    write_parquet,
)

ROWS = [
    bronze_row(1, day=EVE),
    bronze_row(2),
    bronze_row(3, day=NEXT_DAY),
    {"unique_key": 4},
]


@pytest.fixture(params=["written", "adopted"])
def table(request, spark, warehouse, tmp_path):
    if request.param == "written":
        warehouse.bronze.append(make_bronze_df(spark, *ROWS))
    else:
        write_parquet(tmp_path / "old.parquet", ROWS, BRONZE_SCHEMA)
        warehouse.bronze.adopt(str(tmp_path / "old.parquet"))
    return warehouse.bronze


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.bronze.exists()
    assert warehouse.bronze.read().schema == BRONZE_SCHEMA
    assert warehouse.bronze.read().count() == 0


def test_replace_overwrites_or_clears_only_selected_partitions(spark, warehouse, table):
    table.replace(make_bronze_df(spark, bronze_row(20)), DaySet.of([DAY, NEXT_DAY]))

    assert values(Warehouse(warehouse.root).bronze.read(), "unique_key") == [1, 4, 20]


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table):
    df = make_bronze_df(spark, bronze_row(20))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            df.withColumn("status", F.raise_error("disk full").cast("string"))
        )
    Transaction(table).write(df, replacing=ALL_DAYS)

    assert values(table.read(), "unique_key") == [1, 2, 3, 4]
    assert len(table.unused_folders()) == 1


def test_second_concurrent_commit_fails(warehouse, table):
    slow_txn = Transaction(table)
    fast_txn = Transaction(Warehouse(warehouse.root).bronze)
    fast_txn.commit()
    with pytest.raises(ConcurrentWriteError):
        slow_txn.commit()


def test_added_columns_are_null_in_existing_rows(spark, table):
    table.add_columns([StructField("note", TEXT)])
    table.append(make_bronze_df(spark, bronze_row(5)).withColumn("note", F.lit("new")))
    assert values(table.read(DaySet.only(DAY)), "unique_key", "note") == [
        (2, None),
        (5, "new"),
    ]


def test_partitioned_table_can_be_adopted(spark, warehouse, tmp_path):
    make_bronze_df(spark, bronze_row(1, agency="RSB")).write.partitionBy(
        "agency"
    ).parquet(str(tmp_path / "old"))
    warehouse.bronze.adopt(str(tmp_path / "old"))
    assert values(warehouse.bronze.read(), "unique_key", "agency") == [(1, "RSB")]


def test_new_reader_finds_latest_version_after_each_commit(warehouse):
    for _ in range(20):
        version = warehouse.gold.log.commit(warehouse.gold.log.latest())
        assert Warehouse(warehouse.root).gold.log.latest() == version


def test_reading_one_day_prunes_other_partitions(spark, warehouse):
    warehouse.bronze.append(make_bronze_df(spark, *ROWS))
    (file,) = warehouse.bronze.read(DaySet.only(DAY)).inputFiles()
    assert Path(file).parent.name == f"_day={DAY}"


def test_only_folders_created_by_current_run_can_be_discarded(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).discard()
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).create_temporary()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_briefly_materialized_deletes_files_on_exit(spark):
    with briefly_materialized(spark.range(3), spark) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
    assert not file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_default_settings_are_temporary_and_do_not_override_existing_config(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    with default_setting(spark, config_key, "5"), default_setting(
        spark, config_key, "7"
    ):
        assert spark.conf.get(config_key) == "5"
    assert spark.conf.get(config_key, None) is None
