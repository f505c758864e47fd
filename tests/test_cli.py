import pytest

from civiclake.cli import EXIT_TESTS_FAILED, main
from civiclake.schema import RECORD_SCHEMA, SILVER_SCHEMA
from tests.builders import DAY, EVE, make_record, silver_row, values, write_parquet


@pytest.fixture
def run(spark, warehouse):
    def run_command(command: str, *args) -> int:
        return main([command, warehouse.root.uri, *map(str, args)], spark)

    return run_command


@pytest.fixture
def source(tmp_path) -> str:
    write_parquet(
        tmp_path / "export.parquet",
        [make_record(2), make_record(3, day=EVE)],
        RECORD_SCHEMA,
    )
    return f"--source-table={tmp_path / 'export.parquet'}"


def read_gold_counts(warehouse) -> list:
    return values(warehouse.gold.read(), "dt_reference", "qt_service_requests")


@pytest.mark.parametrize(
    "arguments",
    [["models"], ["models", "YYYY-MM-DD"], ["run-day", DAY], ["query", "unknown"]],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)


def test_loads_and_queries_warehouse(spark, run, warehouse, source, tmp_path, capsys):
    assert run("run-day", DAY, source, "--retries=0") == 0
    assert run("catch-up", EVE, source, "--retries=0") == 0
    assert read_gold_counts(warehouse) == [(EVE, 1), (DAY, 1)]

    run("query", "landed_page_audit", "page_limit=1000", "--output", tmp_path / "audit")
    assert values(spark.read.parquet(str(tmp_path / "audit")), "record_count") == [1, 1]
    run("query", "backlog_aging")
    run("counts", "--first", DAY)
    run("sql", "SELECT sum(id_service_request) * 111 FROM silver")
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("1-6", "quarantine", "555"))


def test_pipeline_stages_run_individually(run, warehouse, source):
    assert (
        run("extract", DAY, source)
        == run("load", "--new-fields")
        == run("merge", DAY)
        == run("publish", DAY)
        == 0
    )
    assert read_gold_counts(warehouse) == [(DAY, 1)]


def test_bronze_stream_loads_landed_days_incrementally_by_date_range(
    run, warehouse, source
):
    assert run("extract", EVE, source) == run("extract", DAY, source) == 0
    for date_args, expected_keys in [
        (["--first", DAY], [2]),
        (["--last", EVE], [2, 3]),
        ([], [2, 3]),
    ]:
        assert run("stream", "bronze", *date_args) == 0
        assert values(warehouse.bronze.read(), "unique_key") == expected_keys
    with pytest.raises(SystemExit, match="stream bronze"):
        run("stream", "silver", "--first", DAY)


def test_maintenance_commands_preserve_data_in_healthy_warehouse(
    run, warehouse, source, capsys
):
    assert run("extract", DAY, source) == run("recover") == 0
    for command in ("reland", "late-updates", "withdrawals"):
        assert run(command, source) == 0
    for command in (
        "reload",
        "compact",
        "backfill-silver",
        "rebuild-silver",
        "backfill-gold",
        "refresh-gold",
        "unused",
    ):
        assert run(command) == 0
    assert "/bronze/v" in capsys.readouterr().out
    assert (
        run("stream", "hourly_volume") == run("publish-passing") == run("sketch") == 0
    )
    assert read_gold_counts(warehouse) == [(DAY, 1)]
    assert values(warehouse.hourly_volume.read(), "requests") == [1]


def test_failing_id_tests_set_exit_code(run, warehouse, tmp_path):
    write_parquet(
        tmp_path / "old.parquet", [silver_row(1), silver_row(1)], SILVER_SCHEMA
    )
    run("adopt", "silver", tmp_path / "old.parquet")

    assert run("test") == run("models", DAY) == EXIT_TESTS_FAILED
    assert warehouse.test_failures.read().count() == 2
    assert read_gold_counts(warehouse) == [(DAY, 1)]
    assert run("repair-silver") == run("test") == 0
