"""Command-line interface: `civiclake COMMAND FOLDER ...`, where FOLDER is the warehouse root.

The exit status is 0 on success, 2 for invalid arguments, 3 if the job ran but a data test failed, and 1 for
any other error.
"""

import json
import logging
import os
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from civiclake.catalog import QUERIES
from civiclake.functions.days import ALL_DAYS, DaySet, as_day
from civiclake.plans import checks, extract, load, publish, refine, release, runs, star
from civiclake.reports import estimates
from civiclake.schema import RECORD_SCHEMA
from civiclake.session import build_spark_session
from civiclake.sources.files import Folder
from civiclake.sources.paging import PagedSource, Paging, TableSource
from civiclake.sources.service import HttpTransport, PageClient, ServiceSource
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming import layers, overdue, volume

EXIT_TESTS_FAILED = 3

# Read the API token from the environment, because command-line arguments are visible to other users.
TOKEN_ENV_VAR = "CIVICLAKE_SOURCE_TOKEN"

_BRONZE_STREAMS = {
    "silver": layers.maintain_silver,
    "gold": layers.maintain_gold,
    "hourly_volume": volume.maintain_hourly_volume,
    "overdue": overdue.maintain_overdue,
}

# A command returns a bool (whether the data tests passed), a DataFrame to show or write, or None.
Command = Callable[[Warehouse, Namespace], bool | DataFrame | None]
Options = Callable[[ArgumentParser], object]

_COMMANDS: dict[str, tuple[Command, Sequence[Options]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)

    result = args.run(
        Warehouse(
            Folder(spark or build_spark_session(args.master), args.folder),
            args.database,
        ),
        args,
    )
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    return EXIT_TESTS_FAILED if result is False else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="civiclake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("folder", help="root folder of the warehouse")
        subparser.add_argument(
            "--database",
            help="from now on, keep the tables in this database of the catalog",
        )
        subparser.set_defaults(run=handler)
        for add_options in options:
            add_options(subparser)
    return parser


def _register_command(name: str, *options: Options) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(*flags: str, **kwargs) -> Options:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def _flag(name: str, help_text: str) -> Options:
    return _option(name, action="store_true", help=help_text)


_DAY_OPTION = _option("day", type=as_day, help="a calendar day such as 2025-04-16")
_FIRST_DAY_OPTION = _option(
    "--first", type=as_day, help="first day; by default the earliest"
)
_LAST_DAY_OPTION = _option(
    "--last", type=as_day, help="last day; by default the latest"
)
_SOURCE_TABLE_OPTION = _option(
    "--source-table",
    required=True,
    help="Parquet table of the source's current records",
)


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source-url",
        help=f"the paged service; its token is taken from ${TOKEN_ENV_VAR}",
    )
    source_group.add_argument(
        "--source-table", help="Parquet table of source records, such as a bulk export"
    )
    parser.add_argument(
        "--page-limit", type=int, default=Paging.limit, help="records per page"
    )
    parser.add_argument(
        "--page-attempts", type=int, default=PageClient.attempts, help="tries per page"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="requests to the service at a time"
    )


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining anything"
    )
    parser.add_argument(
        "--decode-addresses",
        action="store_true",
        help="also load addresses sent as encoded JSON",
    )


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--again", action="store_true", help="also run days that are finished"
    )
    parser.add_argument(
        "--days-per-job",
        type=int,
        default=runs.PipelineRunner.days_per_job,
        help="days per Spark job",
    )
    parser.add_argument(
        "--retries",
        type=int,
        default=runs.PipelineRunner.retries,
        help="further tries per stage",
    )
    parser.add_argument(
        "--retry-wait",
        type=float,
        default=runs.PipelineRunner.retry_wait_seconds,
        help="in seconds",
    )


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print when there is no --output"
    )


def _parse_parameter(text: str) -> tuple[str, int | date]:
    name, value = text.split("=")
    return name, int(value) if value.isdigit() else as_day(value)


def _days_from_args(args: Namespace) -> DaySet:
    return (
        DaySet.between(args.first, args.last) if args.first or args.last else ALL_DAYS
    )


def _records(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return warehouse.spark.read.schema(RECORD_SCHEMA).parquet(args.source_table)


def _source(warehouse: Warehouse, args: Namespace) -> PagedSource:
    if args.source_table:
        return TableSource(_records(warehouse, args))
    client = PageClient(
        HttpTransport(args.source_url, os.environ.get(TOKEN_ENV_VAR)),
        args.page_attempts,
    )
    return ServiceSource(warehouse.spark, client, args.connections)


def _load_options_from_args(args: Namespace) -> load.LoadOptions:
    return load.LoadOptions(args.strict, args.decode_addresses)


def _build_runner(warehouse: Warehouse, args: Namespace) -> runs.PipelineRunner:
    return runs.PipelineRunner(
        _source(warehouse, args),
        warehouse,
        page_limit=args.page_limit,
        load_options=_load_options_from_args(args),
        days_per_job=args.days_per_job,
        retries=args.retries,
        retry_wait_seconds=args.retry_wait,
    )


@_register_command(
    "run-day", _DAY_OPTION, _add_source_options, _add_load_options, _add_run_options
)
def _run_day(warehouse: Warehouse, args: Namespace) -> bool:
    """Run the pipeline from source to gold for one day, then test silver ids."""
    return _build_runner(warehouse, args).run_day(args.day, args.again)


@_register_command(
    "catch-up",
    _DAY_OPTION,
    _LAST_DAY_OPTION,
    _add_source_options,
    _add_load_options,
    _add_run_options,
)
def _catch_up(warehouse: Warehouse, args: Namespace) -> bool:
    """Run the pipeline for every incomplete day, starting from the given day."""
    return _build_runner(warehouse, args).catch_up(args.day, args.last, args.again)


@_register_command(
    "extract",
    _DAY_OPTION,
    _add_source_options,
    _option("--first-offset", type=int, default=0, help="resume from here"),
)
def _extract(warehouse: Warehouse, args: Namespace) -> None:
    """Extract one day of source records to the landing area as JSON pages."""
    paging = Paging(args.page_limit, args.first_offset)
    extract.extract_into(warehouse, _source(warehouse, args), [args.day], paging)


@_register_command("reland", _add_source_options)
def _reextract(warehouse: Warehouse, args: Namespace) -> None:
    """Re-extract all landed days, overwriting their pages."""
    extract.reland_days(_source(warehouse, args), warehouse.landing, args.page_limit)


@_register_command(
    "load",
    _FIRST_DAY_OPTION,
    _LAST_DAY_OPTION,
    _add_load_options,
    _flag("--new-fields", "first add unknown fields as columns"),
)
def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Append the landed records for the selected days to bronze."""
    pages = warehouse.landing.read(_days_from_args(args))
    if args.new_fields:
        load.add_new_fields(warehouse.bronze, pages)
    load.append_pages(
        warehouse, pages, _days_from_args(args), _load_options_from_args(args)
    )


@_register_command("reload", _FIRST_DAY_OPTION, _LAST_DAY_OPTION, _add_load_options)
def _reload(warehouse: Warehouse, args: Namespace) -> None:
    """Reload landed pages, overwriting their days in bronze."""
    load.reload_days(
        warehouse,
        warehouse.landing.read(_days_from_args(args)),
        _load_options_from_args(args),
    )


@_register_command("compact", _FIRST_DAY_OPTION, _LAST_DAY_OPTION)
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact bronze, removing exact duplicates."""
    load.compact_bronze(warehouse, _days_from_args(args))


@_register_command("models", _DAY_OPTION)
def _run_models(warehouse: Warehouse, args: Namespace) -> bool:
    """Merge one day into silver, overwrite it in gold, then test silver ids."""
    return runs.run_models(warehouse, DaySet.only(args.day))


@_register_command("merge", _DAY_OPTION)
def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge one day of bronze into silver."""
    refine.merge_day(warehouse, args.day)


@_register_command("backfill-silver", _FIRST_DAY_OPTION, _LAST_DAY_OPTION)
def _backfill_silver(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a date range from bronze into silver in one job."""
    refine.merge_silver(warehouse, _days_from_args(args))


@_register_command("rebuild-silver")
def _rebuild_silver(warehouse: Warehouse, args: Namespace) -> bool:
    """Rebuild silver from the latest version of each request in bronze."""
    return refine.rebuild_silver(warehouse)


@_register_command("repair-silver")
def _repair_silver(warehouse: Warehouse, args: Namespace) -> bool:
    """Deduplicate silver, keeping the latest row per id and quarantining the rest."""
    return refine.repair_silver_keys(warehouse)


@_register_command("late-updates", _SOURCE_TABLE_OPTION)
def _apply_late_updates(warehouse: Warehouse, args: Namespace) -> None:
    """Apply late-arriving updates to existing requests in silver and gold."""
    refine.apply_late_updates(warehouse, _records(warehouse, args))


@_register_command(
    "withdrawals",
    _SOURCE_TABLE_OPTION,
    _FIRST_DAY_OPTION,
    _LAST_DAY_OPTION,
    _option(
        "--max-share",
        type=float,
        help="fail rather than take out more than this share of the rows",
    ),
)
def _apply_source_deletes(warehouse: Warehouse, args: Namespace) -> None:
    """Delete requests from silver and gold that no longer exist in the source."""
    refine.apply_withdrawals(
        warehouse, _records(warehouse, args), _days_from_args(args), args.max_share
    )


@_register_command("publish", _DAY_OPTION)
def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite one day in gold."""
    publish.publish_day(warehouse, args.day)


@_register_command("backfill-gold", _FIRST_DAY_OPTION, _LAST_DAY_OPTION)
def _backfill_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a date range in gold in one job."""
    publish.publish_gold(warehouse, _days_from_args(args))


@_register_command("refresh-gold")
def _refresh_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute gold for the days that changed in silver since the last refresh."""
    publish.refresh_gold(warehouse)


@_register_command("publish-passing", _add_result_options)
def _publish_passing(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Test silver ids and publish only the days that pass."""
    return publish.publish_passing_days(warehouse)


@_register_command("test")
def _test_silver_ids(warehouse: Warehouse, args: Namespace) -> bool:
    """Test silver ids and store the failing rows in the test_failures table."""
    return checks.check_silver_ids(warehouse, keep_failures=True)


@_register_command(
    "test-suite",
    _option(
        "suite",
        type=Path,
        help="JSON file that maps tables to columns to lists of tests",
    ),
    _option("--failures", help="write each failed test's rows below this folder"),
)
def _run_test_suite(warehouse: Warehouse, args: Namespace) -> bool:
    """Run the data tests declared in a JSON file, on any tables and columns."""
    return checks.run_suite(
        warehouse, json.loads(args.suite.read_text()), args.failures
    )


@_register_command("release")
def _release_quarantined(warehouse: Warehouse, args: Namespace) -> None:
    """Reprocess quarantined records through to gold, dropping their invalid values."""
    release.release_quarantine(warehouse)


@_register_command("star", _FIRST_DAY_OPTION, _LAST_DAY_OPTION)
def _publish_star_schema(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the selected days of silver as a star schema."""
    star.load_star(warehouse, _days_from_args(args))


@_register_command("recover")
def _recover(warehouse: Warehouse, args: Namespace) -> bool:
    """Rebuild bronze, silver and gold using only the landed pages."""
    return runs.rebuild_from_pages(warehouse, warehouse.landing.read())


@_register_command(
    "stream",
    _option("table", choices=["bronze", *_BRONZE_STREAMS]),
    _FIRST_DAY_OPTION,
    _LAST_DAY_OPTION,
    _option(
        "--every",
        type=float,
        help="seconds to pause before catching up again; by default it does so once",
    ),
)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Stream landed pages into bronze, optionally for a date range, or stream all of bronze into another table."""
    if args.table != "bronze" and (args.first or args.last):
        raise SystemExit(
            "--first and --last choose landed days, so they apply to `stream bronze` only"
        )
    while True:
        if args.table == "bronze":
            layers.ingest_pages(
                warehouse, warehouse.landing.stream(days=_days_from_args(args))
            ).awaitTermination()
        else:
            _BRONZE_STREAMS[args.table](
                warehouse, warehouse.bronze.stream()
            ).awaitTermination()
        if args.every is None:
            return
        time.sleep(args.every)


@_register_command(
    "adopt", _option("table", choices=["bronze", "silver", "gold"]), _option("path")
)
def _import_table(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize a table from existing Parquet files without modifying them."""
    warehouse.tables[args.table].adopt(args.path)


@_register_command("counts", _FIRST_DAY_OPTION, _LAST_DAY_OPTION, _add_result_options)
def _count_layer_records(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Count the records in each layer."""
    return runs.count_records_by_layer(warehouse, _days_from_args(args))


@_register_command("sketch", _FIRST_DAY_OPTION, _LAST_DAY_OPTION, _add_result_options)
def _estimate_distinct_counts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build daily sketches from bronze, then estimate distinct requests and lots from all stored sketches."""
    return estimates.refresh_distinct_counts(
        warehouse.daily_sketches,
        warehouse.bronze.read(_days_from_args(args)),
        _days_from_args(args),
    )


@_register_command("unused")
def _list_superseded_folders(warehouse: Warehouse, args: Namespace) -> None:
    """List the superseded folders that a retention policy may expire."""
    for uri in warehouse.unused_folders():
        print(uri)


@_register_command("sql", _option("statement"), _add_result_options)
def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Query the tables by name with Spark SQL."""
    warehouse.register_views()
    return warehouse.spark.sql(args.statement)


@_register_command(
    "query",
    _option(
        "name",
        choices=sorted(QUERIES),
        metavar="name",
        help=f"one of: {', '.join(sorted(QUERIES))}",
    ),
    _option(
        "parameters",
        nargs="*",
        type=_parse_parameter,
        help="such as day=2025-04-17 or page_limit=1000",
    ),
    _add_result_options,
)
def _query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a named query on a warehouse or snapshot without modifying it."""
    return QUERIES[args.name](warehouse.spark, args.folder, **dict(args.parameters))
