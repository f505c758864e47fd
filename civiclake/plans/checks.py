"""Run data tests against the warehouse tables."""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.layers.silver import ID
from civiclake.operators.data_tests import DataTests, Suite
from civiclake.operators.key_tests import failing_rows, run_key_tests
from civiclake.session import scratch_scope
from civiclake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_silver_ids(warehouse: Warehouse, keep_failures: bool = False) -> bool:
    """Run the `unique` and `not_null` tests on the silver id column and return whether both passed.

    Both results are logged and saved as a JSON file in the warehouse's `test_reports`. With
    `keep_failures`, the failing rows are also stored.
    """
    failures_df = store_test_failures(warehouse) if keep_failures else None
    results_df = run_key_tests(warehouse.silver.read(), ID, failures_df)
    return not _record_test_results(
        warehouse,
        results_df.withColumns(
            {"table_name": F.lit("silver"), "column_name": F.lit(ID)}
        ),
    )


def run_suite(
    warehouse: Warehouse, suite: Suite, failures_dir: str | None = None
) -> bool:
    """Run `suite` on the existing tables, report results like `check_silver_ids`, and return whether all passed.

    If `failures_dir` is set, each test's failing rows are written to `<table>.<column>.<test>` under it.
    """
    tests = DataTests(
        suite,
        {
            name: table.read()
            for name, table in warehouse.tables.items()
            if table.exists()
        },
    )
    failed_tests = _record_test_results(warehouse, tests.results())
    for test in failed_tests if failures_dir else []:
        tests.failing_rows(*test).write.parquet(f"{failures_dir}/{'.'.join(test)}")
    return not failed_tests


@scratch_scope()
def store_test_failures(warehouse: Warehouse) -> DataFrame:
    """Overwrite `test_failures` with the failing silver rows, using the test name as the reason, and return them."""
    warehouse.test_failures.replace(
        with_quarantine_metadata(
            failing_rows(warehouse.silver.read(), ID), F.col("test_name")
        )
    )
    return warehouse.test_failures.read()


def with_quarantine_metadata(df: DataFrame, reason: Column) -> DataFrame:
    """Add the `reason` and `found_on` columns, recording why and when rows were quarantined."""
    return df.withColumns({"reason": reason, "found_on": F.current_date()})


def _record_test_results(
    warehouse: Warehouse, results_df: DataFrame
) -> list[tuple[str, str, str]]:
    """Log and save one result per test. Return (table, column, test name) for each failed test."""
    results = [row.asDict() for row in results_df.collect()]
    warehouse.test_reports.add_text(
        f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}.json", json.dumps(results, indent=1)
    )
    for result in results:
        log.log(
            logging.INFO if result["passed"] else logging.WARNING,
            "test %(test_name)s on %(table_name)s.%(column_name)s: "
            "%(failures)d failure(s) in %(failing_rows)d of %(tested_rows)d rows",
            result,
        )
    return [
        (test["table_name"], test["column_name"], test["test_name"])
        for test in results
        if not test["passed"]
    ]
