import json

import pytest

from civiclake.cli import EXIT_TESTS_FAILED, main
from civiclake.operators.data_tests import DataTests
from civiclake.plans.publish import publish_gold
from tests.builders import make_silver_df, silver_row, values

ALL_TESTS = [
    "unique",
    "not_null",
    {"accepted_values": ["a"]},
    {"relationships": {"to": "parents", "field": "name"}},
]


@pytest.fixture
def tables(spark) -> dict:
    codes = "array('a', 'a', 'A', 'b', 'b', 'b', NULL, NULL)"
    return {
        "children": spark.sql(f"SELECT posexplode({codes}) AS (place, `the code`)"),
        "parents": spark.sql("SELECT explode(array('a', 'a', 'A', NULL)) AS name"),
    }


def test_each_test_type_reports_failure_counts_and_failing_rows(tables):
    tests = DataTests(
        {"children": {"the code": ALL_TESTS, "place": ["unique"]}}, tables
    )
    assert values(tests.results().drop("table_name")) == [
        ("place", "unique", 8, 0, 0, True),
        ("the code", "accepted_values", 8, 2, 4, False),
        ("the code", "not_null", 8, 2, 2, False),
        ("the code", "relationships", 8, 3, 3, False),
        ("the code", "unique", 8, 2, 5, False),
    ]
    assert values(tests.failing_rows("children", "the code", "not_null")) == [
        (6, None),
        (7, None),
    ]
    assert values(
        tests.failing_rows("children", "the code", "accepted_values"), "place"
    ) == [2, 3, 4, 5]


@pytest.mark.parametrize(
    "suite",
    [
        {},
        {"orphans": {}},
        {"orphans": {"place": ["unique"]}},
        {"children": {"age": ["unique"]}},
        {"children": {"place": ["positive"]}},
        {"children": {"place": ["accepted_values"]}},
        {"children": {"place": [{"relationships": {"to": "parents", "field": "age"}}]}},
    ],
)
def test_invalid_suite_raises_instead_of_passing(tables, suite):
    with pytest.raises(ValueError):
        DataTests(suite, tables)


def test_suite_file_validates_gold_and_sets_exit_code(spark, warehouse, tmp_path):
    warehouse.silver.append(make_silver_df(spark, silver_row(1)))
    publish_gold(warehouse)
    suite_path = tmp_path / "suite.json"
    failures_dir = tmp_path / "failures"
    for column, exit_code in (("dt_reference", 0), ("nm_agency", EXIT_TESTS_FAILED)):
        suite_path.write_text(json.dumps({"gold": {column: ["not_null"]}}))
        assert (
            main(
                [
                    "test-suite",
                    warehouse.root.uri,
                    str(suite_path),
                    f"--failures={failures_dir}",
                ],
                spark,
            )
            == exit_code
        )
    assert (
        spark.read.parquet(str(failures_dir / "gold.nm_agency.not_null")).count() == 1
    )
