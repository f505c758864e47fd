"""Test the physical plan properties that matter for performance at scale."""

import re

import pytest

from civiclake.audits import queries as audits
from civiclake.catalog import collect_queries
from civiclake.functions.days import DaySet
from civiclake.layers.bronze import parse_valid_records, validate_pages
from civiclake.layers.gold import daily_metrics
from civiclake.layers.silver import get_latest_versions
from civiclake.operators.joins import null_safe_join
from civiclake.operators.key_tests import failing_rows
from civiclake.sources.dataset import Dataset
from tests.builders import DAY

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def dataset(spark, sample_root) -> Dataset:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return Dataset(session, f"{sample_root}/sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_daily_metrics_prunes_columns_and_pushes_down_date_filter(dataset, plan_of):
    plan = plan_of(
        daily_metrics(
            dataset.trial_warehouse(silver=True).silver.read(DaySet.only(DAY))
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(dt_created.*LessThan\(dt_created", plan
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 9


def test_latest_versions_applies_window_group_limit_before_shuffle(dataset, plan_of):
    pre_shuffle_plan = plan_of(get_latest_versions(dataset.bronze), "simple").split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_location_is_parsed_once_even_when_used_in_filter(dataset, plan_of):
    assert plan_of(parse_valid_records(dataset.source)).count("from_json(") == 1


def test_load_codegen_stays_below_jit_limit(dataset, plan_of):
    for df in (validate_pages(dataset.pages), parse_valid_records(dataset.source)):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            < JIT_LIMIT
        )


def test_audits_avoid_cartesian_and_nested_loop_joins(dataset, plan_of):
    for query in collect_queries(audits).values():
        assert not re.search(
            "CartesianProduct|NestedLoop",
            plan_of(query(dataset.spark, dataset.folder.uri)),
        )


def test_lookup_of_few_failing_keys_does_not_shuffle_table(dataset, plan_of):
    df = dataset.spark.range(5_000_000).selectExpr(
        "greatest(id, 1) AS key", "id AS load"
    )
    assert "hashpartitioning" not in plan_of(failing_rows(df, "key"))


def test_null_safe_join_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 9 > 0, 0, id) AS key", "xxhash64(id) AS load"
    )

    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).selectExpr("max(load)", "max(count)")
    joined_df.collect()

    assert "skew=true" in plan_of(joined_df, "simple")
