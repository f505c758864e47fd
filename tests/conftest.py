import os

import pytest

from civiclake.session import build_spark_session
from civiclake.sources.files import Folder
from civiclake.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")

# Tests run many small jobs, so the overhead of the optimizing JIT compiler outweighs its benefit.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
        # DST starts on 2025-03-30, within the tested date range. Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_spark_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> str:
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample snapshots", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(Folder(spark, tmp_path / "warehouse"))


@pytest.fixture
def spread_over(spark):
    """Return a factory for sessions with a fixed shuffle partition count and AQE coalescing disabled."""

    def create_session(num_partitions: int):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return session

    return create_session
