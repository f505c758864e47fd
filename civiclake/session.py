"""Spark session setup, and materialization of intermediate results that survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources.files import Folder

# Results do not depend on these settings, the session time zone or ANSI mode.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs and micro-batches repeatedly process the same wide schemas, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_folders: ContextVar[list[Folder]] = ContextVar("scoped_folders")


def build_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("civiclake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless the user has already set it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_scan_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Estimate how many tasks the session would use for a file scan of `size_bytes`."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = max(
        1,
        sql_conf.filesOpenCostInBytes(),
        math.ceil(size_bytes / spark.sparkContext.defaultParallelism),
    )
    return max(
        1,
        math.ceil(size_bytes / min(bytes_per_core, sql_conf.filesMaxPartitionBytes())),
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which all executors can reach.

    Only a single-machine session may leave the setting out; it then uses the machine's temporary folder.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that the whole cluster shares"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = Folder(spark, get_shared_folder(spark)) / f"civiclake-{uuid.uuid4().hex}"
    folder.create_temporary()
    return folder


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `rows` to Parquet in shared storage and read it back, truncating lineage and giving Spark size statistics.

    The data is kept until the innermost `scratch_scope` exits or, outside any scope, until the application exits.
    """
    folder = create_scratch_folder(rows.sparkSession)
    _scoped_folders.get([]).append(folder)
    return _write_and_read_back(rows, folder, options)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the data that `materialize` wrote within the block or decorated job."""
    folders: list[Folder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def briefly_materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the block, so a stream does not accumulate a table per micro-batch.

    The table is read back through `spark`. A stateful stream's own session has adaptive query execution
    disabled, so it would neither split skewed joins nor rebalance writes.
    """
    folder = create_scratch_folder(spark)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.discard()


def _write_and_read_back(
    rows: DataFrame, folder: Folder, options: Mapping[str, str] | None = None
) -> DataFrame:
    path = f"{folder.uri}/rows"
    rows.write.options(**options or {}).parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)
