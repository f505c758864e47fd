"""Input dataset for the named queries: a folder containing the four layers from source to silver."""

import math

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from civiclake.schema import BRONZE_SCHEMA, PAGE_SCHEMA, RECORD_SCHEMA, SILVER_SCHEMA
from civiclake.session import create_scratch_folder
from civiclake.sources.files import Folder, arrow_file_system, parquet_stream
from civiclake.sources.warehouse import Warehouse

SOURCE = "source_requests"
PAGES = "landed_pages"
BRONZE = "bronze_requests"
SILVER = "silver_requests"
SCHEMAS = {
    SOURCE: RECORD_SCHEMA,
    PAGES: PAGE_SCHEMA,
    BRONZE: BRONZE_SCHEMA,
    SILVER: SILVER_SCHEMA,
}

# Spark's default minimum file split size.
_MIN_BYTES_PER_TASK = 4 << 20


class Dataset:
    """Either a snapshot, which stores each layer as `<table>.parquet`, or a warehouse root.

    Audits, reports and models can read both. Trial runs of jobs and streams require a snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    @property
    def source(self) -> DataFrame:
        return self._read(SOURCE)

    @property
    def source_to_parse(self) -> DataFrame:
        """`source`, repartitioned if needed for jobs that parse the JSON of every record."""
        return self._on_all_cores(self.source, SOURCE)

    @property
    def pages(self) -> DataFrame:
        if self.folder.has("landing"):
            return Warehouse(self.folder).landing.read()
        return self._on_all_cores(self._read(PAGES), PAGES)

    @property
    def bronze(self) -> DataFrame:
        return (
            Warehouse(self.folder).bronze.read()
            if self.folder.has("bronze")
            else self._read(BRONZE)
        )

    @property
    def silver(self) -> DataFrame:
        return (
            Warehouse(self.folder).silver.read()
            if self.folder.has("silver")
            else self._read(SILVER)
        )

    def page_stream(self) -> DataFrame:
        return self._on_all_cores(
            parquet_stream(self.spark, self._path(PAGES), PAGE_SCHEMA), PAGES
        )

    def bronze_stream(self) -> DataFrame:
        return parquet_stream(self.spark, self._path(BRONZE), BRONZE_SCHEMA)

    def trial_warehouse(
        self, bronze: bool = False, silver: bool = False, database: str | None = None
    ) -> Warehouse:
        """Create a temporary warehouse seeded with the selected snapshot tables. The snapshot is not modified."""
        warehouse = Warehouse(create_scratch_folder(self.spark), database)
        if bronze:
            warehouse.bronze.adopt(self._path(BRONZE))
        if silver:
            warehouse.silver.adopt(self._path(SILVER))
        return warehouse

    def _path(self, table: str) -> str:
        return f"{self.folder.uri}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def _on_all_cores(self, df: DataFrame, table: str) -> DataFrame:
        """Repartition a single-file table if its scan would leave at least half of the cores idle.

        JSON compresses so well that even a few megabytes on disk are expensive to parse.
        """
        size_bytes = self.folder.file_size(f"{table}.parquet")
        if size_bytes is None:
            return df
        file_system, path = arrow_file_system(self._path(table))
        num_row_groups = pq.read_metadata(path, filesystem=file_system).num_row_groups
        num_scan_tasks = min(
            num_row_groups, math.ceil(size_bytes / _MIN_BYTES_PER_TASK)
        )
        num_cores = self.spark.sparkContext.defaultParallelism
        return df.repartition(num_cores) if 2 * num_scan_tasks <= num_cores else df
