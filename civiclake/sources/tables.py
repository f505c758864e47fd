"""Versioned Parquet tables that are read and overwritten by day partition.

Overwriting Parquet partitions in place is not atomic, cannot truncate a partition and can lose rows if a
job fails midway. Instead, every write is a regular partitioned Spark write to a new folder, which is then
published atomically by a small version file. Data files are never modified or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civiclake.functions.days import ALL_DAYS, NO_DAYS, DaySet
from civiclake.functions.wallclock import day_of
from civiclake.session import default_setting
from civiclake.sources.files import Folder, parquet_stream
from civiclake.sources.named_tables import NamedTable
from civiclake.sources.versions import UNDATED, Markers, Version, VersionLog, parse_day

# Each write has one subfolder per day, such as `_day=2025-04-16`, and one for its side output.
_PARTITION_COLUMN = "_day"
_SIDE_OUTPUT = "aside"


class DayPartitionedTable:
    """A table partitioned by the day of `day_column`, a date or wall-clock timestamp."""

    def __init__(self, root: Folder, schema: StructType | str, day_column: str):
        self.root = root
        self.day_column = day_column
        self.log = VersionLog(root)
        self._initial_schema = schema
        self._named: NamedTable | None = None

    @property
    def schema(self) -> StructType:
        schema = self.log.latest().schema or self._initial_schema
        return StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def marks(self) -> Mapping[str, int]:
        """The progress markers that jobs have committed atomically with their data."""
        return self.log.latest().marks

    def exists(self) -> bool:
        return self._named.exists() if self._named else self.log.latest().number > 0

    def create_if_absent(self) -> Version:
        """Create an empty table if it does not exist, and return the current version."""
        version = self.log.latest()
        return version if version.number else self.commit(Version(schema=self.schema))

    def keep_in_catalog(self, name: str) -> None:
        """Register the table as `name` in the session catalog and sync it on every commit."""
        self._named = NamedTable(name, self.root)
        # Fail fast on a name conflict, before any job writes.
        self._named.exists()
        if (version := self.log.latest()).number:
            self._show(version)

    def adopt(self, path: str) -> None:
        """Create the table on top of an existing Parquet table, which is treated as read-only.

        Data is copied only if this table is registered in the catalog, which needs a partition folder per day.
        """
        if self.log.latest().number:
            raise FileExistsError(f"there is already a table at {self.root.uri}")
        self.commit(
            Version(schema=self.schema, adopted=Folder(self.root.spark, path).uri)
        )

    def add_columns(self, columns: Iterable[StructField]) -> None:
        """Add any missing `columns` to the schema without rewriting data; they are null for existing rows."""
        version = self.create_if_absent()
        if new_columns := [
            column for column in columns if column.name not in version.schema.names
        ]:
            self.commit(
                replace(version, schema=StructType([*version.schema, *new_columns]))
            )

    def commit(self, draft: Version, marks: Markers = None) -> Version:
        """Commit `draft` as the current version, then sync the catalog table."""
        version = self.log.commit(draft, marks)
        if self._named:
            self._show(version)
        return version

    def read(
        self, days: DaySet = ALL_DAYS, version: Version | None = None
    ) -> DataFrame:
        """Read `days` as of `version` (the latest by default). Other partitions are pruned."""
        version = version or self.log.latest()
        schema = version.schema or self.schema
        folders = [
            name
            for day, names in version.folders.items()
            if day in days
            for name in names
        ]
        df = _scan(self.root, folders, schema)
        external_days = days - version.replaced
        if version.adopted and external_days:
            external_df = (
                self.root.spark.read.schema(schema).parquet(version.adopted).to(schema)
            )
            df = df.union(external_df.filter(external_days.covers(self.day_column)))
        return df

    def stream(self) -> DataFrame:
        """Read the current snapshot as a stream. Recreate and restart it to pick up later commits.

        Rows are redelivered when their partition is rewritten, so consumers must tolerate duplicates.
        """
        spark = self.root.spark
        version = self.create_if_absent()
        path_glob = self.root.pattern(
            name for names in version.folders.values() for name in names
        )
        df = parquet_stream(spark, path_glob, version.schema, recursiveFileLookup=True)
        if version.adopted:
            external_df = parquet_stream(spark, version.adopted, version.schema)
            df = df.union(
                external_df.filter((~version.replaced).covers(self.day_column))
            )
        return df

    def append(self, df: DataFrame, marks: Markers = None) -> None:
        """Append `df`, resolving columns by name."""
        self.replace(df, NO_DAYS, marks)

    def replace(
        self, df: DataFrame, days: DaySet = ALL_DAYS, marks: Markers = None
    ) -> None:
        """Overwrite the partitions for `days` with `df`; those that receive no rows are truncated."""
        txn = Transaction(self)
        txn.write(df, replacing=days, within=days)
        txn.commit(marks)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders for a retention policy to expire."""
        referenced = {
            name for names in self.log.latest().folders.values() for name in names
        }
        write_dirs = [name for name in self.root.names() if name.startswith("v")]
        partition_dirs = [
            f"{name}/{part}"
            for name in write_dirs
            for part in (self.root / name).names()
            if "=" in part
        ]
        return sorted(
            f"{self.root.uri}/{name}"
            for name in partition_dirs
            if name not in referenced
        )

    def _show(self, version: Version) -> None:
        if version.adopted and (external_days := ~version.replaced):
            self.replace(self.read(external_days), external_days)
        else:
            self._named.show(version)


class Transaction:
    """Staged writes to `table` that become visible atomically on `commit`."""

    def __init__(self, table: DayPartitionedTable):
        self.table = table
        self.base = table.create_if_absent()
        self._replaced = NO_DAYS
        self._written: list[tuple[date | None, str]] = []

    @property
    def days(self) -> DaySet:
        """The days affected by this transaction."""
        return self._replaced | DaySet.of(day for day, _ in self._written)

    def before(self, days: DaySet = ALL_DAYS) -> DataFrame:
        """Read the table as of the start of the transaction."""
        return self.table.read(days, self.base)

    def after(self, days: DaySet = ALL_DAYS) -> DataFrame:
        """Read the table with the staged changes applied."""
        return self.table.read(days, self.outcome())

    def written(self) -> DataFrame:
        """Read the rows staged so far back from their files."""
        return _scan(
            self.table.root, [name for _, name in self._written], self.base.schema
        )

    def write(
        self,
        df: DataFrame,
        replacing: DaySet = NO_DAYS,
        within: DaySet = ALL_DAYS,
        sorted_by: str | None = None,
    ) -> None:
        """Stage `df`, resolving columns by name and overwriting the partitions in `replacing`.

        The shuffle by day is skipped if `within` is a single day. Both the shuffle and the sort are skipped if
        `df` is already range-partitioned and sorted on `sorted_by`, an extra non-null column holding the day.
        """
        if sorted_by:
            dated_df = df.to(StructType([*self.base.schema, df.schema[sorted_by]]))
            self._save(
                dated_df.withColumnRenamed(sorted_by, _PARTITION_COLUMN),
                F.col(_PARTITION_COLUMN),
                regroup=False,
            )
        else:
            self._save(
                df.to(self.base.schema), self._day_name(), regroup=not within.is_one_day
            )
        self._replaced |= replacing

    def write_unless(
        self, df: DataFrame, is_rejected: Column, partitioned_by_day: bool = False
    ) -> DataFrame:
        """Stage `df` except for rows matching `is_rejected`, and return those. `df` is evaluated only once.

        The shuffle by day is skipped if `df` is already `partitioned_by_day`.
        """
        extra_columns = [
            column for column in df.schema if column.name not in self.base.schema.names
        ]
        schema = StructType([*self.base.schema, *extra_columns])
        rejected_dirs = self._save(
            df.to(schema),
            F.when(is_rejected, _SIDE_OUTPUT).otherwise(self._day_name()),
            regroup=not partitioned_by_day,
        )
        return _scan(self.table.root, rejected_dirs, schema)

    def replace_only(self, days: DaySet) -> None:
        """Overwrite only the partitions for `days`, discarding rows staged for other days."""
        self._written = [(day, name) for day, name in self._written if day in days]
        self._replaced = days

    def outcome(self) -> Version:
        """Return the table state that committing would produce."""
        folders = {
            day: names
            for day, names in self.base.folders.items()
            if day not in self._replaced
        }
        for day, name in self._written:
            folders[day] = [*folders.get(day, []), name]
        return replace(
            self.base, folders=folders, replaced=self.base.replaced | self._replaced
        )

    def commit(self, marks: Markers = None) -> None:
        """Atomically commit the staged changes and `marks`. Fails if the table was modified concurrently."""
        self.table.commit(self.outcome(), marks)

    def _day_name(self) -> Column:
        return F.coalesce(day_of(self.table.day_column).cast("string"), F.lit(UNDATED))

    def _save(self, df: DataFrame, partition_expr: Column, regroup: bool) -> list[str]:
        """Write `df` to a new folder and record its partitions. Return the side-output subfolder, if any."""
        name = f"v{self.base.number + 1}-{uuid.uuid4().hex[:12]}"
        folder = self.table.root / name
        _write_partitioned(
            df.withColumn(_PARTITION_COLUMN, partition_expr), folder, regroup
        )
        partitions = {
            part.split("=")[1]: f"{name}/{part}"
            for part in folder.names()
            if part.startswith(_PARTITION_COLUMN)
        }
        side_output_dirs = (
            [partitions.pop(_SIDE_OUTPUT)] if _SIDE_OUTPUT in partitions else []
        )
        self._written += [(parse_day(day), path) for day, path in partitions.items()]
        return side_output_dirs


def _write_partitioned(df: DataFrame, folder: Folder, regroup: bool) -> None:
    """Write `df` partitioned by day. `regroup` rebalances it: small days get one file, large days span many tasks."""
    if not regroup:
        df.write.partitionBy(_PARTITION_COLUMN).parquet(folder.uri)
        return
    # Opening a file costs more than writing a small partition, so spread even small inputs across tasks.
    with default_setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    ):
        df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(folder.uri)


def _scan(root: Folder, folder_names: Sequence[str], schema: StructType) -> DataFrame:
    spark = root.spark
    if not folder_names:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins and unions with it.
        return spark.range(0).select().to(schema.toNullable()).limit(0)
    # By default Spark would launch one file-listing task per folder.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        return spark.read.schema(schema).parquet(
            *(f"{root.uri}/{name}" for name in folder_names)
        )
