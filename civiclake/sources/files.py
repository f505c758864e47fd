"""Folder and file utilities for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from functools import cached_property

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STREAM_BYTES_PER_CORE = 1 << 30

# By default, a file stream ignores files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class Folder:
    """Directory listing and small-file I/O using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._given = str(path).rstrip("/")
        self._created_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self._given}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._given)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def pattern(self, names: Iterable[str]) -> str:
        """Build a glob that matches only the given entries, for readers that do not accept a list of paths."""
        return f"{self.uri}/{{{','.join(names) or '.nothing'}}}"

    def has(self, name: str) -> bool:
        return self._fs.exists((self / name)._path)

    def file_size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if `name` is not a file."""
        path = (self / name)._path
        return self._fs.getFileStatus(path).getLen() if self._fs.isFile(path) else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises FileExistsError if `name` already exists."""
        temp_path = (self / f".{name}.{uuid.uuid4().hex}")._path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, (self / name)._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def create(self) -> None:
        """Create the folder, which must not already exist."""
        if self._fs.exists(self._path) or not self._fs.mkdirs(self._path):
            raise FileExistsError(self.uri)
        self._created_here = True

    def create_temporary(self) -> None:
        """Create the folder, which must not already exist, and delete it when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder recursively. Only the instance that created it may do so."""
        if not self._created_here:
            raise PermissionError(f"{self.uri} was not created by this run")
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream the Parquet files at or under `path`, in micro-batches sized to the cluster's parallelism."""
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, **ANY_FILE_AGE, **options
    )
    parent, name = path.rsplit("/", 1)
    if Folder(spark, parent).file_size(name) is not None:
        # A file stream rejects a path to a single file, but accepts a glob that matches it.
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path).to(schema)


def arrow_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path. Unlike the Hadoop client, this works inside tasks."""
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
