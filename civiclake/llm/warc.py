"""A Spark data source for WARC archives, and helpers for archiving web pages with deduplication.

The reader assigns whole files to partitions. Filters on header columns are pushed down and evaluated
before a record's block is read, so filtered-out payloads are neither decompressed nor decoded.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civiclake.llm.corpus import null_to_empty
from civiclake.llm.warc_records import (
    CorruptArchiveError,
    RecordReader,
    encode_record,
    split_http,
)
from civiclake.operators.joins import null_safe_join
from civiclake.session import materialize
from civiclake.sources.files import Folder, arrow_file_system

# Maps column names to standard WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_SCHEMA = (
    f"file STRING, {', '.join(f'{name} STRING' for name in HEADER_COLUMNS)}, content_length BIGINT, "
    "headers MAP<STRING, STRING>, http_head STRING, payload BINARY"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read records from the archive at `path`, or from all archives under it. See `WarcSource` for `options`.

    Spark keeps one set of pushed filters per loaded source, so a query that scans twice must call this twice.
    """
    _register_data_source(spark)
    records = spark.read.format("warc").options(**options).load(Folder(spark, path).uri)
    # Always push a filter: an unfiltered query would inherit the previous query's pushed filters.
    return records.where("file IS NOT NULL")


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append `records` (a subset of the `read_warc` columns) to the folder `path`, one file per partition."""
    _register_data_source(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(
        Folder(records.sparkSession, path).uri
    )


def build_page_records(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one WARC record per row of `pages` (page_id, url, html). The payload is the HTML, or empty if null.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id becomes a response and
    the rest become revisits with no payload. Rows tied on that id are all responses, and null ids sort lowest.
    The custom headers `Page-ID`, `Refers-To-Page-ID` and `Payload-Length` hold values with no standard field.
    A null URL becomes `about:blank`, and other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        null_to_empty("html").alias("html"),
    )
    # The digest header uses SHA-1 by convention, but SHA-1 has known collisions, so deduplicate on SHA-256.
    df = df.withColumns(
        {"size": F.octet_length("html"), "content": F.sha2("html", 256)}
    )
    capture = F.struct("page_id", "url")
    groups = df.where(F.col("size") >= min_revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.max(capture).alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    df = null_safe_join(df, materialize(duplicates), ["content"], "left")

    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    headers = {
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original.page_id")),
        "Page-ID": F.col("page_id"),
        "Payload-Length": F.col("size"),
    }
    header_values = F.array(*(value.cast("string") for value in headers.values()))
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(capture, date).alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), F.sha1("html")).alias("payload_digest"),
        F.when(is_revisit, _record_id(F.col("original"), date)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), header_values).alias("headers"),
        F.concat(F.lit(http_head), "size").alias("http_head"),
        F.when(~is_revisit, F.col("html").cast("binary")).alias("payload"),
    )


def _record_id(capture: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference a record written by another task."""
    digest = F.md5(
        F.concat_ws(" ", capture.page_id, capture.url, "content", F.lit(date))
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    """The `warc` data source: one row per record in `*.warc`, `*.wet` or `*.wat` files, with or without `.gz`.

    The columns are `file`, `HEADER_COLUMNS`, `content_length`, the remaining `headers` keyed by lowercase name,
    and the block: `http_head` and `payload` for HTTP messages, otherwise only `payload`. Missing headers are null.

    Read options are `payloads` (false reads headers only), `partition_bytes` (target size for grouping small files)
    and `on_damage` (`fail`, or `stop` to keep the records before the corrupt part of a file). The write option is
    `compression_level` (0 disables gzip). Writes are append-only, and files become visible once the job succeeds.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> _WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append to the folder or choose another"
            )
        return _WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self._uri = options["path"]
        self._schema = schema
        self._wants_blocks = options.get("payloads", "true").lower() == "true"
        self._wants_blocks &= bool({"http_head", "payload"} & set(schema.names))
        self._partition_bytes = int(options.get("partition_bytes", 16 << 20))
        self._stops_at_damage = {"fail": False, "stop": True}[
            options.get("on_damage", "fail")
        ]
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack files, largest first. Files are not splittable because payloads can contain record markers."""
        file_system, root = arrow_file_system(self._uri)
        files = [file_system.get_file_info(root)]
        if not files[0].is_file:
            entries = file_system.get_file_info(
                arrow_fs.FileSelector(root, recursive=True)
            )
            files = [
                file for file in entries if file.is_file and _is_archive(file.base_name)
            ]
        groups = [[]]
        remaining_bytes = self._partition_bytes
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and file.size > remaining_bytes:
                groups.append([])
                remaining_bytes = self._partition_bytes
            groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._records, partition.value)):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, path: str) -> Iterator[dict]:
        with arrow_file_system(self._uri)[0].open_input_file(path) as file:
            reader = RecordReader(file)
            try:
                while (headers := reader.next_headers()) is not None:
                    row = {
                        column: headers.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "file": path,
                        "content_length": int(headers.pop("content-length")),
                        "headers": headers,
                    }
                    matches_filters = all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    )
                    if not (matches_filters and self._wants_blocks):
                        reader.skip_block()
                    elif (row["content_type"] or "").startswith("application/http"):
                        row["http_head"], row["payload"] = split_http(
                            reader.read_block()
                        )
                    else:
                        row["payload"] = reader.read_block()
                    if matches_filters:
                        yield row
            except CorruptArchiveError as error:
                if not self._stops_at_damage:
                    raise CorruptArchiveError(f"{path}: {error}") from error


def _is_archive(name: str) -> bool:
    return name[0] not in "._" and name.removesuffix(".gz").endswith(
        (".warc", ".wet", ".wat")
    )


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull)
    )
    return is_supported and condition.attribute in [
        (name,) for name in (*HEADER_COLUMNS, "content_length", "file")
    ]


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, datasource.Not):
        return (
            None
            if (child_result := _evaluate_filter(condition.child, row)) is None
            else not child_result
        )
    value = row[condition.attribute[0]]
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None
        if value is None or condition.value is None
        else _COMPARISONS[type(condition)](value, condition.value)
    )


class _WarcCommitMessage(datasource.WriterCommitMessage):
    """Holds the path of a task's hidden temporary file, or None if the task had no records."""

    def __init__(self, path: str | None):
        self.path = path


class _WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._level = int(options.get("compression_level", 1))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_record := next(records, None)) is None:
            return _WarcCommitMessage(None)
        file_system, root = arrow_file_system(self._uri)
        file_system.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            for record in chain([first_record], records):
                sink.write(self._encoded(record))
        return _WarcCommitMessage(temp_path)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_system, root = arrow_file_system(self._uri)
        file_system.create_dir(root)
        for temp_path in self._drafts(messages):
            file_system.move(temp_path, f"{root}/{PurePosixPath(temp_path).name[1:]}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        for temp_path in self._drafts(messages):
            arrow_file_system(self._uri)[0].delete_file(temp_path)

    @staticmethod
    def _drafts(messages: list[_WarcCommitMessage | None]) -> list[str]:
        return [message.path for message in messages if message and message.path]

    def _encoded(self, record: dict) -> bytes:
        headers = {name: record.get(column) for column, name in HEADER_COLUMNS.items()}
        headers |= dict(record.get("headers") or [])
        http_head = (
            b""
            if record.get("http_head") is None
            else record["http_head"].encode("latin-1") + b"\r\n\r\n"
        )
        non_null_headers = {
            name: value for name, value in headers.items() if value is not None
        }
        return encode_record(
            non_null_headers, http_head + (record.get("payload") or b""), self._level
        )
