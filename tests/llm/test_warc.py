"""Tests for reading and writing WARC files, using synthetic pages and synthetic corrupt archives."""

import gzip
import hashlib
import random

import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from civiclake.llm import queries
from civiclake.llm.warc import WarcReader, build_page_records, read_warc, write_warc
from civiclake.llm.warc_records import CorruptArchiveError, encode_record
from tests.builders import values
from tests.llm.samples import sort_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LARGE, SMALL = "é" * 500, "x" * 999
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x=1\r\nde\r\n0\r\n\r\n"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE),
]


def read_without_spark(path, *filters, **options) -> list[tuple]:
    schema = StructType().add("record_type", "string").add("payload", "binary")
    reader = WarcReader({"path": f"file:{path}", **options}, schema)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    pages = [
        (1, "http://a.example/", LARGE, 3),
        (None, None, LARGE, 3),
        (3, "http://b.example/ü\r\nWARC-Type: forged", LARGE, None),
        (3, None, LARGE, None),
        *(
            (page_id, "", html, None)
            for page_id, html in enumerate(
                [SMALL, SMALL, None, "", FAKE_WARC_HEADER, "long " * 10**6], 4
            )
        ),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([page[:3] for page in pages], PAGES_SCHEMA)
    )
    pages_df.coalesce(2).write.parquet(str(tmp_path / "pages.parquet"))

    result_df = queries.warc_round_trip(spark, str(tmp_path)).drop("target_uri")

    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, _, html, original_id in pages
    ]
    assert values(result_df) == sort_rows(
        (
            page_id,
            len(data),
            hashlib.sha1(data).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, data, original_id in payloads
    )


def test_revisit_references_response_and_has_no_payload(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", LARGE), (2, "http://b.example/", LARGE)], PAGES_SCHEMA
    )
    write_warc(build_page_records(pages_df).coalesce(1), str(tmp_path))
    revisit, response = read_warc(spark, str(tmp_path)).orderBy("target_uri").collect()

    assert (revisit.refers_to, revisit.payload_digest) == (
        response.record_id,
        response.payload_digest,
    )
    assert (revisit.payload, response.payload) == (b"", LARGE.encode())
    (archive,) = tmp_path.iterdir()
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 2


def test_empty_table_produces_no_records(spark, tmp_path):
    write_warc(
        build_page_records(spark.createDataFrame([], PAGES_SCHEMA)),
        str(tmp_path / "archives"),
    )
    assert read_warc(spark, str(tmp_path / "archives")).count() == 0


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
    ],
    ids=len,
)
def test_reads_and_filters_third_party_archives(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    info = ("warcinfo", b"info")
    response = ("response", b"abcde")
    exclude_prefix_filter = datasource.Not(
        datasource.StringStartsWith(("target_uri",), "http://b")
    )

    assert read_without_spark(tmp_path) == [info, response]
    assert read_without_spark(tmp_path, exclude_prefix_filter) == [response]
    assert read_without_spark(tmp_path, datasource.IsNull(("target_uri",))) == [info]
    assert read_without_spark(
        tmp_path, datasource.LessThan(("content_length",), 5)
    ) == [info]
    assert read_without_spark(tmp_path / "a.warc", payloads="false") == [
        ("warcinfo", None),
        ("response", None),
    ]


def test_filter_pushdown_skips_payloads_of_excluded_records(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, random.Random(0).randbytes(50_000), 1)
    )
    corrupt_record[30_000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "metadata"}, b"sound", 1)
    )

    filtered_df = read_warc(spark, str(tmp_path)).filter(
        "record_type IN ('metadata', 'request') AND length(payload) > 0"
    )
    assert values(filtered_df, "payload") == [b"sound"]
    with pytest.raises(CorruptArchiveError):
        read_without_spark(tmp_path)


def test_pushed_filters_do_not_leak_between_queries(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.filter("record_type = 'response'").count() == 1
    assert records_df.count() == 2


@pytest.mark.parametrize("level", [0, 1])
@pytest.mark.parametrize("payloads", ["true", "false"])
def test_truncated_file_raises_unless_on_damage_is_stop(tmp_path, level, payloads):
    record = encode_record(
        {"WARC-Type": "resource"}, random.Random(0).randbytes(3000), level
    )
    (tmp_path / "a.warc.gz").write_bytes(record + record[:2000])
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_without_spark(tmp_path, payloads=payloads)
    assert len(read_without_spark(tmp_path, payloads=payloads, on_damage="stop")) == 1


def test_partitioning_groups_small_files_and_skips_hidden_files(tmp_path):
    for name, size in {
        "a.warc": 500,
        "b.warc.gz": 60,
        "c.wet": 30,
        ".d.warc": 1,
        "e.txt": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        {"path": f"file:{tmp_path}", "partition_bytes": "100"}, StructType()
    ).partitions()
    assert [
        [path.rsplit("/")[-1] for path in partition.value] for partition in partitions
    ] == [["a.warc"], ["b.warc.gz", "c.wet"]]
