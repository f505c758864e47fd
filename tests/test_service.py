"""Tests for the paginated API client, using mocks. The URL and token are fake."""

import io
import json
from datetime import date, timedelta
from unittest.mock import Mock, patch
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from civiclake.functions.days import DaySet
from civiclake.plans.extract import scan_source
from civiclake.schema import RECORD_FIELDS
from civiclake.sources.paging import Paging
from civiclake.sources.service import (
    HttpTransport,
    PageClient,
    PageFetchError,
    ServiceSource,
)
from tests.builders import DAY, EVE, NEXT_DAY, values

URL = "https://requests.example/records.json"
PAGE = '[{"unique_key": "1"}]'


def status(code: int) -> HTTPError:
    return HTTPError(URL, code, "", {}, None)


@pytest.fixture
def waits():
    sleep_durations = []
    with patch("civiclake.sources.service.time", Mock(sleep=sleep_durations.append)):
        yield sleep_durations


@pytest.mark.parametrize(
    "fault",
    [
        TimeoutError(),
        ConnectionResetError(),
        URLError("no route"),
        *map(status, (429, 500, 502, 503, 504)),
    ],
)
def test_transient_errors_are_retried_with_exponential_backoff(waits, fault):
    assert PageClient(Mock(side_effect=[fault, fault, PAGE])).fetch(DAY, 10, 0) == PAGE
    assert waits == [1, 2]


def test_exhausted_retries_raise_instead_of_ending_pagination(waits):
    transport = Mock(side_effect=status(503))
    with pytest.raises(PageFetchError):
        PageClient(transport).fetch(DAY, 10, 0)
    assert transport.call_count == 3


@pytest.mark.parametrize(
    "answer", [status(403), status(404), "<html>", '{"error": true}', "[1]"]
)
def test_non_retryable_errors_fail_immediately(waits, answer):
    with pytest.raises(PageFetchError):
        PageClient(Mock(side_effect=[answer, PAGE])).fetch(DAY, 10, 0)
    assert waits == []


def test_request_includes_date_filter_sort_order_and_pagination():
    transport = HttpTransport(URL, token="made-up-token")
    with patch(
        "urllib.request.urlopen", return_value=io.BytesIO(PAGE.encode())
    ) as urlopen:
        assert transport(DAY, 10, 20) == PAGE

    (http_request,) = urlopen.call_args.args
    assert dict(parse_qsl(urlsplit(http_request.full_url).query)) == {
        "$where": "created_date > '2025-04-16T00:00:00.000' AND created_date <= '2025-04-16T23:59:59.999'",
        "$order": "created_date, :id",
        "$limit": "10",
        "$offset": "20",
    }
    assert http_request.get_header("X-app-token") == "made-up-token"
    assert "made-up-token" not in repr(transport)


@pytest.mark.parametrize("connections, first_offset", [(1, 0), (3, 0), (3, 5)])
def test_parallel_connections_fetch_every_record_once(spark, connections, first_offset):
    record_counts = {EVE: 0, DAY: 95, NEXT_DAY: 10}

    def fake_transport(day, limit, offset):
        return json.dumps(
            [
                {"unique_key": key}
                for key in range(record_counts[day])[offset : offset + limit]
            ]
        )

    records_df = scan_source(
        ServiceSource(spark, PageClient(fake_transport), connections),
        list(record_counts),
        Paging(10, first_offset),
    )
    assert set(RECORD_FIELDS) < set(records_df.columns)
    fetched = values(records_df, "date_reference", "int(unique_key)")
    assert fetched == [
        (day, key)
        for day, count in record_counts.items()
        for key in range(first_offset, count)
    ]


def test_source_lists_only_past_days(spark):
    yesterday = date.today() - timedelta(days=1)
    assert ServiceSource(spark, PageClient(Mock())).days(DaySet.between(yesterday)) == [
        yesterday
    ]
