"""Test strict parsing of values, pages and records. All malformed input is synthetic."""

import json
from decimal import Decimal

import pytest

from civiclake.functions.parsing import safe_cast_sql
from civiclake.layers.bronze import (
    decode_locations,
    parse_valid_records,
    rejected_values,
    validate_pages,
)
from civiclake.layers.pages import parse_page_records, record_count
from civiclake.schema import BIGINT, BRONZE_SCHEMA, DEGREES, INT, TIME
from tests.builders import (
    at,
    make_page,
    make_pages_df,
    make_record,
    make_source_df,
    values,
)

VALID_INPUTS = {
    INT: {"07302": 7302, " +12 ": 12, "-2147483648": -(2**31)},
    BIGINT: {"9223372036854775807": 2**63 - 1, "-0": 0},
    TIME: {
        "2025-04-16T10:00:00": at("10:00"),
        " 2025-04-16 23:59:59.999999 ": at("23:59:59.999999"),
    },
    DEGREES: {
        "40.7128": Decimal("40.7127991"),
        "-0.00390625": Decimal("-0.0039063"),
        " 999 ": Decimal(999),
    },
}
INVALID_INPUTS = {
    INT: ["", " ", "1.0", "1e3", "21341-4410", "N/A", "2147483648", "١٢", "1\n", "+"],
    BIGINT: ["9223372036854775808", "12A"],
    TIME: [
        "",
        "2025-04-16",
        "2025-02-30T10:00:00",
        "2025-04-16T24:00:00",
        "2025-04-16T10:00:60",
        "2025-4-16T10:00:00",
        "2025-04-16T10:00:00Z",
        "2025-04-16T10:00:00.1234567",
    ],
    DEGREES: ["", "NaN", "Infinity", "1000", "999.99999", "40,7", "1f", "0x10"],
}


@pytest.mark.parametrize(
    "data_type", VALID_INPUTS, ids=lambda data_type: data_type.simpleString()
)
def test_safe_cast_converts_only_fully_valid_strings(spark, data_type):
    expected = VALID_INPUTS[data_type] | dict.fromkeys(INVALID_INPUTS[data_type])
    source_df = make_source_df(spark, *({"city": text} for text in expected))
    assert dict(values(source_df, "city", safe_cast_sql("city", data_type))) == expected


def test_page_must_be_well_formed_json_array_of_objects(spark):
    record_counts = {"[]": 0, " [{}, {}]\n": 2, '[{"a": [1, {"b": null}]}]': 1}
    malformed_bodies = [
        "",
        " ",
        "null",
        "{}",
        '"[]"',
        '""',
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}] [{}]",
        "[{}],[{}]",
        "[[{}]]",
    ]
    malformed_bodies += [
        "[{}, null]",
        "[{}, 1]",
        '[{}, ""]',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": "1"}, {"a": "',
    ]
    malformed_bodies += [
        '[{"unique_key":"1"}],null],"x":[1',
        '[{}],"x":[]',
        '[]},"members":{"x":[]',
        "[{}]}}",
    ]
    expected = record_counts | dict.fromkeys(malformed_bodies)
    pages_df = make_pages_df(
        spark, *(make_page(body, offset) for offset, body in enumerate(expected))
    )
    assert (
        dict(values(pages_df.select("body", record_count(pages_df.body)))) == expected
    )
    assert parse_page_records(pages_df).count() == 3


def test_fields_preserve_raw_text(spark):
    body = r"""[{"unique_key": 1.50, "bbl": 12345678901234567890123, "city": " É\n", "status": null},
                {"unique_key": "07302", "bbl": 1e3, "city": true, "STATUS": "other case"}]"""
    actual = values(
        parse_page_records(make_pages_df(spark, make_page(body))),
        "record_index",
        "unique_key",
        "bbl",
        "city",
        "status",
    )
    assert actual == [
        (0, "1.50", "12345678901234567890123", " É\n", None),
        (1, "07302", "1e3", "true", None),
    ]


def test_negative_zero_preserves_sign(spark):
    body = '[{"city": -0 , "status": 0, "landmark": "Gate -0, east", "location": {"human_address": {"zip": -0}}}]'
    validated_df = validate_pages(make_pages_df(spark, make_page(body)))
    assert values(validated_df, "city", "status", "landmark", "addr_zip") == [
        ("-0", "0", "Gate -0, east", "-0")
    ]


def test_invalid_record_is_rejected_with_all_validation_errors(spark):
    invalid_record = make_record(2, incident_zip="21341-4410", agency="A" * 51)
    pages_df = make_pages_df(
        spark,
        make_page([make_record(1, agency="🌳" * 50), invalid_record]),
        make_page("[{", 100),
    )

    assert values(
        rejected_values(pages_df), "record_index", "column_name", "reason", "raw_value"
    ) == [
        (1, "agency", "too_long", "A" * 51),
        (1, "incident_zip", "bad_integer", "21341-4410"),
    ]
    accepted, rejected, unreadable = values(
        validate_pages(pages_df), "reason", "raw_record"
    )
    assert accepted == (None, None)
    assert (rejected[0], json.loads(rejected[1])) == (
        "agency: too_long, incident_zip: bad_integer",
        invalid_record,
    )
    assert unreadable == ("unreadable_page", None)


def test_encoded_addresses_are_null_in_bronze_unless_decoding_is_enabled(spark):
    addresses = [
        {"city": "Nested"},
        json.dumps({"city": "Encoded"}),
        '{"city": "Cut',
        None,
    ]
    records = [
        make_record(key, location={"human_address": address})
        for key, address in enumerate(addresses)
    ]
    source_df = make_source_df(
        spark, *(row | {"location": json.dumps(row["location"])} for row in records)
    )
    decoded_df = validate_pages(
        make_pages_df(spark, make_page(records)), decode_addresses=True
    )

    assert parse_valid_records(source_df).schema == BRONZE_SCHEMA
    assert values(parse_valid_records(source_df), "addr_city") == [
        None,
        None,
        None,
        "Nested",
    ]
    assert values(decoded_df, "addr_city") == [None, None, "Encoded", "Nested"]
    assert values(decode_locations(source_df), "address_form") == [
        "encoded",
        "none",
        "none",
        "object",
    ]


def test_location_encoded_as_json_string_is_ignored(spark):
    pages_df = make_pages_df(
        spark, make_page([make_record(1, location=json.dumps({"latitude": "1"}))])
    )
    assert values(validate_pages(pages_df), "latitude", "reason") == [(None, None)]


def test_address_parsing_preserves_numeric_text_and_tolerates_duplicate_keys(spark):
    address = '{"address": 1.50, "city": "first", "city": 100.0, "zip": 1e3}'
    forms = (address, json.dumps(address), "[7]")
    nested, encoded, invalid = (
        f'{{"latitude": "1", "human_address": {form}}}' for form in forms
    )
    source_df = make_source_df(
        spark,
        *(make_record(1, location=location) for location in (nested, encoded, invalid)),
    )
    columns = ("latitude", "address", "addr_city", "addr_zip")
    expected = (1, "1.50", "100.0", "1e3")

    assert values(decode_locations(source_df), "address_form", *columns) == [
        ("encoded", *expected),
        ("none", 1, None, None, None),
        ("object", *expected),
    ]
    assert values(
        validate_pages(make_pages_df(spark, make_page(f'[{{"location": {nested}}}]'))),
        *columns,
    ) == [expected]
