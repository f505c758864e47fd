"""Bronze layer: flatten and cast raw records. Any invalid value rejects the entire record."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.parsing import (
    quote_json_numbers,
    safe_cast_sql,
    parse_json_strict,
)
from civiclake.layers.pages import LINEAGE_COLUMNS, OTHER_FIELDS, explode_page_entries
from civiclake.operators.filters import filter_without_pushdown
from civiclake.schema import (
    ADDRESS_MEMBERS,
    BIGINT,
    BRONZE_COLUMNS,
    COORDINATE_COLUMNS,
    DEGREES,
    FIELDS,
    INT,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    TEXT,
    TIME,
    Field,
)

# Rejection reason for an invalid value, by column type.
REJECTION_REASONS = {
    INT: "bad_integer",
    BIGINT: "bad_integer",
    TIME: "bad_time",
    DEGREES: "bad_coordinate",
    TEXT: "too_long",
}
UNREADABLE_PAGE = "unreadable_page"

# Column names used during the load. Columns added to bronze later must not collide with them.
_WORKING_COLUMNS = (
    "location",
    "address_form",
    "readable",
    "fits",
    "reason",
    "raw_record",
    "nulled_columns",
    "release",
)
RESERVED_COLUMNS = (*BRONZE_COLUMNS, *LINEAGE_COLUMNS, OTHER_FIELDS, *_WORKING_COLUMNS)

_ADDRESS_TYPE = (
    f"STRUCT<{', '.join(f'{member}: STRING' for member in ADDRESS_MEMBERS.values())}>"
)
_LOCATION_TYPE = f"STRUCT<latitude: STRING, longitude: STRING, human_address: {_ADDRESS_TYPE}, _address_text: STRING>"
_TYPED_FIELDS = [field for field in FIELDS if field.type != TEXT]
_CHECKED_FIELDS = [field for field in FIELDS if field.type != TEXT or field.limit]


def parse_valid_records(records: DataFrame) -> DataFrame:
    """Convert source records to bronze rows, dropping those that fail validation."""
    typed = _cast_and_validate(
        _flatten_location(records, F.col("location"), decode_addresses=False)
    )
    return filter_without_pushdown(
        typed.selectExpr(*BRONZE_COLUMNS, "fits"), F.col("fits")
    ).drop("fits")


def validate_pages(
    pages: DataFrame,
    extra_fields: Mapping[str, str] | None = None,
    decode_addresses: bool = False,
    include_other_fields: bool = False,
) -> DataFrame:
    """Return one row per record, with lineage and bronze columns, plus one row per unreadable page.

    Rejected rows have a `reason`, such as 'incident_zip: bad_integer', and invalid records also have
    their fields as JSON in `raw_record`. `extra_fields` maps additional string columns to their JSON names,
    and `include_other_fields` collects all remaining fields in a map. With `decode_addresses`, addresses sent as
    JSON-encoded strings are parsed instead of left null.
    """
    extra_fields = extra_fields or {}
    extra_columns = (
        [*extra_fields, OTHER_FIELDS] if include_other_fields else list(extra_fields)
    )
    error_exprs = ", ".join(
        f"if({_is_invalid_sql(f)}, '{f.name}: {REJECTION_REASONS[f.type]}', NULL)"
        for f in _CHECKED_FIELDS
    )
    # `array_compact` keeps this rarely needed list out of the generated code, which would otherwise exceed the JIT limit.
    reason_sql = f"array_join(array_compact(array({error_exprs})), ', ')"
    raw_fields_sql = ", ".join(
        f"'{name}', {_raw_column_name(name)}"
        for name in (*RECORD_FIELDS, *extra_columns)
    )
    return _parse_page_entries(
        pages, extra_fields, decode_addresses, include_other_fields
    ).selectExpr(
        *LINEAGE_COLUMNS,
        *BRONZE_COLUMNS,
        *extra_columns,
        f"CASE WHEN NOT readable THEN '{UNREADABLE_PAGE}' WHEN NOT fits THEN {reason_sql} END AS reason",
        f"if(fits, NULL, to_json(named_struct({raw_fields_sql}))) AS raw_record",
    )


def nullify_invalid_values(rejected: DataFrame) -> DataFrame:
    """Add bronze columns parsed from `raw_record`, nulling invalid values and listing them in `nulled_columns`."""
    records = rejected.select(
        "*", F.inline(F.array(F.from_json("raw_record", RECORD_SCHEMA)))
    )
    nulled_columns_sql = ", ".join(
        f"if({_is_invalid_sql(field)}, '{field.name}', NULL)"
        for field in _CHECKED_FIELDS
    )
    return _cast_and_validate(
        _flatten_location(records, F.col("location"), decode_addresses=False)
    ).selectExpr(
        *rejected.columns,
        *(
            (
                f"if({_is_invalid_sql(f)}, NULL, {f.name}) AS {f.name}"
                if f.limit
                else f.name
            )
            for f in FIELDS
        ),
        f"array_compact(array({nulled_columns_sql})) AS nulled_columns",
    )


def rejected_values(pages: DataFrame) -> DataFrame:
    """Return one row per invalid landed value, with its record position, column, reason and raw value."""
    checks_sql = ", ".join(
        f"({_is_invalid_sql(field)}, '{field.name}', '{REJECTION_REASONS[field.type]}', {_raw_column_name(field.name)} AS text)"
        for field in _CHECKED_FIELDS
    )
    values = _parse_page_entries(pages, {}, decode_addresses=False).selectExpr(
        "page_path",
        "record_index",
        f"inline(if(fits, NULL, array({checks_sql}))) AS (is_bad, column_name, reason, raw_value)",
    )
    return values.filter("is_bad").drop("is_bad")


def decode_locations(records: DataFrame) -> DataFrame:
    """Flatten each record's location, including addresses sent as JSON-encoded strings.

    `address_form` records the source format of the address: 'object', 'encoded' or 'none'.
    """
    coordinates = [
        f"{safe_cast_sql(name, DEGREES)} AS {name}" for name in COORDINATE_COLUMNS
    ]
    flattened = _flatten_location(records, F.col("location"), decode_addresses=True)
    return flattened.selectExpr(
        "unique_key", *coordinates, "address_form", *ADDRESS_MEMBERS
    )


def _parse_page_entries(
    pages: DataFrame,
    extra_fields: Mapping[str, str],
    decode_addresses: bool,
    include_other_fields: bool = False,
) -> DataFrame:
    # A location object and a JSON-encoded string are indistinguishable once read as STRING, so flag the latter first.
    flagged_body = F.regexp_replace(
        "body", r'"location"(?<!\\"location")\s*:\s*"', '"_location_is_text":true,$0'
    )
    fields = {
        **{name: name for name in (*RECORD_FIELDS, "_location_is_text")},
        **extra_fields,
    }
    entries = explode_page_entries(
        pages.withColumn("body", flagged_body),
        fields,
        ADDRESS_MEMBERS.values(),
        include_other_fields,
    )
    entries = entries.filter("record_index IS NOT NULL OR NOT readable")
    return _cast_and_validate(
        _flatten_location(
            entries,
            F.expr("if(_location_is_text IS NULL, location, NULL)"),
            decode_addresses,
        )
    )


def _flatten_location(
    records: DataFrame, location: Column, decode_addresses: bool
) -> DataFrame:
    """Flatten `location` into six string columns, adding `address_form` if `decode_addresses` is set."""
    # A non-object address would make the whole location fail to parse, so move it to a separate field.
    non_object_pattern = r'"human_address"(?<!\\"human_address")\s*:(?!\s*\{)'
    location_json = F.regexp_replace(
        location, non_object_pattern, '$0null,"_address_text":'
    )
    parsed = records.withColumn(
        "_place",
        parse_json_strict(
            quote_json_numbers(location_json, ADDRESS_MEMBERS.values()), _LOCATION_TYPE
        ),
    )
    parsed = parsed.withColumn("_address", F.col("_place.human_address"))
    if decode_addresses:
        address_json = quote_json_numbers(
            F.col("_place._address_text"), ADDRESS_MEMBERS.values()
        )
        address_form = (
            F.when(F.isnotnull("_address"), "object")
            .when(F.isnotnull("_encoded"), "encoded")
            .otherwise("none")
        )
        parsed = parsed.withColumn(
            "_encoded", parse_json_strict(address_json, _ADDRESS_TYPE)
        )
        parsed = parsed.withColumns(
            {
                "address_form": address_form,
                "_address": F.coalesce("_address", "_encoded"),
            }
        )
    return parsed.selectExpr(
        "* EXCEPT (_place, _address)",
        *(f"_place.{name}" for name in COORDINATE_COLUMNS),
        *(f"_address.{member} AS {name}" for name, member in ADDRESS_MEMBERS.items()),
    )


def _cast_and_validate(flattened: DataFrame) -> DataFrame:
    """Cast numeric and timestamp columns, keeping their raw strings, and add the validity flag `fits`.

    Rename columns before computing `fits`: the optimizer's constraint set doubles for each column of an
    expression that is aliased afterwards, and `fits` references more than forty.
    """
    typed_columns = [field.name for field in _TYPED_FIELDS]
    typed = flattened.selectExpr(
        f"* EXCEPT ({', '.join(typed_columns)})",
        *(f"{name} AS {_raw_column_name(name)}" for name in typed_columns),
        *(
            f"{safe_cast_sql(field.name, field.type)} AS {field.name}"
            for field in _TYPED_FIELDS
        ),
    )
    return typed.selectExpr("*", f"NOT ({_any_invalid_sql()}) AS fits")


def _raw_column_name(name: str) -> str:
    """Return the name of the column that holds a field's raw value."""
    return (
        f"_text_{name}" if any(field.name == name for field in _TYPED_FIELDS) else name
    )


def _is_invalid_sql(field: Field) -> str:
    if field.type == TEXT:
        return f"length({field.name}) > {field.limit}"
    return f"isnull({field.name}) <> isnull({_raw_column_name(field.name)})"


def _any_invalid_sql() -> str:
    """Build the invalid-record predicate, grouping length checks by limit to keep generated code JIT-compilable."""
    lengths_by_limit = defaultdict(list)
    for field in FIELDS:
        if field.limit:
            lengths_by_limit[field.limit].append(f"length({field.name})")
    length_checks = [
        f"greatest(0, {', '.join(lengths)}) > {limit}"
        for limit, lengths in lengths_by_limit.items()
    ]
    return " OR ".join([*length_checks, *map(_is_invalid_sql, _TYPED_FIELDS)])
