"""The layers' rules stated a second time, in DuckDB SQL over a dataset's tables. Tests compare both."""

from civiclake.schema import (
    ADDRESS_MEMBERS,
    BRONZE_COLUMNS,
    COORDINATE_COLUMNS,
    DEGREES,
    FIELDS,
    FLAT_FIELDS,
    GOLD_DIMENSIONS,
    SILVER_NAMES,
    TEXT,
    TEXT_COLUMNS,
    TIME,
    Field,
)

MICROS = "date_diff('microsecond', dt_created, dt_closed)"
HOURS = f"{MICROS} / 3.6e9"
MEAN_HOURS = f"avg({MICROS}) / 3.6e9"

_RECENCY_COLUMNS = ("created_date", "resolution_action_updated_date", "closed_date")
VERSION_COLUMNS = (
    *_RECENCY_COLUMNS,
    *(name for name in BRONZE_COLUMNS if name not in _RECENCY_COLUMNS),
)


def safe_cast_sql(text: str, data_type) -> str:
    """`text` as a value of a non-text column type, or null."""
    if data_type == TIME:
        shape = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        value = f"trim({text}, ' ') AS TIMESTAMP"
    elif data_type == DEGREES:
        shape = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        value = (
            f"TRY_CAST(trim({text}, ' ') AS FLOAT)::DOUBLE::VARCHAR AS DECIMAL(10, 7)"
        )
    else:
        shape = r"[+-]?\d+"
        value = f"trim({text}, ' ') AS {data_type.simpleString()}"
    return (
        f"CASE WHEN regexp_full_match({text}, ' *{shape} *') THEN TRY_CAST({value}) END"
    )


def _validated_field_sql(field: Field) -> str:
    if field.type != TEXT:
        return safe_cast_sql(field.name, field.type)
    return (
        f"CASE WHEN length({field.name}) <= {field.limit} THEN {field.name} END"
        if field.limit
        else field.name
    )


def _flatten_location_sql(records: str) -> str:
    paths = {name: name for name in COORDINATE_COLUMNS} | {
        n: f"human_address.{m}" for n, m in ADDRESS_MEMBERS.items()
    }
    members = ", ".join(
        f"place ->> '$.{path}' AS {name}" for name, path in paths.items()
    )
    placed = f"SELECT *, CASE WHEN json_valid(location) THEN location END AS place FROM ({records})"
    return f"SELECT *, {members} FROM ({placed})"


def _filter_and_cast_sql(records: str, fitting: bool, *kept: str) -> str:
    columns = ", ".join(
        [*kept, *(f"{_validated_field_sql(field)} AS {field.name}" for field in FIELDS)]
    )
    fits = " AND ".join(
        f"({field.name} IS NULL OR {_validated_field_sql(field)} IS NOT NULL)"
        for field in FIELDS
    )
    return f"SELECT {columns} FROM (SELECT * FROM ({_flatten_location_sql(records)}) WHERE ({fits}) = {fitting})"


def valid_records_sql(records: str, *kept: str) -> str:
    """The records that fit bronze, typed, behind the columns `kept`."""
    return _filter_and_cast_sql(records, True, *kept)


def repaired_records_sql(records: str) -> str:
    """The records that do not fit bronze, typed, with null for each bad value."""
    return _filter_and_cast_sql(records, False)


def latest_records_sql(bronze: str) -> str:
    """The greatest row per key, and per day among rows without key, under silver names."""
    order = ", ".join(f"{name} DESC NULLS LAST" for name in VERSION_COLUMNS)
    renamed = ", ".join(
        f"{name} AS {silver_name}" for name, silver_name in SILVER_NAMES.items()
    )
    return f"""
        SELECT {renamed} FROM (
            SELECT * REPLACE (nullif(facility_type, 'N/A') AS facility_type) FROM (
                SELECT * FROM ({bronze})
                QUALIFY row_number() OVER (
                    PARTITION BY unique_key, CASE WHEN unique_key IS NULL THEN created_date::DATE END
                    ORDER BY {order}) = 1))"""


def merge_silver_sql(incoming: str, overwrite: str = "true") -> str:
    """Silver after a merge. Written rows have a null `dt_process`, as SQL cannot know the run's time."""
    return f"""
        WITH w AS ({incoming})
        SELECT s.* FROM silver_requests s ANTI JOIN w ON s.id_service_request = w.id_service_request AND {overwrite}
        UNION ALL
        SELECT w.*, NULL FROM silver_requests s JOIN w ON s.id_service_request = w.id_service_request AND {overwrite}
        UNION ALL
        SELECT w.*, NULL FROM w ANTI JOIN silver_requests USING (id_service_request)"""


def gold_metrics_sql(silver: str) -> str:
    """The gold rows of all days in `silver`."""
    return f"""
        SELECT dt_created::DATE AS dt_reference, {", ".join(GOLD_DIMENSIONS)},
               {MEAN_HOURS} AS vl_hours_difference_create_close_mean,
               count(DISTINCT id_service_request) AS qt_service_requests
        FROM ({silver}) GROUP BY ALL"""


READABLE = """CASE WHEN json_valid(body)
    THEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]')) ELSE false END"""
IN_EXTRACT_WINDOW = (
    "created::TIME > TIME '00:00:00' AND created::TIME <= TIME '23:59:59.999'"
)
IN_SILVER_WINDOW = "created_date::TIME <= TIME '23:59:59'"
HAS_KEY_AND_CREATED_DATE = "unique_key IS NOT NULL AND created_date IS NOT NULL"

SOURCE_WITH_CREATED_TIME = (
    f"SELECT *, {safe_cast_sql('created_date', TIME)} AS created FROM source_requests"
)
TYPED_SOURCE = valid_records_sql("FROM source_requests")
EXTRACTABLE_RECORDS = (
    f"SELECT * FROM ({SOURCE_WITH_CREATED_TIME}) WHERE {IN_EXTRACT_WINDOW}"
)
LATEST_VERSIONS = latest_records_sql(
    f"SELECT * FROM bronze_requests WHERE {HAS_KEY_AND_CREATED_DATE}"
)

LANDED_JSON = f"""
    SELECT page_path, (generate_subscripts(records, 1) - 1)::INT AS record_index, date_reference,
           unnest(records) AS record
    FROM (SELECT *, CASE WHEN {READABLE} THEN json_extract(body, '$[*]') END AS records FROM landed_pages)"""

LANDED_RECORDS = f"""
    SELECT * EXCLUDE (record), {", ".join(f"record ->> '{name}' AS {name}" for name in FLAT_FIELDS)},
           nullif((record -> 'location')::VARCHAR, 'null') AS location
    FROM ({LANDED_JSON})"""

_REJECTION_REASONS = {TEXT: "too_long", TIME: "bad_time", DEGREES: "bad_coordinate"}
REJECTED_VALUES = (
    f"WITH flat AS MATERIALIZED ({_flatten_location_sql(LANDED_RECORDS)})"
    + " UNION ALL ".join(
        f"""
    SELECT page_path, record_index, '{field.name}' AS column_name,
           '{_REJECTION_REASONS.get(field.type, "bad_integer")}' AS reason, {field.name} AS raw_value
    FROM flat WHERE {field.name} IS NOT NULL AND {_validated_field_sql(field)} IS NULL"""
        for field in FIELDS
    )
)

_VALIDATION_ERRORS_SQL = ", ".join(
    f"""CASE WHEN {field.name} IS NOT NULL AND {_validated_field_sql(field)} IS NULL
             THEN '{field.name}: {_REJECTION_REASONS.get(field.type, "bad_integer")}' END"""
    for field in FIELDS
)
LANDED_VALIDATION_ERRORS = f"SELECT page_path, concat_ws(', ', {_VALIDATION_ERRORS_SQL}) AS faults FROM ({_flatten_location_sql(LANDED_RECORDS)})"

DECODED_LOCATIONS = f"""
    WITH places AS (SELECT unique_key, CASE WHEN json_valid(location) THEN location END AS place FROM source_requests),
    texts AS (SELECT *, place ->> '$.human_address' AS text FROM places),
    homes AS (
        SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS home
        FROM texts)
    SELECT unique_key,
           {safe_cast_sql("(place ->> '$.latitude')", DEGREES)} AS latitude,
           {safe_cast_sql("(place ->> '$.longitude')", DEGREES)} AS longitude,
           CASE WHEN home IS NULL THEN 'none'
                WHEN json_type(place, '$.human_address') = 'OBJECT' THEN 'object' ELSE 'encoded' END AS address_form,
           {", ".join(f"home ->> '$.{member}' AS {name}" for name, member in ADDRESS_MEMBERS.items())}
    FROM homes"""

BRONZE_WITHOUT_MARKERS = f"""
    SELECT * REPLACE ({", ".join(f"nullif({name}, 'N/A') AS {name}" for name in TEXT_COLUMNS)}) FROM bronze_requests"""

REQUEST_DURATIONS = f"""
    SELECT id_service_request, dt_created::DATE AS dt_reference, nm_agency, nm_complaint_type, nm_status,
           {HOURS} AS vl_hours_to_close
    FROM silver_requests"""
