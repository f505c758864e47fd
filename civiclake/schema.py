"""Service request schemas for every layer."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()
DEGREES = DecimalType(10, 7)


class Field(NamedTuple):
    """A column definition: bronze name, silver name, data type and, for strings, maximum length."""

    name: str
    silver_name: str
    type: DataType
    limit: int | None = None


# Service request columns, in table order. Silver names are prefixed with the kind of value:
# id_ identifier, dt_ timestamp, nm_ name, cd_ code, vl_ number.
FIELDS = (
    Field("unique_key", "id_service_request", BIGINT),
    Field("created_date", "dt_created", TIME),
    Field("closed_date", "dt_closed", TIME),
    Field("agency", "cd_agency", TEXT, 50),
    Field("agency_name", "nm_agency", TEXT, 255),
    Field("complaint_type", "nm_complaint_type", TEXT, 255),
    Field("descriptor", "nm_descriptor", TEXT, 255),
    Field("location_type", "nm_location_type", TEXT, 255),
    Field("incident_zip", "cd_incident_zip", INT),
    Field("incident_address", "nm_incident_address", TEXT, 255),
    Field("street_name", "nm_street", TEXT, 255),
    Field("cross_street_1", "nm_cross_street_1", TEXT, 255),
    Field("cross_street_2", "nm_cross_street_2", TEXT, 255),
    Field("intersection_street_1", "nm_intersection_street_1", TEXT, 255),
    Field("intersection_street_2", "nm_intersection_street_2", TEXT, 255),
    Field("address_type", "nm_address_type", TEXT, 50),
    Field("city", "nm_city", TEXT, 100),
    Field("landmark", "nm_landmark", TEXT, 255),
    Field("status", "nm_status", TEXT, 100),
    Field("resolution_description", "nm_resolution_description", TEXT),
    Field("resolution_action_updated_date", "dt_resolution_action_updated", TIME),
    Field("community_board", "cd_community_board", TEXT, 100),
    Field("bbl", "cd_bbl", BIGINT),
    Field("borough", "cd_borough", TEXT, 50),
    Field("x_coordinate_state_plane", "vl_x_coordinate_state_plane", INT),
    Field("y_coordinate_state_plane", "vl_y_coordinate_state_plane", INT),
    Field("open_data_channel_type", "nm_open_data_channel_type", TEXT, 100),
    Field("park_facility_name", "nm_park_facility", TEXT, 255),
    Field("park_borough", "nm_park_borough", TEXT, 50),
    Field("latitude", "vl_latitude", DEGREES),
    Field("longitude", "vl_longitude", DEGREES),
    Field("address", "nm_address", TEXT, 255),
    Field("addr_city", "nm_addr_city", TEXT, 100),
    Field("addr_state", "nm_addr_state", TEXT, 20),
    Field("addr_zip", "cd_addr_zip", TEXT, 20),
    Field("bridge_highway_name", "nm_bridge_highway", TEXT, 255),
    Field("bridge_highway_direction", "nm_bridge_highway_direction", TEXT, 50),
    Field("bridge_highway_segment", "nm_bridge_highway_segment", TEXT, 100),
    Field("facility_type", "nm_facility_type", TEXT, 100),
    Field("vehicle_type", "nm_vehicle_type", TEXT, 100),
    Field("due_date", "dt_due", TIME),
    Field("taxi_pick_up_location", "nm_taxi_pick_up_location", TEXT, 255),
    Field("road_ramp", "nm_road_ramp", TEXT, 100),
    Field("taxi_company_borough", "nm_taxi_company_borough", TEXT, 100),
)

# Bronze columns flattened from a record's nested `location`: two of its own fields, and four
# fields of its `human_address`.
COORDINATE_COLUMNS = ("latitude", "longitude")
ADDRESS_MEMBERS = {
    "address": "address",
    "addr_city": "city",
    "addr_state": "state",
    "addr_zip": "zip",
}

BRONZE_COLUMNS = tuple(field.name for field in FIELDS)
TEXT_COLUMNS = tuple(field.name for field in FIELDS if field.type == TEXT)
SILVER_NAMES = {field.name: field.silver_name for field in FIELDS}

FLAT_FIELDS = tuple(
    name
    for name in BRONZE_COLUMNS
    if name not in (*COORDINATE_COLUMNS, *ADDRESS_MEMBERS)
)
RECORD_FIELDS = (*FLAT_FIELDS, "location")

GOLD_DIMENSIONS = (
    "nm_agency",
    "nm_complaint_type",
    "nm_city",
    "cd_borough",
    "nm_open_data_channel_type",
    "nm_status",
)
MEAN_HOURS = "vl_hours_difference_create_close_mean"
REQUEST_COUNT = "qt_service_requests"

# Star schema dimensions for reporting tools, each mapped to its silver attribute columns.
STAR_DIMENSIONS = {
    "agency": ("cd_agency", "nm_agency"),
    "complaint": ("nm_complaint_type", "nm_descriptor"),
    "place": ("cd_borough", "nm_city"),
    "handling": ("nm_open_data_channel_type", "nm_status"),
}

# The placeholder that the source uses for a missing value.
NULL_MARKER = "N/A"

RECORD_SCHEMA = StructType([StructField(name, TEXT) for name in RECORD_FIELDS])
PAGE_SCHEMA = StructType(
    [
        StructField("page_path", TEXT),
        StructField("date_reference", DateType()),
        StructField("page_offset", BIGINT),
        StructField("modified_at", TimestampType()),
        StructField("body", TEXT),
    ]
)
BRONZE_SCHEMA = StructType([StructField(field.name, field.type) for field in FIELDS])
SILVER_SCHEMA = StructType(
    [
        *(StructField(field.silver_name, field.type) for field in FIELDS),
        StructField("dt_process", TimestampType()),
    ]
)
GOLD_SCHEMA = StructType(
    [
        StructField("dt_reference", DateType()),
        *(StructField(name, TEXT) for name in GOLD_DIMENSIONS),
        StructField(MEAN_HOURS, DoubleType()),
        StructField(REQUEST_COUNT, BIGINT),
    ]
)
