"""All storage layers of a deployment, under a single root folder."""

from pyspark.sql.types import DateType, StringType, StructField, StructType

from civiclake.schema import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA, STAR_DIMENSIONS
from civiclake.sources.files import Folder
from civiclake.sources.landing import LandingArea
from civiclake.sources.named_tables import quote_sql_literal
from civiclake.sources.service import ATTEMPT_COLUMNS
from civiclake.sources.tables import DayPartitionedTable

_VIOLATION_FIELDS = [
    StructField("reason", StringType()),
    StructField("found_on", DateType()),
]
_QUARANTINE_SCHEMA = "date_reference DATE, page_path STRING, record_index INT, reason STRING, raw_record STRING"
_DATABASE_FILE = "_database"


class Warehouse:
    """The landing area and the tables. Each table is created on first write.

    If `database` is set, every table is also registered in the session catalog, e.g. as `<database>.gold`. The
    first database name is persisted, so all later jobs keep the catalog tables in sync.
    """

    def __init__(self, root: Folder, database: str | None = None):
        self.root = root
        self.spark = root.spark
        self.tables: dict[str, DayPartitionedTable] = {}
        self.landing = LandingArea(root / "landing")
        self.test_reports = root / "test_reports"

        self.bronze = self._table("bronze", BRONZE_SCHEMA, "created_date")
        self.silver = self._table("silver", SILVER_SCHEMA, "dt_created")
        self.gold = self._table("gold", GOLD_SCHEMA, "dt_reference")

        # Rejected or removed records with their quarantine reason, and rows that fail the ID tests.
        self.page_quarantine = self._table(
            "page_quarantine", _QUARANTINE_SCHEMA, "date_reference"
        )
        self.bronze_quarantine = self._table(
            "bronze_quarantine",
            StructType([*BRONZE_SCHEMA, *_VIOLATION_FIELDS]),
            "found_on",
        )
        self.silver_quarantine = self._table(
            "silver_quarantine",
            StructType([*SILVER_SCHEMA, *_VIOLATION_FIELDS]),
            "found_on",
        )
        self.test_failures = self._table(
            "test_failures",
            StructType([*SILVER_SCHEMA, *_VIOLATION_FIELDS]),
            "found_on",
        )

        # Audit tables: every API request, and every record released from quarantine with its resulting bronze row.
        attempts_ddl = f"{ATTEMPT_COLUMNS}, run_started TIMESTAMP"
        self.extract_attempts = self._table(
            "extract_attempts", attempts_ddl, "date_reference"
        )
        bronze_ddl = ", ".join(
            f"{column.name} {column.dataType.simpleString()}"
            for column in BRONZE_SCHEMA
        )
        released_ddl = f"release INT, {_QUARANTINE_SCHEMA}, nulled_columns ARRAY<STRING>, {bronze_ddl}"
        self.released_records = self._table(
            "released_records", released_ddl, "date_reference"
        )

        # Star schema for reporting tools.
        foreign_keys_ddl = ", ".join(f"id_{name} BIGINT" for name in STAR_DIMENSIONS)
        facts_ddl = f"id_service_request BIGINT, dt_reference DATE, vl_hours_to_close DOUBLE, {foreign_keys_ddl}"
        self.request_facts = self._table("request_facts", facts_ddl, "dt_reference")
        self.dimensions: dict[str, DayPartitionedTable] = {}
        for name, columns in STAR_DIMENSIONS.items():
            attrs_ddl = ", ".join(f"{column} STRING" for column in columns)
            self.dimensions[name] = self._table(
                f"dim_{name}",
                f"id_{name} BIGINT, {attrs_ddl}, added_on DATE",
                "added_on",
            )

        self.daily_sketches = self._table(
            "daily_sketches",
            "day DATE, agency STRING, row_count BIGINT, requests BINARY, lots BINARY",
            "day",
        )

        # Maintained by streaming jobs.
        self.hourly_volume = self._table(
            "hourly_volume",
            "hour_start TIMESTAMP_NTZ, borough STRING, agency STRING, requests BIGINT",
            "hour_start",
        )
        deadlines_ddl = (
            "unique_key BIGINT, due_date TIMESTAMP_NTZ, first_closed TIMESTAMP_NTZ"
        )
        self.deadlines = self._table("deadlines", deadlines_ddl, "due_date")
        self.overdue = self._table(
            "overdue", f"{deadlines_ddl}, state STRING", "due_date"
        )

        saved_database = (
            root.read_text(_DATABASE_FILE) if root.has(_DATABASE_FILE) else None
        )
        self.database = saved_database or database
        if database not in (None, self.database):
            raise ValueError(
                f"the warehouse at {root.uri} is already kept in the database {saved_database}"
            )
        if self.database:
            self._keep_in_catalog()
            if not saved_database:
                root.add_text(_DATABASE_FILE, self.database)

    def register_views(self) -> None:
        """Register the current snapshot of each existing table as a temporary view."""
        for name, table in self.tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List folders that no current version references. They are safe to delete while no job is running."""
        return [
            uri
            for store in (self.landing, *self.tables.values())
            for uri in store.unused_folders()
        ]

    def _keep_in_catalog(self) -> None:
        if not self.database.isidentifier():
            raise ValueError(f"not a plain database name: {self.database!r}")
        # Dropping a database deletes its location, so keep that separate from the table data.
        location = quote_sql_literal((self.root / "_catalog").uri)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for name, table in self.tables.items():
            table.keep_in_catalog(f"{self.database}.{name}")

    def _table(
        self, name: str, schema: StructType | str, day_column: str
    ) -> DayPartitionedTable:
        self.tables[name] = DayPartitionedTable(self.root / name, schema, day_column)
        return self.tables[name]
