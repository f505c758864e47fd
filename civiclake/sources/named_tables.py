"""Registers stored tables in the session catalog so other tools can query them without this library."""

from pyspark.sql import Row
from pyspark.sql.types import StructType

from civiclake.sources.files import Folder
from civiclake.sources.versions import Version

_OWNER_PROPERTY = "civiclake.root"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class NamedTable:
    """An external Parquet table, partitioned by `_day` and `_write`, whose partitions are the current folders.

    The catalog only references those folders, so superseded and uncommitted ones are never visible, and
    dropping a partition or the table deletes no data.
    """

    def __init__(self, name: str, root: Folder):
        self.name = name
        self._root = root

    def exists(self) -> bool:
        """Return whether the table is in the catalog. If another table has the name, raise without modifying it."""
        if not self._root.spark.catalog.tableExists(self.name):
            return False
        if (
            dict(self._sql(f"SHOW TBLPROPERTIES {self.name}")).get(_OWNER_PROPERTY)
            != self._root.uri
        ):
            raise FileExistsError(
                f"the catalog's table {self.name} is not the one stored at {self._root.uri}"
            )
        return True

    def show(self, version: Version) -> None:
        """Sync the catalog table's columns and partitions to `version`, creating the table if needed. Idempotent."""
        if not self.exists():
            self._sql(
                f"CREATE TABLE {self.name} ({version.schema.toDDL()}) USING parquet "
                f"PARTITIONED BY (_day DATE, _write STRING) LOCATION {self._location('_named')} "
                f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {quote_sql_literal(self._root.uri)})"
            )
        existing_columns = self._root.spark.table(self.name).columns
        if new_columns := [
            column for column in version.schema if column.name not in existing_columns
        ]:
            self._sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(new_columns).toDDL()})"
            )

        partitions = (
            row.partition.split("/")
            for row in self._sql(f"SHOW PARTITIONS {self.name}")
        )
        registered = {
            _partition_spec(*(part.split("=")[1] for part in parts))
            for parts in partitions
        }
        desired = {
            _partition_spec(str(day or _NULL_PARTITION), folder.split("/")[0]): folder
            for day, folders in version.folders.items()
            for folder in folders
        }
        # Drop before adding: a day may be briefly missing, but is never double-counted.
        if to_drop := registered - desired.keys():
            self._sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(to_drop)}")
        if to_add := [
            f"{spec} LOCATION {self._location(desired[spec])}"
            for spec in desired.keys() - registered
        ]:
            self._sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(to_add)}")

    def _location(self, folder: str) -> str:
        return quote_sql_literal(f"{self._root.uri}/{folder}")

    def _sql(self, statement: str) -> list[Row]:
        return self._root.spark.sql(statement).collect()


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(day: str, write_id: str) -> str:
    return f"PARTITION (_day = {'NULL' if day == _NULL_PARTITION else quote_sql_literal(day)}, _write = {quote_sql_literal(write_id)})"
