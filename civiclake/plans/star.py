"""Publish silver as a star schema with one fact per silver row and stable surrogate keys for dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.days import ALL_DAYS, DaySet
from civiclake.functions.measures import micros_to_close
from civiclake.functions.wallclock import HOUR, day_of
from civiclake.layers.silver import ID
from civiclake.operators.joins import null_safe_join
from civiclake.schema import STAR_DIMENSIONS
from civiclake.session import materialize, scratch_scope
from civiclake.sources.tables import Transaction, DayPartitionedTable
from civiclake.sources.warehouse import Warehouse

_ATTRIBUTES = [name for columns in STAR_DIMENSIONS.values() for name in columns]


@scratch_scope()
def load_star(warehouse: Warehouse, days: DaySet = ALL_DAYS) -> None:
    """Assign surrogate keys to new dimension members, then overwrite the facts for `days` from silver.

    Dimensions are append-only and committed first, so referential integrity holds even if the job is interrupted.
    """
    hours = (micros_to_close() / HOUR).alias("vl_hours_to_close")
    facts = warehouse.silver.read(days).select(
        ID, day_of("dt_created").alias("dt_reference"), hours, *_ATTRIBUTES
    )
    distinct_attributes = materialize(facts.select(*_ATTRIBUTES).distinct())
    for name, columns in STAR_DIMENSIONS.items():
        _insert_dimension_members(
            warehouse.dimensions[name],
            f"id_{name}",
            distinct_attributes.select(*columns).distinct(),
        )
        facts = null_safe_join(
            facts, warehouse.dimensions[name].read().drop("added_on"), columns
        )
    warehouse.request_facts.replace(facts, days)


def join_facts_to_dimensions(
    warehouse: Warehouse, days: DaySet = ALL_DAYS
) -> DataFrame:
    """Return the stored facts for `days` joined to their dimension attributes."""
    facts = warehouse.request_facts.read(days)
    for name, dimension in warehouse.dimensions.items():
        facts = null_safe_join(facts, dimension.read().drop("added_on"), [f"id_{name}"])
    return facts


def _insert_dimension_members(
    dimension: DayPartitionedTable, key_column: str, members: DataFrame
) -> None:
    """Insert new members with unique surrogate keys above the current maximum.

    Keys may have gaps, which avoids generating them all in a single task.
    """
    txn = Transaction(dimension)
    (max_key,) = txn.before().agg(F.zeroifnull(F.max(key_column))).first()
    new_members = null_safe_join(
        members, txn.before().select(*members.columns), members.columns, "left_anti"
    )
    txn.write(
        new_members.withColumns(
            {
                key_column: F.monotonically_increasing_id() + max_key + 1,
                "added_on": F.current_date(),
            }
        )
    )
    if txn.days:
        txn.commit()
