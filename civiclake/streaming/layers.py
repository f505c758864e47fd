"""Streaming updates to bronze, silver and gold that handle out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from civiclake.layers.silver import (
    ID,
    HAS_KEY_AND_CREATED_DATE,
    VERSION_ORDER,
    standardize,
    with_process_time,
)
from civiclake.operators.merge import stage_merge_if_newer
from civiclake.plans.load import validate_pages_for_bronze, stage_entries
from civiclake.plans.publish import commit_with_gold
from civiclake.plans.refine import find_unidentified_rows
from civiclake.schema import INT, TEXT
from civiclake.sources.tables import Transaction
from civiclake.sources.warehouse import Warehouse
from civiclake.streaming.batches import MicroBatch, start_stream


def ingest_pages(warehouse: Warehouse, pages: DataFrame) -> StreamingQuery:
    """Load each incoming page into bronze exactly once, adding page path and record index lineage columns."""
    warehouse.bronze.add_columns(
        [StructField("page_path", TEXT), StructField("record_index", INT)]
    )
    return start_stream(pages, warehouse, "bronze", _load_batch)


def maintain_silver(warehouse: Warehouse, bronze: DataFrame) -> StreamingQuery:
    """Upsert incoming bronze rows into silver, never overwriting a newer version with an older one."""
    return start_stream(bronze, warehouse, "silver", _merge_batch)


def maintain_gold(warehouse: Warehouse, bronze: DataFrame) -> StreamingQuery:
    """Like `maintain_silver`, but also refresh gold for every day with added, removed or updated requests."""
    return start_stream(bronze, warehouse, "gold", _publish_batch)


def _load_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    if not batch.is_in(warehouse.bronze):
        txn, rejected_df = stage_entries(
            warehouse.bronze, validate_pages_for_bronze(warehouse.bronze, batch.rows)
        )
        batch.append_once(warehouse.page_quarantine, rejected_df)
        txn.commit(batch.marks)


def _merge_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    if not batch.is_in(warehouse.silver):
        _stage_silver(warehouse, batch).commit(batch.marks)


def _publish_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    if not batch.is_in(warehouse.silver):
        commit_with_gold(warehouse, _stage_silver(warehouse, batch), batch.marks)


def _stage_silver(warehouse: Warehouse, batch: MicroBatch) -> Transaction:
    batch.append_once(warehouse.bronze_quarantine, find_unidentified_rows(batch.rows))
    # Stored rows already have their null sentinel normalized, so standardize incoming rows before comparing.
    # Otherwise the result could depend on whether two versions arrive in the same batch.
    updates_df = with_process_time(
        standardize(batch.rows.filter(HAS_KEY_AND_CREATED_DATE))
    )
    return stage_merge_if_newer(warehouse.silver, updates_df, ID, VERSION_ORDER)
