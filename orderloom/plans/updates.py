"""Incremental jobs that apply order updates exported after a snapshot to the stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.cleaning.master import (
    MASTER_SCHEMA,
    enrich_orders,
    filter_tables_by_orders,
)
from orderloom.cleaning.orders import (
    MONTH_COLUMNS,
    VERSION_COLUMNS,
    clean_orders,
    get_latest_versions,
)
from orderloom.reports.changes import watermark_history
from orderloom.reports.orders import monthly_summary
from orderloom.scratch import ScratchFolder, materialize
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sinks.upsert import prepared_merge, upsert
from orderloom.sinks.watermark import save_watermark
from orderloom.sources.schemas import BOOLEAN, INTEGER, LONG, TEXT, TIME, schema_of
from orderloom.sources.tables import Tables

# Snapshot rows are stored without these columns, so they are treated as the oldest version.
_VERSION_FIELDS = {"exported_at": TIME, "update_id": LONG}
_GROUP_FIELDS = {
    "purchase_year": INTEGER,
    "purchase_month": INTEGER,
    "order_status": TEXT,
}


def versioned_master(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the stored master table with export version columns (null for snapshot rows)."""
    schema = StructType([*MASTER_SCHEMA, *schema_of(**_VERSION_FIELDS)])
    return PartitionedTable(spark, path, schema, MONTH_COLUMNS)


def merge_into_master(
    master_path: str, raw_updates: DataFrame, tables: Tables
) -> set[str]:
    """Upsert order updates, enriched from `tables`, and return the rewritten month partitions.

    An order whose purchase month changes is removed from its old partition. Unchanged partitions
    are not rewritten. The merge is idempotent, so an interrupted or completed run can be repeated.
    """
    spark = raw_updates.sparkSession
    with ScratchFolder(spark, "updates") as scratch:
        latest_orders = scratch.save(get_latest_versions(clean_orders(raw_updates)))
        changes = enrich_orders(
            latest_orders, filter_tables_by_orders(latest_orders, tables)
        )
        return upsert(
            versioned_master(spark, master_path), changes, "order_id", VERSION_COLUMNS
        )


class MonthlySummary:
    """An incrementally maintained table of order and late-order counts by month and status.

    A narrow ledger of the counted orders is stored alongside the counts so that superseded rows
    can be retracted. A refresh recomputes only the old and new months of the changed orders.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ledger_schema = schema_of(
            order_id=TEXT, is_late=BOOLEAN, **_GROUP_FIELDS, **_VERSION_FIELDS
        )
        counts_schema = schema_of(**_GROUP_FIELDS, orders=LONG, late_orders=LONG)
        ledger_path = files.join(folder, "ledger")
        counts_path = files.join(folder, "summary")
        self._ledger = PartitionedTable(
            spark, ledger_path, ledger_schema, MONTH_COLUMNS
        )
        self._counts = PartitionedTable(
            spark, counts_path, counts_schema, MONTH_COLUMNS
        )

    def read(self) -> DataFrame:
        """Read the stored summary."""
        return self._counts.read()

    def load_snapshot(self, raw_orders: DataFrame) -> None:
        """Rebuild the ledger and summary from a full snapshot of orders."""
        self._ledger.replace(
            clean_orders(raw_orders).select("order_id", "is_late", *_GROUP_FIELDS)
        )
        self._counts.replace(monthly_summary(self._ledger.read()))

    def refresh(self, raw_updates: DataFrame) -> None:
        """Apply a batch of order updates. Batches may arrive out of order or more than once."""
        latest_orders = get_latest_versions(clean_orders(raw_updates)).select(
            self._ledger.schema.names
        )
        with prepared_merge(
            self._ledger, latest_orders, "order_id", VERSION_COLUMNS
        ) as merge:
            # Write the ledger last because changes are detected against it: if the job fails
            # between the two writes, a retry picks up the same changes.
            self._counts.replace_partitions(
                monthly_summary(merge.rows), merge.partitions
            )
            self._ledger.replace_partitions(merge.rows, merge.partitions)


def advance_watermark(
    raw_updates: DataFrame, start: datetime | None, checkpoint_path: str
) -> DataFrame:
    """Advance the watermark from `start` by export day, checkpoint it and return its history."""
    history = materialize(watermark_history(clean_orders(raw_updates), start))
    (final_watermark,) = history.agg(F.max("watermark_after")).first()
    save_watermark(history.sparkSession, checkpoint_path, final_watermark or start)
    return history
