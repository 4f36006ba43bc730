"""Jobs that build a table from a directory of Parquet exports, write it and return the result.

Without an output path, the table lasts only as long as the Spark application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning import queries as cleaned
from orderloom.cleaning.item_facts import build_item_facts
from orderloom.cleaning.orders import MONTH_COLUMNS, PURCHASED
from orderloom.plans import quarantine, updates
from orderloom.scratch import session_path
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sources.tables import ParquetInputs, read_table


def rejected_orders(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Quarantine the raw orders rejected by cleaning, listing their missing required fields."""
    raw_orders = read_table(spark, data_dir, "shop_orders")
    return quarantine.quarantine_orders(
        raw_orders, path or session_path(spark, "rejected_orders")
    )


def item_csv_quarantine(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Parse raw item lines, load the valid ones and quarantine the invalid ones with a reason."""
    lines = read_table(spark, data_dir, "item_csv_lines")
    return quarantine.load_item_lines(lines, path or session_path(spark, "item_lines"))


def item_fact_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write each item with its product, seller and purchase time, partitioned by purchase month."""
    facts = build_item_facts(ParquetInputs(spark, data_dir))
    path = path or session_path(spark, "item_facts")
    table = PartitionedTable(spark, path, facts.schema, MONTH_COLUMNS)
    table.replace(facts)
    return table.read()


def master_upsert(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the master table from the snapshot, upsert later exports and return its main columns."""
    table = updates.versioned_master(spark, path or session_path(spark, "master_table"))
    table.replace(cleaned.master_table(spark, data_dir))
    raw_updates = read_table(spark, data_dir, "order_updates")
    updates.merge_into_master(table.path, raw_updates, ParquetInputs(spark, data_dir))
    return table.read().select(
        "order_id",
        "customer_id",
        "order_status",
        PURCHASED,
        "delivery_days",
        "is_late",
        *MONTH_COLUMNS,
        "order_total",
        "total_paid",
        "review_score",
        "customer_state",
        "update_id",
    )


def watermark_advance(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Advance the purchase-time watermark from the snapshot onward, counting the rows it misses."""
    (initial_watermark,) = (
        cleaned.clean_orders(spark, data_dir).agg(F.max(PURCHASED)).first()
    )
    raw_updates = read_table(spark, data_dir, "order_updates")
    path = path or session_path(spark, "last_run.json")
    return updates.advance_watermark(raw_updates, initial_watermark, path)
