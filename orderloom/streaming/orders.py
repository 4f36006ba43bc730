"""Streaming jobs that maintain order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import files
from orderloom.cleaning.orders import (
    ESTIMATED,
    TERMINAL_STATUSES,
    MONTH_COLUMNS,
    VERSION_COLUMNS,
    clean_orders,
    get_latest_versions,
)
from orderloom.functions.parsing import time_literal
from orderloom.scratch import ScratchFolder
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sinks.upsert import upsert
from orderloom.sinks.watermark import load_watermark, save_watermark
from orderloom.sources.schemas import BOOLEAN, TEXT, TIME, schema_of
from orderloom.streaming.runner import run_available_now, table_path

WATCH_LIST_SCHEMA = schema_of(
    order_id=TEXT,
    order_status=TEXT,
    last_seen=TIME,
    order_estimated_delivery_date=TIME,
    is_overdue=BOOLEAN,
)


def ingest_orders(raw_orders: DataFrame, job_dir: str) -> DataFrame:
    """Clean incoming orders and append them exactly once to a table partitioned by purchase month.

    Spark reads only the files committed to the file sink's metadata log. This rules out later
    compaction, so the data is rebalanced before writing to produce well-sized files.
    """
    spark = raw_orders.sparkSession
    orders = clean_orders(raw_orders)
    table = PartitionedTable(spark, table_path(job_dir), orders.schema, MONTH_COLUMNS)
    rebalanced_orders = orders.hint("rebalance", *MONTH_COLUMNS)
    writer = rebalanced_orders.writeStream.format("parquet").partitionBy(*MONTH_COLUMNS)
    run_available_now(spark, writer.option("path", table.path), job_dir)
    return table.read()


def keep_current_orders(raw_updates: DataFrame, job_dir: str) -> DataFrame:
    """Upsert each order's latest cleaned version into a table partitioned by purchase month.

    The table is the only state. Each batch rewrites only the partitions it changes. Late-arriving
    older versions and replayed batches have no effect.
    """
    spark = raw_updates.sparkSession
    updates = clean_orders(raw_updates)
    table = PartitionedTable(spark, table_path(job_dir), updates.schema, MONTH_COLUMNS)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(table, get_latest_versions(batch_df), "order_id", VERSION_COLUMNS)

    run_available_now(spark, updates.writeStream.foreachBatch(upsert_batch), job_dir)
    return table.read()


def watch_overdue_orders(raw_updates: DataFrame, job_dir: str) -> DataFrame:
    """Maintain a watch list of open orders, flagging those past their estimated delivery date.

    Estimates are compared with a high watermark, the latest export time across all orders, so an
    order can become overdue without further updates. The streaming state also retains orders in a
    terminal status, so a late-arriving older update cannot reopen them.
    """
    spark = raw_updates.sparkSession
    watch_list = PartitionedTable(
        spark, table_path(job_dir), WATCH_LIST_SCHEMA, ["is_overdue"]
    )
    latest_version = F.max(F.struct(*VERSION_COLUMNS, "order_status", ESTIMATED))
    current_orders = (
        clean_orders(raw_updates)
        .groupBy("order_id")
        .agg(
            latest_version["order_status"].alias("order_status"),
            latest_version["exported_at"].alias("last_seen"),
            latest_version[ESTIMATED].alias(ESTIMATED),
        )
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with ScratchFolder(spark, "batch") as scratch:
            _update_watch_list(
                watch_list, scratch.save(batch_df), files.join(job_dir, "clock.json")
            )

    run_available_now(
        spark,
        current_orders.writeStream.outputMode("update").foreachBatch(process_batch),
        job_dir,
    )
    return watch_list.read()


def _update_watch_list(
    watch_list: PartitionedTable, updates: DataFrame, watermark_path: str
) -> None:
    """Rewrite the watch list. Cost scales with open orders, not the full order history."""
    (max_last_seen,) = updates.agg(F.max("last_seen")).first()
    if max_last_seen is None:
        return
    watermark = max(
        max_last_seen, load_watermark(watch_list.spark, watermark_path) or max_last_seen
    )
    save_watermark(watch_list.spark, watermark_path, watermark)

    watch_list.recover()
    unchanged_orders = (
        watch_list.read().drop("is_overdue").join(updates, "order_id", "left_anti")
    )
    updated_open_orders = updates.filter(~F.col("order_status").isin(TERMINAL_STATUSES))
    is_overdue = (F.col(ESTIMATED) < time_literal(watermark)).eqNullSafe(True)
    watch_list.replace_partitions(
        unchanged_orders.unionByName(updated_open_orders).withColumn(
            "is_overdue", is_overdue
        ),
        [watch_list.partition(False), watch_list.partition(True)],
    )
