"""Backfill and compaction for tables partitioned by purchase month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.cleaning.master import enrich_orders, filter_tables_by_orders
from orderloom.cleaning.orders import MONTH_COLUMNS, PURCHASED, clean_orders
from orderloom.errors import MissingInputError
from orderloom.operators.joins import skew_aware_join
from orderloom.plans.updates import versioned_master
from orderloom.scratch import ScratchFolder, materialize
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sources.tables import Tables


def open_monthly_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open a table with the merged schema of all its files, so a rewrite drops no columns."""
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no table at {path}")
    if files.exists(spark, files.join(path, "_spark_metadata")):
        raise ValueError(
            f"{path} belongs to a stream, whose log would not list rewritten files"
        )
    df = spark.read.parquet(path, mergeSchema=True)
    typed_df = df.withColumns({name: F.col(name).cast("int") for name in MONTH_COLUMNS})
    return PartitionedTable(spark, path, typed_df.schema, MONTH_COLUMNS)


def backfill_months(
    table: PartitionedTable, df: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite the monthly partitions from `start_date` through `end_date` with rows from `df`.

    Rows outside those months are ignored and their partitions are untouched. A month in the range
    with no input rows is emptied.
    """
    start_index, end_index = (
        day.year * 12 + day.month - 1 for day in (start_date, end_date)
    )
    if end_index < start_index:
        raise ValueError(
            f"The range ends in {end_date:%Y-%m}, before it starts in {start_date:%Y-%m}"
        )
    partitions = [
        table.partition(index // 12, index % 12 + 1)
        for index in range(start_index, end_index + 1)
    ]
    table.replace_partitions(df, partitions)


def rebuild_master_months(
    master_path: str, tables: Tables, start_date: date, end_date: date
) -> None:
    """Backfill a range of months in the master table, enriching only the orders in that range.

    Upserted orders are newer than the snapshot, so they are preserved in whichever partition they
    currently belong to.
    """
    orders = clean_orders(tables["shop_orders"])
    table = versioned_master(orders.sparkSession, master_path)
    table.recover()
    upserted_orders = table.read().filter(F.isnotnull("update_id"))
    in_range = F.trunc(F.col(PURCHASED).cast("date"), "month").between(
        start_date.replace(day=1), end_date
    )
    with ScratchFolder(table.spark, "backfill") as scratch:
        backfill_orders = scratch.save(
            skew_aware_join(
                orders.filter(in_range), upserted_orders, "order_id", how="left_anti"
            )
        )
        enriched_orders = enrich_orders(
            backfill_orders, filter_tables_by_orders(backfill_orders, tables)
        )
        backfill_months(
            table,
            enriched_orders.unionByName(upserted_orders, allowMissingColumns=True),
            start_date,
            end_date,
        )


def compact_months(table: PartitionedTable, max_files: int) -> DataFrame:
    """Compact an order table to at most `max_files` per month and return per-partition statistics."""

    def select_with_partition_name(df: DataFrame, *columns: str) -> DataFrame:
        return df.select(table.partition_name().alias("partition"), *columns)

    table.recover()
    files_before = materialize(select_with_partition_name(table.file_counts(), "files"))
    table.compact(max_files)
    files_after = select_with_partition_name(table.file_counts(), "files")
    record_counts = (
        table.read()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("order_id").alias("distinct_orders"),
        )
    )
    return (
        select_with_partition_name(record_counts, *record_counts.columns)
        .join(files_before.withColumnRenamed("files", "files_before"), "partition")
        .join(files_after.withColumnRenamed("files", "files_after"), "partition")
        .drop("partition")
    )
