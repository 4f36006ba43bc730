"""Change reports on order exports after a snapshot. Inputs are cleaned orders and updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cleaning.orders import (
    PURCHASED,
    TIME_COLUMNS,
    VERSION_COLUMNS,
    get_latest_versions,
)
from orderloom.functions.parsing import time_literal
from orderloom.functions.text import concat_matching_names
from orderloom.operators.joins import join_unique, skew_aware_join
from orderloom.operators.running import number_runs

COMPARED_COLUMNS = sorted(["customer_id", "order_status", *TIME_COLUMNS])


def change_log(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each order's latest export as 'insert', 'update' or 'unchanged'.

    A column has changed if it differs from at least one of the order's rows in the snapshot.
    """
    latest_updates = get_latest_versions(updates).select(
        "order_id", "update_id", F.struct(*COMPARED_COLUMNS).alias("new")
    )
    change_flags = {
        name: F.bool_or(~F.col(name).eqNullSafe(F.col("new")[name]))
        for name in COMPARED_COLUMNS
    }
    diffs = (
        join_unique(snapshot, [latest_updates], "order_id")
        .filter(F.isnotnull("new"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("stored_rows"),
            concat_matching_names(change_flags).alias("changed_columns"),
        )
    )
    change_type = (
        F.when(F.col("stored_rows") == 0, "insert")
        .when(F.col("changed_columns") == "", "unchanged")
        .otherwise("update")
    )
    return (
        latest_updates.join(diffs, "order_id", "left")
        .fillna({"stored_rows": 0, "changed_columns": ""})
        .withColumn("change_type", change_type)
        .select(
            "order_id", "update_id", "change_type", "stored_rows", "changed_columns"
        )
    )


def status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per order, merging consecutive exports with the same status."""
    distinct_updates = updates.select(
        "order_id", *VERSION_COLUMNS, "order_status"
    ).distinct()
    status_runs = number_runs(
        distinct_updates, ["order_id"], VERSION_COLUMNS, "order_status"
    )
    # Also emit each update under the previous version to supply its end time. One aggregation then
    # finds both interval bounds, avoiding a window that would put a whole order into one task.
    is_own_version = F.col("version_no") == F.col("run_no")
    return (
        status_runs.withColumn(
            "version_no", F.explode(F.array("run_no", F.col("run_no") - 1))
        )
        .filter(F.col("version_no") > 0)
        .groupBy("order_id", "version_no")
        .agg(
            F.min(F.when(is_own_version, F.col("order_status"))).alias("order_status"),
            F.min("exported_at").alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("exported_at"))).alias("valid_to"),
            F.bool_and(is_own_version).alias("is_current"),
            F.count_if(is_own_version).alias("updates"),
        )
        .withColumn("version_no", F.col("version_no").cast("int"))
    )


def watermark_history(
    updates: DataFrame, initial_watermark: datetime | None
) -> DataFrame:
    """Simulate a purchase-time watermark from `initial_watermark`, with one run per export day.

    `passed` counts updates purchased after the run's starting watermark, `missed` those at or
    before it, and `undated` those with no purchase time. Only a merge by order id loads the
    missed and undated updates.
    """
    run_updates = updates.select(
        "update_id", F.col("exported_at").cast("date").alias("run_date"), PURCHASED
    )
    prior_runs = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    watermark_before = F.greatest(
        time_literal(initial_watermark), F.max("latest").over(prior_runs)
    )
    watermarks = (
        run_updates.groupBy("run_date")
        .agg(F.max(PURCHASED).alias("latest"))
        .select("run_date", watermark_before.alias("watermark_before"))
    )
    missed_count = F.count_if(F.col(PURCHASED) <= F.col("watermark_before"))
    return (
        skew_aware_join(run_updates.distinct(), watermarks, "run_date", how="inner")
        .groupBy("run_date", "watermark_before")
        .agg(
            (F.count(PURCHASED) - missed_count).alias("passed"),
            missed_count.alias("missed"),
            F.count_if(F.isnull(PURCHASED)).alias("undated"),
            F.greatest("watermark_before", F.max(PURCHASED)).alias("watermark_after"),
        )
    )
