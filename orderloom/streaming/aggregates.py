"""Streaming aggregations that maintain running counts, averages and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.items import clean_item_lines
from orderloom.cleaning.locations import compute_zip_coordinates
from orderloom.cleaning.orders import PURCHASED, clean_orders
from orderloom.cleaning.payments import clean_payments, payment_match
from orderloom.functions.money import money_sum
from orderloom.operators.joins import skew_aware_join
from orderloom.sinks.totals import TotalsTable
from orderloom.sources.schemas import DATE, LONG, TEXT, schema_of
from orderloom.streaming.runner import (
    run_available_now,
    run_complete_aggregation,
    run_update_aggregation,
    table_path,
)

_NUM_SALTS = 256
STATE_DAYS_SCHEMA = schema_of(
    purchase_date=DATE, customer_state=TEXT, orders=LONG, late_orders=LONG
)


def count_status_windows(
    raw_updates: DataFrame,
    job_dir: str,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Count order updates per status in sliding windows, deduplicated by `update_id`."""
    updates = clean_orders(raw_updates).select(
        "update_id", "exported_at", "order_status"
    )
    # Streaming deduplication has no partial aggregation, so deduplicate on a salted key first to
    # spread a heavily duplicated update across tasks.
    counts = (
        updates.withColumn("salt", F.spark_partition_id() % _NUM_SALTS)
        .dropDuplicates(["update_id", "salt"])
        .dropDuplicates(["update_id"])
        .groupBy(F.window("exported_at", length, slide), "order_status")
        .count()
        .select("window.start", "window.end", "order_status", "count")
        .toDF("window_start", "window_end", "order_status", "updates")
    )
    return run_complete_aggregation(counts, job_dir)


def count_state_days(
    raw_orders: DataFrame, customers: DataFrame, job_dir: str
) -> DataFrame:
    """Count orders and late orders per purchase date and customer state.

    Spark does not optimize skewed joins in stateful queries, so each micro-batch is pre-aggregated
    per customer and joined to the static `customers` table as a batch job. The stored totals per
    date and customer state are the only state the job keeps.
    """
    spark = raw_orders.sparkSession
    keys = ["purchase_date", "customer_state"]
    table = TotalsTable(spark, table_path(job_dir), STATE_DAYS_SCHEMA, keys)
    orders = clean_orders(raw_orders).select(
        "customer_id", F.col(PURCHASED).cast("date").alias("purchase_date"), "is_late"
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy("customer_id", "purchase_date").agg(
            F.count("*").alias("orders"), F.count_if("is_late").alias("late_orders")
        )
        enriched_counts = skew_aware_join(counts, customers, "customer_id")
        table.add_batch(enriched_counts.select(STATE_DAYS_SCHEMA.names), batch_id)

    run_available_now(spark, orders.writeStream.foreachBatch(update_totals), job_dir)
    return table.read()


def track_zip_centroids(geolocation: DataFrame, job_dir: str) -> DataFrame:
    """Maintain each zip prefix's centroid. State holds sums, so all points are weighted equally."""
    return run_complete_aggregation(compute_zip_coordinates(geolocation), job_dir)


def track_payment_match(
    raw_items: DataFrame, raw_payments: DataFrame, job_dir: str
) -> DataFrame:
    """Maintain each order's item total and payment total, and flag whether they match.

    The streams are unioned rather than joined, so state holds two sums per order, not every row.
    """
    charges = clean_item_lines(raw_items).select("order_id", "item_total")
    payments = clean_payments(raw_payments).select("order_id", "payment_value")
    balances = (
        charges.unionByName(payments, allowMissingColumns=True)
        .filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            money_sum("item_total").alias("order_total"),
            money_sum("payment_value").alias("total_paid"),
        )
        .withColumn("payment_match", payment_match())
    )
    return run_update_aggregation(balances, ["order_id"], job_dir)
