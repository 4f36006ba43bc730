"""Queries that build cleaned tables from a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning import (
    items,
    locations,
    master,
    orders,
    payments,
    products,
    reviews,
)
from orderloom.sources.tables import ParquetInputs, read_table


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete orders with parsed timestamps, normalized status, delivery and date fields."""
    return orders.clean_orders(read_table(spark, data_dir, "shop_orders"))


def clean_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incremental order updates, cleaned with the same rules as the snapshot."""
    return orders.clean_orders(read_table(spark, data_dir, "order_updates"))


def clean_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with parsed price, freight and shipping deadline, plus the line total."""
    return items.clean_item_lines(read_table(spark, data_dir, "order_items"))


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count, monetary totals, product IDs and seller IDs per order."""
    return items.aggregate_items_by_order(clean_item_lines(spark, data_dir))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments with normalized types and negative amounts clamped to zero."""
    return payments.clean_payments(read_table(spark, data_dir, "order_payments"))


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid and main payment type per order."""
    return payments.aggregate_payments_by_order(clean_payments(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review per order, with a validated score, comment flag and sentiment."""
    return reviews.clean_reviews(read_table(spark, data_dir, "order_reviews"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalog with English categories, volumes and weight tiers."""
    return products.clean_products(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "category_translation"),
    )


def geo_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid per zip prefix and state, using points in the country's bounding box."""
    return locations.geo_centroid(read_table(spark, data_dir, "geolocation"))


def zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one centroid per zip prefix across states, so joins on prefix do not fan out."""
    return locations.compute_zip_locations(read_table(spark, data_dir, "geolocation"))


def geo_enriched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, enriched with the centroid of their zip prefix."""
    return locations.geocode_customers(
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "geolocation"),
    )


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders with item and payment totals, latest review and geocoded customer."""
    return master.build_master(ParquetInputs(spark, data_dir))
