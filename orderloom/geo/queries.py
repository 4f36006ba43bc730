"""Geospatial queries over a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning.locations import filter_valid_points
from orderloom.geo import coverage, prefixes
from orderloom.operators.geometric_median import geometric_medians
from orderloom.sources.tables import read_table


def city_name_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a canonical city name per zip prefix, ignoring case, spacing and accents."""
    return prefixes.standardize_city_names(read_table(spark, data_dir, "geolocation"))


def geo_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zip prefixes with outlier points inside the country's bounding box."""
    points = filter_valid_points(read_table(spark, data_dir, "geolocation"))
    return prefixes.find_prefixes_with_outliers(points)


def zip_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip prefix's geometric median, which is robust to outliers."""
    points = filter_valid_points(read_table(spark, data_dir, "geolocation"))
    return geometric_medians(points, "zip_prefix")


def nearest_seller_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer prefix, find the nearest seller prefix and count sellers within 50 km."""
    return coverage.compute_seller_coverage(
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "sellers"),
        read_table(spark, data_dir, "geolocation"),
    )


def delivery_hub_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest eight delivery hubs by clustering customer locations."""
    return coverage.cluster_delivery_hubs(
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "geolocation"),
    )
