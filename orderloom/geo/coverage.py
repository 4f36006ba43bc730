"""Seller and delivery hub coverage of customer locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.locations import compute_zip_coordinates
from orderloom.operators.kmeans import Cluster, weighted_kmeans
from orderloom.operators.nearest import nearest_sites
from orderloom.scratch import ScratchFolder, materialize
from orderloom.sources.literals import literal_table
from orderloom.sources.schemas import DOUBLE, INTEGER, LONG, schema_of

HUB_SCHEMA = schema_of(hub_no=INTEGER, hub_lat=DOUBLE, hub_lng=DOUBLE, customers=LONG)


def compute_seller_coverage(
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    radius_km: int = 50,
) -> DataFrame:
    """For each geocoded customer prefix, find the nearest seller prefix and count nearby sellers."""
    locations = materialize(compute_zip_coordinates(geolocation))
    customer_counts = _count_by_zip_location(
        customers, "customer_zip_code_prefix", locations
    )
    seller_counts = _count_by_zip_location(sellers, "seller_zip_code_prefix", locations)
    return nearest_sites(
        customer_counts.withColumnRenamed("weight", "customers"),
        "zip_prefix",
        seller_counts.withColumnRenamed("zip_prefix", "site"),
        radius_km,
    ).select(
        F.col("zip_prefix").alias("customer_zip_code_prefix"),
        "customers",
        F.col("nearest_site").alias("nearest_zip"),
        "nearest_km",
        F.col("weight_within").alias(f"sellers_within_{radius_km}km"),
    )


def cluster_delivery_hubs(
    customers: DataFrame,
    geolocation: DataFrame,
    num_hubs: int = 8,
    iterations: int = 10,
) -> DataFrame:
    """Compute hub locations by k-means clustering of geocoded customers.

    Centroids are initialized at the prefixes with the most customers. Customers in a prefix share
    a location, so each prefix is a single point weighted by its customer count.
    """
    spark = customers.sparkSession
    locations = compute_zip_coordinates(geolocation)
    with ScratchFolder(spark, "hubs") as scratch:
        customer_counts = scratch.save(
            _count_by_zip_location(customers, "customer_zip_code_prefix", locations)
        )
        top_prefixes = (
            customer_counts.orderBy(F.desc("weight"), "zip_prefix")
            .limit(num_hubs)
            .collect()
        )
        clusters = weighted_kmeans(
            customer_counts,
            [Cluster(row.lat, row.lng) for row in top_prefixes],
            iterations,
        )
    return literal_table(
        spark, [(hub_no, *hub) for hub_no, hub in enumerate(clusters, 1)], HUB_SCHEMA
    )


def _count_by_zip_location(
    df: DataFrame, zip_column: str, locations: DataFrame
) -> DataFrame:
    return (
        df.groupBy(F.col(zip_column).alias("zip_prefix"))
        .count()
        .join(locations, "zip_prefix")
        .select("zip_prefix", "geo_lat", "geo_lng", "count")
        .toDF("zip_prefix", "lat", "lng", "weight")
    )
