"""Clean geolocation points and aggregate them into one centroid per zip prefix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import round_mean
from orderloom.functions.text import has_text, title_case
from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import materialize

ZIP_PREFIX = "geolocation_zip_code_prefix"
LAT = "geolocation_lat"
LNG = "geolocation_lng"
CITY = "geolocation_city"
STATE = "geolocation_state"

# The country's bounding box in degrees (inclusive).
LAT_RANGE = (-33.75, 5.27)
LNG_RANGE = (-73.99, -34.79)
COORDINATE_DIGITS = 6


def is_inside_country() -> Column:
    """Check whether a raw point is in the bounding box; never true for null or NaN coordinates."""
    return F.col(LAT).between(*LAT_RANGE) & F.col(LNG).between(*LNG_RANGE)


def filter_valid_points(geolocation: DataFrame) -> DataFrame:
    """Return `zip_prefix`, `lat`, `lng` and `state` for in-bounds points with a non-null prefix."""
    return (
        geolocation.filter(is_inside_country() & F.isnotnull(ZIP_PREFIX))
        .select(ZIP_PREFIX, LAT, LNG, STATE)
        .toDF("zip_prefix", "lat", "lng", "state")
    )


def geo_centroid(geolocation: DataFrame) -> DataFrame:
    """Compute the centroid and most frequent city per zip prefix and state."""
    return compute_state_centroids(sum_coordinates_by_city(geolocation))


def compute_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Compute the centroid and most frequent city per `zip_prefix`, across states.

    Unlike `geo_centroid`, the result can be joined on prefix without fan-out.
    """
    return compute_prefix_centroids(sum_coordinates_by_city(geolocation))


def sum_coordinates_by_city(geolocation: DataFrame) -> DataFrame:
    """Count in-bounds points and sum their coordinates by zip prefix, state and city."""
    # Aggregating a string makes Spark use a sort aggregate. Pre-aggregating by city keeps the
    # full scan a hash aggregate and defers city selection to the much smaller result.
    return (
        geolocation.filter(is_inside_country())
        .groupBy(ZIP_PREFIX, STATE, CITY)
        .agg(F.count("*").alias("points"), F.sum(LAT).alias(LAT), F.sum(LNG).alias(LNG))
    )


def compute_state_centroids(city_sums: DataFrame) -> DataFrame:
    """Compute centroids per zip prefix and state from the output of `sum_coordinates_by_city`."""
    return _compute_centroids(city_sums, [ZIP_PREFIX, STATE])


def compute_prefix_centroids(city_sums: DataFrame) -> DataFrame:
    """Compute centroids per zip prefix from the output of `sum_coordinates_by_city`."""
    merged_sums = (
        city_sums.filter(F.isnotnull(ZIP_PREFIX))
        .repartition(ZIP_PREFIX)
        .groupBy(ZIP_PREFIX, CITY)
        .agg(*[F.sum(name).alias(name) for name in ("points", LAT, LNG)])
    )
    return _compute_centroids(merged_sums, [ZIP_PREFIX]).withColumnRenamed(
        ZIP_PREFIX, "zip_prefix"
    )


def compute_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute the point count and centroid per `zip_prefix`. Omits cities to support streaming."""
    return (
        filter_valid_points(geolocation)
        .groupBy("zip_prefix")
        .agg(
            F.count("*").alias("points"),
            round_mean(F.avg("lat"), COORDINATE_DIGITS).alias("geo_lat"),
            round_mean(F.avg("lng"), COORDINATE_DIGITS).alias("geo_lng"),
        )
    )


def with_location(df: DataFrame, locations: DataFrame, zip_column: str) -> DataFrame:
    """Add location columns by zip prefix; null for unmatched prefixes.

    `locations` is the output of `compute_zip_locations` or `compute_zip_coordinates`.
    """
    joined = skew_aware_join(
        df, locations.withColumnRenamed("zip_prefix", zip_column), zip_column
    )
    return joined.select(*df.columns, *locations.drop("zip_prefix").columns)


def geocode_customers(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Return exactly one row per customer, enriched with the location of their zip prefix."""
    locations = materialize(compute_zip_locations(geolocation))
    return with_location(customers, locations, "customer_zip_code_prefix")


def _compute_centroids(city_sums: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    most_frequent_city = F.max(F.struct(has_text(F.col(CITY)), "points", CITY))[CITY]
    return city_sums.groupBy(*group_keys).agg(
        round_mean(F.sum(LAT) / F.sum("points"), COORDINATE_DIGITS).alias("geo_lat"),
        round_mean(F.sum(LNG) / F.sum("points"), COORDINATE_DIGITS).alias("geo_lng"),
        title_case(most_frequent_city).alias("geo_city"),
    )
