"""City name standardization and coordinate outlier detection per zip prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.locations import CITY, ZIP_PREFIX
from orderloom.functions.distance import great_circle_km
from orderloom.functions.text import fold_name
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.quantiles import exact_medians
from orderloom.scratch import materialize

# Coarse bins of about 2 km (roughly 2,500 across the country), then fine bins of about 50 m.
_MEDIAN_BIN_DEGREES = (2**-6, 2**-11)


def standardize_city_names(geolocation: DataFrame) -> DataFrame:
    """Return the most frequent city name per prefix, after normalizing case, accents and spacing.

    `spellings` counts the raw variants of that name, and `other_names` the prefix's other
    normalized names. Ties are broken by name, so the result is deterministic. Points are
    aggregated first, so only distinct spellings are normalized.
    """
    spelling_counts = (
        geolocation.groupBy(F.col(ZIP_PREFIX).alias("zip_prefix"), CITY)
        .agg(F.count("*").alias("points"))
        .filter(F.isnotnull("zip_prefix") & F.col(CITY).rlike(r"[^ \p{M}]"))
    )
    city_counts = spelling_counts.groupBy(
        "zip_prefix", fold_name(F.col(CITY)).alias("city")
    ).agg(F.sum("points").alias("points"), F.count("*").alias("spellings"))
    most_frequent = F.min(F.struct(-F.col("points"), "city", "spellings"))
    return city_counts.groupBy("zip_prefix").agg(
        most_frequent["city"].alias("city"),
        F.sum("points").alias("points"),
        F.max("points").alias("city_points"),
        most_frequent["spellings"].alias("spellings"),
        (F.count("*") - 1).alias("other_names"),
    )


def find_prefixes_with_outliers(points: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Return the prefixes with valid points more than `max_km` from their exact median point."""
    medians = materialize(
        exact_medians(points, "zip_prefix", ["lat", "lng"], _MEDIAN_BIN_DEGREES)
    )
    return (
        skew_aware_join(points, medians, "zip_prefix", how="inner")
        .withColumn("km", great_circle_km("median_lat", "median_lng", "lat", "lng"))
        .groupBy("zip_prefix", "median_lat", "median_lng")
        .agg(
            F.count("*").alias("points"),
            F.count_if(F.col("km") > max_km).alias("outliers"),
            F.max("km").alias("max_km"),
        )
        .filter(F.col("outliers") > 0)
    )
