"""Clean the product catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join

LOCAL_CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
UNKNOWN_CATEGORY = "unknown"
DIMENSION_COLUMNS = ("product_length_cm", "product_height_cm", "product_width_cm")
# Maximum weight in grams for each tier; anything above is 'heavy'.
WEIGHT_TIERS = {"light": 500, "medium": 5000}


def clean_products(raw_products: DataFrame, translations: DataFrame) -> DataFrame:
    """Translate categories, fill null measurements with zero, and derive volume and weight tier.

    Untranslated categories become 'unknown'. Volume is null on 64-bit overflow.
    """
    weight = F.zeroifnull("product_weight_g")
    dimensions = [F.zeroifnull(name).cast("long") for name in DIMENSION_COLUMNS]
    cases = [F.when(weight <= cutoff, tier) for tier, cutoff in WEIGHT_TIERS.items()]
    return skew_aware_join(raw_products, translations, LOCAL_CATEGORY).select(
        "product_id",
        F.coalesce(ENGLISH_CATEGORY, F.lit(UNKNOWN_CATEGORY)).alias(ENGLISH_CATEGORY),
        weight.alias("product_weight_g"),
        reduce(F.try_multiply, dimensions).alias("volume_cm3"),
        F.coalesce(*cases, F.lit("heavy")).alias("weight_tier"),
        F.zeroifnull("product_photos_qty").alias("product_photos_qty"),
    )


def with_category(df: DataFrame, products: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the English `category` from cleaned products; 'unknown' for unmatched products."""
    product_lookup = products.select(
        "product_id", F.col(ENGLISH_CATEGORY).alias("category"), *extra_columns
    )
    return skew_aware_join(df, product_lookup, "product_id").fillna(
        {"category": UNKNOWN_CATEGORY}
    )
