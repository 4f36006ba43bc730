"""Group competing sellers into markets using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.components import connected_components
from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import materialize


def find_seller_markets(order_items: DataFrame) -> DataFrame:
    """Assign each seller to a market: a connected component of sellers linked by shared products.

    The market id is the smallest seller id in the component. Each seller of a product is linked
    only to that product's smallest seller id, which gives the same components as linking all pairs.
    """
    product_sellers = materialize(
        order_items.filter(F.isnotnull("seller_id"))
        .select("product_id", "seller_id")
        .distinct()
    )
    first_sellers = product_sellers.groupBy("product_id").agg(
        F.min("seller_id").alias("first_seller")
    )
    edges = skew_aware_join(product_sellers, first_sellers, "product_id", how="inner")
    components = connected_components(
        edges.select("first_seller", "seller_id").toDF("a", "b")
    )
    seller_components = (
        product_sellers.select("seller_id")
        .distinct()
        .join(components.withColumnRenamed("node", "seller_id"), "seller_id", "left")
        .withColumn("component", F.coalesce("component", "seller_id"))
    )
    markets = seller_components.groupBy("component").agg(
        F.min("seller_id").alias("market_id"), F.count("*").alias("market_size")
    )
    return skew_aware_join(seller_components, markets, "component").drop("component")
