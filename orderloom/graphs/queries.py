"""Graph analytics queries over a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.graphs import baskets, centrality, markets
from orderloom.sources.tables import read_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    return baskets.bought_together(read_table(spark, data_dir, "order_items"))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return centrality.copurchase_rank(read_table(spark, data_dir, "order_items"))


def seller_catalog_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sellers into markets: connected components of sellers linked by shared products."""
    return markets.find_seller_markets(read_table(spark, data_dir, "order_items"))
