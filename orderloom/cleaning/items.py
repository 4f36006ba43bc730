"""Clean order items and aggregate them by order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import add_amounts, money_sum
from orderloom.functions.parsing import is_number, parse_time


def clean_item_lines(raw_items: DataFrame) -> DataFrame:
    """Parse each item's price, freight and shipping deadline, and add the line total.

    Unparseable values and non-positive prices become null; negative freight is clamped to zero.
    `item_total` is null if either amount is null. No rows are dropped. Requires no shuffle, so it
    also works on streaming DataFrames.
    """
    raw_price = F.col("price")
    raw_freight = F.col("freight_value")
    price = raw_price.try_cast("double")
    freight = raw_freight.try_cast("double")
    parsed_columns = {
        "shipping_limit_date": parse_time(F.col("shipping_limit_date")),
        "price": F.when(is_number(raw_price) & (price > 0), price),
        "freight_value": F.when(
            is_number(raw_freight), F.greatest(F.lit(0.0), freight)
        ),
    }
    line_total = add_amounts("price", "freight_value")
    return raw_items.withColumns(parsed_columns).withColumn("item_total", line_total)


def aggregate_items_by_order(line_items: DataFrame) -> DataFrame:
    """Aggregate cleaned line items into totals, product IDs and seller IDs per order ID.

    An item with a null price has no line total, so its freight counts toward `freight_total` but
    not `order_total`. The ID sets are deduplicated before the shuffle, and Spark prunes them
    entirely if the caller selects only the totals.
    """
    return line_items.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        money_sum("price").alias("products_value"),
        money_sum("freight_value").alias("freight_total"),
        money_sum("item_total").alias("order_total"),
        F.sort_array(F.collect_set("product_id")).alias("product_ids"),
        F.sort_array(F.collect_set("seller_id")).alias("seller_ids"),
    )


def compute_order_totals(line_items: DataFrame) -> DataFrame:
    """Compute `order_total` per order ID from cleaned line items."""
    return aggregate_items_by_order(line_items).select("order_id", "order_total")
