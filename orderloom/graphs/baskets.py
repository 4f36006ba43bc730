"""Market basket analysis: products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import find_hot_keys, join_unique, skew_aware_join
from orderloom.operators.pairs import pairs_within_groups
from orderloom.scratch import materialize, self_contained


def build_basket_items(items: DataFrame) -> DataFrame:
    """Materialize distinct (`order_id`, `product_id`) rows with the order's `size` in products."""
    basket_items = items.select("order_id", "product_id").dropna().distinct()
    basket_sizes = basket_items.groupBy("order_id").agg(F.count("*").alias("size"))
    return materialize(
        join_unique(
            basket_items, [basket_sizes], "order_id", find_hot_keys(items, "order_id")
        )
    )


@self_contained
def bought_together(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that share at least `min_orders` orders, with confidence and lift."""
    basket_items = build_basket_items(items)
    # An order of n products has n rows, so orders can be counted without shuffling their IDs.
    total_orders = (
        basket_items.groupBy("size")
        .count()
        .select(F.sum(F.col("count") / F.col("size")))
    )
    confidence_ab = F.col("orders_both") / F.col("orders_a")
    return find_frequent_pairs(basket_items, min_orders).withColumns(
        {
            "confidence_ab": confidence_ab,
            "confidence_ba": F.col("orders_both") / F.col("orders_b"),
            "lift": confidence_ab * total_orders.scalar() / F.col("orders_b"),
        }
    )


def find_frequent_pairs(basket_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return pairs that share at least `min_orders` orders, with joint and per-product counts.

    Each pair appears once, with `product_a` < `product_b`.

    Orders of every size are counted, but each product is excluded from its own largest order
    during candidate generation to avoid a quadratic number of pairs from a very large order. No
    pair is lost: two products that share two orders share one that is the largest of neither.
    At most one order per pair is missed, the smaller of their two largest, and one lookup per
    pair corrects the count.
    """
    if min_orders < 2:
        raise ValueError("min_orders must be at least 2")
    multi_product_items = basket_items.filter(F.col("size") > 1)
    frequent_products = (
        basket_items.groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("size") > 1).alias("shared_orders"),
            F.max(F.struct("size", "order_id")).alias("largest"),
        )
        .filter(F.col("shared_orders") >= min_orders)
    )
    candidate_items = materialize(
        skew_aware_join(
            multi_product_items, frequent_products, "product_id", how="inner"
        )
        .filter(F.col("order_id") != F.col("largest.order_id"))
        .select(
            "order_id", F.struct("product_id", "orders", "largest").alias("product")
        )
    )
    candidate_pairs = (
        pairs_within_groups(candidate_items, "order_id", "product")
        .groupBy("a", "b")
        .count()
    )

    a_has_smaller_max_order = F.col("a.largest") < F.col("b.largest")
    excluded_order_keys = {
        "order_id": F.least("a.largest", "b.largest")["order_id"],
        "product_id": F.when(a_has_smaller_max_order, F.col("b")).otherwise(F.col("a"))[
            "product_id"
        ],
    }
    pairs_with_correction = skew_aware_join(
        candidate_pairs.withColumns(excluded_order_keys),
        multi_product_items.withColumn("hidden", F.lit(1)),
        *excluded_order_keys,
    )
    return pairs_with_correction.select(
        F.col("a.product_id").alias("product_a"),
        F.col("b.product_id").alias("product_b"),
        (F.col("count") + F.zeroifnull("hidden")).alias("orders_both"),
        F.col("a.orders").alias("orders_a"),
        F.col("b.orders").alias("orders_b"),
    ).filter(F.col("orders_both") >= min_orders)
