"""Reports on seller performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.orders import DELIVERED, SHIPPED, PURCHASED, is_delivered
from orderloom.functions.money import sum_subtotals, subtotal
from orderloom.operators.joins import join_unique
from orderloom.operators.running import running_totals


def scorecard(
    line_items: DataFrame, orders: DataFrame, reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return each seller's sales, missed shipping deadlines, late deliveries and mean review score.

    An order with several sellers counts for each of them, and its score counts once per seller.
    """
    fulfillment = orders.groupBy("order_id").agg(
        F.min(SHIPPED).alias(SHIPPED), F.bool_or("is_late").alias("is_late")
    )
    per_order = (
        join_unique(
            line_items.filter(F.isnotnull("seller_id")),
            [fulfillment, reviews],
            "order_id",
        )
        .groupBy("seller_id", "order_id", "is_late", "review_score")
        .agg(
            F.count("*").alias("units"),
            subtotal("price").alias("sold"),
            F.count_if(F.col("shipping_limit_date") < F.col(SHIPPED)).alias("missed"),
        )
    )
    seller_metrics = per_order.groupBy("seller_id").agg(
        F.sum("units").alias("units"),
        F.zeroifnull(sum_subtotals("sold")).alias("revenue"),
        F.sum("missed").alias("missed_limits"),
        F.count("order_id").alias("orders"),
        F.count_if("is_late").alias("late_orders"),
        F.avg("review_score").alias("avg_score"),
    )
    return sellers.select("seller_id", "seller_state").join(
        seller_metrics, "seller_id", "right"
    )


def late_rate_at_purchase(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each seller's prior delivery counts and late rate as of each order's purchase time.

    This as-of join avoids a self-join on orders. Purchases and deliveries form one timeline per
    seller, and its running counts are distributed over many tasks for high-volume sellers.
    """
    outcomes = orders.groupBy("order_id").agg(
        F.min(PURCHASED).alias("purchased_at"),
        F.min(F.when(is_delivered(), F.col(DELIVERED))).alias("delivered_at"),
        F.bool_or("is_late").alias("is_late"),
    )
    seller_orders = line_items.select("seller_id", "order_id").dropna()

    def build_event(time_col: str, delivered: int, late: Column) -> Column:
        return F.struct(
            F.col(time_col).alias("at"),
            F.lit(delivered).alias("delivered"),
            late.alias("late"),
        )

    events = F.array(
        build_event("purchased_at", 0, F.lit(0)),
        build_event("delivered_at", 1, F.col("is_late").cast("int")),
    )
    timeline = (
        join_unique(seller_orders, [outcomes], "order_id")
        .distinct()
        .select("seller_id", "order_id", F.inline(events))
        .filter(F.isnotnull("at"))
    )
    # Purchases sort first on timestamp ties, so only strictly earlier deliveries are counted.
    running_counts = running_totals(
        timeline, ["seller_id"], ["at", "delivered", "order_id"], ["delivered", "late"]
    )
    return running_counts.filter(F.col("delivered") == 0).select(
        "seller_id",
        "order_id",
        F.col("at").alias("purchased_at"),
        F.col("running_delivered").alias("prior_delivered"),
        F.col("running_late").alias("prior_late"),
        F.try_divide("running_late", "running_delivered").alias("prior_late_rate"),
    )
