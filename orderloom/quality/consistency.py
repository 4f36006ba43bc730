"""Consistency checks for order timestamps, statuses and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.items import compute_order_totals
from orderloom.cleaning.orders import (
    APPROVED,
    DELIVERED,
    SHIPPED,
    PURCHASED,
    is_delivered,
)
from orderloom.cleaning.payments import (
    MATCH_TOLERANCE,
    compute_paid_totals,
    payment_difference,
)


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Report cleaned orders' timestamps that are missing, out of order or conflict with status."""
    rules = {
        "no_purchase_time": F.isnull(PURCHASED),
        "approved_before_purchase": F.col(APPROVED) < F.col(PURCHASED),
        "carrier_before_approval": F.col(SHIPPED) < F.col(APPROVED),
        "delivered_before_carrier": F.col(DELIVERED) < F.col(SHIPPED),
        "delivered_before_purchase": F.col(DELIVERED) < F.col(PURCHASED),
        "delivered_without_time": is_delivered() & F.isnull(DELIVERED),
        "time_without_delivered": ~is_delivered() & F.isnotnull(DELIVERED),
    }
    violations = F.array(
        *[F.when(condition, name) for name, condition in rules.items()]
    )
    return (
        orders.select("order_id", F.explode(violations).alias("problem"))
        .filter(F.isnotnull("problem"))
        .groupBy("order_id", "problem")
        .agg(F.count("*").alias("rows_hit"))
    )


def find_payment_mismatches(item_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose cleaned payment and item totals do not match, or where one is missing."""
    finding = (
        F.when(F.isnull("order_total"), "no_total")
        .when(F.isnull("total_paid"), "no_payment")
        .when(F.col("difference") > MATCH_TOLERANCE, "overpaid")
        .when(F.col("difference") < -MATCH_TOLERANCE, "underpaid")
    )
    has_order_id = F.isnotnull("order_id")
    return (
        compute_order_totals(item_lines.filter(has_order_id))
        .join(compute_paid_totals(payments.filter(has_order_id)), "order_id", "full")
        .withColumn("difference", payment_difference())
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )
