"""Clean payments and aggregate them by order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import (
    sum_subtotals,
    money_sum,
    subtotal,
    subtract_amounts,
)
from orderloom.functions.text import normalize_label
from orderloom.operators.joins import join_unique

# Maximum difference between an order's payment and item totals that still counts as a match.
MATCH_TOLERANCE = 1.0


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    """Normalize payment types and clamp negative amounts to zero. No rows are dropped."""
    amount = F.col("payment_value")
    return raw_payments.withColumns(
        {
            "payment_type": normalize_label(F.col("payment_type")),
            "payment_value": F.when(amount.isNotNull(), F.greatest(F.lit(0.0), amount)),
        }
    )


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Aggregate cleaned payments into totals and payment types per order ID.

    The main type is the most frequent one, including null. Ties are broken alphabetically, with
    nulls last. Payments with a null order ID have no main type.
    """
    totals_by_type = payments.groupBy("order_id", "payment_type").agg(
        F.count("*").alias("uses"),
        subtotal("payment_value").alias("paid"),
        F.max("payment_installments").alias("installments"),
    )
    sort_key = F.struct(-F.col("uses"), F.isnull("payment_type"), "payment_type")
    main_type = F.when(F.isnotnull("order_id"), F.min(sort_key)["payment_type"])
    return totals_by_type.groupBy("order_id").agg(
        sum_subtotals("paid").alias("total_paid"),
        F.sort_array(F.collect_set("payment_type")).alias("payment_types"),
        F.max("installments").alias("max_installments"),
        F.sum("uses").alias("payment_count"),
        main_type.alias("main_payment_type"),
    )


def compute_paid_totals(payments: DataFrame) -> DataFrame:
    """Compute only `total_paid` per order ID, saving one shuffle over the full rollup."""
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_paid")
    )


def with_total_paid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add `total_paid` from cleaned payments; null for orders with no payments."""
    return join_unique(orders, [compute_paid_totals(payments)], "order_id")


def payment_difference() -> Column:
    """Return `total_paid` minus `order_total`; null if either is null."""
    return subtract_amounts("total_paid", "order_total")


def payment_match() -> Column:
    """Check whether `total_paid` is within tolerance of `order_total`; null if either is null."""
    return F.abs(payment_difference()) <= MATCH_TOLERANCE
