"""Buyer reports. A customer record is per order; a buyer is the unique person across orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cleaning.orders import PURCHASED
from orderloom.functions.money import money_sum
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.quantiles import quantile_cuts
from orderloom.quality.profile import SKETCH_BITS
from orderloom.scratch import materialize

BUYER = "customer_unique_id"
SCORE_LEVELS = 5


def buyer_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the buyer, `order_id` and `purchase_date` of cleaned orders where these are known."""
    dated_orders = orders.select(
        "customer_id", "order_id", F.col(PURCHASED).cast("date").alias("purchase_date")
    ).filter(F.isnotnull("purchase_date"))
    buyers = customers.select("customer_id", BUYER).filter(F.isnotnull(BUYER))
    return skew_aware_join(dated_orders, buyers, "customer_id", how="inner").drop(
        "customer_id"
    )


def rfm_scores(purchases: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for each full quintile of buyers with a strictly worse value, so ties
    get the same score. Recency is measured from the latest purchase date across all buyers.
    """
    per_order = purchases.groupBy(BUYER, "order_id").agg(
        F.max("purchase_date").alias("day")
    )
    buyer_metrics = materialize(
        skew_aware_join(per_order, order_totals, "order_id")
        .groupBy(BUYER)
        .agg(
            F.unix_date(F.max("day")).alias("last_day"),
            F.count("*").alias("frequency"),
            F.zeroifnull(money_sum("order_total")).alias("monetary"),
        )
    )
    # Compare against twelve exact quantile boundaries to avoid ranking all buyers three times.
    cut_points = quantile_cuts(
        buyer_metrics, ["last_day", "frequency", "monetary"], SCORE_LEVELS
    )
    return buyer_metrics.select(
        BUYER,
        (int(max(cut_points["last_day"], default=0)) - F.col("last_day")).alias(
            "recency_days"
        ),
        "frequency",
        "monetary",
        _score("last_day", cut_points["last_day"]).alias("r_score"),
        _score("frequency", cut_points["frequency"]).alias("f_score"),
        _score("monetary", cut_points["monetary"]).alias("m_score"),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    # The set size is bounded by the number of calendar months, regardless of a buyer's order count.
    active_months = F.collect_set(F.trunc("purchase_date", "month")).alias("months")
    activity = (
        purchases.groupBy(BUYER)
        .agg(active_months)
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        activity.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_buyers"))
        .withColumn("cohort_buyers", F.first("active_buyers").over(cohort_window))
        .withColumn("retention", F.col("active_buyers") / F.col("cohort_buyers"))
    )


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of buyers (at most 16 kB) for each day."""
    return purchases.groupBy("purchase_date").agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg(F.xxhash64(BUYER), SKETCH_BITS).alias("buyer_sketch"),
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into orders and estimated distinct buyers by month, year and overall."""
    day = F.col("purchase_date").cast("string")
    periods = F.array(
        day.substr(1, len("yyyy-MM")), day.substr(1, len("yyyy")), F.lit("all")
    )
    return (
        sketches.withColumn("purchase_period", F.explode(periods))
        .groupBy("purchase_period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias(
                "buyers_estimate"
            ),
        )
    )


def _score(column: str, cut_points: Sequence[float]) -> Column:
    return sum(
        ((F.col(column) > cut).cast("int") for cut in cut_points[:-1]), start=F.lit(1)
    )
