"""Negative review alerts from a stream-stream join of reviews and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.orders import PURCHASED, clean_orders
from orderloom.cleaning.reviews import score_reviews
from orderloom.streaming.runner import run_available_now, table_path

REVIEW_DATE_COLUMN = "review_creation_date"


def alert_on_bad_reviews(
    raw_orders: DataFrame,
    raw_reviews: DataFrame,
    job_dir: str,
    within_days: int = 30,
    salts: int = 4,
) -> DataFrame:
    """Append an alert, exactly once, for each negative review within `within_days` of purchase.

    Either side may arrive arbitrarily late. The join state holds only negative reviews and three
    columns of each order. Order rows with the same order ID and period, including exact duplicates,
    are distributed across `salts` salted keys, and the much smaller review side is replicated to
    each. `within_days` and `salts` must not change after the job's first run.
    """
    alerts = build_complaint_alerts(raw_orders, raw_reviews, within_days, salts)
    spark = alerts.sparkSession
    path = table_path(job_dir)
    run_available_now(
        spark, alerts.writeStream.format("parquet").option("path", path), job_dir
    )
    return spark.read.schema(alerts.schema).parquet(path)


def build_complaint_alerts(
    raw_orders: DataFrame, raw_reviews: DataFrame, within_days: int, salts: int
) -> DataFrame:
    """Build negative review alerts from two streaming or two batch DataFrames."""

    def to_period(column: str) -> Column:
        return F.floor(F.unix_date(F.col(column).cast("date")) / within_days)

    # A purchase can only match a review from the same period or the next. Adding the period to the
    # join key spreads a hot order ID across tasks and avoids comparing rows far apart in time.
    orders = (
        clean_orders(raw_orders)
        .filter(F.isnotnull(PURCHASED))
        .select("order_id", PURCHASED, "is_late", to_period(PURCHASED).alias("period"))
    )
    candidate_periods = F.explode(
        F.array(to_period(REVIEW_DATE_COLUMN) - 1, to_period(REVIEW_DATE_COLUMN))
    ).alias("period")
    negative_reviews = (
        score_reviews(raw_reviews)
        .filter((F.col("sentiment") == "negative") & F.isnotnull(REVIEW_DATE_COLUMN))
        .select(
            "order_id",
            "review_id",
            "review_score",
            REVIEW_DATE_COLUMN,
            candidate_periods,
        )
    )
    window_end = F.col(PURCHASED) + F.make_dt_interval(F.lit(within_days))
    # Every salt matches the same reviews, and salts are deterministic across task retries.
    order_salt = F.pmod(
        F.hash(PURCHASED).cast("long") + F.spark_partition_id(), F.lit(salts)
    )
    review_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1)))
    return (
        orders.withColumn("salt", order_salt)
        .join(
            negative_reviews.withColumn("salt", review_salts),
            ["order_id", "period", "salt"],
        )
        .filter(F.col(REVIEW_DATE_COLUMN).between(F.col(PURCHASED), window_end))
        .select(
            "order_id",
            "review_id",
            "review_score",
            PURCHASED,
            REVIEW_DATE_COLUMN,
            "is_late",
        )
    )
