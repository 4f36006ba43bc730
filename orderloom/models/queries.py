"""Queries that train models on a directory of Parquet exports and score the held-out rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning import queries as cleaned
from orderloom.cleaning.reviews import score_reviews
from orderloom.models import (
    anomalies,
    categories,
    delivery,
    demand,
    recommendations,
    sentiment,
    topics,
)
from orderloom.reports.queries import buyer_purchases, customer_orders
from orderloom.sources.tables import ParquetInputs, read_table

TRAIN_BEFORE = datetime(2024, 7, 1)
FORECAST_FROM = date(2024, 10, 1)
SNAPSHOT_TIME = datetime(2025, 1, 1)


def late_delivery_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict, as of purchase time, the probability that each held-out delivery is late."""
    return delivery.predict_lateness(ParquetInputs(spark, data_dir), train_before)


def delivery_days_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict, as of purchase time, how many days each held-out delivery takes."""
    return delivery.predict_delivery_days(ParquetInputs(spark, data_dir), train_before)


def open_order_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict delivery days and late-delivery risk for each open order, given the elapsed time."""
    return delivery.predict_open_orders(ParquetInputs(spark, data_dir), as_of)


def review_sentiment_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict sentiment from the text of each held-out or unscored review comment."""
    reviews = score_reviews(read_table(spark, data_dir, "order_reviews"))
    return sentiment.predict_sentiment(reviews, train_before)


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its size and weight."""
    return categories.suggest_categories(read_table(spark, data_dir, "products"))


def state_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders for each customer state."""
    return demand.forecast_demand(customer_orders(spark, data_dir), first_day)


def product_recommendations(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Recommend ten unpurchased products per buyer, based on purchases before the cutoff date."""
    is_before_cutoff = F.col("purchase_date") < F.lit(train_before.date())
    return recommendations.recommend_products(
        buyer_purchases(spark, data_dir).filter(is_before_cutoff),
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "products"),
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from negative comments and measure their association with late delivery."""
    reviews = score_reviews(read_table(spark, data_dir, "order_reviews"))
    return topics.complaint_topics(reviews, cleaned.clean_orders(spark, data_dir))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order from its prices, freight, payments and timing."""
    return anomalies.anomaly_scores(
        cleaned.clean_orders(spark, data_dir),
        cleaned.clean_item_lines(spark, data_dir),
        cleaned.clean_payments(spark, data_dir),
        read_table(spark, data_dir, "products"),
    )
