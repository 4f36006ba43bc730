"""Business report queries over a directory of Parquet exports.

Reports on the master table join only the columns they need, to avoid reading unrelated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning import queries as cleaned
from orderloom.cleaning.items import compute_order_totals
from orderloom.cleaning.locations import with_location, compute_zip_coordinates
from orderloom.cleaning.master import revenue_tier
from orderloom.cleaning.reviews import score_reviews
from orderloom.operators.joins import find_hot_keys, join_unique, skew_aware_join
from orderloom.reports import buyers, changes, delivery, orders, reviews, sales, sellers
from orderloom.scratch import materialize, session_path
from orderloom.sinks.tables import overwrite_table
from orderloom.sources.tables import read_table


def report_status_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and mean review score for each order status."""
    return orders.status_scores(reviewed_orders(spark, data_dir))


def report_main_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by main payment type."""
    payments = cleaned.payment_rollup(spark, data_dir)
    orders_with_payments = join_unique(
        cleaned.clean_orders(spark, data_dir), [payments], "order_id"
    )
    return orders.main_payment_types(orders_with_payments)


def report_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer states by order count, with their orders' mean coordinates."""
    locations = materialize(
        compute_zip_coordinates(read_table(spark, data_dir, "geolocation"))
    )
    customers = with_location(
        read_table(spark, data_dir, "shop_customers"),
        locations,
        "customer_zip_code_prefix",
    )
    geocoded = skew_aware_join(
        cleaned.clean_orders(spark, data_dir), customers, "customer_id"
    )
    return orders.top_states(geocoded)


def report_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late deliveries as a percentage of all orders and of delivered orders."""
    return orders.late_rate(cleaned.clean_orders(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily orders and revenue, with rolling 7-day and cumulative revenue."""
    totals = compute_order_totals(cleaned.clean_item_lines(spark, data_dir))
    orders_with_totals = join_unique(
        cleaned.clean_orders(spark, data_dir), [totals], "order_id"
    )
    return sales.daily_revenue(orders_with_totals)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders, revenue and late deliveries by state, payment type and tier."""
    rollups = [
        cleaned.item_rollup(spark, data_dir),
        cleaned.payment_rollup(spark, data_dir),
    ]
    hot_keys = find_hot_keys(read_table(spark, data_dir, "shop_orders"), "order_id")
    enriched = join_unique(
        customer_orders(spark, data_dir), rollups, "order_id", hot_keys
    )
    return sales.revenue_cube(enriched.withColumn("revenue_tier", revenue_tier()))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per category, with revenue share and the previous month's revenue."""
    return sales.category_months(
        cleaned.clean_item_lines(spark, data_dir),
        cleaned.clean_orders(spark, data_dir),
        cleaned.clean_products(spark, data_dir),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    return sales.top_products(
        cleaned.clean_item_lines(spark, data_dir),
        cleaned.clean_products(spark, data_dir),
    )


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and flag those that account for the first 80% of the total."""
    return sales.revenue_concentration(cleaned.clean_item_lines(spark, data_dir))


def installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of payments and amounts by installment count per payment type."""
    return sales.installment_mix(cleaned.clean_payments(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles for each category."""
    return sales.price_quantiles(
        cleaned.clean_item_lines(spark, data_dir),
        cleaned.clean_products(spark, data_dir),
    )


def buyer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer, order id and purchase date of orders where all three are known."""
    return buyers.buyer_purchases(
        cleaned.clean_orders(spark, data_dir),
        read_table(spark, data_dir, "shop_customers"),
    )


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value (RFM)."""
    totals = compute_order_totals(cleaned.clean_item_lines(spark, data_dir))
    return buyers.rfm_scores(buyer_purchases(spark, data_dir), totals)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    return buyers.cohort_retention(buyer_purchases(spark, data_dir))


def approx_buyers_rollup(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from stored daily sketches.

    Pass `sketch_path` to persist the sketches and query other periods without rereading orders.
    """
    sketches = buyers.daily_buyer_sketches(buyer_purchases(spark, data_dir))
    return buyers.buyers_by_period(
        overwrite_table(sketches, sketch_path or session_path(spark, "sketches"))
    )


def delivery_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery time statistics and the late rate for each customer state."""
    return delivery.delivery_times(customer_orders(spark, data_dir))


def order_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approval, handover and transit durations in hours by purchase month."""
    return delivery.step_durations(cleaned.clean_orders(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting delivery, and those overdue, for each day."""
    return delivery.open_backlog(cleaned.clean_orders(spark, data_dir))


def freight_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, freight and distance by shipping lane (seller state to customer state)."""
    return delivery.freight_lanes(
        cleaned.clean_item_lines(spark, data_dir),
        cleaned.clean_orders(spark, data_dir),
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "sellers"),
        read_table(spark, data_dir, "geolocation"),
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, missed shipping deadlines, late deliveries and review scores per seller."""
    return sellers.scorecard(
        cleaned.clean_item_lines(spark, data_dir),
        cleaned.clean_orders(spark, data_dir),
        cleaned.clean_reviews(spark, data_dir),
        read_table(spark, data_dir, "sellers"),
    )


def seller_late_rate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's late delivery rate as of each order's purchase time."""
    return sellers.late_rate_at_purchase(
        read_table(spark, data_dir, "order_items"),
        cleaned.clean_orders(spark, data_dir),
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by the number of days between estimated and actual delivery."""
    return reviews.score_by_delay(reviewed_orders(spark, data_dir))


def review_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty words that appear in the most review comments for each sentiment."""
    return reviews.top_terms(
        score_reviews(read_table(spark, data_dir, "order_reviews"))
    )


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff exported orders against the snapshot, returning the change type and changed columns."""
    return changes.change_log(
        cleaned.clean_orders(spark, data_dir),
        cleaned.clean_order_updates(spark, data_dir),
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history of each exported order, with validity intervals."""
    return changes.status_history(cleaned.clean_order_updates(spark, data_dir))


def reviewed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned order to its latest review."""
    latest_reviews = cleaned.clean_reviews(spark, data_dir)
    return join_unique(
        cleaned.clean_orders(spark, data_dir), [latest_reviews], "order_id"
    )


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned order to its customer record."""
    customers = read_table(spark, data_dir, "shop_customers")
    return skew_aware_join(
        cleaned.clean_orders(spark, data_dir), customers, "customer_id"
    )
