"""Completeness checks for partial, duplicated or missing exports that row-level checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cleaning.orders import MONTH_COLUMNS, PURCHASED
from orderloom.operators.calendar import fill_missing_days

# Must be odd so that the median is a single week's value.
BASELINE_WEEKS = 5
ALERT_DEVIATIONS = 4.0
ALERT_FACTOR = 1.5


def daily_volume(orders: DataFrame) -> DataFrame:
    """Compare daily cleaned order counts with the same-weekday median of the previous five weeks.

    `finding` is 'surge' or 'drop' if they differ by a factor of at least 1.5 and the difference is
    statistically significant, otherwise 'usual'. It is null until there are five weeks of history.
    """
    date_column = "purchase_date"
    daily_counts = orders.groupBy(F.col(PURCHASED).cast("date").alias(date_column)).agg(
        F.count("*").alias("orders")
    )
    window = Window.orderBy(date_column)
    lagged_counts = [
        F.lag("orders", 7 * (week + 1)).over(window) for week in range(BASELINE_WEEKS)
    ]
    median = F.when(
        lagged_counts[-1].isNotNull(),
        F.sort_array(F.array(*lagged_counts))[BASELINE_WEEKS // 2],
    )

    actual = F.col("orders")
    baseline = F.col("usual_orders")
    # Variance-stabilizing transform: 2 * sqrt(Poisson count) has a standard deviation of about 1.
    is_significant = 2 * F.abs(F.sqrt(actual) - F.sqrt(baseline)) >= ALERT_DEVIATIONS
    finding = (
        F.when(is_significant & (actual >= ALERT_FACTOR * baseline), "surge")
        .when(is_significant & (ALERT_FACTOR * actual <= baseline), "drop")
        .when(baseline.isNotNull(), "usual")
    )
    series = fill_missing_days(
        daily_counts.filter(F.isnotnull(date_column)), date_column
    )
    return series.withColumn("usual_orders", median).withColumn("finding", finding)


def enrichment_gaps(master: DataFrame) -> DataFrame:
    """Count the orders with no match in each enrichment source, by purchase month."""
    return master.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("orders"),
        F.count_if(F.isnull("item_count")).alias("without_items"),
        F.count_if(F.isnull("payment_count")).alias("without_payments"),
        F.count_if(F.isnull("sentiment")).alias("without_review"),
        F.count_if(F.isnull("customer_unique_id")).alias("without_buyer"),
        F.count_if(F.isnull("geo_lat")).alias("without_location"),
    )
