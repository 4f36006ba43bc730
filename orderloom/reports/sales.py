"""Reports on revenue, products and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cleaning.orders import PURCHASED, get_purchase_times
from orderloom.cleaning.products import with_category
from orderloom.functions.money import (
    sum_subtotals,
    subtotal_to_amount,
    money_sum,
    subtotal,
)
from orderloom.operators.calendar import fill_missing_days, cumulative_day_window
from orderloom.operators.joins import find_hot_keys, join_unique
from orderloom.operators.ranking import top_per_group
from orderloom.operators.running import running_totals

CUBE_DIMENSIONS = ("customer_state", "main_payment_type", "revenue_tier")


def daily_revenue(master: DataFrame) -> DataFrame:
    """Return gap-filled daily orders and revenue, with rolling 7-day and cumulative revenue."""
    date_col = "purchase_date"
    daily_totals = (
        master.groupBy(F.col(PURCHASED).cast("date").alias(date_col))
        .agg(
            F.count("*").alias("orders"),
            subtotal("order_total").alias("sold"),
        )
        .filter(F.isnotnull(date_col))
    )
    trailing_week = Window.orderBy(date_col).rowsBetween(-6, Window.currentRow)
    return fill_missing_days(daily_totals, date_col).select(
        date_col,
        F.dayofweek(date_col).alias("purchase_dow"),
        "orders",
        F.zeroifnull(subtotal_to_amount("sold")).alias("revenue"),
        F.zeroifnull(sum_subtotals("sold", trailing_week)).alias("revenue_7d"),
        F.zeroifnull(sum_subtotals("sold", cumulative_day_window(date_col))).alias(
            "revenue_to_date"
        ),
    )


def revenue_cube(master: DataFrame) -> DataFrame:
    """Build a cube of orders, late orders and revenue by state, main payment type and tier.

    `rolled_up` is the grouping id, which distinguishes subtotal nulls from nulls in the data. Its
    bits mark the aggregated dimensions: 4 for state, 2 for payment type and 1 for tier.
    """
    # Pre-aggregate to the finest grain, since a cube replicates its input once per grouping set.
    pre_aggregated = master.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("orders"),
        F.count_if("is_late").alias("late_orders"),
        subtotal("order_total").alias("sold"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("orders").alias("orders"),
        F.sum("late_orders").alias("late_orders"),
        F.zeroifnull(sum_subtotals("sold")).alias("revenue"),
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "orders", "late_orders", "revenue"
    )


def category_months(
    line_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by category and purchase month, with revenue share and prior-month revenue.

    `previous_revenue` is null if the category had no sales in the preceding calendar month.
    """
    order_months = get_purchase_times(orders).select(
        "order_id", F.trunc(PURCHASED, "month").alias("month_start")
    )
    priced_items = with_category(_filter_priced_lines(line_items), products)
    sales = (
        join_unique(
            priced_items,
            [order_months],
            "order_id",
            find_hot_keys(line_items, "order_id"),
        )
        .filter(F.isnotnull("month_start"))
        .groupBy("category", "month_start")
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("order_id").alias("orders"),
            money_sum("price").alias("revenue"),
            F.sum("price").alias("unrounded"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(category_window) == F.add_months(
        "month_start", -1
    )
    month_total = F.sum("unrounded").over(Window.partitionBy("month_start"))
    return sales.withColumns(
        {
            "month_share": F.try_divide("unrounded", month_total),
            "previous_revenue": F.when(
                is_consecutive, F.lag("revenue").over(category_window)
            ),
        }
    ).drop("unrounded")


def top_products(
    line_items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by lowest product id."""
    sales = with_category(_product_sales(line_items), products)
    ranked = top_per_group(
        sales, ["category"], [F.desc("revenue"), "product_id"], top_n
    )
    return ranked.select(
        "category", "place", "product_id", "units", "sellers", "revenue"
    )


def revenue_concentration(line_items: DataFrame, core_pct: int = 80) -> DataFrame:
    """Rank all sold products by revenue, with the cumulative revenue share at each rank.

    A product is `in_core` if higher-ranked products account for less than `core_pct` percent.
    """
    sales = _product_sales(line_items).select(
        "product_id",
        "revenue",
        F.rint(F.col("revenue") * 100).alias("cents"),
        F.lit(1).alias("n"),
    )
    ranked = running_totals(
        sales, [], [F.desc("revenue"), "product_id"], ["cents", "n"]
    )
    preceding_cents = F.col("running_cents") - F.col("cents")
    return ranked.select(
        "product_id",
        "revenue",
        F.col("running_n").alias("place"),
        F.try_divide("running_cents", "total_cents").alias("cumulative_share"),
        (100 * preceding_cents < core_pct * F.col("total_cents")).alias("in_core"),
    )


def installment_mix(payments: DataFrame) -> DataFrame:
    """Return the distribution of cleaned payments by installment count for each payment type."""
    distribution = payments.groupBy("payment_type", "payment_installments").agg(
        F.count("*").alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        money_sum("payment_value").alias("total_paid"),
        F.avg("payment_value").alias("avg_value"),
    )
    payments_per_type = F.sum("payments").over(Window.partitionBy("payment_type"))
    return distribution.withColumn("type_share", F.col("payments") / payments_per_type)


def price_quantiles(
    line_items: DataFrame, products: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the median, p90 and p99 price per category, for setting outlier thresholds.

    Each estimate is an observed price, with a relative rank error of at most 1/`accuracy`.
    """
    return (
        with_category(_filter_priced_lines(line_items), products)
        .groupBy("category")
        .agg(
            F.count("*").alias("units"),
            F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .withColumns(
            {
                name: F.col("at")[index]
                for index, name in enumerate(["p50", "p90", "p99"])
            }
        )
        .drop("at")
    )


def _filter_priced_lines(line_items: DataFrame) -> DataFrame:
    return line_items.filter(F.isnotnull("price"))


def _product_sales(line_items: DataFrame) -> DataFrame:
    return (
        _filter_priced_lines(line_items.filter(F.isnotnull("product_id")))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("seller_id").alias("sellers"),
            money_sum("price").alias("revenue"),
        )
    )
