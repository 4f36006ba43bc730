"""Reports on delivery times, order backlog and freight costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cleaning.locations import with_location, compute_zip_coordinates
from orderloom.cleaning.orders import (
    ABANDONED_STATUSES,
    DELIVERED,
    ESTIMATED,
    MONTH_COLUMNS,
    PURCHASED,
    FULFILLMENT_STEPS,
    is_delivered,
)
from orderloom.functions.distance import great_circle_km
from orderloom.functions.money import money_sum
from orderloom.operators.calendar import fill_missing_days, cumulative_day_window
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.quantiles import histogram_quantiles
from orderloom.scratch import materialize

SECONDS_PER_HOUR = 3_600


def delivery_times(master: DataFrame) -> DataFrame:
    """Compute the exact mean, median and p90 of `delivery_days`, and the late rate, per state.

    Percentiles come from a histogram of order counts by state and delivery days, whose size is
    bounded by the date range rather than by the number of orders in a state.
    """
    histogram = (
        master.filter(F.isnotnull("delivery_days"))
        .groupBy("customer_state", "delivery_days")
        .agg(F.count("*").alias("count"), F.count_if("is_late").alias("late"))
    )
    return (
        histogram_quantiles(
            histogram, ["customer_state"], "delivery_days", median=50, p90=90
        )
        .groupBy("customer_state")
        .agg(
            F.sum("count").alias("orders"),
            (F.sum(F.col("delivery_days") * F.col("count")) / F.sum("count")).alias(
                "avg_days"
            ),
            F.min("median").alias("median_days"),
            F.min("p90").alias("p90_days"),
            (F.sum("late") / F.sum("count")).alias("late_share"),
        )
    )


def step_durations(orders: DataFrame) -> DataFrame:
    """Compute the exact median and p90 of each fulfillment step by purchase month, in whole hours.

    This shows whether a month's delays came from approval, sellers or carriers. A step is
    included only if both of its timestamps are non-null and in chronological order.
    """
    duration_structs = [
        F.struct(
            F.lit(step).alias("step"),
            (F.col(end) - F.col(start)).cast("long").alias("secs"),
        )
        for step, (start, end) in FULFILLMENT_STEPS.items()
    ]
    group_keys = [*MONTH_COLUMNS, "step"]
    histogram = (
        orders.select(*MONTH_COLUMNS, F.inline(F.array(*duration_structs)))
        .filter(F.col("secs") >= 0)
        .groupBy(*group_keys, F.floor(F.col("secs") / SECONDS_PER_HOUR).alias("hours"))
        .count()
    )
    return (
        histogram_quantiles(histogram, group_keys, "hours", median=50, p90=90)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("orders"),
            F.min("median").alias("median_hours"),
            F.min("p90").alias("p90_hours"),
        )
    )


def open_backlog(orders: DataFrame) -> DataFrame:
    """Count the cleaned orders awaiting delivery, and those overdue, for each day.

    To avoid exploding an order into one row per open day, it contributes +1 when it opens or
    passes its estimate and -1 when it closes. Running sums then give the daily counts.
    """
    date_col = "backlog_date"
    open_date = F.col(PURCHASED).cast("date")
    delivery_date = F.col(DELIVERED).cast("date")
    intervals = orders.filter(
        F.isnotnull(PURCHASED)
        & ~F.col("order_status").isin(ABANDONED_STATUSES)
        & ~(is_delivered() & F.isnull(DELIVERED))
    ).select(
        open_date.alias("opens"),
        _clamp_to_earliest(delivery_date, open_date).alias("closes"),
        _clamp_to_earliest(F.date_add(ESTIMATED, 1), open_date).alias("overdue_from"),
    )
    becomes_overdue = F.isnotnull("overdue_from") & (
        F.isnull("closes") | (F.col("overdue_from") < F.col("closes"))
    )
    event_dates = {
        "opened": F.col("opens"),
        "closed": F.col("closes"),
        "fell_overdue": F.when(becomes_overdue, F.col("overdue_from")),
        "closed_overdue": F.when(becomes_overdue, F.col("closes")),
    }
    daily_counts = (
        intervals.select(
            F.posexplode(F.array(*event_dates.values())).alias("event", date_col)
        )
        .filter(F.isnotnull(date_col))
        .groupBy(date_col)
        .agg(
            *[
                F.count_if(F.col("event") == i).alias(name)
                for i, name in enumerate(event_dates)
            ]
        )
    )
    last_activity = F.max(
        F.when(F.col("opened") + F.col("closed") > 0, F.col(date_col))
    )
    observed = daily_counts.withColumn(
        "last_day", last_activity.over(Window.partitionBy())
    ).filter(F.col(date_col) <= F.col("last_day"))

    def running_balance(added_col: str, removed_col: str) -> Column:
        return F.sum(F.col(added_col) - F.col(removed_col)).over(
            cumulative_day_window(date_col)
        )

    return fill_missing_days(observed.drop("last_day"), date_col).select(
        date_col,
        "opened",
        "closed",
        running_balance("opened", "closed").alias("open_orders"),
        running_balance("fell_overdue", "closed_overdue").alias("overdue_orders"),
    )


def freight_lanes(
    line_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Aggregate units, freight and mean distance by seller state and customer state.

    Only items with a known seller and customer are included. If an order id has several
    customers, the lowest `customer_id` is used.
    """
    locations = materialize(compute_zip_coordinates(geolocation))
    origins = with_party_location(sellers, locations, "seller")
    order_customers = orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    destinations = skew_aware_join(
        order_customers,
        with_party_location(customers, locations, "customer"),
        "customer_id",
        how="inner",
    )
    shipments = skew_aware_join(
        skew_aware_join(line_items, origins, "seller_id", how="inner"),
        destinations,
        "order_id",
        how="inner",
    )
    return (
        shipments.withColumn("km", shipping_km())
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("units"),
            F.zeroifnull(money_sum("freight_value")).alias("freight_total"),
            F.count("km").alias("located_units"),
            F.avg("km").alias("avg_km"),
        )
    )


def with_party_location(
    parties: DataFrame, locations: DataFrame, role: str
) -> DataFrame:
    """Return `<role>_id`, `_state`, `_lat` and `_lng`, where `role` is 'seller' or 'customer'."""
    return with_location(parties, locations, f"{role}_zip_code_prefix").select(
        f"{role}_id",
        f"{role}_state",
        F.col("geo_lat").alias(f"{role}_lat"),
        F.col("geo_lng").alias(f"{role}_lng"),
    )


def shipping_km() -> Column:
    """Return the seller-to-customer distance in km, or null if either location is unknown.

    Expects the coordinate columns from `with_party_location`.
    """
    return great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def _clamp_to_earliest(day: Column, earliest: Column) -> Column:
    return F.when(day.isNotNull(), F.greatest(day, earliest))
