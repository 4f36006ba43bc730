"""Clean orders from the snapshot and from incremental exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.parsing import parse_time
from orderloom.functions.text import concat_matching_names, normalize_label
from orderloom.operators.ranking import latest_per_key

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
TIME_COLUMNS = (PURCHASED, APPROVED, SHIPPED, DELIVERED, ESTIMATED)
# Start and end timestamp columns for each fulfillment step.
FULFILLMENT_STEPS = {
    "approval": (PURCHASED, APPROVED),
    "handover": (APPROVED, SHIPPED),
    "transit": (SHIPPED, DELIVERED),
}

ABANDONED_STATUSES = ["canceled", "unavailable"]
TERMINAL_STATUSES = ["delivered", *ABANDONED_STATUSES]

REQUIRED_COLUMNS = ("order_id", "customer_id", "order_status")
MONTH_COLUMNS = ("purchase_year", "purchase_month")
# Sort key for versions of the same order.
VERSION_COLUMNS = ("exported_at", "update_id")


def is_complete() -> Column:
    """Check whether a raw order has all required fields. Blank strings count as present."""
    has_order_id, has_customer_id, has_status = map(F.isnotnull, REQUIRED_COLUMNS)
    return has_order_id & has_customer_id & has_status


def is_delivered() -> Column:
    """Check whether a cleaned order's status is 'delivered'."""
    return F.col("order_status") == "delivered"


def purchase_month() -> dict[str, Column]:
    """Return the year and month partition columns; null if the purchase timestamp is null."""
    return dict(zip(MONTH_COLUMNS, (F.year(PURCHASED), F.month(PURCHASED))))


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Keep complete orders, normalize status, parse timestamps and add delivery and date columns.

    Malformed timestamps become null. `delivery_days` is set only for delivered orders, and
    `is_late` is false unless the order is known to be late. Duplicate rows and extra columns are
    preserved. Requires no shuffle, so it also works on streaming DataFrames.
    """
    parsed_columns = {name: parse_time(F.col(name)) for name in TIME_COLUMNS}
    parsed_columns["order_status"] = normalize_label(F.col("order_status"))
    is_after_estimate = F.coalesce(F.col(DELIVERED) > F.col(ESTIMATED), F.lit(False))
    derived_columns = {
        "delivery_days": F.when(is_delivered(), F.datediff(DELIVERED, PURCHASED)),
        "is_late": is_delivered() & is_after_estimate,
        **purchase_month(),
        "purchase_dow": F.dayofweek(PURCHASED),
    }
    return (
        raw_orders.filter(is_complete())
        .withColumns(parsed_columns)
        .withColumns(derived_columns)
    )


def get_rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Return the raw rows dropped by `clean_orders`, listing each row's missing required fields."""
    missing_fields = concat_matching_names(
        {name: F.isnull(name) for name in REQUIRED_COLUMNS}
    )
    return raw_orders.filter(~is_complete()).withColumn(
        "missing_fields", missing_fields
    )


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order, handling out-of-order and duplicate updates."""
    return latest_per_key(updates, ["order_id"], VERSION_COLUMNS)


def get_purchase_times(orders: DataFrame) -> DataFrame:
    """Return the earliest known purchase timestamp per order ID from cleaned orders."""
    return orders.groupBy("order_id").agg(F.min(PURCHASED).alias(PURCHASED))
