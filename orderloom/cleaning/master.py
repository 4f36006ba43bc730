"""Master table: one denormalized row per cleaned order."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.items import clean_item_lines, aggregate_items_by_order
from orderloom.cleaning.locations import geocode_customers
from orderloom.cleaning.orders import TIME_COLUMNS, clean_orders
from orderloom.cleaning.payments import (
    clean_payments,
    payment_match,
    aggregate_payments_by_order,
)
from orderloom.cleaning.reviews import clean_reviews
from orderloom.concurrency import run_concurrently
from orderloom.operators.joins import find_hot_keys, join_unique, skew_aware_join
from orderloom.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    INTEGER,
    LONG,
    TEXT,
    TEXT_LIST,
    TIME,
    schema_of,
)
from orderloom.sources.tables import Tables

ORDER_DETAIL_TABLES = ("order_items", "order_payments", "order_reviews")
# Minimum order total for each tier; lower or null totals are 'low'.
REVENUE_TIERS = {"high": 500, "medium": 100}

MASTER_SCHEMA = schema_of(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    **dict.fromkeys(TIME_COLUMNS, TIME),
    delivery_days=INTEGER,
    is_late=BOOLEAN,
    purchase_year=INTEGER,
    purchase_month=INTEGER,
    purchase_dow=INTEGER,
    item_count=LONG,
    products_value=DOUBLE,
    freight_total=DOUBLE,
    order_total=DOUBLE,
    product_ids=TEXT_LIST,
    seller_ids=TEXT_LIST,
    total_paid=DOUBLE,
    payment_types=TEXT_LIST,
    max_installments=INTEGER,
    payment_count=LONG,
    main_payment_type=TEXT,
    review_score=INTEGER,
    has_comment=BOOLEAN,
    sentiment=TEXT,
    review_creation_date=TIME,
    customer_unique_id=TEXT,
    customer_zip_code_prefix=TEXT,
    customer_city=TEXT,
    customer_state=TEXT,
    geo_lat=DOUBLE,
    geo_lng=DOUBLE,
    geo_city=TEXT,
    revenue_tier=TEXT,
    payment_match=BOOLEAN,
)


def revenue_tier() -> Column:
    """Classify `order_total` as 'high', 'medium' or 'low'."""
    cases = [
        F.when(F.col("order_total") >= cutoff, tier)
        for tier, cutoff in REVENUE_TIERS.items()
    ]
    return F.coalesce(*cases, F.lit("low"))


def build_master(tables: Tables, find_hot_orders: bool = False) -> DataFrame:
    """Build the master table from raw inputs. Products, sellers and translations are not used.

    Spark must reshuffle the rollups to split a skewed order ID. Setting `find_hot_orders`
    produces the same rows without those shuffles, at the cost of an extra scan of the orders.
    """
    orders = clean_orders(tables["shop_orders"])
    if not find_hot_orders:
        return enrich_orders(orders, tables)
    customers, hot_keys = run_concurrently(
        orders.sparkSession,
        lambda: geocode_customers(tables["shop_customers"], tables["geolocation"]),
        lambda: find_hot_keys(orders, "order_id"),
    )
    joined = skew_aware_join(orders, customers, "customer_id")
    return _project_to_master_schema(
        join_unique(joined, _build_rollups(tables), "order_id", hot_keys)
    )


def enrich_orders(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add item and payment totals, the latest review and the geocoded customer to cleaned orders.

    Any extra columns in `orders` are placed last.
    """
    # Geocoding triggers a Spark job, so plan the other side of the join while it runs.
    customers, details = run_concurrently(
        orders.sparkSession,
        lambda: geocode_customers(tables["shop_customers"], tables["geolocation"]),
        lambda: build_order_details(tables),
    )
    return join_master(orders, customers, details)


def build_order_details(tables: Tables) -> DataFrame:
    """Full outer join the review, payment and item rollups, with the widest (items) last."""
    reviews, payments, items = _build_rollups(tables)
    return reviews.join(payments, "order_id", "full").join(items, "order_id", "full")


def join_master(
    orders: DataFrame, customers: DataFrame, details: DataFrame
) -> DataFrame:
    """Join orders to geocoded customers and order details.

    Both are unique on their join key, so no orders are duplicated or dropped. Customers are joined
    first, while the rows are still narrow. Each input is scanned once, and adaptive query
    execution (AQE) handles skewed customer or order IDs.
    """
    extra_columns = [name for name in orders.columns if name not in MASTER_SCHEMA.names]
    joined = skew_aware_join(
        skew_aware_join(orders, customers, "customer_id"), details, "order_id"
    )
    return _project_to_master_schema(joined, *extra_columns)


def filter_tables_by_orders(orders: DataFrame, tables: Tables) -> Tables:
    """Filter the detail and customer tables to rows matching `orders`, to enrich a small batch."""
    join_keys = {
        **dict.fromkeys(ORDER_DETAIL_TABLES, "order_id"),
        "shop_customers": "customer_id",
    }
    filtered_tables = {
        name: skew_aware_join(
            tables[name], orders.select(key).distinct(), key, how="left_semi"
        )
        for name, key in join_keys.items()
    }
    return ChainMap(filtered_tables, tables)


def _build_rollups(tables: Tables) -> list[DataFrame]:
    return [
        clean_reviews(tables["order_reviews"]),
        aggregate_payments_by_order(clean_payments(tables["order_payments"])),
        aggregate_items_by_order(clean_item_lines(tables["order_items"])),
    ]


def _project_to_master_schema(joined: DataFrame, *extra_columns: str) -> DataFrame:
    derived_columns = {"revenue_tier": revenue_tier(), "payment_match": payment_match()}
    return joined.withColumns(derived_columns).select(
        *MASTER_SCHEMA.names, *extra_columns
    )
