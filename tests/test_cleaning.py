"""Tests for cleaning rule edge cases and for cleaned tables against their reference SQL."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderloom.cleaning import queries, sql
from orderloom.cleaning.items import clean_item_lines, aggregate_items_by_order
from orderloom.cleaning.locations import geo_centroid, geocode_customers
from orderloom.cleaning.master import MASTER_SCHEMA, build_master, revenue_tier
from orderloom.cleaning.orders import (
    DELIVERED,
    ESTIMATED,
    clean_orders,
    get_rejected_orders,
)
from orderloom.cleaning.payments import (
    clean_payments,
    payment_match,
    aggregate_payments_by_order,
)
from orderloom.cleaning.products import clean_products
from orderloom.cleaning.reviews import clean_reviews
from orderloom.sources.schemas import SCHEMAS
from orderloom.sources.tables import ParquetInputs
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    get_executed_plan,
    make_df,
    make_order,
    make_raw_df,
    collect_sorted_rows,
)


@parametrize_queries(
    (queries.clean_orders, sql.CLEAN_ORDERS),
    (queries.clean_order_updates, sql.CLEAN_ORDER_UPDATES),
    (queries.clean_item_lines, sql.CLEAN_ITEM_LINES),
    (queries.item_rollup, sql.ITEM_ROLLUP),
    (queries.clean_payments, sql.CLEAN_PAYMENTS),
    (queries.payment_rollup, sql.PAYMENT_ROLLUP),
    (queries.clean_reviews, sql.CLEAN_REVIEWS),
    (queries.clean_products, sql.CLEAN_PRODUCTS),
    (queries.geo_centroid, sql.GEO_CENTROID),
    (queries.zip_locations, sql.ZIP_LOCATIONS),
    (queries.geo_enriched_customers, sql.GEO_ENRICHED_CUSTOMERS),
    (queries.master_table, sql.MASTER_TABLE),
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def test_orders_are_rejected_only_for_null_required_fields(spark):
    blank_order = make_order(" ", "no time", order_status="  ")
    orders_df = make_raw_df(
        spark, "shop_orders", blank_order, make_order(None, order_status=None)
    )
    assert collect_sorted_rows(clean_orders(orders_df), "order_id", "order_status") == [
        (" ", "")
    ]
    assert collect_sorted_rows(get_rejected_orders(orders_df), "missing_fields") == [
        ("order_id,order_status",)
    ]


@pytest.mark.parametrize(
    ("status", "delivered", "expected"),
    [
        (" DELIVERED", "2024-01-08 00:00:00", (1, False)),
        ("delivered", "2024-01-08 00:00:01", (1, True)),
        ("delivered", "2024-01-05 23:59:59", (-2, False)),
        ("delivered", None, (None, False)),
        ("canceled", "2024-02-01 00:00:00", (None, False)),
    ],
)
def test_delivery_days_and_late_flag(spark, status, delivered, expected):
    timestamps = {DELIVERED: delivered, ESTIMATED: "2024-01-08 00:00:00"}
    sunday_order = make_order(
        "o1", "2024-01-07 23:59:59", order_status=status, **timestamps
    )
    cleaned_df = clean_orders(make_raw_df(spark, "shop_orders", sunday_order))
    assert collect_sorted_rows(
        cleaned_df, "delivery_days", "is_late", "purchase_dow"
    ) == [(*expected, 1)]


def test_order_total_excludes_freight_of_unpriced_lines(spark):
    amounts = [("10.00", "1.50"), ("0", "2.00"), ("5", "-3")]
    items = [
        {"order_id": "o1", "price": price, "freight_value": freight}
        for price, freight in amounts
    ]
    totals_df = aggregate_items_by_order(
        clean_item_lines(make_raw_df(spark, "order_items", *items))
    )
    assert collect_sorted_rows(totals_df) == [("o1", 0, 15.0, 3.5, 16.5, [], [])]


@pytest.mark.parametrize(
    ("types", "expected"),
    [
        (["wallet", " Voucher", "VOUCHER"], "voucher"),
        (["wallet", "voucher", None], "voucher"),
        (["wallet", None, None], None),
        (["wallet", " "], ""),
    ],
)
def test_main_payment_type_is_most_frequent_type(spark, types, expected):
    payments_df = make_raw_df(
        spark, "order_payments", *({"order_id": "o1", "payment_type": t} for t in types)
    )
    assert collect_sorted_rows(
        aggregate_payments_by_order(clean_payments(payments_df)), "main_payment_type"
    ) == [(expected,)]


def test_deduplication_keeps_latest_review_even_with_invalid_score(spark):
    def make_review(order_id, day, score):
        created_at = day and datetime(2024, 1, day)
        return {
            "order_id": order_id,
            "review_creation_date": created_at,
            "review_score": score,
        }

    reviews = [
        make_review("a", 1, "5"),
        make_review("a", 2, "6"),
        make_review("b", None, "5"),
    ]
    cleaned_df = clean_reviews(
        make_raw_df(spark, "order_reviews", *reviews, make_review("b", 1, "3.9"))
    )
    expected = [("a", None, "unknown"), ("b", 3, "neutral")]
    assert (
        collect_sorted_rows(cleaned_df, "order_id", "review_score", "sentiment")
        == expected
    )


def test_weight_tiers_and_volumes(spark):
    def make_product(weight_g, side_cm):
        dimensions = dict.fromkeys(
            ["product_length_cm", "product_height_cm", "product_width_cm"], side_cm
        )
        return {"product_id": "p", "product_weight_g": weight_g, **dimensions}

    products = [
        make_product(None, None),
        make_product(500, 2),
        make_product(5000, 2000),
        make_product(5001, 2**30),
    ]
    cleaned_df = clean_products(
        make_raw_df(spark, "products", *products),
        make_raw_df(spark, "category_translation"),
    )
    assert collect_sorted_rows(
        cleaned_df, "product_weight_g", "weight_tier", "volume_cm3"
    ) == [
        (0, "light", 0),
        (500, "light", 8),
        (5000, "medium", 8_000_000_000),
        (5001, "heavy", None),
    ]


def test_zip_prefix_in_two_states_does_not_duplicate_customers(spark):
    points = [
        ("01000", -33.75, -40.0, " são josé", "AA"),
        ("01000", -30.25, -42.0, " são josé", "BB"),
        ("01000", -33.750001, -40.0, "outside", "CC"),
    ]
    geolocation_df = spark.createDataFrame(points, SCHEMAS["geolocation"])
    customer = {"customer_id": "c1", "customer_zip_code_prefix": "01000"}
    geocoded_df = geocode_customers(
        make_raw_df(spark, "shop_customers", customer), geolocation_df
    )
    assert geo_centroid(geolocation_df).count() == 2
    assert collect_sorted_rows(geocoded_df, "geo_lat", "geo_lng", "geo_city") == [
        (-32.0, -41.0, "São José")
    ]


def test_revenue_tiers_and_payment_match(spark):
    totals = [
        (None, 5.0),
        (99.99, 101.0),
        (100.0, None),
        (127.02, 128.02),
        (500.0, 499.0),
    ]
    orders_df = make_df(spark, "order_total double, total_paid double", totals)
    assert [
        tuple(row)
        for row in orders_df.select(revenue_tier(), payment_match()).collect()
    ] == [
        ("low", None),
        ("low", False),
        ("medium", None),
        ("medium", True),
        ("high", True),
    ]


def test_master_matches_sql_without_broadcast_joins(
    spark, awkward_dir, as_on_a_cluster
):
    master_df = build_master(ParquetInputs(spark, awkward_dir))
    assert master_df.schema.simpleString() == MASTER_SCHEMA.simpleString()
    assert_matches_sql(master_df, awkward_dir, sql.MASTER_TABLE)


def test_master_splits_skewed_partitions_and_scans_each_input_once(
    spark, large_dir, as_on_a_cluster
):
    tables = dict(ParquetInputs(spark, large_dir))
    skewed_keys = {
        key: F.when(F.xxhash64(key) % 4 != 0, "hot").otherwise(F.col(key))
        for key in ("order_id", "customer_id")
    }
    tables["shop_orders"] = (
        tables["shop_orders"].repartition(8).withColumns(skewed_keys)
    )
    plan = get_executed_plan(build_master(tables))
    assert plan.count("skew=true") >= len(["by customer", "by order"])
    inputs = ["orders", "items", "payments", "reviews", "customers", "locations"]
    assert plan.count("FileScan") == len(inputs)


def test_hot_order_detection_avoids_two_aggregation_shuffles(
    spark, sample_dir, as_on_a_cluster
):
    tables = ParquetInputs(spark, sample_dir)
    master_df = build_master(tables, find_hot_orders=True)
    baseline_exchanges = get_executed_plan(build_master(tables)).count("Exchange")
    assert get_executed_plan(master_df).count("Exchange") == baseline_exchanges - 2
    assert_matches_sql(master_df, sample_dir, sql.MASTER_TABLE)


def test_totals_use_decimal_rounding_at_any_magnitude(spark):
    totals = {
        "1.0049999999": 1.0,
        "1.004999996": 1.0,
        "1.005": 1.01,
        "1e15": 1e15,
        "1e301": 1e301,
    }
    items = [
        {"order_id": price, "price": price, "freight_value": "0"} for price in totals
    ]
    orders_df = aggregate_items_by_order(
        clean_item_lines(make_raw_df(spark, "order_items", *items))
    )
    expected = sorted((price, total, total) for price, total in totals.items())
    assert (
        collect_sorted_rows(orders_df, "order_id", "products_value", "order_total")
        == expected
    )


def test_country_bounding_box_filter_is_pushed_down(spark, sample_dir):
    plan = get_executed_plan(queries.geo_centroid(spark, sample_dir))
    assert "GreaterThanOrEqual(geolocation_lat" in plan.split("PushedFilters")[1]
