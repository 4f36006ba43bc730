"""Test business reports against reference SQL, and estimates against exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from orderloom.cleaning.sql import ITEM_FACTS, MASTER_TABLE
from orderloom.reports import queries, sql
from orderloom.reports.buyers import buyers_by_period
from orderloom.reports.sales import revenue_concentration
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    fetch_sql_rows,
)


@parametrize_queries(
    (queries.report_status_scores, sql.STATUS_SCORES),
    (queries.report_main_payment_types, sql.MAIN_PAYMENT_TYPES),
    (queries.report_top_states, sql.TOP_STATES),
    (queries.report_late_rate, sql.LATE_RATE),
    (queries.daily_revenue_trend, sql.DAILY_REVENUE_TREND),
    (queries.revenue_cube, sql.REVENUE_CUBE),
    (queries.category_monthly_revenue, sql.CATEGORY_MONTHLY_REVENUE),
    (queries.top_products_per_category, sql.TOP_PRODUCTS_PER_CATEGORY),
    (queries.product_revenue_concentration, sql.PRODUCT_REVENUE_CONCENTRATION),
    (queries.installment_mix, sql.INSTALLMENT_MIX),
    (queries.buyer_rfm, sql.BUYER_RFM),
    (queries.cohort_retention, sql.COHORT_RETENTION),
    (queries.delivery_time_by_state, sql.DELIVERY_TIME_BY_STATE),
    (queries.order_step_durations, sql.ORDER_STEP_DURATIONS),
    (queries.open_order_backlog, sql.OPEN_ORDER_BACKLOG),
    (queries.freight_by_lane, sql.FREIGHT_BY_LANE),
    (queries.seller_scorecard, sql.SELLER_SCORECARD),
    (queries.seller_late_rate_asof, sql.SELLER_LATE_RATE_ASOF),
    (queries.review_score_by_delay, sql.REVIEW_SCORE_BY_DELAY),
    (queries.review_terms_by_sentiment, sql.REVIEW_TERMS_BY_SENTIMENT),
    (queries.order_change_log, sql.ORDER_CHANGE_LOG),
    (queries.order_status_history, sql.ORDER_STATUS_HISTORY),
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


@parametrize_queries(
    (queries.report_status_scores, sql.STATUS_SCORES),
    (queries.revenue_cube, sql.REVENUE_CUBE),
    (queries.category_monthly_revenue, sql.CATEGORY_MONTHLY_REVENUE),
    (queries.seller_scorecard, sql.SELLER_SCORECARD),
    (queries.seller_late_rate_asof, sql.SELLER_LATE_RATE_ASOF),
    (queries.order_change_log, sql.ORDER_CHANGE_LOG),
)
def test_matches_sql_with_hot_keys(spark, awkward_dir, with_hot_keys, query, expected):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, expected)


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT category, list(price ORDER BY price) FROM ({ITEM_FACTS})
        WHERE price IS NOT NULL GROUP BY category"""
    prices_by_category = dict(fetch_sql_rows(data_dir, exact_sql))
    estimates = collect_sorted_rows(queries.approx_price_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (name, len(p)) for name, p in prices_by_category.items()
    ]
    for category, units, *quantiles in estimates:
        prices = prices_by_category[category]
        for probability, price in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert price in prices
            assert bisect_right(prices, price) >= (probability - 0.005) * units - 1
            assert bisect_left(prices, price) <= (probability + 0.005) * units + 1


def test_buyer_estimates_are_reproducible_from_stored_sketches(
    spark, data_dir, tmp_path
):
    exact_sql = f"""
        SELECT period, count(*), count(DISTINCT customer_unique_id) FROM (
            SELECT *, order_purchase_timestamp::VARCHAR AS day,
                unnest([day[:7], day[:4], 'all']) AS period
            FROM ({MASTER_TABLE}) WHERE day IS NOT NULL AND customer_unique_id IS NOT NULL
        ) GROUP BY period"""
    expected = [
        (period, orders, pytest.approx(buyers, rel=0.05, abs=2))
        for period, orders, buyers in fetch_sql_rows(data_dir, exact_sql)
    ]
    path = str(tmp_path / "sketches")
    assert (
        collect_sorted_rows(queries.approx_buyers_rollup(spark, data_dir, path))
        == expected
    )
    assert collect_sorted_rows(buyers_by_period(spark.read.parquet(path))) == expected


def test_revenue_concentration_cuts_off_at_exactly_eighty_percent(spark):
    sales = [("a", "s", 0.7), ("b", "s", 0.1), ("c", "s", 0.1), ("d", "s", 0.1)]
    line_items = make_df(
        spark, "product_id string, seller_id string, price double", sales
    )
    expected = [("a", 1, True), ("b", 2, True), ("c", 3, False), ("d", 4, False)]
    assert (
        collect_sorted_rows(
            revenue_concentration(line_items), "product_id", "place", "in_core"
        )
        == expected
    )


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(queries.daily_revenue_trend(spark, sample_dir))
    assert "order_purchase_timestamp" in plan
    assert not any(
        name in plan for name in ("order_approved_at", "product_id", "collect_set")
    )
