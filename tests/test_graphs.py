"""Tests for the graph queries against reference SQL and on orders too large to self-join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderloom.graphs import queries, sql
from orderloom.graphs.baskets import bought_together
from orderloom.graphs.centrality import copurchase_rank
from orderloom.graphs.markets import find_seller_markets
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    make_df,
    collect_sorted_rows,
)

# A self-join on this many products would produce over a billion pairs.
LARGE_SIZE = 50_000


@parametrize_queries(
    (queries.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    (queries.product_copurchase_rank, sql.PRODUCT_COPURCHASE_RANK),
    (queries.seller_catalog_components, sql.SELLER_CATALOG_COMPONENTS),
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def test_product_pairs_match_sql_with_hot_keys(spark, awkward_dir, with_hot_keys):
    pairs_df = queries.products_bought_together(spark, awkward_dir)
    assert_matches_sql(pairs_df, awkward_dir, sql.PRODUCTS_BOUGHT_TOGETHER)


@pytest.fixture
def items_with_a_huge_order(spark):
    large_order_df = spark.range(LARGE_SIZE).select(
        F.lit("huge"), F.concat(F.lit("p"), "id")
    )
    small_order_rows = [("o1", "p1"), ("o1", "p2"), ("o2", "p1"), ("o2", "elsewhere")]
    return make_df(spark, "order_id string, product_id string", small_order_rows).union(
        large_order_df
    )


def test_pair_counts_include_large_order(items_with_a_huge_order):
    assert collect_sorted_rows(bought_together(items_with_a_huge_order)) == [
        ("p1", "p2", 2, 3, 2, 2 / 3, 1, 1)
    ]


def test_all_products_in_large_order_are_neighbours(items_with_a_huge_order):
    ranks_df = copurchase_rank(items_with_a_huge_order)
    assert collect_sorted_rows(ranks_df.groupBy("neighbours").count()) == [
        (1, 1),
        (LARGE_SIZE - 1, LARGE_SIZE - 1),
        (LARGE_SIZE, 1),
    ]
    total_score, top_product = ranks_df.agg(
        F.sum("score"), F.max_by("product_id", "score")
    ).first()
    assert (total_score, top_product) == (pytest.approx(1), "p1")


def test_pagerank_is_exact_for_two_large_overlapping_orders(spark):
    num_exclusive = 1_000
    first_order_df = spark.range(LARGE_SIZE).select(
        F.lit("first").alias("order_id"), F.hex("id")
    )
    second_order_df = spark.range(num_exclusive, LARGE_SIZE + num_exclusive).select(
        F.lit("second"), F.hex("id")
    )
    ranks_df = copurchase_rank(
        first_order_df.union(second_order_df).toDF("order_id", "product_id")
    )

    num_products = LARGE_SIZE + num_exclusive
    num_shared = LARGE_SIZE - num_exclusive
    exclusive_score = shared_score = 1 / num_products
    for _ in range(10):
        exclusive_contrib = exclusive_score / (LARGE_SIZE - 1)
        shared_contrib = shared_score / (num_products - 1)
        exclusive_score = 0.15 / num_products + 0.85 * (
            (num_exclusive - 1) * exclusive_contrib + num_shared * shared_contrib
        )
        shared_score = 0.15 / num_products + 0.85 * (
            2 * num_exclusive * exclusive_contrib + (num_shared - 1) * shared_contrib
        )
    actual = collect_sorted_rows(
        ranks_df.groupBy("neighbours").agg(F.count("*"), F.min("score"), F.max("score"))
    )
    expected = [
        (LARGE_SIZE - 1, 2 * num_exclusive, exclusive_score, exclusive_score),
        (num_products - 1, num_shared, shared_score, shared_score),
    ]
    assert_same_rows(actual, expected)


def test_many_sellers_of_one_product_form_single_market(spark):
    offers_df = spark.range(LARGE_SIZE).select(F.lit("p"), F.concat(F.lit("s"), "id"))
    markets_df = find_seller_markets(offers_df.toDF("product_id", "seller_id"))
    assert collect_sorted_rows(
        markets_df.groupBy("market_id", "market_size").count()
    ) == [("s0", LARGE_SIZE, LARGE_SIZE)]
