"""Recommendations of products that a buyer has not yet purchased.

Most buyers have too few purchases for collaborative filtering, but they return to the same
categories. A product's score is therefore the buyer's affinity for its category times the product's
share of that category's buyers, plus a prior from the product's share of all buyers.

Scores are monotonic in popularity within each category and across the catalogue. A buyer's exact
top-k can thus be found from the top of a few popularity rankings, without scoring other products.
The `shelf` column identifies the ranking group: a single category or the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cleaning.products import LOCAL_CATEGORY
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.ranking import top_per_group
from orderloom.operators.running import running_totals
from orderloom.reports.buyers import BUYER
from orderloom.scratch import materialize, self_contained

# Weight of the global popularity prior, as an equivalent number of the buyer's own purchases.
PRIOR_PURCHASES = 2.0
_WHOLE_CATALOGUE = "all"
_PLACES_PER_ROW = 1_000


@self_contained
def recommend_products(
    purchases: DataFrame, items: DataFrame, raw_products: DataFrame, count: int = 10
) -> DataFrame:
    """Return, for each buyer in `purchases`, the top `count` products bought only by others.

    Buyers whose orders contain no products fall back to the most popular products overall.
    """
    order_products = items.select("order_id", "product_id").dropna().distinct()
    purchased_items = skew_aware_join(
        order_products,
        purchases.select("order_id", BUYER).distinct(),
        "order_id",
        how="inner",
    )
    categories = raw_products.select("product_id", LOCAL_CATEGORY)
    buyer_products = materialize(
        skew_aware_join(
            purchased_items.select(BUYER, "product_id").distinct(),
            categories,
            "product_id",
        )
    )
    category_group = F.concat(F.lit("category "), LOCAL_CATEGORY)
    group_purchases = buyer_products.withColumn(
        "shelf",
        F.explode(F.array_compact(F.array(F.lit(_WHOLE_CATALOGUE), category_group))),
    )

    # The top `last` positions in a group include at least `count` products new to the buyer.
    all_buyers = purchases.select(BUYER, F.lit(_WHOLE_CATALOGUE).alias("shelf"))
    buyer_groups = materialize(
        group_purchases.unionByName(all_buyers, allowMissingColumns=True)
        .groupBy(BUYER, "shelf")
        .agg(F.count("product_id").alias("owned"))
        .withColumn("last", F.col("owned") + count)
    )
    affinity = F.when(
        F.col("shelf") != _WHOLE_CATALOGUE, F.col("owned") / F.col("total_buyers")
    )
    score = F.col("buyers") * (
        F.zeroifnull(affinity) + PRIOR_PURCHASES / max(buyer_products.count(), 1)
    )
    candidates = (
        _generate_candidates(
            buyer_groups, _top_products_per_group(group_purchases, buyer_groups), score
        )
        .union(buyer_products.select(BUYER, "product_id", F.lit(None)))
        .groupBy(BUYER, "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.isnotnull("score")).alias("is_new"),
        )
        .filter("is_new")
    )
    recommendations = top_per_group(
        candidates, [BUYER], [F.desc("score"), "product_id"], count
    )
    return recommendations.select(BUYER, "place", "product_id")


def _top_products_per_group(
    group_purchases: DataFrame, buyer_groups: DataFrame
) -> DataFrame:
    """Rank each group's products by buyer count, up to the largest `position` any buyer needs."""
    popularity = group_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers"), F.lit(1).alias("products")
    )
    order_by = [F.desc("buyers"), "product_id"]
    ranked = running_totals(popularity, ["shelf"], order_by, ["buyers", "products"])
    rank_limits = buyer_groups.groupBy("shelf").agg(F.max("last").alias("depth"))
    return materialize(
        skew_aware_join(
            ranked.withColumnRenamed("running_products", "position"),
            rank_limits,
            "shelf",
        )
        .filter(F.col("position") <= F.col("depth"))
        .select("shelf", "position", "product_id", "buyers", "total_buyers")
    )


def _generate_candidates(
    buyer_groups: DataFrame, top_products: DataFrame, score: Column
) -> DataFrame:
    """Return the buyer, `product_id` and `score` of each candidate for a buyer's top-k."""
    # Enough unpurchased products score at least as high as position `last` to prune lower scores.
    cutoff_rows = skew_aware_join(
        buyer_groups,
        top_products.withColumnRenamed("position", "last"),
        "shelf",
        "last",
    )
    score_threshold = F.zeroifnull(F.max(score).over(Window.partitionBy(BUYER))).alias(
        "to_reach"
    )

    # Explode positions in two steps to distribute a high-volume buyer's rows across many tasks.
    chunk_starts = F.sequence(F.lit(1), "last", F.lit(_PLACES_PER_ROW))
    positions = F.sequence(
        "start", F.least("last", F.col("start") + _PLACES_PER_ROW - 1)
    )
    candidate_positions = (
        cutoff_rows.select(*buyer_groups.columns, score_threshold)
        .withColumn("start", F.explode(chunk_starts))
        .repartition(BUYER, "start")
        .withColumn("position", F.explode(positions))
    )
    return (
        skew_aware_join(
            candidate_positions, top_products, "shelf", "position", how="inner"
        )
        .filter(score >= F.col("to_reach"))
        .select(BUYER, "product_id", score.alias("score"))
    )
