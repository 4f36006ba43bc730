"""PageRank on the co-purchase graph, in which products are neighbours if they share an order.

The graph is never materialized, because an order of n products would add n * n edges. Scores
propagate through intermediate relay vertices instead. Each order is a relay that sums its products'
contributions and sends the total to all of them. This includes a product's own contribution and
counts a neighbour once per shared order, so each product also has a correction relay that subtracts
the overcount.

Products that appear in exactly the same orders have the same score and are merged into one weighted
node, and orders with the same nodes are deduplicated. Very large orders that mostly overlap
therefore reduce to a few rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.graphs.baskets import build_basket_items, find_frequent_pairs
from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import materialize, self_contained

# Iterations between checkpoints, which keep plans short and limit recomputation on executor loss.
_CHECKPOINT_INTERVAL = 5


class _RelayEdges(NamedTuple):
    """Edges into the relays (`node`, `relay`, `weight`) and out of them (`node`, `relay`)."""

    inbound: DataFrame
    outbound: DataFrame

    def sum_over_neighbours(self, node_values: DataFrame) -> DataFrame:
        """For each `node`, sum the `value` of its distinct neighbours into `total`."""
        relay_totals = (
            skew_aware_join(self.inbound, node_values, "node", how="inner")
            .groupBy("relay")
            .agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
        )
        messages = skew_aware_join(self.outbound, relay_totals, "relay", how="inner")
        return messages.groupBy("node").agg(F.sum("value").alias("total"))


@self_contained
def copurchase_rank(
    items: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return the degree (`neighbours`) and PageRank `score` of each co-purchased product.

    Scores are initialized uniformly and always sum to 1.
    """
    basket_items = build_basket_items(items).filter(F.col("size") > 1)
    product_hashes = materialize(
        _hash_member_sets(basket_items, "product_id", "order_id")
    )
    product_groups = materialize(
        product_hashes.groupBy("likeness")
        .agg(F.min("product_id").alias("product_id"), F.count("*").alias("products"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = _build_relay_edges(basket_items, product_groups.drop("likeness"))
    degrees = edges.sum_over_neighbours(
        product_groups.select("node", F.lit(1).alias("value"))
    )
    nodes = materialize(
        product_groups.select("node", "likeness").join(
            degrees.toDF("node", "neighbours"), "node"
        )
    )
    uniform_score = 1.0 / max(product_hashes.count(), 1)

    # A product splits its score among its neighbours, so normalize weights by degree once up front.
    normalized_inbound = skew_aware_join(edges.inbound, nodes, "node").select(
        "node", "relay", (F.col("weight") / F.col("neighbours")).alias("weight")
    )
    edges = edges._replace(inbound=materialize(normalized_inbound))
    new_score = (1 - damping) * uniform_score + damping * F.col("total")

    scores = nodes.select("node", F.lit(uniform_score).alias("value"))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        scores = edges.sum_over_neighbours(scores).select(
            "node", new_score.alias("value")
        )
    scored_nodes = nodes.join(scores.toDF("node", "score"), "node")
    return skew_aware_join(product_hashes, scored_nodes, "likeness").select(
        "product_id", "neighbours", "score"
    )


def _hash_member_sets(df: DataFrame, key: str, member_column: str) -> DataFrame:
    """Compute a 128-bit hash of the member set per `key`, without collecting it into a list."""
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), member_column).cast("decimal(20,0)"))
        for seed in (1, 2)
    ]
    return df.groupBy(key).agg(F.concat_ws(" ", *hash_sums).alias("likeness"))


def _build_relay_edges(
    basket_items: DataFrame, product_groups: DataFrame
) -> _RelayEdges:
    order_nodes = materialize(
        skew_aware_join(basket_items, product_groups, "product_id", how="inner")
    )
    order_relays = (
        _hash_member_sets(order_nodes, "order_id", "node")
        .groupBy("likeness")
        .agg(F.min("order_id").alias("order_id"))
        .select("order_id", F.monotonically_increasing_id().alias("relay"))
    )
    relay_members = skew_aware_join(
        order_nodes, materialize(order_relays), "order_id", how="inner"
    )
    relay_members = materialize(relay_members.select("node", "relay", "products"))
    relay_baskets = build_basket_items(
        relay_members.select("relay", "node").toDF("order_id", "product_id")
    )
    pairs = find_frequent_pairs(relay_baskets).select(
        "product_a", "product_b", F.col("orders_both") - 1
    )
    pairs = materialize(pairs.toDF("node", "listener", "count"))
    pairs = skew_aware_join(
        pairs.union(pairs.select("listener", "node", "count")), product_groups, "node"
    )

    # Compute how many extra times each destination (`listener`) receives a node's score through
    # the order relays. It should receive its own node's score once per other product in that node.
    weighted_count = F.col("count") * F.col("products")
    overcounts = (
        relay_members.groupBy("node", "products")
        .count()
        .select("node", "node", weighted_count - F.col("products") + 1)
        .toDF("node", "listener", "count")
        .union(pairs.select("node", "listener", weighted_count))
    )
    # Order relay IDs start at zero, so correction relays use negative IDs to avoid collisions.
    corrections = overcounts.select("node", -1 - F.col("listener"), -F.col("count"))
    inbound = relay_members.withColumnRenamed("products", "weight").union(corrections)
    outbound = relay_members.drop("products").union(
        product_groups.select("node", -1 - F.col("node"))
    )
    return _RelayEdges(materialize(inbound), materialize(outbound))
