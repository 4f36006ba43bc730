"""Pair generation within groups that the caller has already pruned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join

BLOCK_SIZE = 128


def pairs_within_groups(
    df: DataFrame, group_col: str, member_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all pairs `a` < `b` of a group's distinct members, once per group containing both.

    Large groups are hashed into blocks of about `block_size` members, and each pair of blocks is
    shuffled independently, so no single task has to hold or pair up an entire large group.
    """
    large_groups = (
        df.groupBy(group_col)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    block = F.col("block")
    other_block = F.col("other_block")
    block_pairs = (
        skew_aware_join(df, large_groups, group_col)
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64(member_col), "blocks") + 1)
        .withColumn("other_block", F.explode(F.sequence(F.lit(1), "blocks")))
        .groupBy(
            group_col,
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
        )
        .agg(
            F.collect_list(F.when(block <= other_block, F.col(member_col))).alias(
                "lows"
            ),
            F.collect_list(F.when(block >= other_block, F.col(member_col))).alias(
                "highs"
            ),
        )
    )
    return (
        block_pairs.select("low", "high", "highs", F.explode("lows").alias("a"))
        .select("low", "high", "a", F.explode("highs").alias("b"))
        .filter((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
