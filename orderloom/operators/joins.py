"""Many-to-one joins of facts to dimensions that tolerate heavily skewed join keys.

`skew_aware_join` works for any fact table and leaves hot keys to adaptive query execution (AQE),
which detects skew by shuffle size in bytes. `join_unique` detects hot keys up front by row count.
That costs a single-column scan, but also catches duplicate rows that compress too well for AQE to
detect, and avoids a second shuffle for a roll-up.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.orderloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
_EXPECTED_HOT_KEY_SAMPLES = 25
_KEY_HASH_COLUMN = "_key_digest"


def skew_aware_join(
    facts: DataFrame, dimension: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join on `keys` with a plan that lets AQE split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. Aggregating the dimension by the join key just before, or
    grouping by it afterwards, silently disables that optimization. Adding a hash to the join keys
    gives the join its own partitioning. Spark can still broadcast a small dimension.
    """
    key_hash = F.xxhash64(*keys)
    return (
        facts.withColumn(_KEY_HASH_COLUMN, key_hash)
        .join(
            dimension.withColumn(_KEY_HASH_COLUMN, key_hash),
            [_KEY_HASH_COLUMN, *keys],
            how,
        )
        .drop(_KEY_HASH_COLUMN)
    )


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return `key` values, including null, estimated to reach the session's hot key row threshold.

    The number of keys is capped at the shuffle partition count, so any key beyond the cap has
    fewer rows than an average partition. Sampling costs one scan of the column and a minimal
    shuffle. It only selects each key's join strategy, so sampling error never affects results.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _EXPECTED_HOT_KEY_SAMPLES / min_rows)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = sample_counts.filter(
        F.col("count") >= min_rows * fraction
    ).orderBy(F.desc("count"))
    return [
        row[key]
        for row in hot_key_counts.take(int(conf.get("spark.sql.shuffle.partitions")))
    ]


def join_unique(
    facts: DataFrame,
    dimensions: Sequence[DataFrame],
    key: str,
    hot_keys: Sequence[Any] | None = None,
) -> DataFrame:
    """Left-join `dimensions` that are unique on `key`, shuffling the facts only once.

    Fact rows matching `hot_keys` are not shuffled: the corresponding dimension rows, one per hot
    key, are broadcast instead. By default the facts are scanned for hot keys; if they are
    expensive to compute, pass the hot keys of their source table.
    """

    def left_join_all(df: DataFrame, right_dfs: Iterable[DataFrame]) -> DataFrame:
        return reduce(lambda left, right: left.join(right, key, "left"), right_dfs, df)

    if hot_keys is None:
        hot_keys = find_hot_keys(facts, key)
    if not hot_keys:
        return left_join_all(facts, dimensions)
    is_non_null_hot_key = F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    is_hot_key = F.when(F.isnull(key), None in hot_keys).otherwise(is_non_null_hot_key)
    broadcast_joined = left_join_all(
        facts.filter(is_hot_key),
        [F.broadcast(dim.filter(is_non_null_hot_key)) for dim in dimensions],
    )
    return left_join_all(facts.filter(~is_hot_key), dimensions).unionByName(
        broadcast_joined
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
