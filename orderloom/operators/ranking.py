"""Top-N selection per group and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, with a 1-based rank in a new `place` column.

    Spark applies limits below 1,000 in each map task before the shuffle, so even a skewed group
    sends only `limit` rows per map task to its reducer. `order_by` should break all ties,
    otherwise the result depends on input order.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by `version_columns` descending with nulls last."""
    return top_per_group(df, keys, [F.desc(name) for name in version_columns], 1).drop(
        "place"
    )
