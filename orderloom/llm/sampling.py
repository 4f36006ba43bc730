"""Bounded, deterministic sampling for model fitting. All other steps process the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import corpus


def sample_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most `max_rows` rows in hash order of `keys`, independent of partitioning."""
    # Prefilter to the lowest hashes. Otherwise every task would send `max_rows` rows to the limit.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    key_hash = F.xxhash64(*keys)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(max_rows)
    )


def get_sampled_texts(docs: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Return `text`, `doc_id` and `version` for the ids in a sample small enough to broadcast."""
    return corpus.select_docs_with_id(docs).join(
        F.broadcast(sample_df.select("doc_id")), "doc_id", "left_semi"
    )
