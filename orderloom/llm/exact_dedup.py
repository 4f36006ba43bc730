"""Skew-aware exact deduplication that keeps the largest duplicate groups out of the shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace; null and blank texts
form one group. Each group keeps the text with the most characters, breaking ties by smallest id,
nulls last. All processing runs in the JVM.

A Misra-Gries sketch finds candidate heavy-hitter digests. These are counted exactly and their
winning rows, at most `counters` of them, are broadcast, so their duplicates are resolved map-side.
The remaining digests, each covering at most about 4 / `counters` of the rows, are shuffled.
The sketch only determines which path a digest takes and never affects the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.scratch import materialize

COUNTERS = 8192
_WHITESPACE = " \t\n\v\f\r"
# Merge sketches in two stages so that no single task receives all of them.
_MERGING_TASKS = 256


def find_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Identical rows each count towards `group_size` and get the same `kept` value.
    """
    fingerprints = materialize(_compute_fingerprints(docs))
    heavy_hitters = F.broadcast(
        materialize(_find_heavy_hitter_groups(fingerprints, counters))
    )
    digest_window = Window.partitionBy("digest")
    long_tail = fingerprints.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return long_tail.unionByName(fingerprints.join(heavy_hitters, "digest")).select(
        F.col("claim.doc_id").alias("doc_id"),
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim") == F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Deduplicate by text, keeping exactly one row per group even when rows are identical."""
    with corpus.workspace(docs.sparkSession, "copies") as scratch:
        heavy_hitters = materialize(
            _find_heavy_hitter_groups(
                scratch.save(_compute_fingerprints(docs)), counters
            )
        )
    digest_col = corpus.temp_column_name()
    winner_col = corpus.temp_column_name()
    rank_col = corpus.temp_column_name()
    winners = F.broadcast(
        heavy_hitters.select("digest", "winner").toDF(digest_col, winner_col)
    )
    return (
        docs.withColumn(digest_col, _text_digest())
        .join(winners, digest_col, "left")
        .filter(F.isnull(winner_col) | (F.col(winner_col) == _dedup_sort_key()))
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(digest_col).orderBy(_dedup_sort_key())
            ),
        )
        .filter(F.col(rank_col) == 1)
        .drop(digest_col, winner_col, rank_col)
    )


def find_heavy_hitter_candidates(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` digests, including all with at least 4 / `counters` of the rows.

    Spark's `approx_top_k` aggregates implement the mergeable Misra-Gries sketch of Anderson et al.
    (IMC 2017): when all of a task's counters are in use, it decrements them all and evicts those
    that reach zero. Only the sketches are shuffled.
    """
    sketch_size = F.lit(counters)
    build_sketch = F.call_function(
        "approx_top_k_accumulate", F.hex("digest"), sketch_size
    )
    merge_sketches = F.call_function(
        "approx_top_k_combine", F.col("summary"), sketch_size
    )
    return (
        digests.withColumn("merger", F.spark_partition_id() % _MERGING_TASKS)
        .groupBy("merger")
        .agg(build_sketch.alias("summary"))
        # Group by a constant so that empty input yields no rows instead of an untyped sketch.
        .groupBy(F.lit("all"))
        .agg(merge_sketches.alias("summary"))
        .select(
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("summary"), sketch_size)
            )
        )
        .select(F.unhex("item").alias("digest"))
    )


def _find_heavy_hitter_groups(fingerprints: DataFrame, counters: int) -> DataFrame:
    """Compute the exact `winner` and `group_size` of each candidate digest that has duplicates."""
    return (
        fingerprints.join(
            F.broadcast(find_heavy_hitter_candidates(fingerprints, counters)),
            "digest",
            "left_semi",
        )
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    return docs.select(_text_digest().alias("digest"), _dedup_sort_key().alias("claim"))


def _text_digest() -> Column:
    # Six literal replacements are much faster than a single regex replacement.
    normalized_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), _WHITESPACE, corpus.text()
    )
    return F.unhex(F.sha2(normalized_text, 256))


def _dedup_sort_key() -> Column:
    """Build a key that sorts the row to keep first: longest text, then smallest id, nulls last."""
    negative_length = -F.length(corpus.text())
    is_null_id = F.isnull("doc_id")
    return F.struct(
        negative_length.alias("shortness"), is_null_id.alias("unnamed"), corpus.doc_id()
    )
