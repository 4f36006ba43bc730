"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents for training.

A corpus directory contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage
consumes the previous stage's output, and all but the last preserve their input columns.
Every stage handles nulls, duplicate rows and extra columns; empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import bpe, corpus
from orderloom.llm.decontamination import decontaminate
from orderloom.llm.exact_dedup import drop_exact_duplicates
from orderloom.llm.near_dedup import NearDedupConfig, drop_near_copies
from orderloom.llm.quality import classify_quality
from orderloom.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    classified = classify_quality(
        _wrap_rows(docs), corpus.read(spark, sf_dir, "labels")
    )
    return classified.filter(F.col("predicted") == 1).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the first."""
    return drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, plus all rows with no words or no ID."""
    return drop_near_copies(docs, NearDedupConfig(shingle_words=5, threshold=0.8))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the text and drop documents that are mostly contaminated.

    Uncontaminated rows pass through unchanged. For the rest, `n_chars` is recomputed if present.
    """
    decontaminated = decontaminate(
        _wrap_rows(docs), corpus.read(spark, sf_dir, "benchmark")
    )
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        cleaned_row = cleaned_row.withField("n_chars", n_chars)
    return (
        decontaminated.filter(2 * F.col("n_hit") <= F.col("n_words"))
        .select(
            F.when(F.col("contaminated"), cleaned_row)
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a lossless round-trip flag for each row."""
    encoded = bpe.encode(docs.select("doc_id", corpus.text()), round_trip=True)
    is_lossless = F.col("decoded_text") == F.col("text")
    return encoded.select(
        "doc_id", "token_ids", "n_tokens", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = corpus.read(spark, sf_dir, "documents")
    with corpus.workspace(spark, "pipeline") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, plus a `row` struct that keeps input columns safe from overwrites."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
