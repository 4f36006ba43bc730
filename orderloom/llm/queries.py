"""Queries that apply each operator to a corpus directory and return one row per document.

Long outputs are replaced with digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import bpe, corpus, token_files
from orderloom.llm.arrays import from_arrow_lists
from orderloom.llm.decontamination import decontaminate
from orderloom.llm.exact_dedup import find_copies
from orderloom.llm.line_dedup import remove_repeated_lines
from orderloom.llm.near_dedup import NearDedupConfig, find_near_copies
from orderloom.llm.pii import redact_pii
from orderloom.llm.pii_spans import KINDS
from orderloom.llm.quality import classify_quality
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.tasks import map_chunks
from orderloom.llm.toxicity import fit_toxicity_to_labels
from orderloom.scratch import session_path


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matched benchmark items, by 10-gram."""
    docs = corpus.read(spark, sf_dir, "documents")
    items = corpus.read(spark, sf_dir, "benchmark")
    return decontaminate(docs, items, min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document's offset, length and checksum."""
    output_dir = session_path(spark, "tokens")
    token_files.write_token_files(corpus.read(spark, sf_dir, "documents"), output_dir)
    tokens_df = token_files.read_documents(spark, output_dir).select(
        "token_ids", "doc_id", "start"
    )
    return map_chunks(
        tokens_df,
        _compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    cleaned = remove_repeated_lines(corpus.read(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "clean_text")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep per group."""
    return find_near_copies(
        corpus.read(spark, sf_dir, "documents"), NearDedupConfig(shingle_words=2)
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep per group."""
    return find_copies(corpus.read(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded text."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.encode(corpus.read(spark, sf_dir, "documents"), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    held_out = _fold_id(5) == 0
    labels = corpus.read(spark, sf_dir, "labels").filter(~held_out)
    scored = classify_quality(
        corpus.read(spark, sf_dir, "documents"), labels, min_score=0.3
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    held_out = _fold_id(3) == 1
    docs = corpus.read(spark, sf_dir, "documents")
    model = fit_toxicity_to_labels(
        docs, corpus.read(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = model.classify(docs, min_score=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages that also occur in earlier documents."""
    cleaned = remove_repeated_passages(
        corpus.read(spark, sf_dir, "documents"), window=50
    )
    normalised_text = F.trim(F.regexp_replace("clean_text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-kind counts and a digest of the strict spans."""
    redacted = redact_pii(corpus.read(spark, sf_dir, "documents"))
    strict_spans = F.filter("pii_spans", lambda span: span["is_strict"])

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return redacted.select(
        "doc_id",
        *[count_strict_spans(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(F.col("pii_spans")).alias("spans"),
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _compute_checksums(
    token_ids: pa.Array, doc_ids: pa.Array, starts: pa.Array
) -> list:
    tokens = from_arrow_lists(token_ids)
    ids = tokens.values.astype("<u4")
    offsets = tokens.offsets.tolist()
    checksums = [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])]
    return [doc_ids, starts, tokens.sizes, checksums]
