"""Shared helpers for reading documents, storing intermediate data and joining results back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.scratch import ScratchFolder

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from a corpus directory."""
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column, with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def text_version() -> Column:
    """Return a content hash that distinguishes different texts with the same `doc_id`."""
    return F.xxhash64("text").alias("version")


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select `text`, `doc_id` and `version` for documents with a non-null id."""
    return docs.filter(F.isnotnull("doc_id")).select(text(), doc_id(), text_version())


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def join_doc_results(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join `results` to `docs`; return the joined DataFrame and the result column's name.

    `results` must have the columns (id, version, result) in that order, with unique join keys.
    """
    id_col = temp_column_name()
    version_col = temp_column_name()
    result_col = temp_column_name()
    join_condition = (doc_id() == F.col(id_col)) & (
        text_version() == F.col(version_col)
    )
    joined = docs.join(
        results.toDF(id_col, version_col, result_col), join_condition, "left"
    )
    return joined.drop(id_col, version_col), result_col


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[ScratchFolder]:
    """Yield a scratch directory for an operator's intermediate results and delete it on exit.

    A materialized step no longer needs its shuffle files. Within this context Spark deletes them
    eagerly instead of at garbage collection, so only one step's shuffle data is on disk at a time.
    """
    previous_setting = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        with ScratchFolder(spark, purpose) as scratch:
            yield scratch
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_setting)
