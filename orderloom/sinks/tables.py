"""Fully overwritten job outputs, such as reports, each stored in its own Parquet folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.concurrency import for_each_table
from orderloom.sources.literals import literal_table


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with `schema`, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    df.write.parquet(path, mode="overwrite")
    return read_stored(df.sparkSession, path, df.schema)


def overwrite_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite all tables concurrently, each at `folder/<name>`, and read them back."""
    return for_each_table(
        tables, lambda name, df: overwrite_table(df, files.join(folder, name))
    )
