"""Shared file source, directory layout and query execution for streaming jobs.

Every job takes raw streaming DataFrames and a `job_dir`, which holds its output in `table` and its
progress and state in `checkpoint`. Each call processes the data that has arrived since the last
call, stops the query and returns the output table.

No job sets a streaming watermark, because late data must never be dropped. State is therefore never
evicted, and is stored in RocksDB rather than on the executor heap.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderloom import files
from orderloom.scratch import ScratchFolder
from orderloom.sinks.rolling import RingBufferTable
from orderloom.sinks.tables import read_stored, overwrite_table
from orderloom.sources.csv_files import READ_OPTIONS, with_schema
from orderloom.sources.schemas import SCHEMAS, TEXT, schema_of

DEFAULT_BATCH_BYTES = 256 * 1024**3
FREE_TEXT_EXPORTS = ("order_reviews",)
# By default Spark silently skips new files last modified over a week before the newest file.
_MAX_FILE_AGE = "36500d"
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_format: str = "parquet",
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    multiline: bool = False,
    line_ending: str | None = None,
) -> DataFrame:
    """Stream the files of export `name` from `folder` using its declared schema.

    A backlog is processed in micro-batches of about `batch_bytes`, each committed separately.

    A stream cannot pre-scan CSV files. They must have the declared header, and are split across
    tasks unless the export contains free text or `multiline` is set. Set `line_ending` for Windows
    files to preserve carriage returns inside fields. A malformed record fails the job.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    if file_format != "csv":
        return reader.load(folder, file_format, SCHEMAS[name])
    raw_df = reader.options(
        **READ_OPTIONS, **({"lineSep": line_ending} if line_ending else {})
    ).csv(
        folder,
        schema_of(**dict.fromkeys(SCHEMAS[name].names, TEXT)),
        multiLine=multiline or name in FREE_TEXT_EXPORTS,
        enforceSchema=False,
    )
    return with_schema(raw_df, SCHEMAS[name])


def table_path(job_dir: str) -> str:
    """Return the path of a job's output table."""
    return files.join(job_dir, "table")


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str
) -> None:
    """Resume from the job's checkpoint, process all available data and stop."""
    writer = writer.option("checkpointLocation", files.join(job_dir, "checkpoint"))
    # A query copies the session config when it starts.
    with _temporary_conf_defaults(spark, STATE_DEFAULTS):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_complete_aggregation(agg_df: DataFrame, job_dir: str) -> DataFrame:
    """Run a low-cardinality streaming aggregation in complete mode and return the result.

    Each micro-batch overwrites the output table.
    """
    spark = agg_df.sparkSession
    path = table_path(job_dir)

    def overwrite_output(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the batch first, so the existing table stays readable while it is computed.
        with ScratchFolder(spark, "batch") as scratch:
            overwrite_table(scratch.save(batch_df), path)

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(overwrite_output)
    run_available_now(spark, writer, job_dir)
    return read_stored(spark, path, agg_df.schema)


def run_update_aggregation(
    agg_df: DataFrame, keys: Sequence[str], job_dir: str
) -> DataFrame:
    """Run a streaming aggregation in update mode, writing changed groups, and return all groups."""
    spark = agg_df.sparkSession
    table = RingBufferTable(spark, table_path(job_dir), agg_df.schema, keys)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.write_batch)
    run_available_now(spark, writer, job_dir)
    return table.read()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
