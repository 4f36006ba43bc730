"""Batch publish job: an initial full load of the master table, then incremental loads of new orders."""

from __future__ import annotations

import logging
import uuid
from datetime import date, datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.cleaning.master import MASTER_SCHEMA
from orderloom.cleaning.orders import MONTH_COLUMNS, PURCHASED, VERSION_COLUMNS
from orderloom.errors import MissingInputError
from orderloom.functions.parsing import time_literal
from orderloom.sinks.metrics import RunMetrics, recorded
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sinks.watermark import load_watermark, save_watermark
from orderloom.sources.literals import literal_table

log = logging.getLogger(__name__)


class Published(NamedTuple):
    """The number of rows written and the watermark for the next run."""

    records: int
    watermark: datetime | None


def run_publish(
    spark: SparkSession,
    master_path: str,
    output_path: str,
    checkpoint_path: str,
    metrics_path: str,
    run_id: str | None = None,
    max_files: int | None = None,
    run_date: date | None = None,
) -> RunMetrics:
    """Publish orders purchased after the checkpointed watermark, or all orders if there is none.

    The data is written first, then the checkpoint, then the final metrics. A run that fails at any
    point can be retried without losing history or duplicating rows.

    An order dated after `run_date` (default: today) advances the watermark past orders that have
    yet to arrive. The metrics then include a `warning` until the checkpoint is corrected.
    """
    metrics = RunMetrics(run_id or uuid.uuid4().hex, master_path, output_path)
    with recorded(spark, metrics_path, metrics):
        master = read_stored_master(spark, master_path)
        last_run = load_watermark(spark, checkpoint_path)
        published = write_output(master, output_path, last_run, max_files)
        save_watermark(spark, checkpoint_path, published.watermark)
        metrics.output_records = published.records
        metrics.total_records = master.count() if last_run else published.records
        if published.watermark and published.watermark.date() > (
            run_date or date.today()
        ):
            metrics.warning = (
                f"The checkpoint {published.watermark} lies after the run date, so new orders are "
                f"skipped. Correct the future-dated order and {checkpoint_path}."
            )
            log.warning("%s", metrics.warning)
    log.info("Published %d of %d rows", metrics.output_records, metrics.total_records)
    return metrics


def read_stored_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the master table, raising `MissingInputError` if it is missing or partially written.

    The version columns added by upserts are dropped because only some files contain them.
    """
    missing_error = MissingInputError(
        f"There is no master table at {path}. Run the ETL job first."
    )
    if not files.exists(spark, path):
        raise missing_error
    if PartitionedTable(spark, path, MASTER_SCHEMA, MONTH_COLUMNS).is_half_written():
        raise MissingInputError(
            f"The master at {path} is half-written. Repeat the stopped job."
        )
    try:
        master = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # With no data files, only _SUCCESS distinguishes an empty table from an aborted write.
        if not files.exists(spark, files.join(path, "_SUCCESS")):
            raise missing_error from error
        return literal_table(spark, [], MASTER_SCHEMA)
    partition_casts = {name: F.col(name).cast("int") for name in MONTH_COLUMNS}
    return master.drop(*VERSION_COLUMNS).withColumns(partition_casts)


def purchased_after(cutoff: datetime) -> Column:
    """Return a predicate for purchases strictly after `cutoff` that allows partition pruning."""
    year, month = map(F.col, MONTH_COLUMNS)
    partition_filter = year * 12 + month >= cutoff.year * 12 + cutoff.month
    return partition_filter & (F.col(PURCHASED) > time_literal(cutoff))


def write_output(
    master: DataFrame,
    output_path: str,
    last_run: datetime | None,
    max_files: int | None = None,
) -> Published:
    """Write a full or incremental load. Idempotent for a given `last_run` watermark."""
    spark = master.sparkSession
    output = PartitionedTable(
        spark, output_path, master.schema, MONTH_COLUMNS, max_files
    )
    new_orders = master.filter(purchased_after(last_run)) if last_run else master
    record_count, max_purchase_time = new_orders.agg(
        F.count("*"), F.max(PURCHASED)
    ).first()
    if last_run is None:
        output.replace(new_orders, clustered=True)
    elif record_count:
        _write_increment(output, new_orders, last_run)
    return Published(record_count, max_purchase_time or last_run)


def _write_increment(
    output: PartitionedTable, new_orders: DataFrame, last_run: datetime
) -> None:
    """Append `new_orders`, or overwrite their partitions if a failed run left a partial write."""
    output.recover()
    existing_orders = output.read()
    is_new = purchased_after(last_run)
    if existing_orders.filter(is_new).isEmpty() and not output.is_half_written():
        output.append(new_orders, clustered=True)
    else:
        history = existing_orders.filter(~is_new.eqNullSafe(True))
        output.replace_partitions(
            history.unionByName(new_orders), output.partitions_of(new_orders)
        )
