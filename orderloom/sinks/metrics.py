"""JSON metrics written by each run of the batch job."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from orderloom import files
from orderloom.sources.schemas import DOUBLE, LONG, TEXT, schema_of

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

METRICS_SCHEMA = schema_of(
    run_id=TEXT,
    input_path=TEXT,
    output_path=TEXT,
    job_run_at=TEXT,
    duration_seconds=DOUBLE,
    total_records=LONG,
    output_records=LONG,
    status=TEXT,
)


@dataclass
class RunMetrics:
    """A run's status and its input (`total_records`) and output (`output_records`) row counts."""

    run_id: str
    input_path: str
    output_path: str
    job_run_at: str | None = None
    duration_seconds: float | None = None
    total_records: int | None = None
    output_records: int | None = None
    status: str = RUNNING
    warning: str | None = None


@contextmanager
def recorded(
    spark: SparkSession, path: str, metrics: RunMetrics
) -> Iterator[RunMetrics]:
    """Write `metrics` with the duration and final status when the block exits.

    A RUNNING status is written on entry, so a killed run does not leave a stale SUCCESS from the
    previous run.
    """
    start_time = time.monotonic()
    metrics.job_run_at = datetime.now().isoformat()
    files.write_json(spark, path, asdict(metrics))
    status = FAILED
    try:
        yield metrics
        status = SUCCESS
    finally:
        metrics.status = status
        metrics.duration_seconds = round(time.monotonic() - start_time, 2)
        files.write_json(spark, path, asdict(metrics))
