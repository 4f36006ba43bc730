"""Daily pipeline: validate and profile inputs, build the master table, publish, verify, summarize."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from contextlib import ExitStack
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.cleaning.master import MASTER_SCHEMA
from orderloom.cleaning.orders import MONTH_COLUMNS
from orderloom.errors import MissingInputError
from orderloom.plans.etl import MASTER_FOLDER, store_master
from orderloom.plans.exploration import explore
from orderloom.plans.publish import run_publish
from orderloom.quality.runs import require_passed_file
from orderloom.sinks.metrics import FAILED, SUCCESS
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sources.landing import DEFAULT_LAYOUT, InputLayout, LandingFolder
from orderloom.sources.literals import literal_table
from orderloom.sources.schemas import DOUBLE, INTEGER, LONG, TEXT, schema_of
from orderloom.sources.tables import Tables

METRICS_FILE = "job_metrics.json"
TASK_LOG_SCHEMA = schema_of(
    task_no=INTEGER, task=TEXT, status=TEXT, records=LONG, duration_seconds=DOUBLE
)

log = logging.getLogger(__name__)


class TaskResult(NamedTuple):
    """A task log entry. `records` is the count the task returned, or None if it failed."""

    task_no: int
    task: str
    status: str
    records: int | None
    duration_seconds: float


def run_daily(
    spark: SparkSession,
    base_dir: str,
    run_date: date,
    resume: bool = False,
    max_files: int | None = None,
    layout: InputLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run the six tasks in order on the CSV inputs in `<base_dir>/data` and return the task log.

    A task failure is logged and propagated, so downstream tasks do not run. Every task is safe to
    rerun. With `resume`, tasks that already succeeded for `run_date` are skipped.
    """
    return _DailyRun(spark, base_dir, run_date, max_files, layout).run(resume)


def read_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the metrics of the latest publish attempt for each date, in the `job_runs` schema."""
    reports_dir = files.join(base_dir, "reports")
    if not files.exists(spark, reports_dir):
        raise MissingInputError(f"No daily run has left reports in {base_dir}")
    raw_metrics = spark.read.text(
        reports_dir,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=METRICS_FILE,
    )
    run_date = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).try_cast(
        "date"
    )
    return raw_metrics.select(
        F.unix_date(run_date).cast("long").alias("run_id"),
        run_date.alias("run_date"),
        F.lit(1).alias("attempt"),
        F.col("value").alias("metrics_json"),
    )


class _DailyRun:
    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        run_date: date,
        max_files: int | None,
        layout: InputLayout,
    ) -> None:
        self.spark = spark
        self.run_date = run_date
        self.run_id = run_date.isoformat()
        self.max_files = max_files
        self.landing = LandingFolder(spark, files.join(base_dir, "data"), layout)
        self.output_dir = files.join(base_dir, "output")
        self.published_path = files.join(self.output_dir, "batch_output")
        self.checkpoint_path = files.join(base_dir, "checkpoints", "last_run.json")
        self.reports_dir = files.join(base_dir, "reports", self.run_id)
        self.metrics_path = files.join(self.reports_dir, METRICS_FILE)
        self.task_log_path = files.join(self.reports_dir, "tasks.json")

    def run(self, resume: bool) -> DataFrame:
        previous_log = (
            files.read_json(self.spark, self.task_log_path).get("tasks", [])
            if resume
            else []
        )
        results = [
            TaskResult(**entry) for entry in previous_log if entry["status"] == SUCCESS
        ]
        with ExitStack() as stack:
            # Parse the CSV files lazily and at most once, shared by the two tasks that read them.
            load_inputs = cache(lambda: stack.enter_context(self.landing.loaded()))
            tasks = {
                "check_inputs": self.check_inputs,
                "explore": lambda: self.explore(load_inputs()),
                "build_master": lambda: self.build_master(load_inputs()),
                "publish": self.publish,
                "check_results": self.check_results,
                "summarize": self.summarize,
            }
            for name in list(tasks)[len(results) :]:
                self._run_task(name, tasks[name], results)
        return literal_table(self.spark, results, TASK_LOG_SCHEMA)

    def check_inputs(self) -> int:
        names = self.landing.require_inputs()
        for name in names:
            log.info("Found %s (%.1f MB)", name, self.landing.size_mb(name))
        return len(names)

    def explore(self, raw_tables: Tables) -> int:
        profile = explore(raw_tables, self.reports_dir).column_profile
        row_counts = profile.select("table_name", "row_count").distinct()
        return row_counts.agg(F.sum("row_count")).first()[0]

    def build_master(self, raw_tables: Tables) -> int:
        return store_master(
            self.spark, raw_tables, self.output_dir, self.max_files
        ).master.count()

    def publish(self) -> int:
        run_publish(
            self.spark,
            files.join(self.output_dir, MASTER_FOLDER),
            self.published_path,
            self.checkpoint_path,
            self.metrics_path,
            self.run_id,
            self.max_files,
            self.run_date,
        )
        output = PartitionedTable(
            self.spark, self.published_path, MASTER_SCHEMA, MONTH_COLUMNS
        )
        return output.read().count()

    def check_results(self) -> int:
        return require_passed_file(
            self.spark, self.metrics_path, self.run_id
        ).total_records

    def summarize(self) -> int:
        metrics = files.read_json(self.spark, self.metrics_path)
        summary = {
            "date": self.run_id,
            "records": metrics["total_records"],
            "duration_seconds": metrics["duration_seconds"],
            "output_path": metrics["output_path"],
            "warning": metrics.get("warning"),
        }
        files.write_json(
            self.spark, files.join(self.reports_dir, "summary.json"), summary
        )
        log.info("Daily run complete: %s", summary)
        return summary["records"]

    def _run_task(
        self, name: str, task: Callable[[], int], results: list[TaskResult]
    ) -> None:
        """Run a task, append its outcome to `results` and write the task log."""
        start_time = time.monotonic()
        status = FAILED
        record_count = None
        try:
            record_count = task()
            status = SUCCESS
        finally:
            duration_seconds = round(time.monotonic() - start_time, 3)
            results.append(
                TaskResult(
                    len(results) + 1, name, status, record_count, duration_seconds
                )
            )
            log.info("%s", results[-1])
            task_log = {"tasks": [result._asdict() for result in results]}
            files.write_json(self.spark, self.task_log_path, task_log)
