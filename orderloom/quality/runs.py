"""Validation and summaries of batch runs based on their recorded metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.errors import MetricsGateError
from orderloom.functions.strict_json import parse_object
from orderloom.sinks.metrics import METRICS_SCHEMA, SUCCESS, RunMetrics


def evaluate_metrics_gate(job_runs: DataFrame) -> DataFrame:
    """Classify each attempt's metrics as 'missing', 'unreadable', 'failed' or 'passed'.

    Only passed attempts have metric values. `is_stale` flags those not written on the run date.
    """
    matches_run_date = F.col("metrics.job_run_at").startswith(
        F.col("run_date").cast("string")
    )
    return _with_verdict(job_runs).select(
        "run_id",
        "run_date",
        "verdict",
        "metrics.total_records",
        "metrics.duration_seconds",
        F.when(F.col("verdict") == "passed", ~matches_run_date.eqNullSafe(True)).alias(
            "is_stale"
        ),
    )


def daily_summaries(job_runs: DataFrame) -> DataFrame:
    """Return each day's attempt count and the metrics of its latest attempt, if it succeeded."""
    daily_runs = job_runs.groupBy("run_date").agg(
        F.count("*").alias("attempts"),
        F.max_by("metrics_json", F.struct("attempt", "run_id")).alias("metrics_json"),
    )
    return _with_verdict(daily_runs).select(
        "run_date",
        "attempts",
        (F.col("verdict") == "passed").alias("completed"),
        "metrics.total_records",
        "metrics.duration_seconds",
        "metrics.output_path",
    )


def require_passed_attempt(job_runs: DataFrame, run_id: int) -> RunMetrics:
    """Return a recorded attempt's metrics, or raise `MetricsGateError` if it did not pass."""
    return _require_passed(
        _with_verdict(job_runs.filter(F.col("run_id") == run_id)).first(), run_id
    )


def require_passed_file(
    spark: SparkSession, path: str, run_id: str | None = None
) -> RunMetrics:
    """Read the metrics at `path`, raising unless they pass the gate and match `run_id` if given."""
    metrics_json = (
        F.lit(files.read_text(spark, path)).cast("string").alias("metrics_json")
    )
    metrics = _require_passed(
        _with_verdict(spark.range(0, 1, 1, 1).select(metrics_json)).first(), path
    )
    if run_id is not None and metrics.run_id != run_id:
        raise MetricsGateError(
            f"{path} is from run {metrics.run_id}, not from run {run_id}"
        )
    return metrics


def _with_verdict(runs: DataFrame) -> DataFrame:
    """Parse `metrics_json` and add `verdict` and `metrics`, which is null unless the run passed."""
    succeeded = F.col("metrics.status") == SUCCESS
    verdict = (
        F.when(F.isnull("metrics_json"), "missing")
        .when(F.isnull("metrics"), "unreadable")
        .when(succeeded, "passed")
        .otherwise("failed")
    )
    parsed_runs = runs.withColumn(
        "metrics", parse_object(F.col("metrics_json"), METRICS_SCHEMA)
    )
    return parsed_runs.withColumns(
        {"verdict": verdict, "metrics": F.when(succeeded, F.col("metrics"))}
    )


def _require_passed(gate_result: Row | None, source: object) -> RunMetrics:
    verdict = gate_result.verdict if gate_result else "missing"
    if verdict != "passed":
        raise MetricsGateError(f"The metrics of {source} do not pass: {verdict}")
    return RunMetrics(**gate_result.metrics.asDict())
