"""The batch job's high watermark: the latest purchase timestamp it has published.

The watermark uses event time, never wall-clock time, so reruns and backfills behave the same
regardless of when they run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from orderloom import files


def load_watermark(spark: SparkSession, path: str) -> datetime | None:
    """Return the watermark, or None if there is no file or no timestamped row was published."""
    watermark = files.read_json(spark, path).get("last_run")
    return datetime.fromisoformat(watermark) if watermark else None


def save_watermark(spark: SparkSession, path: str, watermark: datetime | None) -> None:
    """Save the watermark for the next run."""
    files.write_json(spark, path, {"last_run": watermark and watermark.isoformat(" ")})
