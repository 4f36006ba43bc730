"""Scratch storage for intermediate results, on shared storage so they survive executor loss.

A scratch folder only ever deletes the uniquely named directory that it created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from orderloom import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")

# Folders created by `materialize` during the innermost active `self_contained` call.
_intermediate_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "interim", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A uniquely named temporary folder, deleted on exit when used as a context manager."""

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = files.join(parent or shared_folder(spark), self.name)
        self._spark = spark
        self._file_system, self._location = files.resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, with truncated lineage and size statistics."""
        path = files.join(self.path, uuid.uuid4().hex)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def session_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create a scratch folder for lazily read results, deleted when the application exits."""
    folder = ScratchFolder(spark, prefix)
    folder.remove_at_exit()
    return folder


def session_path(spark: SparkSession, name: str) -> str:
    """Return a unique path for temporary output, deleted when the application exits."""
    return files.join(session_folder(spark, "output").path, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage so it can be reused without being recomputed.

    This also gives Spark size statistics. A small result is broadcast in a join before the other
    side starts to shuffle; a larger one is joined like any other table.
    """
    folder = session_folder(df.sparkSession, "rows")
    if (tracked_folders := _intermediate_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.save(df)


def self_contained(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate `job` to materialize its result, then delete its materialized intermediates."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        tracked_folders: list[ScratchFolder] = []
        token = _intermediate_folders.set(tracked_folders)
        try:
            try:
                result_df = job(*args, **kwargs)
            finally:
                _intermediate_folders.reset(token)
            return materialize(result_df)
        finally:
            for folder in tracked_folders:
                folder.remove()

    return wrapper
