"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path parts with forward slashes, leaving a URI scheme intact."""
    return "/".join([str(folder).rstrip("/"), *parts])


def as_list(paths: str | Sequence[str]) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = _get_hadoop_class(spark, "Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist.

    Names that Spark treats as hidden (starting with `_` or `.`) are skipped.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the total size of a file or directory tree, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small state file as text, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = _disable_checksums(file_system).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file, or return an empty dict if it does not exist."""
    text = read_text(spark, path)
    return {} if text is None else json.loads(text)


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON file atomically, so that readers never see partial content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = _disable_checksums(file_system).create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_class = _get_hadoop_class(spark, "FileContext")
    context_class.getFileContext(file_system.getUri(), file_system.getConf()).rename(
        temp_path, hadoop_path, options
    )


def _disable_checksums(file_system: Any) -> Any:
    """Use the raw file system locally, as checksum sidecars would block manual state file edits."""
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
