"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.scratch import ScratchFolder
from orderloom.sources.literals import literal_table
from orderloom.sources.schemas import SCHEMAS

Record = Mapping[str, Any]


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return literal_table(spark, rows, StructType.fromDDL(schema))


def make_raw_df(spark: SparkSession, table_name: str, *records: Record) -> DataFrame:
    """Create a DataFrame with a raw table's schema, filling omitted columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def write_raw(path: Path, table_name: str, records: Iterable[Record]) -> None:
    """Write records to a single Parquet file using a raw table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, list(records)), path)


def make_order(
    order_id: str | None, purchased_at: str | None = None, **columns: Any
) -> dict[str, Any]:
    """Build a raw order record. A date-only `purchased_at` defaults to noon."""
    if purchased_at and len(purchased_at) == len("yyyy-MM-dd"):
        purchased_at += " 12:00:00"
    return {
        "order_id": order_id,
        "customer_id": "c1",
        "order_status": "shipped",
        "order_purchase_timestamp": purchased_at,
        **columns,
    }


def update(
    day: int, order_id: str, purchased_at: str | None = None, **columns: Any
) -> dict[str, Any]:
    """Build a raw order update exported on `day` of January 2025, with `day` as its update ID."""
    metadata = {"update_id": day, "exported_at": datetime(2025, 1, day)}
    return {**metadata, **make_order(order_id, purchased_at, **columns)}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first and NaNs last, comparing floats to seven decimal places."""

    def sort_key(value: Any) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 7))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as a sorted list of tuples."""
    return _to_sorted_tuples(run_sql(data_dir, sql))


def parametrize_queries(*cases: tuple[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test with each `query` and the reference SQL for its `expected` result."""
    test_ids = [query.__name__ for query, _ in cases]
    return pytest.mark.parametrize(("query", "expected"), cases, ids=test_ids)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the SQL result's schema and rows, including duplicates."""
    expected = run_sql(data_dir, sql)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(
        _to_sorted_tuples(actual_df.toArrow()), _to_sorted_tuples(expected)
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match regardless of order, with a float tolerance of 1e-12."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def find_min_mean_distance(points: np.ndarray) -> float:
    """Find the minimum mean distance to points in the complex plane by iterative grid search."""
    center = points.mean()
    radius = np.abs(points - points.mean()).max()
    offsets = np.linspace(-1, 1, 21)
    for _ in range(30):
        grid = (center + radius * (offsets[:, None] + 1j * offsets)).ravel()
        mean_distances = np.abs(grid[:, None] - points).mean(axis=1)
        center = grid[mean_distances.argmin()]
        radius = radius / 2
    return mean_distances.min()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return the final adaptive (AQE) physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(directory: str | Path) -> set[str]:
    """Return relative Parquet file paths, skipping top-level entries starting with `_` or `.`."""
    relative_paths = (
        path.relative_to(directory) for path in Path(directory).rglob("*.parquet")
    )
    return {
        str(path) for path in relative_paths if not path.parts[0].startswith(("_", "."))
    }


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at(owner: object, function_name: str) -> Iterator[None]:
    """Simulate a job failure by patching a function to raise; fail if it is never called."""

    def raise_interrupted(*_args: object) -> None:
        raise InterruptedError(function_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, function_name, raise_interrupted)
        yield


@contextmanager
def saved_steps() -> Iterator[list[DataFrame]]:
    """Capture the intermediate DataFrames materialized through `ScratchFolder.save`."""
    saved_dfs, original_save = [], ScratchFolder.save

    def record_and_save(folder: ScratchFolder, df: DataFrame) -> DataFrame:
        saved_dfs.append(df)
        return original_save(folder, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ScratchFolder, "save", record_and_save)
        yield saved_dfs


def _to_arrow_table(table_name: str, records: Iterable[Record]) -> pa.Table:
    assert all(set(record) <= set(SCHEMAS[table_name].names) for record in records)
    return pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name]))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _same(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
