"""Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_THREADS = 32


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    The first failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def for_each(
    spark: SparkSession, names: Collection[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Run `action` concurrently for each name and return the results by name."""
    return dict(
        zip(names, run_concurrently(spark, *[partial(action, name) for name in names]))
    )


def for_each_table(
    tables: Mapping[str, DataFrame], action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Run `action(name, df)` concurrently for each table and return the results by name."""
    if not (tables := dict(tables)):
        return {}
    spark = next(iter(tables.values())).sparkSession
    return for_each(spark, tables, lambda name: action(name, tables[name]))
