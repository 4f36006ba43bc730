"""Exploration job: profile the raw inputs in the landing folder before cleaning."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.quality import profile
from orderloom.sinks.tables import overwrite_tables
from orderloom.sources.landing import DEFAULT_LAYOUT, InputLayout, LandingFolder
from orderloom.sources.tables import Tables


class Exploration(NamedTuple):
    """Stored reports: row and null counts per column, and the most frequent values of key columns."""

    column_profile: DataFrame
    distributions: DataFrame


def run_exploration(
    spark: SparkSession,
    input_dir: str,
    reports_dir: str,
    layout: InputLayout = DEFAULT_LAYOUT,
) -> Exploration:
    """Profile the nine CSV inputs in `input_dir` and write the reports to `reports_dir`.

    All columns, including undeclared ones, are read as strings, so only empty fields count as null.
    """
    return explore(
        LandingFolder(spark, input_dir, layout).read(typed=False), reports_dir
    )


def explore(tables: Tables, reports_dir: str) -> Exploration:
    """Profile inputs that are already loaded."""
    reports = Exploration(*profile.missing_values_and_distributions(tables))
    return Exploration(**overwrite_tables(reports._asdict(), reports_dir))
