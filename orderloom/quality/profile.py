"""Data profiling for raw tables: row counts, missing values, distributions and hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import column_named, has_text
from orderloom.operators.joins import union_all
from orderloom.operators.ranking import top_per_group
from orderloom.scratch import materialize
from orderloom.sources.literals import literal_table
from orderloom.sources.tables import Tables

# 2**14 HyperLogLog registers give a standard error of 0.8% with a sketch of at most 16 kB.
SKETCH_BITS = 14
# Counters in the frequent-items sketch; 4,000 keeps the count error below 0.1% of the rows.
TRACKED_KEYS = 4_000


class Distribution(NamedTuple):
    """A raw column to profile and the number of most frequent values to report."""

    table: str
    column: str
    places: int


DISTRIBUTIONS = (
    Distribution("shop_orders", "order_status", 20),
    Distribution("order_payments", "payment_type", 20),
    Distribution("order_reviews", "review_score", 20),
    Distribution("shop_customers", "customer_state", 5),
    Distribution("geolocation", "geolocation_state", 10),
    Distribution("products", "product_category_name", 5),
    Distribution("sellers", "seller_state", 5),
)

JOIN_KEYS = (
    ("geolocation", "geolocation_zip_code_prefix"),
    ("shop_customers", "customer_zip_code_prefix"),
    ("order_items", "seller_id"),
    ("order_items", "product_id"),
)


def row_counts(tables: Tables) -> DataFrame:
    """Return each table's row count in one DataFrame, so a single action computes them all."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def missing_values(tables: Tables) -> DataFrame:
    """Count null or empty values and space-only values per column, along with the table size."""
    counts = union_all(
        _aggregate_per_column(name, df, _missing_value_aggregates)
        for name, df in tables.items()
    )
    return counts.withColumn("null_pct", _null_pct())


def column_cardinality(tables: Tables) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def build_aggregates(_rows: DataFrame, value: Column, _kind: str) -> list[Column]:
        # Hash the value first because the HLL sketch supports few types and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return [
            F.count(value).alias("non_null_rows"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        ]

    return union_all(
        _aggregate_per_column(name, df, build_aggregates) for name, df in tables.items()
    )


def value_ranges(tables: Tables) -> DataFrame:
    """Return each column's position, type, null count and numeric or timestamp min and max."""
    type_names = {"bigint": "integer", "double": "double", "timestamp_ntz": "timestamp"}

    def build_aggregates(_rows: DataFrame, value: Column, kind: str) -> list[Column]:
        number = (value if kind in ("bigint", "double") else F.lit(None)).cast("double")
        timestamp = (value if kind == "timestamp_ntz" else F.lit(None)).cast(
            "timestamp_ntz"
        )
        finite_number = F.when(F.abs(number) < math.inf, number)
        return [
            F.lit(type_names.get(kind, "string")).alias("read_type"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(finite_number).alias("min_number"),
            F.max(finite_number).alias("max_number"),
            F.min(timestamp).alias("min_time"),
            F.max(timestamp).alias("max_time"),
        ]

    def profile_table(name: str, rows: DataFrame) -> DataFrame:
        stats = _aggregate_per_column(name, rows, build_aggregates)
        position = F.array_position(F.lit(rows.columns), F.col("column_name")).cast(
            "int"
        )
        columns = stats.columns
        return stats.select(*columns[:2], position.alias("column_no"), *columns[2:])

    return union_all(profile_table(name, df) for name, df in tables.items())


def distributions(
    tables: Tables, reports: Sequence[Distribution] = DISTRIBUTIONS
) -> DataFrame:
    """Return each column's most frequent raw values, including null. Ties are broken by label."""
    labels = union_all(
        tables[report.table].select(
            F.lit(report.column).alias("report"),
            F.col(report.column).cast("string").alias("label"),
        )
        for report in reports
    )
    counts = labels.groupBy("report", "label").agg(F.count("*").alias("row_count"))
    return _most_frequent_values(counts, reports)


def missing_values_and_distributions(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Compute both reports in a single scan of each table, for inputs that are expensive to parse.

    Missing values are counted per value of the table's distribution column, then summed.
    """
    labels = {
        report.table: F.col(report.column).cast("string") for report in DISTRIBUTIONS
    }
    partial_counts = materialize(
        union_all(
            _aggregate_per_column(
                name, df, _missing_value_aggregates, label=labels.get(name, F.lit(""))
            )
            for name, df in tables.items()
        )
    )
    is_reported = F.concat_ws(".", "table_name", "column_name").isin(
        [f"{report.table}.{report.column}" for report in DISTRIBUTIONS]
    )
    counts = partial_counts.filter(is_reported).withColumnRenamed(
        "column_name", "report"
    )

    # Empty tables produce no groups, so add zero counts to keep their columns in the report.
    zero_counts = [
        (name, "", column, 0, len(df.columns), 0, 0)
        for name, df in tables.items()
        for column in df.columns
    ]
    totals = (
        partial_counts.union(
            literal_table(
                partial_counts.sparkSession, zero_counts, partial_counts.schema
            )
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("column_count").alias("column_count"),
            F.sum("null_count").alias("null_count"),
            F.sum("blank_count").alias("blank_count"),
        )
    )
    return totals.withColumn("null_pct", _null_pct()), _most_frequent_values(
        counts, DISTRIBUTIONS
    )


def approx_frequent_keys(
    tables: Tables, keys: Iterable[tuple[str, str]] = JOIN_KEYS, min_share: float = 0.01
) -> DataFrame:
    """Find values in at least `min_share` of a column's non-null rows, without shuffling by key.

    Counts are estimated with a sketch. To avoid false negatives, values slightly below the
    threshold may also be reported.
    """
    share_threshold = 0.75 * min_share
    top_k = int(1 / share_threshold) + 1
    sketches = union_all(
        tables[table]
        .select(F.col(column).cast("string").alias("key_value"))
        .dropna()
        .select(
            F.lit(column).alias("column_name"),
            F.expr(f"approx_top_k(key_value, {top_k}, {TRACKED_KEYS})").alias("top"),
            F.count("*").alias("total_rows"),
        )
        for table, column in keys
    )
    return sketches.select(
        "column_name", F.inline("top").alias("key_value", "rows_estimate"), "total_rows"
    ).filter(F.col("rows_estimate") >= share_threshold * F.col("total_rows"))


def _aggregate_per_column(
    table_name: str,
    rows: DataFrame,
    build_aggregates: Callable[[DataFrame, Column, str], list[Column]],
    **group_columns: Column,
) -> DataFrame:
    """Compute one row of aggregates per column and `group_columns` value in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            *build_aggregates(rows, column_named(name), dtype),
        )
        for name, dtype in rows.dtypes
    ]
    summary = (
        rows.withColumns(group_columns)
        .groupBy(*group_columns)
        .agg(F.array(*column_stats).alias("columns"))
    )
    return summary.select(
        F.lit(table_name).alias("table_name"), *group_columns, F.inline("columns")
    )


def _missing_value_aggregates(
    rows: DataFrame, value: Column, kind: str
) -> list[Column]:
    is_missing = value.isNull()
    is_blank = F.lit(False)
    if kind == "string":
        is_missing = is_missing | (value == "")
        is_blank = ~is_missing & ~has_text(value)
    return [
        F.count("*").alias("row_count"),
        F.lit(len(rows.columns)).alias("column_count"),
        F.count_if(is_missing).alias("null_count"),
        F.count_if(is_blank).alias("blank_count"),
    ]


def _null_pct() -> Column:
    return F.try_divide(100.0 * F.col("null_count"), "row_count")


def _most_frequent_values(
    counts: DataFrame, reports: Sequence[Distribution]
) -> DataFrame:
    max_rank = F.coalesce(
        *[F.when(F.col("report") == r.column, r.places) for r in reports]
    )
    sort_order = [F.desc("row_count"), F.asc_nulls_last("label")]
    return (
        top_per_group(
            counts, ["report"], sort_order, max(report.places for report in reports)
        )
        .filter(F.col("place") <= max_rank)
        .select("report", "place", "label", "row_count")
    )
