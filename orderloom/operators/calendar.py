"""Daily time series operators. With only one row per day, unpartitioned windows are safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def cumulative_day_window(date_col: str) -> WindowSpec:
    """Return a window over the current day and all preceding days."""
    return Window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def fill_missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Fill gaps between the first and last date, using zero for numeric columns, otherwise null."""
    gap_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), F.col(date_col)
    )
    fill_values = {
        field.name: 0 if isinstance(field.dataType, NumericType) else None
        for field in daily.drop(date_col).schema
    }
    exploded = daily.withColumn("_until", gap_end).select(
        F.posexplode(F.sequence(F.unix_date(date_col), F.unix_date("_until"))).alias(
            "_offset", "_day"
        ),
        *fill_values,
    )
    return exploded.select(
        F.date_from_unix_date("_day").alias(date_col),
        *[
            F.when(F.col("_offset") == 0, F.col(name)).otherwise(fill_value).alias(name)
            for name, fill_value in fill_values.items()
        ],
    )
