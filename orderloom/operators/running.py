"""Running totals and run numbers over groups that are too large for one task.

A window function sends a whole group to one task. These operators instead range-partition the rows
evenly, so a large group spans many partitions. Each partition is windowed independently, then
offset by the group's totals from other partitions. Only a partition's first and last groups can
cross its boundaries, so the offsets are at most two rows per partition and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.scratch import materialize

_PARTITION_COLUMN = "_slice"
_GROUP_COLUMN = "_group"
_PARTITION_GROUP_KEYS = [_PARTITION_COLUMN, _GROUP_COLUMN]


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add `running_<column>` and `total_<column>` for each of `sum_columns`, which must be non-null.

    These are the group's cumulative sum through the current row and its overall sum. With no
    `keys`, the whole DataFrame is one group. Rows that tie on `order_by` stay in one task.
    """
    partitioned = _range_partition(df, keys, order_by)
    boundary_sums = (
        _boundary_group_rows(partitioned)
        .groupBy(*_PARTITION_GROUP_KEYS)
        .agg(*[F.sum(c).alias(c) for c in sum_columns])
    )
    group_window = Window.partitionBy(_GROUP_COLUMN).orderBy(_PARTITION_COLUMN)
    local_window = Window.partitionBy(*_PARTITION_GROUP_KEYS).orderBy(*order_by)

    offsets, totals = {}, {}
    for column in sum_columns:
        for prefix, frame_end in (
            ("running", Window.currentRow),
            ("total", Window.unboundedFollowing),
        ):
            offset_column = f"_{prefix}_{column}_outside"
            offsets[offset_column] = F.sum(column).over(
                _cumulative_window(group_window, frame_end)
            ) - F.col(column)
            local_sum = F.sum(column).over(_cumulative_window(local_window, frame_end))
            totals[f"{prefix}_{column}"] = local_sum + F.zeroifnull(offset_column)

    return (
        partitioned.join(
            F.broadcast(boundary_sums.withColumns(offsets).drop(*sum_columns)),
            _PARTITION_GROUP_KEYS,
            "left",
        )
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def number_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add `run_no`, which starts at 1 in each group and increments when `value_column` changes.

    `value_column` must not contain nulls, and `order_by` must be unique within a group.
    """

    def add_local_run_numbers(partitioned_df: DataFrame) -> DataFrame:
        local_window = Window.partitionBy(*_PARTITION_GROUP_KEYS).orderBy(*order_by)
        starts_run = ~F.col(value_column).eqNullSafe(
            F.lag(value_column).over(local_window)
        )
        return partitioned_df.withColumn("run_no", starts_run.cast("int")).withColumn(
            "run_no", F.sum("run_no").over(_cumulative_window(local_window))
        )

    partitioned = _range_partition(df, keys, order_by)
    sort_key = F.struct(*order_by)
    boundary_runs = (
        add_local_run_numbers(_boundary_group_rows(partitioned))
        .groupBy(*_PARTITION_GROUP_KEYS)
        .agg(
            F.min_by(value_column, sort_key).alias("first_value"),
            F.max_by(value_column, sort_key).alias("last_value"),
            F.max("run_no").alias("runs"),
        )
    )
    group_window = Window.partitionBy(_GROUP_COLUMN).orderBy(_PARTITION_COLUMN)
    continues_run = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(group_window)
    )
    offsets = boundary_runs.withColumn(
        "new_runs", F.col("runs") - continues_run.cast("int")
    ).select(
        *_PARTITION_GROUP_KEYS,
        (
            F.sum("new_runs").over(_cumulative_window(group_window)) - F.col("runs")
        ).alias("_earlier"),
    )
    return (
        add_local_run_numbers(partitioned)
        .join(F.broadcast(offsets), _PARTITION_GROUP_KEYS, "left")
        .select(
            *df.columns, (F.col("run_no") + F.zeroifnull("_earlier")).alias("run_no")
        )
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Tag rows with a range partition ID, materialized because Spark resamples bounds on each sort."""
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        _PARTITION_COLUMN, F.spark_partition_id()
    )
    return materialize(partitioned).withColumn(
        _GROUP_COLUMN, F.struct(*keys or [F.lit(0)])
    )


def _boundary_group_rows(partitioned: DataFrame) -> DataFrame:
    """Return the rows in the first and last group of each partition."""
    bounds = partitioned.groupBy(_PARTITION_COLUMN).agg(
        F.array(F.min(_GROUP_COLUMN), F.max(_GROUP_COLUMN)).alias("ends")
    )
    boundary_groups = bounds.select(
        _PARTITION_COLUMN, F.explode("ends").alias(_GROUP_COLUMN)
    )
    return partitioned.join(
        F.broadcast(boundary_groups), _PARTITION_GROUP_KEYS, "left_semi"
    )


def _cumulative_window(
    window: WindowSpec, frame_end: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
