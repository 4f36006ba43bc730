"""Exact order statistics. Spark's `median` and `percentile` hold a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join
from orderloom.operators.running import running_totals
from orderloom.scratch import materialize


def exact_medians(
    df: DataFrame, key: str, columns: Sequence[str], bin_widths: Sequence[float]
) -> DataFrame:
    """Compute `median_<column>` per non-null `key`, averaging the middle two for even counts.

    Successively finer histograms, which benefit from map-side aggregation, narrow down the bins
    containing each group's median. Only the values in the final bins are sorted. Each entry in
    `bin_widths` costs one scan. Widths must be descending powers of two so that bins nest exactly.
    """
    values = _unpivot(df, [key], columns)
    candidates = values.withColumns(
        {"below": F.lit(0), "size": F.lit(None).cast("long")}
    )
    for width in bin_widths:
        bin_index = F.floor(F.col("value") / width)
        bins = materialize(_median_bins(candidates.withColumn("bin", bin_index), key))
        binned = values.withColumn("bin", bin_index)
        candidates = skew_aware_join(binned, bins, key, "measure", "bin", how="inner")

    counts = candidates.groupBy(key, "measure", "below", "size", "value").count()
    ranked = running_totals(counts, [key, "measure", "below"], ["value"], ["count"])
    median_exprs = [
        F.avg(F.when(F.col("measure") == index, F.col("value"))).alias(f"median_{name}")
        for index, name in enumerate(columns)
    ]
    middle_values = ranked.filter(
        _contains_median_rank(F.col("below") + F.col("running_count"))
    )
    return middle_values.groupBy(key).agg(*median_exprs)


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, list[float]]:
    """Return each column's exact discrete quantiles at i / `num_buckets`, starting from i = 1.

    The last cut point is the maximum. A column with no non-null values has no cut points.
    """
    counts = _unpivot(df, [], columns).groupBy("measure", "value").count()
    ranked = running_totals(counts, ["measure"], ["value"], ["count"])
    cut_exprs = [
        F.min(
            F.when(
                F.col("running_count") * num_buckets >= F.col("total_count") * bucket,
                F.col("value"),
            )
        )
        for bucket in range(1, num_buckets + 1)
    ]
    cuts_by_measure = dict(ranked.groupBy("measure").agg(F.array(*cut_exprs)).collect())
    return {name: cuts_by_measure.get(index, []) for index, name in enumerate(columns)}


def histogram_quantiles(
    histogram: DataFrame, keys: Sequence[str], value_column: str, **percentiles: int
) -> DataFrame:
    """Add a column per entry in `percentiles` with the group's discrete percentile of `value_column`.

    `histogram` has one row per `keys` and `value_column`, with its `count`. Each group is processed
    by a single task, so this suits values from a bounded range, such as whole days.
    """
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum("count").over(window.orderBy(value_column)),
            "_all": F.sum("count").over(window),
        }
    )
    quantile_exprs = {
        name: F.min(
            F.when(
                100 * F.col("_reached") >= percentile * F.col("_all"),
                F.col(value_column),
            )
        )
        for name, percentile in percentiles.items()
    }
    return cumulative.select(
        *histogram.columns,
        *[expr.over(window).alias(name) for name, expr in quantile_exprs.items()],
    )


def _unpivot(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` to one row per non-null value, with the column index as `measure`."""
    values = F.array(*[F.col(name).cast("double") for name in columns])
    return df.select(*keys, F.posexplode(values).alias("measure", "value")).dropna()


def _median_bins(candidates: DataFrame, key: str) -> DataFrame:
    """Return the bins containing a median rank, with the count `below` each and the group `size`."""
    parent_bin_window = Window.partitionBy(key, "measure", "below")
    preceding_count = F.sum("count").over(parent_bin_window.orderBy("bin")) - F.col(
        "count"
    )
    group_size = F.coalesce("size", F.sum("count").over(parent_bin_window))
    return (
        candidates.groupBy(key, "measure", "below", "size", "bin")
        .count()
        .withColumns({"below": F.col("below") + preceding_count, "size": group_size})
        .filter(_contains_median_rank(F.col("below") + F.col("count")))
        .drop("count")
    )


def _contains_median_rank(last_rank: Column) -> Column:
    """Check whether the `count` ranks ending at `last_rank` include a median rank of `size` values."""
    return (2 * last_rank >= F.col("size")) & (
        2 * (last_rank - F.col("count")) <= F.col("size")
    )
