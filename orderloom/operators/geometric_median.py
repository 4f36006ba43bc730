"""Per-group geometric median (the point of minimum mean distance), to a guaranteed tolerance.

Weiszfeld's algorithm needs dozens of iterations, too many to scan the data for each one. Instead,
each pass aggregates every group into a bounded set of weighted grid cells, fine near its current
center and coarse far away, and iterates on those. Replacing points with their centroid never
increases their total distance to any location, so the cells also give a lower bound on the true
optimum. A group has converged once its mean distance is within the tolerance of that bound, which
usually takes two passes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join, union_all
from orderloom.scratch import materialize, self_contained

# Distances below this many degrees (about a centimetre) are negligible.
_EPSILON = 1e-7
# Maximum cell width in each successive pass, as a fraction of the cell's distance from the center.
_CELL_WIDTHS = (1 / 4, 1 / 8, 1 / 32, 1 / 128, 1 / 512)


@self_contained
def geometric_medians(
    points: DataFrame, key: str, tolerance: float = 0.008
) -> DataFrame:
    """Compute the geometric median of `lat` and `lng` for each `key`.

    Returns the key, `points`, `center_lat`, `center_lng` and `mean_distance`. Distances are
    Euclidean, in degrees. `mean_distance` is exact for the returned center and exceeds the
    optimum by a relative error of at most `tolerance`.
    """
    pending = points.groupBy(key).agg(
        F.avg("lat").alias("center_lat"), F.avg("lng").alias("center_lng")
    )
    pending = materialize(pending)
    has_converged = (
        F.col("mean_distance") <= (1 + tolerance) * F.col("next.bound") + _EPSILON
    )
    converged = []
    while not converged or not pending.isEmpty():
        cell_width = _CELL_WIDTHS[min(len(converged), len(_CELL_WIDTHS) - 1)]
        estimates = materialize(
            _aggregate_grid_cells(
                skew_aware_join(points, pending, key, how="inner"), key, cell_width
            )
            .withColumn("next", _weiszfeld(precision=tolerance / 4)(F.col("cells")))
            .drop("cells")
        )
        converged.append(estimates.filter(has_converged))
        pending = estimates.filter(~has_converged).select(
            key,
            (F.col("center_lat") + F.col("next.north")).alias("center_lat"),
            (F.col("center_lng") + F.col("next.east")).alias("center_lng"),
        )
    return union_all(converged).select(
        key, "points", "center_lat", "center_lng", "mean_distance"
    )


def _aggregate_grid_cells(points: DataFrame, key: str, cell_width: float) -> DataFrame:
    """Return each group's exact mean distance and weighted grid cells, relative to its center."""
    group_cols = [key, "center_lat", "center_lng"]
    offsets = points.withColumns(
        {
            "north": F.col("lat") - F.col("center_lat"),
            "east": F.col("lng") - F.col("center_lng"),
        }
    ).withColumn("distance", F.sqrt(F.pow("north", 2) + F.pow("east", 2)))
    side_length = (
        F.pow(2.0, F.floor(F.log2(F.greatest("distance", F.lit(_EPSILON)))))
        * cell_width
    )
    cells = (
        offsets.withColumn("side", side_length)
        .groupBy(
            *group_cols,
            "side",
            *[F.floor(F.col(axis) / F.col("side")) for axis in ("north", "east")],
        )
        .agg(
            F.avg("north").alias("north"),
            F.avg("east").alias("east"),
            F.count("*").alias("weight"),
            F.sum("distance").alias("distance"),
        )
    )
    return cells.groupBy(*group_cols).agg(
        F.sum("weight").alias("points"),
        (F.sum("distance") / F.sum("weight")).alias("mean_distance"),
        F.collect_list(F.struct("north", "east", "weight")).alias("cells"),
    )


def _weiszfeld(
    precision: float, max_iterations: int = 2_000
) -> Callable[[Column], Column]:
    """Build a UDF that returns the cells' geometric median and a lower bound on mean distance."""

    @F.arrow_udf("north double, east double, bound double")
    def solve(cells: pa.Array) -> pa.Array:
        north, east, weights = (field.to_numpy() for field in cells.flatten().flatten())
        group_sizes = cells.value_lengths().to_numpy()
        coords = north + 1j * east
        centers = np.zeros(len(group_sizes), complex)
        lower_bounds = np.zeros(len(group_sizes))
        active = np.arange(len(group_sizes))
        for _ in range(max_iterations):
            if not active.size:
                break
            offsets = np.cumsum(group_sizes) - group_sizes
            normalized_weights = weights / np.repeat(
                np.add.reduceat(weights, offsets), group_sizes
            )
            distances = np.abs(coords - np.repeat(centers[active], group_sizes))
            cost = np.add.reduceat(normalized_weights * distances, offsets)
            # Clamp the distances so that a center coinciding with a cell does not get stuck there.
            distances = np.maximum(
                distances,
                np.repeat(cost * precision, group_sizes) + _EPSILON * precision,
            )
            step_weights = normalized_weights / distances
            centers[active] = np.add.reduceat(
                step_weights * coords, offsets
            ) / np.add.reduceat(step_weights, offsets)
            # The weighted displacements sum to zero at the new center. Scaled to at most unit
            # length, they form a feasible dual solution, whose value is a lower bound on the cost.
            new_distances = np.abs(coords - np.repeat(centers[active], group_sizes))
            dual_scale = np.maximum(
                np.maximum.reduceat(new_distances / distances, offsets), 1.0
            )
            dual_value = (
                np.add.reduceat(step_weights * new_distances**2, offsets) / dual_scale
            )
            lower_bounds[active] = np.maximum(lower_bounds[active], dual_value)

            unconverged = (
                cost > (1 + precision) * lower_bounds[active] + _EPSILON * precision
            )
            cell_mask = np.repeat(unconverged, group_sizes)
            active = active[unconverged]
            group_sizes = group_sizes[unconverged]
            coords = coords[cell_mask]
            weights = weights[cell_mask]
        return pa.StructArray.from_arrays(
            [centers.real, centers.imag, lower_bounds], ["north", "east", "bound"]
        )

    return solve
