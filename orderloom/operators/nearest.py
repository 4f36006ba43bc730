"""Exact nearest-neighbour and radius search without a cross join of points and sites.

Sites are aggregated into a hierarchical grid, which all points traverse from coarse to fine with
one join per level. A cell entirely inside the radius is counted immediately. A cell is pruned once
it can neither contain the nearest site nor cross the radius boundary. Only the few remaining cells
are expanded, so dense regions cost little more than sparse ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.distance import KM_PER_DEGREE, great_circle_km
from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import materialize

# Cells at level n are 2**n microdegrees wide. The first level is a single cell covering the globe,
# and each cell contains 8 x 8 cells of the next level.
_GRID_LEVELS = range(30, -1, -3)
_MAX_CHILDREN_PER_CELL = 64
_ROUNDING_MARGIN_KM = 1e-6


def nearest_sites(
    points: DataFrame, key: str, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Add `nearest_site`, `nearest_km` and `weight_within` (total site weight within `radius_km`).

    `points` must have a unique `key`, `lat` and `lng`; `sites` must have `site`, `lat`, `lng` and
    an integer `weight`. Ties go to the lowest `site`. If there are no sites, `weight_within` is
    zero and the other two columns are null.
    """
    locations = materialize(
        sites.groupBy("lat", "lng").agg(
            F.min("site").alias("site"), F.sum("weight").alias("weight")
        )
    )
    # Points are small but expensive to process, so keep Spark from coalescing them into few tasks.
    # Materialize first, because Spark skips repartitioning rows just grouped by the same key.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = materialize(points).repartition(num_partitions, key)
    candidates = repartitioned.withColumns(
        {
            "part": _cell_id(_GRID_LEVELS[0]),
            "crosses_radius": F.lit(True),
            "weight_within": F.lit(0),
        }
    )
    levels = _select_grid_levels(locations)
    for parent_level, child_level in zip(levels, levels[1:]):
        candidates = _expand_candidates(
            candidates,
            key,
            _cells_as_children(locations, parent_level, child_level),
            radius_km,
        )
    site_candidates = _expand_candidates(
        candidates, key, _sites_as_children(locations, levels[-1]), radius_km
    )
    return site_candidates.groupBy(points.columns).agg(
        F.min("part").alias("nearest_site"),
        F.min("km").alias("nearest_km"),
        F.max("weight_within").alias("weight_within"),
    )


def _cell_id(grid: int) -> Column:
    row = F.shiftright(F.floor((F.col("lat") + 90) * 1e6), grid)
    column = F.shiftright(F.floor((F.col("lng") + 180) * 1e6), grid)
    return F.shiftleft(row, _GRID_LEVELS[0]) + column


def _select_grid_levels(locations: DataFrame) -> list[int]:
    """Select the fewest grid levels, coarsest first, such that no cell has over 64 children."""
    cells = locations.select(
        F.posexplode(F.array(*map(_cell_id, _GRID_LEVELS))).alias("level", "cell")
    )
    level_stats = (
        cells.groupBy("level", "cell")
        .count()
        .groupBy("level")
        .agg(F.count("*").alias("cells"), F.max("count").alias("fullest"))
        .collect()
    )
    overfull_levels = [
        row.level for row in level_stats if row.fullest > _MAX_CHILDREN_PER_CELL
    ]
    if not overfull_levels:
        return [_GRID_LEVELS[0]]
    last_idx = min(max(overfull_levels) + 1, len(_GRID_LEVELS) - 1)
    first_idx = min(
        last_idx,
        max(row.level for row in level_stats if row.cells <= _MAX_CHILDREN_PER_CELL),
    )
    return [_GRID_LEVELS[0], *_GRID_LEVELS[first_idx : last_idx + 1]]


def _cells_as_children(
    locations: DataFrame, parent_level: int, child_level: int
) -> DataFrame:
    """Return each child cell with its parent and its sites' center, bounding radius and weight."""
    diagonal = F.hypot(F.max("lat") - F.min("lat"), F.max("lng") - F.min("lng"))
    return locations.groupBy(
        _cell_id(parent_level).alias("cell"), _cell_id(child_level).alias("part")
    ).agg(
        ((F.min("lat") + F.max("lat")) / 2).alias("part_lat"),
        ((F.min("lng") + F.max("lng")) / 2).alias("part_lng"),
        (diagonal / 2 * KM_PER_DEGREE + _ROUNDING_MARGIN_KM).alias("reach_km"),
        F.sum("weight").alias("weight"),
    )


def _sites_as_children(locations: DataFrame, grid: int) -> DataFrame:
    return locations.select(
        _cell_id(grid).alias("cell"),
        F.col("site").alias("part"),
        F.col("lat").alias("part_lat"),
        F.col("lng").alias("part_lng"),
        F.lit(0.0).alias("reach_km"),
        "weight",
    )


def _expand_candidates(
    candidates: DataFrame, key: str, children: DataFrame, radius_km: float
) -> DataFrame:
    """Expand each point's candidate cells into their children and prune by distance bounds."""
    min_km = F.col("km") - F.col("reach_km")
    max_km = F.col("km") + F.col("reach_km")
    is_inside = F.col("crosses_radius") & (max_km <= radius_km)
    point_window = Window.partitionBy(key)
    added_weight = F.sum(F.when(is_inside, F.col("weight")).otherwise(0)).over(
        point_window
    )
    return (
        skew_aware_join(candidates.withColumnRenamed("part", "cell"), children, "cell")
        .withColumn("km", great_circle_km("lat", "lng", "part_lat", "part_lng"))
        .withColumns(
            {
                "weight_within": F.col("weight_within") + added_weight,
                "crosses_radius": F.col("crosses_radius")
                & ~is_inside
                & (min_km <= radius_km),
                "may_be_nearest": F.isnull("part")
                | (min_km <= F.min(max_km).over(point_window)),
            }
        )
        .filter(F.col("crosses_radius") | F.col("may_be_nearest"))
        .drop("cell", "part_lat", "part_lng", "reach_km", "weight", "may_be_nearest")
    )
