"""Tests for the geospatial queries against reference SQL and brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from orderloom.cleaning.sql import VALID_POINTS
from orderloom.geo import queries, sql
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    find_min_mean_distance,
    collect_sorted_rows,
    fetch_sql_rows,
)


@parametrize_queries(
    (queries.city_name_standardize, sql.CITY_NAME_STANDARDIZE),
    (queries.geo_outlier_points, sql.GEO_OUTLIER_POINTS),
    (queries.nearest_seller_zip, sql.NEAREST_SELLER_ZIP),
    (queries.delivery_hub_clusters, sql.DELIVERY_HUB_CLUSTERS),
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def test_geometric_median_is_near_optimal_for_every_zip_prefix(spark, data_dir):
    points_sql = (
        f"SELECT zip_prefix, list([lat, lng]) FROM ({VALID_POINTS}) GROUP BY zip_prefix"
    )
    points_by_prefix = {
        prefix: np.array(coords) @ [1, 1j]
        for prefix, coords in fetch_sql_rows(data_dir, points_sql)
    }
    medians = collect_sorted_rows(queries.zip_geometric_median(spark, data_dir))
    assert [row[:2] for row in medians] == [
        (prefix, len(points)) for prefix, points in points_by_prefix.items()
    ]
    for prefix, _, lat, lng, mean_distance in medians:
        expected_distance = np.abs(points_by_prefix[prefix] - complex(lat, lng)).mean()
        assert mean_distance == pytest.approx(expected_distance, abs=1e-12)
        assert (
            mean_distance
            <= 1.01 * find_min_mean_distance(points_by_prefix[prefix]) + 1e-6
        )
