"""Test the generic operators against brute-force implementations on skewed data."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.operators.calendar import fill_missing_days
from orderloom.operators.components import connected_components
from orderloom.operators.geometric_median import geometric_medians
from orderloom.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    join_unique,
    skew_aware_join,
)
from orderloom.operators.kmeans import Cluster, weighted_kmeans
from orderloom.operators.nearest import nearest_sites
from orderloom.operators.pairs import pairs_within_groups
from orderloom.operators.quantiles import exact_medians, quantile_cuts
from orderloom.operators.ranking import latest_per_key, top_per_group
from orderloom.operators.running import number_runs, running_totals
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    sort_rows,
    find_min_mean_distance,
    collect_sorted_rows,
    settings,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_skewed_keys(count, seed=0):
    rng = random.Random(seed)
    return [
        rng.choice(["hot", "hot", f"k{rng.randrange(30)}", None]) for _ in range(count)
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_skew_aware_join_keeps_all_facts_and_never_matches_null_keys(spark):
    facts = make_df(
        spark, "key string, n int", [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    )
    lookup = make_df(spark, "key string, name string", [("a", "A"), (None, "nobody")])
    expected = [(None, 3, None), ("a", 1, "A"), ("a", 1, "A"), ("b", 2, None)]
    assert collect_sorted_rows(skew_aware_join(facts, lookup, "key")) == expected


def test_skew_aware_join_splits_skewed_partition_unlike_plain_join(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    facts = spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), F.sha2(F.hex("id"), 512)
    )
    key_counts = facts.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(facts.join(key_counts, "key", "left"))
    assert "skew=true" in get_executed_plan(skew_aware_join(facts, key_counts, "key"))


def test_find_hot_keys_uses_row_count_threshold(spark):
    facts = make_df(
        spark, "key string", [(key,) for key in generate_skewed_keys(20_000)]
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: 2_000}):
        assert find_hot_keys(facts, "key") == ["hot", None]


@pytest.mark.parametrize("hot_keys", [[], ["hot"], [None], ["hot", None, "absent"]])
def test_join_unique_matches_left_join_for_any_hot_keys(spark, hot_keys):
    facts = make_df(
        spark, "key string", [(key,) for key in generate_skewed_keys(2_000)]
    )
    lookups = [
        facts.groupBy("key").count(),
        make_df(spark, "key string, name string", [("k1", "x")]),
    ]
    expected = facts.join(lookups[0], "key", "left").join(lookups[1], "key", "left")
    assert collect_sorted_rows(
        join_unique(facts, lookups, "key", hot_keys)
    ) == collect_sorted_rows(expected)


def test_join_unique_spreads_duplicate_rows_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    facts = spark.range(0, 600_000, 1, 8).select(key.alias("key"))
    joined = join_unique(facts, [facts.groupBy("key").count()], "key")
    partition_counts = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("count"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) < 60_000
    assert sum(match_count for _, _, match_count in partition_counts) == 400_000


def test_top_per_group_limits_rows_before_shuffle(spark):
    df = make_df(
        spark, "key string, n int", zip(generate_skewed_keys(500), range(500))
    ).repartition(4)
    result = top_per_group(df, ["key"], [F.desc("n")], 2)
    expected = [
        (key, n, rank)
        for key, values in group_by_key(df.collect()).items()
        for rank, n in enumerate(sorted(values, reverse=True)[:2], 1)
    ]
    assert collect_sorted_rows(result) == sort_rows(expected)
    assert "row_number(), 2, Partial" in get_executed_plan(result)


def test_latest_per_key_treats_null_version_as_oldest(spark):
    df = make_df(
        spark, "key string, a int, b int", [("k", None, 9), ("k", 1, None), ("k", 1, 0)]
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["a", "b"])) == [("k", 1, 0)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_continue_across_partitions(spark, keys):
    rows = [(key, i, i % 7 - 2) for i, key in enumerate(generate_skewed_keys(3_000))]
    expected = []
    for group in group_by_key(
        (row[0] if keys else None, row) for row in reversed(rows)
    ).values():
        totals = list(itertools.accumulate(amount for _, _, amount in group))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(group, totals)
        ]
    amounts = make_df(spark, "key string, no int, amount int", rows)
    assert collect_sorted_rows(
        running_totals(amounts, keys, [F.desc("no")], ["amount"])
    ) == sort_rows(expected)


def test_run_numbering_continues_across_partitions(spark):
    rng = random.Random(0)
    # Keep the state constant in the middle third so that one run spans several full partitions.
    rows = [
        (key, i, "a" if 1_000 < i < 2_000 else rng.choice("aab"))
        for i, key in enumerate(generate_skewed_keys(3_000))
    ]
    expected = [
        (*row, run_number)
        for group in group_by_key((row[0], row) for row in rows).values()
        for run_number, (_, run) in enumerate(
            itertools.groupby(group, lambda row: row[2]), 1
        )
        for row in run
    ]
    states = make_df(spark, "key string, no int, state string", rows)
    assert collect_sorted_rows(
        number_runs(states, ["key"], ["no"], "state")
    ) == sort_rows(expected)


@pytest.mark.parametrize("widths", [[0.25], [4, 0.25, 2**-12]])
def test_medians_are_exact(spark, widths):
    rng = random.Random(0)
    rows = [
        (key, round(rng.gauss(0, 1), rng.choice([1, 9])))
        for key in generate_skewed_keys(3_000)
    ]
    rows += [("one", 5.0), ("far apart", -8.0), ("far apart", 9.0), ("one", None)]
    values_by_key = group_by_key(row for row in rows if None not in row)
    medians = exact_medians(
        make_df(spark, "key string, x double", rows), "key", ["x"], widths
    )
    assert_same_rows(
        collect_sorted_rows(medians),
        [(key, statistics.median(x)) for key, x in values_by_key.items()],
    )


def test_quantile_cuts_are_observed_values(spark):
    values = [3, 1, 1, 1, 1, 8, 5, 2, 9, 9, 4]
    df = make_df(spark, "x int, nothing int", [(value, None) for value in values])
    expected = [
        sorted(values)[math.ceil(len(values) * quartile / 4) - 1]
        for quartile in (1, 2, 3, 4)
    ]
    assert quantile_cuts(df, ["x", "nothing"], 4) == {"x": expected, "nothing": []}


def test_missing_days_are_filled_with_zero(spark):
    daily = make_df(
        spark, "day date, n long", [(date(2024, 2, 28), 5), (date(2024, 3, 1), 7)]
    )
    expected = [(date(2024, 2, 28), 5), (date(2024, 2, 29), 0), (date(2024, 3, 1), 7)]
    assert collect_sorted_rows(fill_missing_days(daily, "day")) == expected


def test_blocked_pairing_yields_each_pair_once_per_group(spark):
    groups = {"large": range(40), "small": range(3), "single": range(1)}
    rows = [(name, member) for name, members in groups.items() for member in members]
    pairs = pairs_within_groups(
        make_df(spark, "name string, n int", rows), "name", "n", block_size=6
    )
    expected = [
        pair
        for members in groups.values()
        for pair in itertools.combinations(members, 2)
    ]
    assert collect_sorted_rows(pairs) == sorted(expected)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1_000, i) for i in range(1_001, 1_300)]
    edges = make_df(
        spark, "a int, b int", [*chain, *star, (500, 501), (501, 500), (600, 600)]
    )
    actual = group_by_key(
        collect_sorted_rows(connected_components(edges), "component", "node")
    )
    assert sorted(actual.values()) == [
        list(range(201)),
        [500, 501],
        list(range(1_000, 1_300)),
    ]


@pytest.mark.parametrize("tasks", [1, 16])
def test_connected_components_match_brute_force_on_random_graph(spark, tasks):
    rng = random.Random(0)
    edges = [(f"n{rng.randrange(900)}", f"m{rng.randrange(900)}") for _ in range(1_000)]
    component_by_node = defaultdict(frozenset)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        components = connected_components(make_df(spark, "a string, b string", edges))
    actual = group_by_key(collect_sorted_rows(components, "component", "node"))
    assert set(map(frozenset, actual.values())) == set(component_by_node.values())


def test_kmeans_applies_weights_and_keeps_empty_clusters(spark):
    rows = [(0.0, 0.0, 3), (0.0, 4.0, 1), (10.0, 0.0, 2)]
    points = make_df(spark, "lat double, lng double, weight long", rows)
    initial_clusters = [Cluster(0.0, 0.0), Cluster(9.0, 0.0), Cluster(50.0, 50.0)]
    assert weighted_kmeans(points, initial_clusters, 5) == [
        (0, 1, 4),
        (10, 0, 2),
        (50, 50, 0),
    ]


def test_geometric_medians_are_within_one_percent_of_the_optimum(spark):
    rng = np.random.default_rng(0)

    def sample_points(count, stddev):
        return stddev * (rng.normal(size=count) + 1j * rng.normal(size=count))

    shapes = {
        "single": [0j],
        "copies": [1j] * 9,
        "two": [0j, 3 + 4j],
        "line": [0j, 1j, 2j, 3j, 30j],
        "mean on a point": [0j, 1, 1, 1, 1, -4],
        "narrow majority": [0j] * 51 + [10] * 49,
        "stray": [*sample_points(300, 1e-4), 20 + 20j],
        "two towns": [*sample_points(400, 0.01), *(5 + sample_points(300, 0.01))],
        **{f"random {i}": sample_points(3 + i, 1) ** 3 for i in range(30)},
    }
    points_by_key = {
        key: np.array(shape) + (-20 - 45j) for key, shape in shapes.items()
    }
    rows = [
        (key, point.real, point.imag)
        for key, points in points_by_key.items()
        for point in points
    ]
    medians = geometric_medians(
        make_df(spark, "key string, lat double, lng double", rows), "key"
    )

    assert collect_sorted_rows(medians, "key", "points") == sorted(
        Counter(row[0] for row in rows).items()
    )
    for key, _, lat, lng, mean_distance in medians.collect():
        expected = np.abs(points_by_key[key] - complex(lat, lng)).mean()
        assert mean_distance == pytest.approx(expected, abs=1e-12)
        assert mean_distance <= 1.01 * find_min_mean_distance(points_by_key[key]) + 1e-6


def distance_km(a, b):
    """Compute great-circle distance from chord length, as an independent check on haversine."""

    def to_unit_vector(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def test_nearest_sites_are_exact_in_dense_and_sparse_regions(spark):
    rng = random.Random(0)

    def sample_location():
        stddev = rng.choice([0.002, 0.3, 6])
        return rng.gauss(-20, stddev), rng.gauss(-45, stddev)

    sites = [
        (f"s{i:04}", *sample_location(), rng.randrange(1, 4)) for i in range(1_200)
    ]
    sites.append(("twin", *sites[0][1:]))
    points = [
        *((i, *sample_location()) for i in range(150)),
        (150, *sites[0][1:3]),
        (151, 60.0, 100.0),
    ]
    nearest = nearest_sites(
        make_df(spark, "no int, lat double, lng double", points),
        "no",
        make_df(spark, "site string, lat double, lng double, weight long", sites),
        radius_km=50,
    )

    results = collect_sorted_rows(nearest)
    assert [row[:3] for row in results] == points
    for _, lat, lng, site, km, weight_in_radius in results:
        candidates = [
            (distance_km((lat, lng), coords), name, weight)
            for name, *coords, weight in sites
        ]
        assert (km, site) == (
            pytest.approx(min(candidates)[0], abs=1e-6),
            min(candidates)[1],
        )
        assert weight_in_radius == sum(
            weight for distance, _, weight in candidates if distance <= 50
        )


def test_nearest_sites_returns_null_when_sites_are_empty(spark):
    points = make_df(spark, "no int, lat double, lng double", [(1, 0.0, 0.0)])
    sites = make_df(spark, "site string, lat double, lng double, weight long", [])
    assert collect_sorted_rows(nearest_sites(points, "no", sites, 50)) == [
        (1, 0.0, 0.0, None, None, 0)
    ]
