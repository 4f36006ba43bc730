"""Verify candidate groups by exact Jaccard similarity and build connected components.

Any two members of a group that meet the similarity threshold end up in the same component,
regardless of group size. Candidate pairs are never materialized: texts are shuffled into tiles of
bounded size, where a task compares those not yet connected and emits only edges that merge two
components.

1. Each member is assigned to one tile along with its pivot, the smallest member it shares any
   group with. This connects most near-duplicate clusters while shuffling each text about once.
2. Groups that still span several components are compared exhaustively, block by block, skipping
   block pairs within a group's largest component. Groups with the same largest component mostly
   overlap, and are then merged so that their shared members are compared once. A tile whose
   members all shared a tile in the first pass cannot produce a new edge and is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    dense_ranks,
    find_representative_indices,
    is_run_start,
)
from orderloom.llm.tasks import CHUNK_BYTES, map_groups
from orderloom.operators.components import connected_components
from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import ScratchFolder

BLOCK_MEMBERS = 64
# Shuffling a text to a tile costs about as much as comparing it with this fraction of a block.
_SHUFFLE_COST = 0.25

Shingler = Callable[[pa.Array], RaggedArray]


def find_verified_components(
    groups: DataFrame,
    texts: DataFrame,
    shingles: Shingler,
    threshold: float,
    scratch: ScratchFolder,
    block_members: int = BLOCK_MEMBERS,
    narrow: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map each `member` with a verified edge to its `component`, identified by one of its members.

    `groups` holds materialized rows of `group`, `member` and text `size` in bytes; `texts` has
    `member` and `text`. An edge requires a Jaccard similarity of at least `threshold` between the
    full sets of `shingles`. A block holds about `block_members` members, or fewer for long texts.

    By default the required texts are first copied to scratch storage. If `texts` is already
    materialized and deduplicated, pass `narrow` to skip the copy: `narrow(texts, wanted)` should
    cheaply filter out most rows whose `member` is not in `wanted`.
    """
    if narrow is None:
        candidate_texts = texts.join(
            groups.select("member").distinct(), "member", "left_semi"
        )
        texts = scratch.save(candidate_texts.distinct())
    block_share = F.greatest(F.col("size") / CHUNK_BYTES, F.lit(1 / block_members))
    # Decimal sums are exact, which keeps block counts deterministic across task retries.
    block_share = F.least(block_share, F.lit(1.0)).cast("decimal(8,7)")
    groups = groups.select("group", "member", block_share.alias("share"))
    compare = partial(
        _compare_tiles, shingles, Fraction(str(threshold)).limit_denominator(10**6)
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_texts = skew_aware_join(
            tiles, narrow(texts, tiles) if narrow else texts, "member", how="inner"
        )
        tile_texts = tile_texts.select("text", "tile", "component")
        return scratch.save(map_groups(tile_texts, "tile", compare, "a long, b long"))

    pivot_tiles = scratch.save(_build_pivot_tiles(groups, scratch))
    components = connected_components(find_edges(pivot_tiles)).toDF(
        "member", "component"
    )
    assignments = scratch.save(
        _with_component_and_host(groups, pivot_tiles, components)
    )
    cross_edges = find_edges(
        scratch.save(
            _build_cross_component_tiles(_find_unresolved_groups(assignments, scratch))
        )
    )
    if cross_edges.isEmpty():
        return components
    return connected_components(cross_edges.union(components)).toDF(
        "member", "component"
    )


def _build_pivot_tiles(groups: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Split members with the same pivot (smallest neighbour) into blocks, adding the pivot to each.

    If they all fit in one block, the pivot is recorded as their `host`.
    """
    group_pivots = groups.groupBy("group").agg(F.min("member").alias("pivot"))
    member_pivots = scratch.save(
        skew_aware_join(groups, group_pivots, "group", how="inner")
        .filter(F.col("member") != F.col("pivot"))
        .groupBy("member")
        .agg(F.min("pivot").alias("pivot"), F.max("share").alias("share"))
    )
    pivots = member_pivots.groupBy("pivot").agg(
        _block_count(F.sum("share")).alias("blocks")
    )
    host = F.when(F.col("blocks") == 1, F.col("pivot")).alias("host")
    member_blocks = skew_aware_join(member_pivots, pivots, "pivot", how="inner").select(
        "member", "pivot", _member_block(F.col("blocks")).alias("block"), host
    )
    pivot_blocks = pivots.select(
        F.col("pivot").alias("member"), "pivot", _explode_blocks(F.col("blocks"))
    )
    tile = F.xxhash64("pivot", "block").alias("tile")
    return member_blocks.unionByName(pivot_blocks, allowMissingColumns=True).select(
        "member", tile, F.col("member").alias("component"), "host"
    )


def _with_component_and_host(
    groups: DataFrame, tiles: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each member's current `component` and `host`. Members with the same host shared a tile."""
    member_hosts = tiles.filter(F.isnotnull("host")).select("member", "host")
    assignments = skew_aware_join(
        groups, member_hosts.join(components, "member", "full"), "member"
    )
    return assignments.withColumns(
        {name: F.coalesce(name, "member") for name in ("component", "host")}
    )


def _find_unresolved_groups(
    assignments: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the members of multi-component groups, merging groups by `main` component if cheaper."""
    component_shares = assignments.groupBy("group", "component").agg(
        F.sum("share").alias("share")
    )
    group_stats = component_shares.groupBy("group").agg(
        F.max(F.struct("share", "component"))["component"].alias("main"),
        F.max("share").alias("inside"),
        (F.sum("share") - F.max("share")).alias("outside"),
    )
    block_plan = F.struct(
        "group",
        _block_count(F.col("inside")).alias("main_blocks"),
        _block_count(F.col("outside")).alias("other_blocks"),
    )
    unit_cost = F.col("outside") + F.lit(_SHUFFLE_COST).cast("decimal(3,2)")
    members = scratch.save(
        skew_aware_join(
            assignments, group_stats.filter("outside > 0"), "group", how="inner"
        )
        .groupBy("main", "member", "component", "host", "share")
        .agg(
            F.collect_list(block_plan).alias("plans"), F.sum(unit_cost).alias("effort")
        )
    )
    in_main = (F.col("component") == F.col("main")).cast("int")
    merged_groups = (
        members.groupBy("main")
        .agg(
            F.sum(F.col("share") * in_main).alias("inside"),
            F.sum(F.col("share") * (1 - in_main)).alias("outside"),
            F.sum(F.col("share") * F.col("effort")).alias("cost_apart"),
        )
        .filter((F.col("inside") + F.col("outside")) * unit_cost < F.col("cost_apart"))
        .withColumn("group", F.xxhash64("main"))
        .select("main", F.array(block_plan).alias("pooled"))
    )
    selected_plans = F.inline(F.coalesce("pooled", "plans"))
    return skew_aware_join(members, merged_groups, "main").select(
        "member", "component", "host", "main", selected_plans
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build block-pair tiles to compare each group across components, skipping tiles already covered."""
    in_main = F.col("component") == F.col("main")
    other_blocks = F.col("other_blocks")
    own_block = F.when(
        in_main, other_blocks + _member_block(F.col("main_blocks"))
    ).otherwise(_member_block(other_blocks))
    n_paired_blocks = F.when(in_main, other_blocks).otherwise(
        other_blocks + F.col("main_blocks")
    )
    tile = F.xxhash64("group", F.least("own", "block"), F.greatest("own", "block"))
    tile_window = Window.partitionBy("tile")
    return (
        members.select("*", own_block.alias("own"), _explode_blocks(n_paired_blocks))
        # Skip self-pairs: a block's members are compared with each other in its other tiles.
        .filter(F.col("own") != F.col("block"))
        .select("member", tile.alias("tile"), "component", "host")
        .withColumn(
            "is_new", F.min("host").over(tile_window) != F.max("host").over(tile_window)
        )
        .filter("is_new")
        .select("member", "tile", "component")
    )


def _block_count(total_share: Column) -> Column:
    return F.ceil(total_share).cast("long")


def _member_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("member"), n_blocks)


def _explode_blocks(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("block")


def _compare_tiles(
    shingles: Shingler,
    threshold: Fraction,
    texts: pa.Array,
    tiles: pa.Array,
    names: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the verified edges between the components of each tile.

    Vectorized across tiles: each iteration compares one row of every tile with the later rows of
    that tile that it is not yet connected to.
    """
    tile_ids = np.cumsum(is_run_start(tiles.to_numpy())) - 1
    names = names.to_numpy()
    set_sizes, bitmaps = _build_shingle_bitmaps(tile_ids, shingles(texts))
    root = dense_ranks(tile_ids << 32 | dense_ranks(names))

    edges = [np.empty((2, 0), np.int64)]
    # Sort each tile's largest component last, so the loop can stop once only its rows remain.
    pending = np.lexsort((np.bincount(root)[root], tile_ids))
    while (is_run_start(root[pending]) & ~is_run_start(tile_ids[pending])).any():
        is_probe = is_run_start(tile_ids[pending])
        probe = pending[is_probe][np.cumsum(is_probe)[~is_probe] - 1]
        pending = pending[~is_probe]
        is_disconnected = root[probe] != root[pending]
        a = probe[is_disconnected]
        b = pending[is_disconnected]

        bits, offsets = bitmaps.take(a)
        intersection = RaggedArray(
            np.bitwise_count(bits & bitmaps.take(b).values), offsets
        ).sums()
        union = np.maximum(set_sizes[a] + set_sizes[b] - intersection, 1)
        match_idx = np.flatnonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        merged_roots, first_idx = np.unique(root[b[match_idx]], return_index=True)
        edge_idx = match_idx[first_idx]
        edges.append(np.stack([a[edge_idx], b[edge_idx]]))
        root_map = np.arange(len(root))
        root_map[merged_roots] = root[a[edge_idx]]
        root = root_map[root]
    a, b = np.concatenate(edges, axis=1)
    return names[a], names[b]


def _build_shingle_bitmaps(
    tile_ids: np.ndarray, shingles: RaggedArray
) -> tuple[np.ndarray, RaggedArray]:
    """Return each row's shingle set size and its bitmap over the distinct shingles of its tile."""
    tile_offsets = shingles.offsets[
        np.append(np.flatnonzero(is_run_start(tile_ids)), len(tile_ids))
    ]
    words, widths = [], []
    for first_tile, tiles in RaggedArray(shingles.values, tile_offsets).slices():
        start, end = np.searchsorted(
            tile_ids, [first_tile, first_tile + len(tiles.sizes)]
        )
        local_tile_ids = tile_ids[start:end] - first_tile
        counts = np.diff(shingles.offsets[start : end + 1])
        representatives = find_representative_indices(tiles)
        vocab_ids = sizes_to_offsets(representatives == np.arange(len(representatives)))
        vocab_offsets = vocab_ids[tiles.offsets]

        widths.append((np.diff(vocab_offsets)[local_tile_ids] + 63) // 64)
        bit_offsets = 64 * sizes_to_offsets(widths[-1])
        bit_idx = np.repeat(bit_offsets[:-1] - vocab_offsets[local_tile_ids], counts)
        bit_idx += vocab_ids.take(representatives)
        flags = np.zeros(bit_offsets[-1], bool)
        flags[bit_idx] = True
        words.append(np.packbits(flags).view(np.uint64))
    bitmaps = RaggedArray(
        np.concatenate(words), sizes_to_offsets(np.concatenate(widths))
    )
    return (
        RaggedArray(np.bitwise_count(bitmaps.values), bitmaps.offsets).sums(),
        bitmaps,
    )
