"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import ScratchFolder, materialize

# Bounds per-task memory, assuming Spark's default Arrow batch size of 10,000 rows.
_EDGES_PER_CHUNK = 1_000_000
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another node with its `component`, a representative node's ID.

    Each iteration merges every node into the lowest-hash node reachable within any single chunk of
    edges, which covers all of its neighbours. On average this removes at least a quarter of the
    nodes regardless of graph topology, so the number of iterations is logarithmic and each is
    cheaper than the last. `edges` must have the columns `a` and `b`.
    """
    with ScratchFolder(edges.sparkSession, "components") as scratch:
        mappings = []
        edges = scratch.save(_drop_loops_and_duplicates(edges))
        while edge_count := edges.count():
            # Coalesce into full chunks, since larger chunks merge more nodes per iteration.
            coalesced_edges = edges.coalesce(math.ceil(edge_count / _EDGES_PER_CHUNK))
            mappings.append(
                scratch.save(
                    _choose_representatives(coalesced_edges, seed=len(mappings))
                )
            )
            edges = scratch.save(
                _drop_loops_and_duplicates(
                    _relabel_nodes(
                        _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
                    )
                )
            )

        # Compose the mappings in reverse order so that the smallest tables are joined first.
        components = mappings.pop() if mappings else edges.toDF("node", "leader")
        for mapping in reversed(mappings):
            components = _relabel_nodes(mapping, "leader", components)
        return materialize(components.withColumnRenamed("leader", "component"))


def _drop_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its representative (`leader`) for one contraction step."""

    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a, b, rank_a, rank_b = pa.Table.from_batches(chunk).columns
            endpoints = [
                pa.table({"node": a, "rank": rank_a}),
                pa.table({"node": b, "rank": rank_b}),
            ]
            nodes = (
                pa.concat_tables(endpoints)
                .group_by(["node", "rank"])
                .aggregate([])
                .sort_by("rank")
            )
            a, b = (
                pc.index_in(endpoint, nodes["node"]).to_numpy() for endpoint in (a, b)
            )

            # Union-find: link each edge's higher root to its lower root, then compress paths.
            parent = np.arange(nodes.num_rows)
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            representatives = nodes.take(parent).rename_columns(["leader", "rank"])
            yield from representatives.append_column("node", nodes["node"]).to_batches()

    node_type = dict(edges.dtypes)["a"]
    ranks = {
        f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    }
    return (
        edges.withColumns(ranks)
        .mapInArrow(
            find_local_representatives,
            f"leader {node_type}, rank long, node {node_type}",
        )
        .groupBy("node")
        .agg(F.min(F.struct("rank", "leader"))["leader"].alias("leader"))
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, leaving unmapped nodes unchanged."""
    joined = skew_aware_join(df, representatives.toDF(node_col, "_leader"), node_col)
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        df.columns
    )
