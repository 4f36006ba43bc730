"""Upserts of versioned rows into a partitioned table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import ScratchFolder
from orderloom.sinks.partitioned import PartitionedTable


class MergePlan(NamedTuple):
    """The replacement rows and names of the partitions affected by a merge."""

    rows: DataFrame
    partitions: set[str]


@contextmanager
def prepared_merge(
    table: PartitionedTable, changes: DataFrame, key: str, version: Sequence[str]
) -> Iterator[MergePlan]:
    """Yield the `upsert` plan without applying it, for callers that must write other data first."""
    table.recover()
    with ScratchFolder(table.spark, "merge") as scratch:
        # Materialize the changes to get size statistics. If they are small, Spark broadcasts their
        # keys, so the table lookup is a column-pruned scan with no shuffle.
        changes = scratch.save(changes)
        existing_df = (
            skew_aware_join(table.read(), changes.select(key), key, how="left_semi")
            .groupBy(key)
            .agg(
                F.max(F.struct(*version)).alias("_stored_version"),
                F.collect_set(table.partition_name()).alias("_stored_in"),
            )
        )
        is_newer = F.isnull("_stored_version") | (
            F.struct(*version) > F.col("_stored_version")
        )
        upserts_df = scratch.save(
            changes.join(existing_df, key, "left").filter(is_newer)
        )

        partitions_df = upserts_df.select(F.explode("_stored_in")).union(
            upserts_df.select(table.partition_name())
        )
        partitions = {name for (name,) in partitions_df.distinct().collect()}
        unchanged_df = skew_aware_join(
            table.read(partitions), upserts_df.select(key), key, how="left_anti"
        )
        yield MergePlan(
            upserts_df.select(table.schema.names).unionByName(unchanged_df), partitions
        )


def upsert(
    table: PartitionedTable, changes: DataFrame, key: str, version: Sequence[str]
) -> set[str]:
    """Upsert `changes`, which must be unique by `key`, and return the rewritten partition names.

    A change replaces all existing rows for its key across partitions, unless one of them has an
    equal or greater `version`; null versions sort oldest. Replayed changes and late-arriving
    older changes therefore rewrite nothing.
    """
    with prepared_merge(table, changes, key, version) as plan:
        table.replace_partitions(plan.rows, plan.partitions)
        return plan.partitions
