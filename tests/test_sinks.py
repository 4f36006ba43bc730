"""Tests for table sinks and scratch folders, focusing on recovery from interrupted jobs."""

from __future__ import annotations

import dataclasses
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.scratch import (
    SHARED_FOLDER_SETTING,
    ScratchFolder,
    materialize,
    self_contained,
    shared_folder,
)
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sinks.rolling import RingBufferTable
from orderloom.sinks.totals import TotalsTable
from orderloom.sinks.upsert import upsert
from tests.support import (
    list_data_files,
    make_df,
    collect_sorted_rows,
    settings,
    stopping_at,
)

SCHEMA = "key string, version int, month int"
EXISTING_ROWS = [
    ("a", None, 1),
    ("a", None, 2),
    ("b", 5, 2),
    ("c", 5, 3),
    ("d", 5, None),
]


@pytest.fixture
def table(spark, tmp_path):
    target = PartitionedTable(
        spark, str(tmp_path / "t"), StructType.fromDDL(SCHEMA), ["month"]
    )
    target.replace(make_df(spark, SCHEMA, EXISTING_ROWS))
    return target


def count_files_per_partition(table):
    return Counter(str(Path(name).parent) for name in list_data_files(table.path))


def make_large_df(spark):
    ids_df = spark.range(0, 20_000, 1, 8)
    return ids_df.select(F.md5(F.hex("id")), F.lit(1), F.lit(1)).toDF(
        "key", "version", "month"
    )


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(make_df(spark, SCHEMA, [("z", 1, 9)]))
    assert collect_sorted_rows(table.read()) == [("z", 1, 9)]


def test_replace_splits_large_partition_and_respects_max_files(
    spark, table, as_on_a_cluster
):
    table.replace(make_large_df(spark))
    assert count_files_per_partition(table)["month=1"] > 3
    dataclasses.replace(table, max_files=3).replace(make_large_df(spark))
    assert count_files_per_partition(table)["month=1"] <= 3
    assert table.read().count() == 20_000


def test_replace_partitions_preserves_files_in_other_partitions(spark, table):
    other_files = {
        name
        for name in list_data_files(table.path)
        if name.startswith(("month=1", "month=2"))
    }
    new_df = make_df(spark, SCHEMA, [("new", 1, None), ("outside", 1, 1)])
    table.replace_partitions(new_df, [table.partition(None), table.partition(3)])
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS[:3], ("new", 1, None)]
    assert other_files < list_data_files(table.path)


def test_replace_partitions_leaves_table_unchanged_when_query_fails(table):
    paths_before = set(Path(table.path).rglob("*"))
    failing_df = table.read().withColumn(
        "version", F.raise_error("no luck").cast("int")
    )
    with pytest.raises(Exception, match="no luck"):
        table.replace_partitions(failing_df.coalesce(1), [table.partition(2)])
    assert set(Path(table.path).rglob("*")) == paths_before


def test_recover_completes_overwrite_interrupted_after_partition_delete(table):
    with stopping_at(PartitionedTable, "_overwrite"):
        table.replace_partitions(
            table.read().withColumn("version", F.lit(6)), ["month=3"]
        )
    for name in list_data_files(table.path):
        if name.startswith("month=3"):
            Path(table.path, name).unlink()
    table.recover()
    assert collect_sorted_rows(table.read()) == [
        *EXISTING_ROWS[:3],
        ("c", 6, 3),
        EXISTING_ROWS[4],
    ]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    for _ in range(3):
        table.append(make_df(spark, SCHEMA, [("copy", 1, 1), ("copy", 1, None)]))
    rows_before = collect_sorted_rows(table.read())
    assert table.compact(max_files=2) == {table.partition(1), table.partition(None)}
    assert set(count_files_per_partition(table).values()) == {1}
    assert collect_sorted_rows(table.read()) == rows_before
    assert table.compact(max_files=2) == set()


def test_upsert_moves_updates_and_inserts_rows_but_ignores_stale_versions(spark, table):
    updates_df = make_df(
        spark, SCHEMA, [("a", 1, 4), ("c", 4, 9), ("d", 5, 9), ("e", 1, 2)]
    )
    assert upsert(table, updates_df, "key", ["version"]) == {
        "month=1",
        "month=2",
        "month=4",
    }
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 4),
        *EXISTING_ROWS[2:],
        ("e", 1, 2),
    ]

    files_after_upsert = list_data_files(table.path)
    assert upsert(table, updates_df, "key", ["version"]) == set()
    assert upsert(table, updates_df.limit(0), "key", ["version"]) == set()
    assert list_data_files(table.path) == files_after_upsert


def test_interrupted_upsert_can_be_retried(spark, table):
    updates_df = make_df(spark, SCHEMA, [("a", 1, 4)])
    with stopping_at(PartitionedTable, "partitions_of"):
        upsert(table, updates_df, "key", ["version"])
    upsert(table, updates_df, "key", ["version"])
    assert collect_sorted_rows(table.read()) == [("a", 1, 4), *EXISTING_ROWS[2:]]


def test_ring_buffer_table_retains_old_keys_when_slots_are_reused(spark, tmp_path):
    schema = "key string, value int"
    table = RingBufferTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"], slots=2
    )
    expected = {}
    for batch_id in (0, 1, 2, 2, 3, 4):
        updates = {None: batch_id, f"only in {batch_id}": batch_id}
        table.write_batch(make_df(spark, schema, updates.items()), batch_id)
        expected |= updates
        assert Counter(collect_sorted_rows(table.read())) == Counter(expected.items())


def test_totals_table_applies_each_batch_exactly_once(spark, tmp_path):
    schema = "key string, n long"
    table = TotalsTable(spark, str(tmp_path), StructType.fromDDL(schema), ["key"])
    batch_df = make_df(spark, schema, [("a", 1), ("a", 2), (None, 10)])
    table.add_batch(batch_df, 0)
    with stopping_at(files, "write_json"):
        table.add_batch(batch_df, 1)
    assert collect_sorted_rows(table.read()) == [(None, 10), ("a", 3)]
    for batch_id in (1, 1, 2):
        table.add_batch(batch_df, batch_id)
    assert collect_sorted_rows(table.read()) == [(None, 30), ("a", 9)]


def test_self_contained_job_cleans_up_intermediate_results(
    spark, tmp_path, monkeypatch
):
    @self_contained
    def double_rows(df, times):
        return (
            materialize(double_rows(materialize(df.union(df)), times - 1))
            if times
            else df
        )

    input_df = materialize(spark.range(3))
    monkeypatch.setattr("orderloom.scratch.shared_folder", lambda _spark: str(tmp_path))
    assert (double_rows(input_df, 2).count(), input_df.count()) == (12, 3)
    assert len(list(tmp_path.iterdir())) == 1


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    sibling_file = tmp_path / "of another job"
    sibling_file.touch()
    with ScratchFolder(spark, "test", parent=str(tmp_path)) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
    assert list(tmp_path.iterdir()) == [sibling_file]


def test_materialize_writes_to_shared_folder(spark):
    data_files = materialize(spark.range(3)).inputFiles()
    shared_path = urlparse(shared_folder(spark)).path
    assert data_files and all(
        urlparse(uri).path.startswith(shared_path) for uri in data_files
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)
    session.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared"
    assert shared_folder(session) == "hdfs:///shared"
