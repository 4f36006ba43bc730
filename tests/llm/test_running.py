"""Tests for the execution utilities shared by operators: sampling, chunking and the CLI."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderloom.llm.__main__ import main
from orderloom.llm.sampling import sample_by_hash
from orderloom.llm.tasks import CHUNK_BYTES, map_groups
from tests.llm.corpora import make_documents_df
from tests.support import collect_sorted_rows


def test_sample_by_hash_selects_smallest_hashes_regardless_of_partitioning(spark):
    expected = spark.range(50_000).orderBy(F.xxhash64("id")).take(200)
    assert sample_by_hash(spark.range(0, 50_000, 1, 7), 200, "id").collect() == expected
    assert sample_by_hash(spark.range(30), 200, "id").count() == 30


def test_map_groups_does_not_split_groups_across_chunks_or_batches(spark):
    def count_by_key(_texts, keys):
        return np.unique(keys.to_numpy(), return_counts=True)

    text = F.repeat(F.lit("x"), CHUNK_BYTES // 3_000).alias("text")
    df = spark.range(35_000).select(text, (F.col("id") % 5).alias("key"))
    result = map_groups(df, "key", count_by_key, "key long, size long")
    assert collect_sorted_rows(result) == [(key, 7_000) for key in range(5)]


def test_cli_writes_report(spark, tmp_path):
    make_documents_df(spark, [(1, "ab"), (2, "a b")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["exact_copies", str(tmp_path), str(tmp_path / "report")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "keep_id"
    ) == [(2,), (2,)]
