"""Tests that exact deduplication is consistent across the broadcast and shuffle paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries, sql
from orderloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_copies,
    find_heavy_hitter_candidates,
)
from tests.llm.corpora import assert_matches_sql, make_documents_df
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows

# (doc_id, text, expected keep_id, expected group size)
CASES = [
    (1, "a b", 3, 4),
    (None, "a\t\nb", 3, 4),
    (4, "\vab\f", 3, 4),
    (3, "ab\r\n", 3, 4),
    (5, "a\xa0b", 5, 1),
    (6, None, 8, 3),
    (7, "", 8, 3),
    (8, " ", 8, 3),
    (9, "twice", 9, 2),
    (9, "twice", 9, 2),
    (None, "alone", None, 1),
    *[(n, "hot" + " " * (n == 250), 250, 300) for n in range(100, 400)],
    *[(n, f"pair {n // 2}", n - n % 2, 2) for n in range(400, 1000)],
]


@pytest.mark.parametrize("counters", [4, 8192])
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark, counters):
    docs = make_documents_df(spark, [case[:2] for case in CASES])
    assert collect_sorted_rows(
        find_copies(docs, counters).drop("text_sha256")
    ) == sort_rows(
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, _, keep_id, size in CASES
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs, counters)) == sort_rows(
        {(doc_id, text) for doc_id, text, keep_id, _ in CASES if doc_id == keep_id}
    )


def test_small_sketch_finds_all_heavy_hitters(spark):
    key = F.when(F.col("id") % 7 < 3, -(F.col("id") % 7) - 1).otherwise(F.col("id"))
    digests = spark.range(0, 20_000, 1, 4).select(
        key.cast("string").cast("binary").alias("digest")
    )
    candidates = {
        bytes(row.digest) for row in find_heavy_hitter_candidates(digests, 64).collect()
    }
    assert {b"-1", b"-2", b"-3"} <= candidates and len(candidates) <= 64


def test_report_matches_sql_without_python_udfs(spark, sample_dir):
    report = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(report, sample_dir, sql.EXACT_COPIES)
    plan = get_executed_plan(report)
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
