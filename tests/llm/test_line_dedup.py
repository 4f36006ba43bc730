"""Tests that line deduplication matches a brute-force pairwise comparison."""

from __future__ import annotations

import random
from functools import partial
from itertools import groupby

import pytest

from orderloom.llm import line_dedup, tasks
from orderloom.llm.line_dedup import LineDedupConfig, remove_repeated_lines
from orderloom.operators.joins import union_all
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    compute_expected_clusters,
    generate_text,
    get_shingles,
    read_corpus_rows,
)
from tests.support import make_df, sort_rows, collect_sorted_rows, settings

RESULT_COLUMNS = "doc_id", "n_lines", "n_removed", "clean_text"


def test_keeps_first_line_of_each_connected_component(spark, sample_dir):
    rng = random.Random(0)
    boilerplate = generate_text(0, 14)
    rows = read_corpus_rows(sample_dir, "documents", "doc_id", "text")[:50]
    for doc_id in range(1000, 1300):
        edited = list(boilerplate)
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(len(boilerplate))] = rng.choice("é😀X")
        rows.append((doc_id, "".join(edited)))

    lines = {
        (key, n): line for key, text in rows for n, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        line_key: get_shingles(ascii_lower(line).strip(), 5)
        for line_key, line in lines.items()
    }
    component_ids = compute_expected_clusters(shingle_sets)
    expected = []
    for doc_id, text in rows:
        doc_lines = text.split("\n")
        retained_lines = [
            line
            for n, line in enumerate(doc_lines)
            if component_ids[doc_id, n] == (doc_id, n)
        ]
        expected.append(
            (
                doc_id,
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    cleaned = remove_repeated_lines(
        make_documents_df(spark, rows), LineDedupConfig(recall=0.999999)
    )
    assert collect_sorted_rows(cleaned, *RESULT_COLUMNS) == sort_rows(expected)


def test_recall_at_similarity_threshold_across_line_lengths(spark):
    rows = []
    for seed in range(900):
        n_shingles = [20, 100, 500][seed % 3]
        line = generate_text(seed, 200).replace(" ", "")[: n_shingles + 4]
        prefix = line[: n_shingles * 4 // 5 + 4]
        if 5 * len(get_shingles(prefix, 5)) >= 4 * len(get_shingles(line, 5)):
            rows.append((seed, f"{line}\n{prefix}"))
    n_detected = (
        remove_repeated_lines(make_documents_df(spark, rows))
        .filter("n_removed = 1")
        .count()
    )
    assert len(rows) > 800 and n_detected >= 0.985 * len(rows)


def test_handles_blank_and_short_lines_null_ids_and_duplicate_rows(spark):
    cases = [
        (1, "Hi\n\n \nHi\nho", 5, 1, "Hi\n\n \nho"),
        (1, "Hi\n\n \nHi\nho", 5, 1, "Hi\n\n \nho"),
        (2, " hI\r\nnew\n", 3, 1, "new\n"),
        (2, "other\nho", 2, 1, "other"),
        (None, "Hi\nlast\nlast", 3, 0, "Hi\nlast\nlast"),
        (3, None, 0, 0, ""),
        (4, "", 0, 0, ""),
        (5, "last", 1, 0, "last"),
        (6, "last", 1, 1, ""),
    ]
    cleaned = remove_repeated_lines(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    assert collect_sorted_rows(cleaned, *RESULT_COLUMNS) == sort_rows(
        (case[0], *case[2:]) for case in cases
    )


def test_deduplicates_lines_throughout_long_document(spark):
    lines = [generate_text(seed, 12) for seed in range(100)]
    first_doc_lines = lines[::3] + [line.upper() for line in lines[1::3]]
    rows = [(1, "\n".join(first_doc_lines)), (2, "\n".join(lines))]
    cleaned = remove_repeated_lines(make_documents_df(spark, rows))
    expected = [(1, 67, 0, rows[0][1]), (2, 100, 67, "\n".join(lines[2::3]))]
    assert collect_sorted_rows(cleaned, *RESULT_COLUMNS) == expected


def test_packs_band_entries_from_multiple_chunks_into_size_bounded_rows(spark):
    texts = spark.range(60_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256)", "id"
    )
    compute_entries = partial(line_dedup._compute_band_entries, LineDedupConfig(), 1)
    packed = tasks.map_bundles(
        texts, compute_entries, line_dedup._pack_entries, "bytes binary, key long"
    )
    sizes = [size for (size,) in packed.selectExpr("length(bytes)").collect()]
    assert sum(sizes) == 60_000 * LineDedupConfig().bands * line_dedup._ENTRY.itemsize
    assert len(sizes) == 3 and max(sizes) < 2 * tasks._BUNDLE_BYTES


def collect_groups(spark, rows_by_partition):
    partition_dfs = [
        make_df(spark, "text string, member long", rows).coalesce(1)
        for rows in rows_by_partition
    ]
    with settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        collisions = collect_sorted_rows(
            line_dedup._find_band_collisions(
                union_all(partition_dfs), LineDedupConfig()
            )
        )
    return [
        [row[1] for row in rows] for _, rows in groupby(collisions, lambda row: row[0])
    ]


def test_lines_colliding_in_multiple_bands_form_one_group(spark):
    line = generate_text(0, 30)
    assert collect_groups(
        spark, [[(line, 0), (generate_text(1, 30), 1)], [(line.upper(), 2)]]
    ) == [[0, 2]]


def test_group_spanning_multiple_buckets_keeps_all_members(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BUCKET_ENTRIES", 1)
    line = generate_text(0, 30)
    groups = collect_groups(
        spark, [[(line, 0), (line.title(), 1)], [(line.upper(), 2)]]
    )
    assert groups and all(members == [0, 1, 2] for members in groups)


@pytest.mark.parametrize(
    "words", [2, line_dedup._FILTER_WORDS], ids=["crowded", "roomy"]
)
def test_bitmap_prefilter_prunes_rows_without_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(line_dedup, "_FILTER_WORDS", words)
    members = [
        ((partition_id << 33) + row,) for partition_id in range(3) for row in range(500)
    ]
    targets = members[::63]
    dfs = [make_df(spark, "member long", rows) for rows in (members, targets * 2)]
    candidates = collect_sorted_rows(line_dedup._prefilter_members(*dfs))
    assert (
        set(targets) <= set(candidates)
        and len(candidates) == len(set(candidates)) < len(members) / 2
    )
    assert words == 2 or candidates == targets
