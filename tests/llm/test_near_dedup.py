"""Tests that near-duplicate clustering matches a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from orderloom.llm import queries
from orderloom.llm.arrays import split_words
from orderloom.llm.linking import find_verified_components
from orderloom.llm.near_dedup import NearDedupConfig, drop_near_copies, find_near_copies
from orderloom.scratch import ScratchFolder
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    compute_expected_clusters,
    generate_text,
    get_shingles,
    read_corpus_rows,
    words_of,
)
from tests.support import make_df, sort_rows, collect_sorted_rows


def brute_force_near_dedup(rows, shingle_size, threshold="0.8"):
    shingle_sets = {
        doc_id: get_shingles(words_of(ascii_lower(text)), shingle_size)
        for doc_id, text in rows
    }
    component_ids = compute_expected_clusters(shingle_sets, threshold)
    return sort_rows(
        (key, len(shingle_sets[key]), component_ids[key], component_ids[key] == key)
        for key in shingle_sets
    )


def generate_near_duplicates(seed, count, n_words, max_edits):
    """Generate texts that each differ from an earlier one by at most `max_edits` words."""
    rng = random.Random(seed)
    texts = [generate_text(seed, n_words).split()]
    while len(texts) < count:
        words = list(rng.choice(texts[: rng.choice([1, len(texts)])]))
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(n_words)] = f"edit{rng.random()}"
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "search",
    [NearDedupConfig(2, leaf_size=3), NearDedupConfig(5, threshold=0.6)],
    ids=["deep trees", "low threshold"],
)
def test_clusters_near_threshold_match_brute_force(spark, search):
    texts = [
        *generate_near_duplicates(0, 200, 60, 5),
        *generate_near_duplicates(1, 40, 20, 2),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -50))
    expected = brute_force_near_dedup(rows, search.shingle_words, str(search.threshold))
    assert 10 < sum(is_retained for *_, is_retained in expected) < 150
    assert (
        collect_sorted_rows(find_near_copies(make_documents_df(spark, rows), search))
        == expected
    )


def test_finds_pairs_when_shared_passage_forces_node_splits(spark):
    originals = [
        f"{generate_text(0, 48)} {generate_text(seed, 32)}" for seed in range(1, 301)
    ]
    rows = [
        *enumerate(originals),
        *[(1000 + n, f"{t} and so on") for n, t in enumerate(originals)],
    ]
    result = find_near_copies(
        make_documents_df(spark, rows), NearDedupConfig(2, leaf_size=4)
    )
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (n, n % 1000) for n, _ in rows
    ]


def test_components_of_multi_block_group_match_brute_force(spark):
    texts = dict(enumerate(generate_near_duplicates(2, 120, 30, 5)))
    groups_df = make_df(
        spark, "group long, member long, size int", [(7, key, 200) for key in texts]
    )
    texts_df = make_df(spark, "member long, text string", texts.items())
    with ScratchFolder(spark, "test") as scratch:
        components = find_verified_components(
            groups_df, texts_df, lambda t: split_words(t).ids(), 0.8, scratch, 4
        )
        component_ids = {key: key for key in texts} | dict(components.collect())
    expected = compute_expected_clusters(
        {key: set(text.split()) for key, text in texts.items()}
    )
    assert {
        key: min(k for k in texts if component_ids[k] == component_ids[key])
        for key in texts
    } == expected


def test_handles_short_and_empty_texts_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        (3, "Word", 1, 3),
        (4, "\tword ", 1, 3),
        (4, "\tword ", 1, 3),
        (None, "word", 1, None),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, "a b c d e f", 5, 7),
        (8, "a b c d e", 4, 7),
        (9, "c d e f", 3, 9),
    ]
    docs = make_documents_df(spark, [row[:2] for row in rows])
    assert collect_sorted_rows(find_near_copies(docs, NearDedupConfig(2))) == sort_rows(
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, _, n_shingles, component_id in rows
    )
    assert collect_sorted_rows(drop_near_copies(docs)) == sort_rows(
        row[:2] for row in rows if row[0] != 4
    )


def test_higher_recall_requires_more_trees():
    assert NearDedupConfig(recall=0.9).trees < NearDedupConfig().trees
    assert NearDedupConfig(threshold=1).trees == 1


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_dedup(
        read_corpus_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert collect_sorted_rows(queries.near_copies(spark, sample_dir)) == expected
