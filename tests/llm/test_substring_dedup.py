"""Tests that substring deduplication matches a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from orderloom.llm import queries, sql
from orderloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import assert_matches_sql, make_documents_df, words_of
from tests.support import sort_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("window", "minimiser_words", "bucket_bytes"),
    [(7, 2, 1 << 20), (7, 2, 200), (1, 12, 50)],
    ids=["whole buckets", "split buckets", "single words"],
)
def test_removed_words_match_brute_force(spark, window, minimiser_words, bucket_bytes):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "A\n", "é \t", "a\r"], k=n % 50)) for n in range(150)
    ]
    edge_cases = [
        (None, texts[49]),
        (40, texts[40]),
        (41, texts[99]),
        (-1, None),
        (200, "x " * 99),
    ]
    rows = [*enumerate(texts), *edge_cases, (201, "y " + "x " * 9)]
    min_doc_ids = {}
    expected = []

    def enumerate_ngrams(words):
        return [
            (i, tuple(words[i : i + window])) for i in range(len(words) - window + 1)
        ]

    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(words_of(text)) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        expected.append((doc_id, len(words), len(removed_positions), retained_words))

    docs = make_documents_df(spark, rows)
    cleaned = remove_repeated_passages(
        docs, window, minimiser_words, bucket_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, words_of(r.clean_text)) for r in cleaned
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_preserves_whitespace_in_retained_text(spark):
    docs = make_documents_df(spark, [(1, "a b c"), (2, " one\n\na  b\tc two\n")])
    cleaned = remove_repeated_passages(docs, window=3)
    assert collect_sorted_rows(cleaned, "doc_id", "clean_text") == [
        (1, "a b c"),
        (2, " one\n\ntwo\n"),
    ]


def test_report_matches_sql(spark, sample_dir):
    report = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(report, sample_dir, sql.REPEATED_PASSAGES)
