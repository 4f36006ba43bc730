"""Tests for detecting and removing benchmark contamination."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries, sql
from orderloom.llm.automaton import Pattern, SuffixAutomaton
from orderloom.llm.decontamination import decontaminate
from tests.llm.corpora import (
    ascii_lower,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    get_shingles,
)
from tests.support import get_executed_plan, make_df, sort_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@given(st.lists(TOKENS, max_size=5), TOKENS, st.integers(1, 5))
@settings(deadline=None, database=None, max_examples=300)
def test_automaton_reports_all_matching_windows_and_longest_match(
    items, tokens, window
):
    patterns = [
        Pattern(n, item, min(window, len(item))) for n, item in enumerate(items)
    ]
    matches = list(SuffixAutomaton(patterns).scan(tokens))
    assert {(m.start, m.end, name) for m in matches for name in m.names} == {
        (start, start + size, name)
        for name, item, size in patterns
        for start in range(len(tokens) - size + 1)
        if tuple(tokens[start : start + size]) in get_shingles(item, size)
    }
    ngrams = {
        ngram
        for item in items
        for size in range(1, 13)
        for ngram in get_shingles(item, size)
    }
    for match in matches:
        start = next(
            s for s in range(match.end) if tuple(tokens[s : match.end]) in ngrams
        )
        assert match.matched == match.end - start


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 60], ids=["one pass", "several passes"]
)
def test_hits_match_brute_force_search(spark, automaton_bytes):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "B,", "é", "É", "7_"], k=n % 30)) for n in range(90)
    ]
    items = [
        *enumerate(texts[2:9], 5),
        (5, texts[2]),
        (None, "b b"),
        (1, None),
        (2, "?!"),
    ]
    rows = [*enumerate(texts), (None, texts[8]), (8, texts[8]), (99, None)]
    expected = []
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item in items:
            size = min(4, len(tokenize(item)))
            for start in range(len(words) - size + 1):
                if tuple(words[start : start + size]) in get_shingles(
                    tokenize(item), size
                ):
                    hit_positions |= set(range(start, start + size))
                    item_ids |= {str(item_id)} - {"None"}
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(item_ids),
                bool(hit_positions),
            )
        )

    result = decontaminate(
        make_documents_df(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        4,
        1,
        automaton_bytes,
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert collect_sorted_rows(result, *columns) == sort_rows(expected)


def test_removes_spans_meeting_length_or_item_coverage_threshold(spark):
    long_item = generate_text(1, 40).split()
    items = make_df(
        spark, ITEMS_SCHEMA, [(1, " ".join(long_item)), (2, "one two three four five")]
    )
    texts = [
        f"Kept, é. {' '.join(long_item[3:15]).upper()}; Kept too.",
        " ".join(long_item[:9]),
        "So: two three, four five!",
        "two three four",
    ]
    result = decontaminate(
        make_documents_df(spark, enumerate(texts)), items, min_coverage=0.8
    )
    assert collect_sorted_rows(
        result, "doc_id", "clean_text", "hit_spans", "longest_match"
    ) == [
        (0, "Kept, é. Kept too.", [2, 14], 12),
        (1, texts[1], [], 0),
        (2, "So: ", [1, 5], 4),
        (3, texts[3], [], 0),
    ]


def test_empty_benchmark_leaves_text_unchanged(spark):
    result = decontaminate(
        make_documents_df(spark, [(1, "a b")]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(result, "n_hit", "clean_text") == [(0, "a b")]


def test_report_matches_sql_without_shuffle(spark, sample_dir):
    report = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(report, sample_dir, sql.BENCHMARK_OVERLAP)
    plan = get_executed_plan(report.filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
