"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import corpus, queries
from orderloom.llm.boosting import fit_trees
from orderloom.llm.pii import NUM_EXAMPLES, fit_pii_model
from orderloom.llm.pii_examples import generate_synthetic_examples
from orderloom.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_strict_spans,
)
from tests.llm.corpora import make_documents_df, read_corpus_rows
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"a@.-_+( )é😀0",
    "1.2",
    "255",
    ".256",
    "x@y.z",
    "4111 1111 1111 1111",
    "+49 30 12345",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


def find_expected_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        weighted = [
            d * (1 + n % 2) for n, d in enumerate(reversed(extract_digits(value)))
        ]
        return (
            12 <= len(weighted) <= 19 and sum(w // 10 + w for w in weighted) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_pii_model(
        generate_synthetic_examples(
            corpus.read(spark, sample_dir, "documents"), NUM_EXAMPLES
        )
    )


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=500)
def test_strict_spans_match_reference_regexes(text):
    assert find_strict_spans(text) == find_expected_pii_spans(text)


@given(
    st.lists(st.sampled_from(["a", ".", ":", " at ", "[AT]", " dot ", "(dot)"])).map(
        "".join
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_prefilter_has_no_false_negatives(text):
    assert re.search(PREFILTER_PATTERN, text) or not list(find_candidate_spans(text))


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).integers(0, 20, (2000, 4))
    targets = (features[:, 0] > 6) ^ (features[:, 2] > 12)
    trees = fit_trees(features[:1500], targets[:1500], trees=20, depth=3)
    assert (
        np.mean((trees.probabilities(features[1500:]) > 0.5) == targets[1500:]) > 0.99
    )


def test_model_recall_and_precision_on_spans_missed_by_rules(spark, sample_dir, model):
    held_out = generate_synthetic_examples(
        corpus.read(spark, sample_dir, "documents"), 1500, seed=1
    )
    rule_misses, predicted = set(), set()
    for n, (example, detections) in enumerate(
        zip(held_out, model.find([e.text for e in held_out]))
    ):
        rule_misses |= {
            (n, span) for span in example.spans - set(find_strict_spans(example.text))
        }
        predicted |= {(n, span) for span, is_strict in detections if not is_strict}
    assert len(predicted & rule_misses) >= 0.85 * len(rule_misses) and len(
        predicted & rule_misses
    ) >= 0.95 * len(predicted)


def test_redacts_handcrafted_examples(spark, model):
    non_pii_text = "Order 20240117 of 2024-01-17 cost 1.299.000 in all, see ISBN 978-3-161-48410-0."
    cases = [
        ("😀 kim@example.org wrote from 192.0.2.7.", "😀 <EMAIL> wrote from <IP>."),
        (
            "Reach kim [at] example [dot] org or (415) 555-0132",
            "Reach <EMAIL> or <PHONE>",
        ),
        ("+1 (826) 555-0181 198.51.100.204 next", "<PHONE> <IP> next"),
        ("4111111111111111 5500005555555559 both", "<CARD> <CARD> both"),
        (non_pii_text, non_pii_text),
        (None, ""),
    ]
    redacted = model.redact(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert collect_sorted_rows(redacted, "doc_id", "redacted_text") == list(
        enumerate(c[1] for c in cases)
    )


def test_long_repetitive_input_avoids_quadratic_runtime(model):
    texts = ["a" * 300_000 + "@", "7" * 300_000, "a@" * 100_000, "+1" + " " * 300_000]
    assert model.find(texts) == [[]] * len(texts)


def test_report_includes_strict_spans_and_does_not_flag_plain_prose(spark, sample_dir):
    texts = dict(read_corpus_rows(sample_dir, "documents", "doc_id", "text"))
    report = queries.personal_data(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        strict_spans = find_expected_pii_spans(texts[row.doc_id])
        formatted_spans = [
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in strict_spans
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[1] == kind for span in strict_spans) for kind in range(4)
        ]
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert (
            re.search(r"@|\+1|\d{16}|\d\.\d+\.\d", texts[row.doc_id]) or not row.spans
        )
