"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Well-formed values are matched by strict rules. For the rest, such as obfuscated addresses, national
phone formats or two adjacent numbers, high-recall generators produce overlapping candidate spans,
which boosted trees score by format and context. Each PII kind has a threshold calibrated on
held-out examples. Documents are processed within their input partitions, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderloom.llm import corpus
from orderloom.llm.boosting import NUM_BINS, BoostedTrees, fit_trees
from orderloom.llm.pii_examples import Example, generate_synthetic_examples
from orderloom.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    describe,
    find_strict_spans,
)
from orderloom.llm.tasks import with_computed_columns

NUM_EXAMPLES = 6_000
_CANDIDATES_PER_CALL = 20_000
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, is_strict boolean>>"


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree classifier for candidate spans, with a redaction threshold per PII kind."""

    trees: BoostedTrees
    thresholds: np.ndarray

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add `pii_spans` and `redacted_text`, where each span is replaced by a tag such as `<EMAIL>`.

        A span has `kind`, `start` and `end` (code point offsets), and `is_strict`. Spans are sorted
        by start, then kind. Strict matches are always included; the model adds non-overlapping
        spans in descending order of probability. An empty text has no spans.
        """
        schema = f"pii_spans {_SPANS_SCHEMA}, redacted_text string"
        return with_computed_columns(docs, [corpus.text()], self._redact, schema)

    def find(self, texts: Sequence[str]) -> list[list[tuple[Span, bool]]]:
        """Return the sorted `(span, is_strict)` pairs for each text."""
        accepted: list[list[tuple[float, Span]]] = [[] for _ in texts]
        for text_idx, prob, span in self._accepted(texts):
            accepted[text_idx].append((-prob, span))
        return [
            _select_spans(text, sorted(candidates))
            for text, candidates in zip(texts, accepted)
        ]

    def _accepted(self, texts: Sequence[str]) -> Iterator[tuple[int, float, Span]]:
        candidates = (
            (i, span)
            for i, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_CALL)):
            probs = self.trees.probabilities(
                _extract_features([(texts[i], span) for i, span in batch])
            )
            for (text_idx, span), prob in zip(batch, probs.tolist()):
                if prob >= self.thresholds[span.kind]:
                    yield text_idx, prob, span

    def _redact(self, texts: pa.Array) -> list:
        is_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        candidate_texts = texts.filter(is_candidate).to_pylist()
        detected_spans = self.find(candidate_texts)
        spans_by_row: list[list[tuple]] = [[]] * len(texts)
        for row, spans in zip(
            pc.indices_nonzero(is_candidate).to_pylist(), detected_spans
        ):
            spans_by_row[row] = [
                (KINDS[s.kind], s.start, s.end, is_strict) for s, is_strict in spans
            ]
        redacted = pa.array(
            map(_replace_spans_with_tags, candidate_texts, detected_spans), texts.type
        )
        return [spans_by_row, pc.replace_with_mask(texts, is_candidate, redacted)]


def fit_pii_model(examples: Sequence[Example], precision: float = 0.97) -> PiiModel:
    """Fit the trees on three quarters of the labeled examples and calibrate thresholds on the rest.

    Each kind gets the lowest threshold of at least 0.5 at which its held-out candidates reach
    `precision`. If no threshold qualifies, the model adds no spans of that kind.
    """
    candidates = [
        (i, span)
        for i, (text, _) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    if not candidates:
        raise ValueError("The examples hold nothing that looks like personal data.")
    features = _extract_features([(examples[i].text, span) for i, span in candidates])
    labels = np.array([span in examples[i].spans for i, span in candidates])
    is_holdout = np.array([i % 4 == 3 for i, _ in candidates])
    kinds = np.array([span.kind for _, span in candidates])[is_holdout]
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    probs, labels = trees.probabilities(features[is_holdout]), labels[is_holdout]
    thresholds = [
        _find_lowest_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in range(len(KINDS))
    ]
    return PiiModel(trees, np.array(thresholds))


def redact_pii(docs: DataFrame, examples: int = NUM_EXAMPLES) -> DataFrame:
    """Fit a model on synthetic examples built from the corpus vocabulary and apply `PiiModel.redact`."""
    return fit_pii_model(generate_synthetic_examples(docs, examples)).redact(docs)


def _extract_features(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    return np.minimum([describe(text, span) for text, span in candidates], NUM_BINS - 1)


def _find_lowest_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.maximum(probs, 0.5)):
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return threshold
    return np.inf


def _select_spans(
    text: str, candidates: list[tuple[float, Span]]
) -> list[tuple[Span, bool]]:
    selected, covered = [], bytearray(len(text))
    strict_spans = [(span, True) for span in find_strict_spans(text)]
    for span, is_strict in strict_spans + [(span, False) for _, span in candidates]:
        if is_strict or covered.find(1, span.start, span.end) < 0:
            selected.append((span, is_strict))
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return sorted(selected)


def _replace_spans_with_tags(text: str, spans: list[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for span, _ in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{KINDS[span.kind].upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
