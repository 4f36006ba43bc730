"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Moderation usually confirms some toxic documents and leaves the rest unlabelled. Non-negative
positive-unlabelled (nnPU) learning (Kiryo et al., 2017) estimates the loss on non-toxic text as the
loss on all text minus the positives' contribution, weighted by the known class prior. The estimate
is clamped at zero, since the model starts to overfit once it goes negative.

Features are length-normalised frequencies of hashed words and word prefixes, so the model learns
offensive words and stems in any language without a built-in word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.llm.arrays import (
    NOT_ALPHANUMERIC,
    RaggedArray,
    from_arrow_lists,
    sizes_to_offsets,
    mix64,
    shingle_hashes,
    split_words,
)
from orderloom.llm.numeric import sigmoid
from orderloom.llm.sampling import sample_by_hash, get_sampled_texts
from orderloom.llm.tasks import with_computed_columns, pieces, distribute_library

MAX_POSITIVES = 10_000
MAX_UNLABELLED = 40_000

_SLOT_BITS = 22
_STEM_BYTES = range(4, 9)
_TYPICAL_WORDS = 100
_SELECTION_PASSES = 3
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 400, 0.1, 1e-6
# The initial weight lets any selected term flag a text on its own. Without a lower bound, the bias
# would keep decreasing and long texts with few offensive words would become false negatives.
_FIRST_WEIGHT, _LOWEST_BIAS = 8.0, -4.5


@dataclass(frozen=True)
class _TermIndex:
    """Maps a subset of the fixed hash slots to feature indices, in the order given."""

    slots: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        slot_to_index = np.full(1 << _SLOT_BITS, -1, np.int32)
        slot_to_index[self.slots] = np.arange(len(self.slots))
        return slot_to_index

    def rates(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's term indices and their length-normalised counts."""
        rows, slots, n_words = _hash_terms(texts)
        indices = self._numbers[slots]
        doc_terms, counts = _count_terms_per_row(
            rows[indices >= 0], indices[indices >= 0], len(texts)
        )
        return doc_terms, counts / np.sqrt(1 + n_words[doc_terms.rows] / _TYPICAL_WORDS)

    def describe(self, texts: DataFrame) -> DataFrame:
        """Add the term indices and normalised counts as the array columns `terms` and `rates`."""
        schema = "terms array<int>, rates array<double>"
        return with_computed_columns(texts, [F.col("text")], self._lists, schema)

    def _lists(self, texts: pa.Array) -> list[pa.Array]:
        doc_terms, rates = self.rates(texts)
        return [doc_terms.to_lists(), doc_terms._replace(values=rates).to_lists()]


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with non-negative weights over terms that indicate toxicity."""

    terms: _TermIndex
    weights: np.ndarray
    bias: float

    def classify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add a `score` in [0, 1] and a `predicted` label that is 1 when `score >= min_score`.

        Texts with none of the model's terms, including empty texts, get the lowest score.
        """
        scored = with_computed_columns(
            docs, [corpus.text()], self._score, "score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))

    def _score(self, texts: pa.Array) -> list[np.ndarray]:
        doc_terms, rates = self.terms.rates(texts)
        weighted_sums = np.bincount(
            doc_terms.rows, self.weights[doc_terms.values] * rates, len(texts)
        )
        return [sigmoid(self.bias + weighted_sums)]


def fit_toxicity(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit a model with each `doc_id` in `positive_ids` as positive and all `docs` as unlabelled.

    `prior` is the fraction of toxic documents in the corpus. Terms are selected using counts over
    the whole corpus. Weights are fitted on at most `max_positives` positive and `max_unlabelled`
    unlabelled documents, with exact duplicates and most near-duplicates counted once. Null and
    unknown ids are ignored. With no positives, nothing is classified as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1.")
    with corpus.workspace(docs.sparkSession, "toxicity") as scratch:
        sampled_positives = scratch.save(
            _sample_documents(docs, positive_ids, max_positives)
        )
        positives = scratch.save(
            sampled_positives.groupBy("family").agg(F.max("text").alias("text"))
        )
        terms = _select_toxic_terms(
            positives, sampled_positives, docs.select(corpus.text()), prior
        )
        if not len(terms.slots):
            return ToxicityModel(terms, np.empty(0), _LOWEST_BIAS)
        unlabelled = _sample_documents(docs, docs, max_unlabelled)
        weights = _minimise_risk(
            _FeatureMatrix(positives, terms), _FeatureMatrix(unlabelled, terms), prior
        )
    return ToxicityModel(terms, weights[:-1], weights[-1])


def fit_toxicity_to_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit with `toxic` = 1 rows as positives. Rows with 0 are used only to estimate the prior."""
    valid_labels = labels.filter(F.col("toxic").isin(0, 1))
    prior = valid_labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(docs, valid_labels.filter(F.col("toxic") == 1), prior)


def _sample_documents(
    docs: DataFrame, candidates: DataFrame, sample_size: int
) -> DataFrame:
    """Sample texts and add `family`, a MinHash value that near-duplicates are likely to share."""
    texts = get_sampled_texts(
        docs,
        sample_by_hash(
            candidates.select(corpus.doc_id()).dropna(), sample_size, "doc_id"
        ),
    )
    return with_computed_columns(
        texts, [F.col("text")], _min_shingle_hashes, "family long"
    )


def _min_shingle_hashes(texts: pa.Array) -> list[np.ndarray]:
    shingles = shingle_hashes(split_words(texts).hashes(), 3)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max, np.int64)
    np.minimum.at(min_hashes, shingles.rows, shingles.values.view(np.int64))
    return [min_hashes]


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash slot of every word and prefix, and each text's word count."""
    words = split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    word_hashes = words.hashes()
    prefixes = words.heads()
    word_lengths = words.ends - words.starts
    rows = [word_hashes.rows]
    hashes = [word_hashes.values]
    for prefix_length in _STEM_BYTES:
        eligible_indices = np.flatnonzero(word_lengths >= prefix_length)
        prefixes = prefixes[eligible_indices]
        word_lengths = word_lengths[eligible_indices]
        rows.append(rows[-1][eligible_indices])
        hashes.append(mix64(prefixes << 8 * (8 - prefix_length)))
    slots = (np.concatenate(hashes) >> 64 - _SLOT_BITS).view(np.int64)
    return np.concatenate(rows), slots, word_hashes.sizes


def _count_terms_per_row(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[RaggedArray, np.ndarray]:
    packed_keys, counts = np.unique(rows << _SLOT_BITS | values, return_counts=True)
    sizes = np.bincount(packed_keys >> _SLOT_BITS, minlength=n_rows)
    return (
        RaggedArray(packed_keys & (1 << _SLOT_BITS) - 1, sizes_to_offsets(sizes)),
        counts,
    )


def _document_frequencies(
    texts: DataFrame, target_slots: np.ndarray | None = None
) -> tuple[np.ndarray, int]:
    """Return each slot's relative document frequency and the total document count.

    Frequencies are smoothed to stay below 1. If `target_slots` is given, all other slots are zero.
    """
    distribute_library(texts.sparkSession)
    n_slots = 1 << _SLOT_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots + 1, np.int64)
        for chunk in pieces(batches):
            rows, slots, _ = _hash_terms(chunk["text"])
            np.add.at(
                counts, _count_terms_per_row(rows, slots, len(chunk))[0].values, 1
            )
            counts[n_slots] += len(chunk)
        slots = (
            np.arange(n_slots + 1)
            if target_slots is None
            else np.append(target_slots, n_slots)
        )
        slots = slots[counts[slots] > 0]
        yield pa.record_batch({"slot": slots, "n": counts[slots]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "slot long, n long"
    )
    slot_totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_slots + 1, np.int64)
    counts[slot_totals["slot"].to_numpy()] = slot_totals["n"].to_numpy()
    return counts[:n_slots] / (counts[n_slots] + 1), int(counts[n_slots])


def _select_toxic_terms(
    positives: DataFrame,
    positives_with_duplicates: DataFrame,
    all_texts: DataFrame,
    prior: float,
) -> _TermIndex:
    """Select terms that occur mostly in toxic documents and are significantly enriched in them.

    Later passes test only the positives that contain none of the terms selected so far, which makes
    terms from rare languages easier to detect.
    """
    positive_freq, n_positives = _document_frequencies(positives)
    slots = np.flatnonzero(positive_freq * n_positives > 1)
    if not len(slots):
        return _TermIndex(slots)
    # A heavily duplicated toxic text must not inflate the baseline frequency of its terms.
    corpus_freq = _document_frequencies(all_texts, slots)[0][slots]
    toxic_share = prior * positive_freq[slots]
    clean_share = (
        corpus_freq
        - prior * _document_frequencies(positives_with_duplicates, slots)[0][slots]
    )
    baseline = np.maximum(
        clean_share + toxic_share, np.minimum(corpus_freq, toxic_share)
    ).clip(max=1 - 1e-9)
    is_precise = toxic_share >= baseline / 2
    is_selected = np.zeros(len(slots), bool)
    for pass_index in range(_SELECTION_PASSES):
        if pass_index:
            unmatched_positives = (
                _TermIndex(slots[is_selected])
                .describe(positives)
                .filter(F.size("terms") == 0)
            )
            positive_freq, n_positives = _document_frequencies(
                unmatched_positives, slots[is_precise]
            )
        observed = np.maximum(positive_freq[slots], baseline)
        kl_divergence = observed * np.log(observed / baseline) + (
            1 - observed
        ) * np.log((1 - observed) / (1 - baseline))
        is_significant = is_precise & (
            n_positives * kl_divergence > 0.75 * np.log(len(slots))
        )
        if not is_significant.any():
            break
        is_selected |= is_significant
    return _TermIndex(slots[is_selected])


class _FeatureMatrix:
    """Sparse term-rate matrix with one row per near-duplicate group and a trailing bias column."""

    def __init__(self, texts: DataFrame, terms: _TermIndex) -> None:
        table = (
            terms.describe(texts)
            .groupBy("family")
            .agg(F.max(F.struct("terms", "rates")).alias("row"))
            .select("family", "row.*")
            .toArrow()
            .sort_by("family")
        )
        doc_terms = from_arrow_lists(table["terms"].combine_chunks())
        self._rows = doc_terms.rows
        self._terms = doc_terms.values
        self._rates = from_arrow_lists(table["rates"].combine_chunks()).values
        self.n_rows = len(table)
        self.n_terms = len(terms.slots)

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss if all rows are negative) and its gradient."""
        weighted_sums = np.bincount(
            self._rows, weights[self._terms] * self._rates, self.n_rows
        )
        scores = sigmoid(weights[-1] + weighted_sums)
        logit_grads = scores * (1 - scores) / self.n_rows
        term_grads = np.bincount(
            self._terms, logit_grads[self._rows] * self._rates, self.n_terms
        )
        return scores.mean(), np.append(term_grads, logit_grads.sum())


def _minimise_risk(
    positives: _FeatureMatrix, unlabelled: _FeatureMatrix, prior: float
) -> np.ndarray:
    """Minimise the nnPU risk with Adam and return the term weights followed by the bias."""
    weights = np.append(np.full(positives.n_terms, _FIRST_WEIGHT), _LOWEST_BIAS)
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, _STEPS + 1):
        positive_score, positive_grad = positives.mean_score(weights)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(weights)
        # The risk is prior * (1 - positive_score) + max(0, negative_risk). The second term counts
        # only the loss above the baseline score of an empty text.
        negative_risk = (
            unlabelled_score
            - prior * positive_score
            - (1 - prior) * sigmoid(_LOWEST_BIAS)
        )
        gradient = _WEIGHT_DECAY * weights - prior * positive_grad
        if negative_risk >= 0:
            gradient += unlabelled_grad - prior * positive_grad
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-4
        weights -= _STEP_SIZE * first_moment / (1 - 0.9**step) / scale
        weights = np.maximum(
            weights, np.append(np.zeros(positives.n_terms), _LOWEST_BIAS)
        )
    return weights
