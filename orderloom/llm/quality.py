"""Rank documents by quality with a Bradley-Terry model and apply a quantile threshold.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of the difference of their strengths, so the weights
are fitted by logistic regression on feature differences. The features are structural, such as
character distribution and repetition, and use no language-specific vocabulary.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.llm.arrays import RaggedArray, shingle_hashes, split_words, is_run_start
from orderloom.llm.numeric import fit_logistic, logit, sigmoid
from orderloom.llm.sampling import sample_by_hash, get_sampled_texts
from orderloom.llm.tasks import with_computed_columns

MAX_LABELS = 20_000
MAX_PAIRS = 60_000

# ASCII character classes whose frequencies are features. All other bytes form one extra class.
_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *".,'\"-",
]
_SYMBOLS = [char for char in string.punctuation if char not in _CLASSES]
_CLASS_OF_BYTE = bytes(
    next(
        (n for n, members in enumerate(_CLASSES + _SYMBOLS, 1) if chr(byte) in members),
        0,
    )
    for byte in range(256)
)
# Quantise strengths so that a corpus of any size has a small, exact histogram.
_GRID_STEP, _GRID_END = 1 / 256, 256


@dataclass(frozen=True)
class Ranker:
    """A linear model that maps text features to Bradley-Terry strengths."""

    weights: np.ndarray
    centre: np.ndarray

    def strengths(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the quantised strength of each feature row. Higher is better."""
        raw_strengths = ((feature_matrix - self.centre) * self.weights).sum(axis=1)
        return np.clip(
            np.round(raw_strengths / _GRID_STEP) * _GRID_STEP, -_GRID_END, _GRID_END
        )

    def rank(self, docs: DataFrame) -> DataFrame:
        """Add a `strength` column. Texts without words get the minimum possible strength."""
        return with_computed_columns(
            docs, [corpus.text()], self._rank, "strength double"
        )

    def _rank(self, texts: pa.Array) -> list[np.ndarray]:
        feature_matrix = features(texts)
        return [
            np.where(
                feature_matrix[:, 0] > 0, self.strengths(feature_matrix), -_GRID_END
            )
        ]


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on at most `max_pairs` (`winner_id`, `loser_id`) preference pairs.

    Pairs with a null or unknown id are ignored. If no pairs remain, all weights are zero.
    """
    pairs = preferences.select("winner_id", "loser_id").dropna()
    pairs = sample_by_hash(pairs, max_pairs, "winner_id", "loser_id")
    ids, feature_matrix = _collect_sample_features(
        docs, pairs.select(F.explode(F.array("*")).alias("doc_id"))
    )
    pair_ids = pairs.toPandas().to_numpy(np.int64)
    winners, losers = np.searchsorted(
        ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
    ).T
    return _fit_bradley_terry(feature_matrix, winners, losers)


def filter_by_strength_quantile(
    docs: DataFrame, ranker: Ranker, reject_fraction: float
) -> DataFrame:
    """Keep documents above the `reject_fraction` strength quantile, without splitting ties."""
    ranked = ranker.rank(docs)
    strengths, counts = _collect_strength_histogram(ranked)
    return ranked.where(
        F.col("strength") > _find_quantile_threshold(strengths, counts, reject_fraction)
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    min_score: float = 0.5,
    max_labels: int = MAX_LABELS,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Add `strength`, `score` (0 to 1) and `predicted` (1 if `score` >= `min_score`) columns.

    Samples at most `max_labels` rows of `labels` (`doc_id`, `quality` 0 or 1; other rows are
    ignored) and builds at most `max_pairs` preference pairs of a good document over a bad one. The
    labels also calibrate the probability of low quality at each strength, giving an estimate of the
    low-quality fraction of the corpus. That strength quantile is the decision threshold and maps to
    a score of `min_score`.

    Texts without words are rejected. If either label class is missing, all others are accepted.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .select(corpus.doc_id(), "quality")
        .dropna()
    )
    sampled_labels = sample_by_hash(valid_labels, max_labels, "doc_id", "quality")
    ids, feature_matrix = _collect_sample_features(docs, sampled_labels)
    label_rows = sampled_labels.toPandas().to_numpy(np.int64)
    label_rows = label_rows[np.isin(label_rows[:, 0], ids[feature_matrix[:, 0] > 0])]
    feature_matrix = feature_matrix[np.searchsorted(ids, label_rows[:, 0])]
    is_good = label_rows[:, 1] == 1

    positives = np.flatnonzero(is_good)
    negatives = np.flatnonzero(~is_good)
    n_pairs = min(max_pairs, len(positives) * len(negatives))
    rng = np.random.default_rng(0)
    winners, losers = (
        rng.permutation(np.resize(indices, n_pairs))
        for indices in (positives, negatives)
    )
    ranker = _fit_bradley_terry(feature_matrix, winners, losers)
    ranked = ranker.rank(docs)

    threshold = -1.0
    if n_pairs:
        strengths, counts = _collect_strength_histogram(ranked)
        low_quality_probs = _estimate_low_quality_probability(
            ranker.strengths(feature_matrix), is_good, strengths
        )
        threshold = _find_quantile_threshold(
            strengths, counts, np.average(low_quality_probs, weights=counts)
        )
    score = 1 / (1 + F.exp(threshold - logit(min_score) - F.col("strength")))
    return ranked.withColumns(
        {"score": score, "predicted": (score >= min_score).cast("int")}
    )


def features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Column 0 is zero if and only if the text has no words."""
    words = split_words(texts)
    hashes, text = words.hashes(), words.text
    n_words = np.maximum(hashes.sizes, 1)
    lengths = words.ends - words.starts

    n_classes = 1 + len(_CLASSES) + len(_SYMBOLS)
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, text.sizes)
    bin_indices += np.frombuffer(
        text.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    char_frequencies = counts / np.maximum(text.sizes, 1)[:, None]

    word_masks = [lengths <= 3, lengths > 20, ~is_run_start(hashes.rows, hashes.values)]
    ratios = np.column_stack(
        [
            char_frequencies[:, -len(_SYMBOLS) :].sum(axis=1),
            *[words.by_text(mask).sums() / n_words for mask in word_masks],
            *[
                _duplicate_shingle_ratio(shingle_hashes(hashes, size))
                for size in (1, 2, 4)
            ],
        ]
    )
    mean_length = words.by_text(lengths).sums() / n_words
    length_features = np.log1p([hashes.sizes, mean_length]).T
    return np.column_stack(
        [length_features, ratios, np.sqrt(ratios), np.sqrt(char_frequencies)]
    )


def _duplicate_shingle_ratio(shingles: RaggedArray) -> np.ndarray:
    distinct, _ = shingles._replace(values=shingles.values >> 32).tally()
    return (shingles.sizes - distinct.sizes) / np.maximum(shingles.sizes, 1)


def _extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
    feature_matrix = features(texts)
    return [
        RaggedArray(
            feature_matrix.ravel(), np.arange(len(texts) + 1) * feature_matrix.shape[1]
        ).to_lists()
    ]


def _collect_sample_features(
    docs: DataFrame, sample_df: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sampled document ids in ascending order, with one feature row per id."""
    features_df = with_computed_columns(
        get_sampled_texts(docs, sample_df),
        [F.col("text")],
        _extract_feature_lists,
        "row array<double>",
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.min("row").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = features(pa.array([""])).shape[1]
    values = table["row"].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_numpy(), values.reshape(-1, n_features)


def _fit_bradley_terry(
    feature_matrix: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> Ranker:
    if not len(winners):
        return Ranker(*np.zeros((2, feature_matrix.shape[1])))
    # Floor the scale so that characters that are rare in the sample do not get huge weights.
    scale = np.maximum(feature_matrix.std(axis=0), 0.05)
    differences = (feature_matrix[winners] - feature_matrix[losers]) / scale
    weights = fit_logistic(
        differences, np.ones(len(winners)), len(winners) / len(feature_matrix)
    )
    return Ranker(weights / scale, feature_matrix.mean(axis=0))


def _estimate_low_quality_probability(
    train_strengths: np.ndarray, is_good: np.ndarray, strengths: np.ndarray
) -> np.ndarray:
    slope, intercept = fit_logistic(
        np.column_stack([train_strengths, np.ones(len(train_strengths))]),
        1.0 - is_good,
        0.01,
    )
    return sigmoid(slope * strengths + intercept)


def _collect_strength_histogram(ranked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = ranked.groupBy("strength").count().toArrow().sort_by("strength")
    return table["strength"].to_numpy(), table["count"].to_numpy()


def _find_quantile_threshold(
    strengths: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return the midpoint between strengths whose cumulative row fraction is nearest `quantile`."""
    if not len(counts):
        return 0.0
    cumulative_counts = np.append(0, np.cumsum(counts))
    midpoints = (strengths[1:] + strengths[:-1]) / 2
    thresholds = np.concatenate([strengths[:1] - 1, midpoints, strengths[-1:] + 1])
    return float(
        thresholds[
            np.abs(cumulative_counts - quantile * cumulative_counts[-1]).argmin()
        ]
    )
