"""Tests for the quality and toxicity classifiers, including accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import corpus, queries
from orderloom.llm.quality import (
    classify_quality,
    fit_ranker,
    filter_by_strength_quantile,
)
from orderloom.llm.toxicity import fit_toxicity, fit_toxicity_to_labels
from tests.llm.corpora import make_documents_df, generate_text, read_corpus_rows
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    ("query", "label", "min_score", "least_found", "least_passed"),
    [
        (queries.quality_scores, "quality", 0.3, 0.99, 0.97),
        (queries.toxicity_scores, "toxic", 0.7, 0.85, 0.99),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_recall_and_specificity(
    spark, large_dir, query, label, min_score, least_found, least_passed
):
    labels = dict(read_corpus_rows(large_dir, "labels", "doc_id", label))
    scored = query(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= min_score)
        for row in scored
    )
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    actual, predicted = np.array(held_out).T
    assert predicted[actual == 1].mean() >= least_found
    assert 1 - predicted[actual == 0].mean() >= least_passed


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, sample_dir, tmp_path, query
):
    scored = query(spark, sample_dir)
    labels = corpus.read(spark, sample_dir, "labels").join(scored, "doc_id")
    flip_mask = F.col("held_out").cast("int")
    flipped = [
        F.col(name).bitwiseXOR(flip_mask).alias(name) for name in ("quality", "toxic")
    ]
    labels.select("doc_id", *flipped).write.parquet(str(tmp_path / "labels.parquet"))
    shuffled = (
        corpus.read(spark, sample_dir, "documents")
        .select("text", "doc_id")
        .repartition(3)
    )
    shuffled.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        scored
    )


def test_pairwise_ranker_selects_top_quantile(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 150) + " #" * (100 - n)) for n in range(100)]
    )
    rng = random.Random(0)
    pairs = [sorted(rng.sample(range(0, 100, 2), 2)) for _ in range(300)]
    preferences = make_df(
        spark, "loser_id long, winner_id long", [*pairs, (None, 1), (1, 777)]
    )
    selected_ids = [
        row.doc_id
        for row in filter_by_strength_quantile(
            docs, fit_ranker(docs, preferences), 0.7
        ).collect()
    ]
    assert len(selected_ids) == 30 and min(selected_ids) >= 60


@pytest.mark.parametrize(
    "labels", [[], [(1, 1, 0), (None, 0, 1), (2, None, None), (9, 0, 1)]]
)
def test_missing_class_rejects_only_blank_texts_and_flags_none_as_toxic(spark, labels):
    docs = make_documents_df(
        spark, [(1, "some words"), (2, None), (3, " "), (None, "more words")]
    )
    labels = make_df(spark, LABELS_SCHEMA, labels)
    classified = classify_quality(docs, labels)
    assert collect_sorted_rows(classified, "doc_id", "predicted") == [
        (None, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert (
        collect_sorted_rows(
            fit_toxicity_to_labels(docs, labels).classify(docs), "predicted"
        )
        == [(0,)] * 4
    )


@pytest.mark.parametrize("copies", [0, 500])
def test_detects_unlabelled_toxic_documents(spark, copies):
    # Synthetic insults: any word that begins with "zorbl".
    insults = {
        n: f" Zorbl{generate_text(n, 1)} zorbl{generate_text(-n - 1, 1)}!"
        for n in range(0, 1000, 5)
    }
    rows = [(n, generate_text(n, 60) + insults.get(n, "")) for n in range(1000)]
    duplicate_ids = range(1000, 1000 + copies)
    docs = make_documents_df(
        spark, [*rows, *[(n, rows[0][1]) for n in duplicate_ids], (-1, None), (-2, "")]
    )
    toxic_ids = [*insults, *duplicate_ids]
    positives = make_df(
        spark, "doc_id long", [(n,) for n in toxic_ids[::7]] * 2 + [(None,)]
    )
    model = fit_toxicity(docs, positives, prior=len(toxic_ids) / (1000 + copies))
    assert collect_sorted_rows(
        model.classify(docs).filter("predicted = 1"), "doc_id"
    ) == [(n,) for n in toxic_ids]
