"""Sentiment classification of review comments, including reviews without a usable score."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.reviews import MESSAGE
from orderloom.functions.parsing import time_literal
from orderloom.functions.text import words
from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import materialize


def predict_sentiment(scored_reviews: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the sentiment of each comment outside the training set from its text alone.

    Trains a naive Bayes model on labelled comments written before `train_before`. The model is
    stored as a table with one row per word, so the vocabulary size is unbounded. If the training
    comments contain no words, every prediction is 'neutral'.
    """
    is_before_cutoff = F.col("review_creation_date") < time_literal(train_before)
    is_training = F.isnotnull("review_score") & is_before_cutoff.eqNullSafe(True)
    comments = scored_reviews.filter("has_comment").withColumns(
        {
            "words": F.array_distinct(words(F.col(MESSAGE))),
            "digest": F.sha2(F.lower(MESSAGE), 256),
        }
    )
    training = comments.filter(is_training & F.col(MESSAGE).rlike(r"\p{L}"))
    holdout = comments.filter(~is_training)
    if class_counts := dict(training.groupBy("sentiment").count().collect()):
        holdout = skew_aware_join(
            holdout, _classify(holdout, training, class_counts), "digest"
        )
    else:
        holdout = holdout.withColumn("predicted_sentiment", F.lit("neutral"))
    return holdout.select("review_id", "order_id", "sentiment", "predicted_sentiment")


def _classify(
    comments: DataFrame, training: DataFrame, class_counts: Mapping[str, int]
) -> DataFrame:
    """Return the `predicted_sentiment` for each `digest`, ignoring out-of-vocabulary words."""
    smoothed_counts = materialize(
        training.select("sentiment", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *[
                (F.count_if(F.col("sentiment") == label) + 1).alias(label)
                for label in class_counts
            ]
        )
    )
    totals = smoothed_counts.agg(
        *[F.sum(label).alias(label) for label in class_counts]
    ).first()

    def score_class(label: str) -> Column:
        log_prob = math.log(class_counts[label]) + F.zeroifnull(
            F.sum(F.log(F.col(label) / totals[label]))
        )
        return F.struct(log_prob.alias("score"), F.lit(label).alias("name"))

    comment_words = comments.select(
        "digest", F.explode_outer("words").alias("word")
    ).distinct()
    prediction = F.array_max(F.array(*map(score_class, class_counts)))["name"].alias(
        "predicted_sentiment"
    )
    return (
        skew_aware_join(comment_words, smoothed_counts, "word")
        .groupBy("digest")
        .agg(prediction)
    )
