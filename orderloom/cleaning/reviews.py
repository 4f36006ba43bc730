"""Clean customer reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.parsing import is_number
from orderloom.functions.text import has_text

MESSAGE = "review_comment_message"
# Sentiment labels for scores 1 to 5.
SENTIMENTS = ["negative", "negative", "neutral", "positive", "positive"]


def parse_score(raw_score: Column) -> Column:
    """Parse a score from 1 to 5 and truncate it to an integer; null for any other input."""
    score = raw_score.try_cast("double")
    return F.when(
        is_number(raw_score) & score.between(1, len(SENTIMENTS)), score.try_cast("int")
    )


def score_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Validate review scores and add `has_comment` and `sentiment`. No rows are dropped."""
    sentiment = F.coalesce(
        F.try_element_at(F.lit(SENTIMENTS), "review_score"), F.lit("unknown")
    )
    return raw_reviews.withColumn(
        "review_score", parse_score(F.col("review_score"))
    ).withColumns({"has_comment": has_text(F.col(MESSAGE)), "sentiment": sentiment})


def clean_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return the latest review per order, even if its score is invalid.

    Ties are broken by highest review ID, then highest score, then presence of a comment.
    Comment text is never shuffled.
    """
    sort_key = F.struct(
        "review_creation_date", "review_id", "review_score", "has_comment", "sentiment"
    )
    return (
        score_reviews(raw_reviews.filter(F.isnotnull("order_id")))
        .groupBy("order_id")
        .agg(F.max(sort_key).alias("latest"))
        .select(
            "order_id",
            "latest.review_score",
            "latest.has_comment",
            "latest.sentiment",
            "latest.review_creation_date",
        )
    )
