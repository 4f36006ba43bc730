"""Reports on review scores and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.orders import DELIVERED, ESTIMATED, is_delivered
from orderloom.cleaning.reviews import MESSAGE
from orderloom.functions.text import words
from orderloom.operators.ranking import top_per_group


def score_by_delay(master: DataFrame) -> DataFrame:
    """Aggregate review scores by calendar days past the delivery estimate (negative if early)."""
    scored_count = F.count("review_score")
    negative_count = F.count_if(F.col("sentiment") == "negative")
    return (
        master.withColumn("delay_days", F.datediff(DELIVERED, ESTIMATED))
        .filter(is_delivered() & F.isnotnull("delay_days"))
        .groupBy("delay_days")
        .agg(
            F.count("*").alias("orders"),
            scored_count.alias("scored"),
            F.avg("review_score").alias("avg_score"),
            F.try_divide(negative_count, scored_count).alias("negative_share"),
        )
    )


def word_counts(scored_reviews: DataFrame) -> DataFrame:
    """Count the `reviews` containing each word and its total `occurrences`, per known sentiment."""
    tokenized = scored_reviews.filter(
        F.isnotnull("review_score") & F.isnotnull(MESSAGE)
    ).select("sentiment", words(F.col(MESSAGE)).alias("words"))
    # Emit each comment's distinct words and its full word list, so both counts use partial
    # aggregation before the shuffle and no comment id is needed.
    word_lists = F.posexplode(F.array(F.array_distinct("words"), "words")).alias(
        "list_no", "list"
    )
    return (
        tokenized.select("sentiment", word_lists)
        .select("sentiment", "list_no", F.explode("list").alias("word"))
        .groupBy("sentiment", "word")
        .agg(
            F.count_if(F.col("list_no") == 0).alias("reviews"),
            F.count_if(F.col("list_no") == 1).alias("occurrences"),
        )
    )


def top_terms(scored_reviews: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top words per sentiment by document frequency, breaking ties alphabetically."""
    order_by = [F.desc("reviews"), "word"]
    ranked = top_per_group(word_counts(scored_reviews), ["sentiment"], order_by, top_n)
    return ranked.select("sentiment", "place", "word", "reviews", "occurrences")
