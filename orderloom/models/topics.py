"""Topic modelling of recurring complaints in negative review comments.

Comments are too short for latent Dirichlet allocation, so spectral clustering of complaint word
co-occurrences determines both the topics and their number. The co-occurrence matrix is never
materialized: Spark computes its product with a few vectors directly from the comments. Feature
hashing bounds the vector size without truncating the vocabulary; the few words that collide in a
hash bucket (`slot`) are assigned the same topic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.cleaning.reviews import MESSAGE
from orderloom.functions.text import words
from orderloom.operators.joins import skew_aware_join
from orderloom.operators.ranking import top_per_group
from orderloom.reports.reviews import word_counts
from orderloom.scratch import materialize, self_contained

NUM_HASH_BUCKETS = 1 << 18
TERMS_PER_TOPIC = 8
# A complaint word must appear in at least MIN_COMMENTS negative comments, with at least MIN_LIFT
# times its relative frequency in other comments. This avoids a language-specific stop word list.
MIN_COMMENTS = 3
MIN_LIFT = 3.0
# A word is assigned to the topic that exceeds this share of its weight. Words with no dominant
# topic are treated as generic negative terms.
_MIN_TOPIC_SHARE = 0.7
# Noise produces eigenvalues of both signs, so a topic's eigenvalue must exceed the magnitude of
# the most negative one by this factor.
_MIN_SIGNAL_TO_NOISE = 1.5
_FIRST_WIDTH, _PASSES = 16, 7


@self_contained
def complaint_topics(scored_reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per complaint topic with its terms, review count and late-delivery metrics.

    Topics are learned from the text alone. Each negative comment is assigned to the topic with the
    most matching words, or to topic 0 if none match. `late_share` is computed over comments matched
    to an order. A `late_lift` above 1 means that the topic has a higher late-delivery rate than
    complaints overall.
    """
    negative_reviews = scored_reviews.filter(
        (F.col("sentiment") == "negative") & F.col("has_comment")
    )
    hashed_words = F.array_distinct(
        F.transform(words(F.col(MESSAGE)), _hash_bucket)
    ).alias("slots")
    complaints = materialize(
        negative_reviews.select("order_id", "review_score", hashed_words)
    )
    vocabulary = _complaint_words(scored_reviews)
    slot_counts = (
        vocabulary.groupBy("slot").agg(F.sum("negative").alias("uses")).toArrow()
    )
    slots = slot_counts.sort_by([("uses", "descending"), ("slot", "ascending")])[
        "slot"
    ].to_numpy()
    clusters = _cluster_words(
        partial(_multiply_cooccurrence, complaints, slots), len(slots)
    )
    assign_topic = _make_topic_assigner([slots[cluster] for cluster in clusters])

    topic_words = vocabulary.withColumn(
        "topic_no", assign_topic(F.array("slot"))
    ).filter("topic_no > 0")
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    terms = (
        top_per_group(
            topic_words, ["topic_no"], [F.desc("negative"), "word"], TERMS_PER_TOPIC
        )
        .groupBy("topic_no")
        .agg(F.array_join(sorted_words, " ").alias("terms"))
    )
    late_flags = orders.groupBy("order_id").agg(F.bool_or("is_late").alias("is_late"))
    topic_stats = (
        skew_aware_join(
            complaints.withColumn("topic_no", assign_topic("slots")),
            late_flags,
            "order_id",
        )
        .groupBy("topic_no")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("review_score").alias("avg_score"),
            F.count("is_late").alias("matched_reviews"),
            F.count_if("is_late").alias("late_reviews"),
        )
    )
    global_window = Window.partitionBy()
    overall_late_share = F.try_divide(
        F.sum("late_reviews").over(global_window),
        F.sum("matched_reviews").over(global_window),
    )
    late_share = F.try_divide("late_reviews", "matched_reviews")
    return (
        terms.join(topic_stats, "topic_no", "right")
        .fillna({"terms": ""})
        .withColumns(
            {
                "late_share": late_share,
                "late_lift": F.try_divide(late_share, overall_late_share),
            }
        )
    )


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(NUM_HASH_BUCKETS))


def _complaint_words(scored_reviews: DataFrame) -> DataFrame:
    """Return each complaint `word` with its hash bucket (`slot`) and `negative` comment count."""
    is_negative = F.col("sentiment") == "negative"
    frequencies = materialize(
        word_counts(scored_reviews)
        .groupBy("word")
        .agg(
            F.sum(F.when(is_negative, F.col("reviews")).otherwise(0)).alias("negative"),
            F.sum(F.when(~is_negative, F.col("reviews")).otherwise(0)).alias("other"),
        )
    )
    baseline_ratio = frequencies.select(
        F.sum("negative") / (F.sum("other") + 1)
    ).scalar()
    meets_min_lift = F.col("negative") >= MIN_LIFT * baseline_ratio * F.col("other")
    vocabulary = frequencies.filter(
        (F.col("negative") >= MIN_COMMENTS) & meets_min_lift
    )
    return vocabulary.withColumn("slot", _hash_bucket(F.col("word")))


def _multiply_cooccurrence(
    complaints: DataFrame, slots: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the zero-diagonal co-occurrence matrix by `block`, down-weighting long comments."""
    block_size = block.shape[1]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(block)
        for batch in batches:
            matches = pc.index_in(batch["slots"].flatten(), pa.array(slots))
            comment_idx = (
                pc.list_parent_indices(batch["slots"])
                .filter(matches.is_valid())
                .to_numpy()
            )
            word_idx = matches.drop_null().to_numpy()
            comment_sums = np.zeros((batch.num_rows, block_size))
            np.add.at(comment_sums, comment_idx, block[word_idx])
            num_other_words = np.maximum(np.bincount(comment_idx)[comment_idx] - 1, 1)
            np.add.at(
                product,
                word_idx,
                (comment_sums[comment_idx] - block[word_idx])
                / num_other_words[:, None],
            )
        flat_indices = np.flatnonzero(product)
        yield pa.record_batch(
            {"cell": flat_indices, "value": product.flat[flat_indices]}
        )

    partial_products = complaints.select("slots").mapInArrow(
        multiply_partition, "cell long, value double"
    )
    flat_indices, values = map(
        np.asarray, partial_products.groupBy("cell").sum("value").toArrow().columns
    )
    return np.bincount(flat_indices, values, block.size).reshape(block.shape)


def _cluster_words(
    multiply: Callable[[np.ndarray], np.ndarray], vocab_size: int
) -> list[list[int]]:
    """Return each topic's word indices, with the topic of the most frequent word first."""
    degrees = multiply(np.ones((vocab_size, 1)))
    if not degrees.any():
        return []
    # Regularise the degrees to keep rare words from forming their own topics.
    scale = 1 / np.sqrt(degrees + degrees.mean() / 2)
    num_topics = block_size = _FIRST_WIDTH // 2
    while num_topics >= block_size:
        block_size *= 2
        eigenvalues, eigenvectors = _extreme_eigenpairs(
            lambda v: scale * multiply(scale * v), vocab_size, block_size
        )
        num_topics = max(
            (eigenvalues > _MIN_SIGNAL_TO_NOISE * -eigenvalues[0]).sum(), 1
        )
    embeddings = eigenvectors[:, -num_topics:]

    # Anchor each topic at the word with the largest residual after projecting out earlier anchors.
    anchors, residuals = [], embeddings
    for _ in range(num_topics):
        anchors.append(np.linalg.norm(residuals, axis=1).argmax())
        anchor = residuals[anchors[-1]]
        residuals = residuals - np.outer(residuals @ anchor, anchor) / (anchor @ anchor)
    weights = (embeddings @ np.linalg.inv(embeddings[anchors])).clip(0)
    is_member = weights > _MIN_TOPIC_SHARE * weights.sum(axis=1, keepdims=True) + 1e-9
    return sorted(np.flatnonzero(mask).tolist() for mask in is_member.T)


def _extreme_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], dimension: int, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate eigenvalues (ascending) and their eigenvectors using block Lanczos.

    Only the `block_size` most extreme eigenpairs are reliable.
    """
    basis = products = np.empty((dimension, 0))
    block = np.random.default_rng(0).standard_normal((dimension, block_size))
    while basis.shape[1] < min(dimension, _PASSES * block_size):
        new_vectors = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = multiply(new_vectors)
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, block])
    eigenvalues, coefficients = np.linalg.eigh(basis.T @ products)
    return eigenvalues, basis @ coefficients


def _make_topic_assigner(topics: list[np.ndarray]) -> Callable[[Column | str], Column]:
    """Build a UDF that maps an array of hash buckets to the topic with the most matches.

    The UDF breaks ties by the lowest topic number and returns 0 if no topic matches.
    """
    topic_by_slot = np.zeros(NUM_HASH_BUCKETS, np.int32)
    stride = len(topics) + 1
    for topic_no, slots in enumerate(topics, 1):
        topic_by_slot[slots] = topic_no

    @F.arrow_udf("int")
    def assign_topic(slots: pa.Array) -> pa.Array:
        topic_ids = topic_by_slot[slots.flatten()]
        comment_idx = pc.list_parent_indices(slots).to_numpy()
        flat_indices, counts = np.unique(
            (comment_idx * stride + topic_ids)[topic_ids > 0], return_counts=True
        )
        best_scores = np.zeros(len(slots), np.int64)
        np.maximum.at(
            best_scores, flat_indices // stride, counts * stride - flat_indices % stride
        )
        return pa.array(-best_scores % stride, pa.int32())

    return assign_topic
