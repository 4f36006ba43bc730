"""Model tests: holdout accuracy, no data leakage, and valid output on any input."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.cleaning import queries as cleaned
from orderloom.cleaning.orders import APPROVED, DELIVERED, SHIPPED, PURCHASED
from orderloom.cleaning.reviews import MESSAGE, score_reviews
from orderloom.cleaning.sql import CLEAN_ORDERS, MASTER_TABLE, SCORED_REVIEWS
from orderloom.errors import JobError
from orderloom.functions.parsing import parse_time, time_literal
from orderloom.models import categories, queries
from orderloom.models.anomalies import anomaly_scores
from orderloom.models.categories import suggest_categories
from orderloom.models.delivery import (
    predict_delivery_days,
    predict_lateness,
    predict_open_orders,
)
from orderloom.models.demand import forecast_demand
from orderloom.models.queries import FORECAST_FROM, SNAPSHOT_TIME, TRAIN_BEFORE
from orderloom.models.recommendations import PRIOR_PURCHASES
from orderloom.models.sentiment import predict_sentiment
from orderloom.models.topics import complaint_topics
from orderloom.reports.queries import customer_orders
from orderloom.sources.tables import ParquetInputs, read_table
from tests.support import (
    assert_same_rows,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    fetch_sql_rows,
)

DELIVERIES = f"""
SELECT order_id, delivery_days, order_purchase_timestamp >= '{TRAIN_BEFORE}' AS held_out
FROM ({CLEAN_ORDERS}) WHERE delivery_days IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY order_id) = 1"""

PROMISED_DELIVERIES = f"""
SELECT order_id, is_late FROM ({CLEAN_ORDERS})
WHERE delivery_days IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
    AND order_purchase_timestamp >= '{TRAIN_BEFORE}'"""

STATE_DAYS = f"""
SELECT customer_state, order_purchase_timestamp::DATE AS day, count(*) FROM ({MASTER_TABLE})
WHERE customer_state IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

PURCHASES = f"""
SELECT DISTINCT order_purchase_timestamp < '{TRAIN_BEFORE}', customer_unique_id, unnest(product_ids)
FROM ({MASTER_TABLE})
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL"""


def test_delivery_days_model_scores_all_holdout_orders(spark, data_dir):
    predictions = collect_sorted_rows(queries.delivery_days_model(spark, data_dir))
    expected = [row[:2] for row in fetch_sql_rows(data_dir, DELIVERIES) if row[2]]
    assert [row[:2] for row in predictions] == expected
    assert all(0 <= days < math.inf for _, _, days in predictions)


def test_delivery_days_model_beats_median_baseline(spark, large_dir):
    train_days = [
        days
        for _, days, held_out in fetch_sql_rows(large_dir, DELIVERIES)
        if not held_out
    ]
    holdout = queries.delivery_days_model(spark, large_dir).toPandas()
    mae = (holdout.delivery_days - holdout.predicted_days).abs().mean()
    assert (
        mae
        <= 0.9 * (holdout.delivery_days - statistics.median(train_days)).abs().mean()
    )


def test_late_delivery_model_scores_all_holdout_orders(spark, data_dir):
    predictions = collect_sorted_rows(queries.late_delivery_model(spark, data_dir))
    assert [row[:2] for row in predictions] == fetch_sql_rows(
        data_dir, PROMISED_DELIVERIES
    )
    assert all(0 <= probability <= 1 for _, _, probability in predictions)


def test_late_delivery_model_meets_auc_threshold(spark, realistic_dir):
    holdout = queries.late_delivery_model(spark, realistic_dir).toPandas()
    late_ranks = holdout.late_probability.rank()[holdout.is_late]
    roc_auc = (late_ranks.mean() - (len(late_ranks) + 1) / 2) / (~holdout.is_late).sum()
    assert roc_auc >= 0.7


@pytest.mark.parametrize("predict", [predict_delivery_days, predict_lateness])
def test_post_purchase_timestamps_do_not_leak_into_predictions(
    spark, sample_dir, predict
):
    def collect_predictions(tables):
        return [
            (row[0], row[2])
            for row in collect_sorted_rows(predict(tables, TRAIN_BEFORE))
        ]

    def perturb_timestamp(column):
        is_holdout = parse_time(F.col(PURCHASED)) >= time_literal(TRAIN_BEFORE)
        is_valid = parse_time(F.col(column)).isNotNull()
        return F.when(is_holdout & is_valid, "2030-01-01 00:00:00").otherwise(
            F.col(column)
        )

    tables = ParquetInputs(spark, sample_dir)
    outcomes = {
        column: perturb_timestamp(column) for column in (APPROVED, SHIPPED, DELIVERED)
    }
    perturbed = {**tables, "shop_orders": tables["shop_orders"].withColumns(outcomes)}
    assert dict(collect_predictions(perturbed)) == pytest.approx(
        dict(collect_predictions(tables)), abs=1e-9
    )


def test_open_order_risk_scores_all_dated_open_orders(spark, data_dir):
    expected_sql = f"""
        SELECT order_id FROM ({CLEAN_ORDERS}) GROUP BY order_id
        HAVING NOT bool_or(order_status IN ('delivered', 'canceled', 'unavailable'))
            AND count(order_estimated_delivery_date - order_purchase_timestamp) > 0"""
    risks = collect_sorted_rows(queries.open_order_risk(spark, data_dir))
    assert [row[:1] for row in risks] == fetch_sql_rows(data_dir, expected_sql)
    assert all(days >= 0 and 0 <= probability <= 1 for *_, days, probability in risks)


def test_open_order_risk_is_higher_for_orders_delivered_late(spark, sample_dir):
    tables = ParquetInputs(spark, sample_dir)
    is_holdout = parse_time(F.col(PURCHASED)) >= time_literal(TRAIN_BEFORE)
    reopened_status = F.when(is_holdout, "shipped").otherwise(F.col("order_status"))
    orders = tables["shop_orders"].withColumn("order_status", reopened_status)
    risks = predict_open_orders({**tables, "shop_orders": orders}, datetime(2000, 1, 1))
    outcomes = risks.join(cleaned.clean_orders(spark, sample_dir), "order_id")
    mean_risk = dict(outcomes.groupBy("is_late").avg("late_probability").collect())
    assert mean_risk[True] > 2 * mean_risk[False]


def test_open_order_risk_increases_over_time_and_is_one_when_overdue(spark, sample_dir):
    overdue_sql = f"""
        SELECT order_id FROM ({CLEAN_ORDERS}) GROUP BY order_id
        HAVING max(order_estimated_delivery_date) < '{SNAPSHOT_TIME}'"""
    at_snapshot, at_purchase = (
        queries.open_order_risk(spark, sample_dir, as_of)
        .toPandas()
        .set_index("order_id")
        for as_of in (SNAPSHOT_TIME, datetime(2000, 1, 1))
    )
    is_overdue = at_snapshot.index.isin(
        [order_id for (order_id,) in fetch_sql_rows(sample_dir, overdue_sql)]
    )
    assert (
        set(at_snapshot.late_probability[is_overdue]) == {1}
        and at_snapshot.late_probability.min() < 0.5
    )
    assert (at_snapshot.late_probability - at_purchase.late_probability).min() > -1e-9
    assert (
        at_snapshot.predicted_days
        >= (SNAPSHOT_TIME - at_snapshot[PURCHASED]) / timedelta(1)
    ).all()


def test_sentiment_model_scores_all_comments_outside_training_set(spark, data_dir):
    expected_sql = f"""
        SELECT review_id, order_id, sentiment FROM ({SCORED_REVIEWS}) WHERE has_comment
            AND (sentiment <> 'unknown' AND review_creation_date < '{TRAIN_BEFORE}') IS NOT TRUE"""
    predictions = collect_sorted_rows(queries.review_sentiment_model(spark, data_dir))
    assert [row[:3] for row in predictions] == fetch_sql_rows(data_dir, expected_sql)
    assert {row[3] for row in predictions} <= {"positive", "neutral", "negative"}


def test_sentiment_model_meets_accuracy_threshold(spark, realistic_dir):
    holdout = queries.review_sentiment_model(spark, realistic_dir).toPandas()
    labeled = holdout[holdout.sentiment != "unknown"]
    assert (labeled.sentiment == labeled.predicted_sentiment).mean() >= 0.8


def test_sentiment_uses_all_tokens_and_ignores_case_and_review_score(spark):
    def make_review(review_id, score, message, offset_days):
        created_at = TRAIN_BEFORE + timedelta(offset_days)
        values = {"review_id": review_id, "review_score": score, MESSAGE: message}
        return {**values, "review_creation_date": created_at}

    # The review comments are synthetic.
    train = [
        make_review("past", "5", "great", -1),
        make_review("past", "1", "awful", -1),
    ]
    holdout = [
        make_review("a", "1", "GREAT", 0),
        make_review("b", "5", "hmm " * 10_000 + "Awful", 0),
    ]
    reviews = score_reviews(make_raw_df(spark, "order_reviews", *train, *holdout))
    predictions = predict_sentiment(reviews, TRAIN_BEFORE).select(
        "review_id", "predicted_sentiment"
    )
    assert collect_sorted_rows(predictions) == [("a", "positive"), ("b", "negative")]


def spelled(number):
    """Encode a number as a unique alphabetic token."""
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:06}")


def test_sentiment_keeps_rare_tokens_in_large_vocabulary(spark):
    filler = " ".join(map(spelled, range(100_001)))
    train_fields = {"review_creation_date": TRAIN_BEFORE - timedelta(1)}
    train = [
        ("5", filler),
        ("5", filler),
        ("5", filler),
        ("1", filler),
        ("1", f"{filler} zz zzz"),
    ]
    reviews = [
        {"review_score": score, MESSAGE: text, **train_fields} for score, text in train
    ]
    scored = score_reviews(
        make_raw_df(spark, "order_reviews", *reviews, {MESSAGE: "zz zzz"})
    )
    predictions = predict_sentiment(scored, TRAIN_BEFORE)
    assert collect_sorted_rows(predictions, "predicted_sentiment") == [("negative",)]


def test_category_imputation_raises_above_max_categories(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(categories, "MAX_CATEGORIES", 5)
    with pytest.raises(JobError, match="more than the 5"):
        queries.product_category_imputation(spark, sample_dir)


def test_category_imputation_assigns_training_label_to_all_products(spark, data_dir):
    expected_sql = """
        SELECT product_id,
            CASE WHEN product_category_name IS NULL THEN 'missing'
                WHEN product_id[-1] IN ('0', '1', '2') THEN 'test' ELSE 'train' END,
            product_category_name
        FROM products"""
    products = collect_sorted_rows(queries.product_category_imputation(spark, data_dir))
    assert [row[:3] for row in products] == fetch_sql_rows(data_dir, expected_sql)
    assert {row[3] for row in products} <= {
        row[2] for row in products if row[1] == "train"
    }


def test_category_imputation_meets_accuracy_threshold(spark, realistic_dir):
    products = queries.product_category_imputation(spark, realistic_dir).toPandas()
    holdout = products[products.data_split == "test"]
    assert (holdout.product_category_name == holdout.predicted_category).mean() >= 0.4


@pytest.mark.parametrize(("first_id", "expected"), [("p9", "toys"), ("p0", None)])
def test_category_imputation_handles_single_labeled_product_with_null_features(
    spark, first_id, expected
):
    products = [
        {"product_id": first_id, "product_category_name": "toys"},
        {"product_id": "p5"},
    ]
    predictions = suggest_categories(make_raw_df(spark, "products", *products))
    assert collect_sorted_rows(predictions, "predicted_category") == [(expected,)] * 2


def test_forecast_covers_four_weeks_for_each_known_state(spark, data_dir):
    actual = {
        (state, day): orders
        for state, day, orders in fetch_sql_rows(data_dir, STATE_DAYS)
    }
    states = sorted({state for state, day in actual if day < FORECAST_FROM})
    state_days = [
        (state, FORECAST_FROM + timedelta(i)) for state in states for i in range(28)
    ]
    forecast = collect_sorted_rows(queries.state_demand_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == [
        (*key, actual.get(key, 0)) for key in state_days
    ]
    assert all(0 <= row[3] < math.inf for row in forecast)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    actual = {
        (state, day): orders
        for state, day, orders in fetch_sql_rows(large_dir, STATE_DAYS)
    }
    model_error = naive_error = 0
    for state, day, orders, forecast in queries.state_demand_forecast(
        spark, large_dir
    ).collect():
        baseline_day = FORECAST_FROM + timedelta((day - FORECAST_FROM).days % 7 - 7)
        model_error += (orders - forecast) ** 2
        naive_error += (orders - actual.get((state, baseline_day), 0)) ** 2
    assert model_error < naive_error


def test_future_orders_do_not_leak_into_forecast(spark, sample_dir):
    orders = customer_orders(spark, sample_dir)
    train_orders = orders.where(F.col(PURCHASED).cast("date") < F.lit(FORECAST_FROM))
    forecasts = [forecast_demand(df, FORECAST_FROM) for df in (orders, train_orders)]
    assert_same_rows(
        *(collect_sorted_rows(forecast.drop("actual_orders")) for forecast in forecasts)
    )


def test_forecast_captures_yearly_seasonality(spark):
    def compute_mean_forecast(days_ago):
        midnight = datetime.fromisoformat(str(FORECAST_FROM))
        rows = [("AA", midnight - timedelta(days)) for days in days_ago]
        orders = make_df(
            spark, f"customer_state string, {PURCHASED} timestamp_ntz", rows * 5
        )
        return (
            forecast_demand(orders, FORECAST_FROM)
            .agg(F.avg("forecast_orders"))
            .first()[0]
        )

    assert compute_mean_forecast(range(1, 600)) == pytest.approx(5)
    assert compute_mean_forecast([*range(1, 600), *range(337, 367)]) > 7


def load_purchase_histories(data_dir):
    """Return training and holdout products per buyer, and training buyer counts per product."""
    buyers_sql = f"""
        SELECT customer_unique_id FROM ({MASTER_TABLE})
        WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp < '{TRAIN_BEFORE}'"""
    train = {buyer: set() for (buyer,) in fetch_sql_rows(data_dir, buyers_sql)}
    holdout = defaultdict(set)
    for is_train, buyer, product in fetch_sql_rows(data_dir, PURCHASES):
        (train if is_train else holdout)[buyer].add(product)
    return (
        train,
        holdout,
        Counter(product for purchased in train.values() for product in purchased),
    )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    train, _, popularity = load_purchase_histories(data_dir)
    category_by_product = dict(
        fetch_sql_rows(
            data_dir, "SELECT product_id, product_category_name FROM products"
        )
    )
    buyer_counts = pd.Series(popularity, dtype=float).sort_index()
    category = pd.Series(category_by_product, dtype=object).reindex(buyer_counts.index)
    category_totals = buyer_counts.groupby(category).transform("sum")

    expected = []
    for buyer, purchased in train.items():
        affinity = (
            category.map(category[list(purchased)].value_counts()) / category_totals
        )
        scores = buyer_counts * (
            affinity.fillna(0) + PRIOR_PURCHASES / buyer_counts.sum()
        )
        top_products = (
            scores.drop(purchased)
            .sort_values(ascending=False, kind="stable")
            .index[:10]
        )
        expected += [
            (buyer, rank, product) for rank, product in enumerate(top_products, 1)
        ]
    assert collect_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ) == sorted(expected)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    train, holdout, popularity = load_purchase_histories(large_dir)
    bestsellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    bestseller_hits = sum(
        not holdout[buyer].isdisjoint(
            [p for p in bestsellers[: len(purchased) + 10] if p not in purchased][:10]
        )
        for buyer, purchased in train.items()
    )
    recommendations = queries.product_recommendations(spark, large_dir).collect()
    hits = {buyer for buyer, _, product in recommendations if product in holdout[buyer]}
    assert len(hits) > bestseller_hits


def test_topic_counts_sum_to_negative_comment_count(spark, data_dir):
    count_sql = f"""
        SELECT count(*) FROM ({SCORED_REVIEWS}) WHERE sentiment = 'negative' AND has_comment"""
    topics = queries.review_complaint_topics(spark, data_dir).collect()
    assert [(sum(topic.reviews for topic in topics),)] == fetch_sql_rows(
        data_dir, count_sql
    )


def test_topic_model_recovers_synthetic_topics_and_late_lift(spark):
    # The review comments are synthetic.
    complaints = {
        "late": ["late", "waiting", "weeks", "courier", "delay"],
        "broken": ["broken", "cracked", "pieces", "dented", "shattered"],
        "wrong": ["wrong", "colour", "size", "different", "swapped"],
    }
    rng, reviews = random.Random(0), []
    for _ in range(600):
        label = rng.choice(list(complaints))
        tokens = [
            "the",
            "parcel",
            rng.choice(["awful", "never"]),
            *rng.sample(complaints[label], 3),
        ]
        reviews.append(
            {"order_id": label, "review_score": "1", MESSAGE: " ".join(tokens)}
        )
        reviews.append(
            {"order_id": "fine", "review_score": "5", MESSAGE: "the parcel is lovely"}
        )
    order_rows = [(label, label == "late") for label in complaints]
    orders = make_df(spark, "order_id string, is_late boolean", order_rows)

    topics = complaint_topics(
        score_reviews(make_raw_df(spark, "order_reviews", *reviews)), orders
    )
    actual = {
        frozenset(topic.terms.split()): topic.late_lift > 1
        for topic in topics.collect()
    }
    assert actual == {
        frozenset(terms): label == "late" for label, terms in complaints.items()
    }


def test_topic_model_detects_rare_topic_among_many_common_topics(spark):
    rng = random.Random(0)
    rare_terms = ["mouldy", "damp", "smell", "stains", "rotten"]
    common_topics = [
        [spelled(30 * topic + i) for i in range(30)] for topic in range(20)
    ]
    documents = [rng.sample(terms, 8) for terms in common_topics * 150] + [
        rare_terms
    ] * 15
    reviews = [{"review_score": "1", MESSAGE: " ".join(tokens)} for tokens in documents]
    orders = make_df(spark, "order_id string, is_late boolean", [])
    topics = complaint_topics(
        score_reviews(make_raw_df(spark, "order_reviews", *reviews)), orders
    )
    actual = collect_sorted_rows(topics, "reviews", "terms")
    assert [count for count, _ in actual] == [15] + [150] * 20
    assert set() < set(actual[0][1].split()) <= set(rare_terms)


def test_anomaly_scores_are_finite_for_all_orders(spark, data_dir):
    scores = collect_sorted_rows(
        queries.order_anomaly_scores(spark, data_dir), "order_id", "anomaly_score"
    )
    expected = fetch_sql_rows(
        data_dir, f"SELECT DISTINCT order_id FROM ({CLEAN_ORDERS})"
    )
    assert [row[:1] for row in scores] == expected
    assert all(0 <= score < math.inf for _, score in scores)


@pytest.mark.parametrize("column", ["price", "freight_value", "payment_value"])
def test_amounts_entered_in_cents_are_flagged(spark, sample_dir, column):
    is_injected = F.col("order_id").rlike("0[0-3]$")

    def inject_anomalies(df):
        if column not in df.columns:
            return df
        return df.withColumn(
            column, F.col(column) * F.when(is_injected, 100).otherwise(1)
        )

    scores = anomaly_scores(
        cleaned.clean_orders(spark, sample_dir),
        inject_anomalies(cleaned.clean_item_lines(spark, sample_dir)),
        inject_anomalies(cleaned.clean_payments(spark, sample_dir)),
        read_table(spark, sample_dir, "products"),
    )
    anomaly_rate = dict(
        scores.groupBy(is_injected)
        .agg(F.avg(F.col("is_anomaly").cast("int")))
        .collect()
    )
    assert anomaly_rate[True] > 0.9 and anomaly_rate[False] < 0.03
