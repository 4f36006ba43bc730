"""Delivery time and late-delivery prediction at the time of purchase.

Both predictions come from a single regression on log delivery time. The regression learns from
every past delivery, whereas a lateness classifier would depend on the few late ones.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.locations import compute_zip_coordinates
from orderloom.cleaning.orders import (
    DELIVERED,
    ESTIMATED,
    TERMINAL_STATUSES,
    PURCHASED,
    clean_orders,
)
from orderloom.functions.parsing import time_literal
from orderloom.operators.joins import skew_aware_join
from orderloom.reports.delivery import with_party_location, shipping_km
from orderloom.scratch import materialize, self_contained
from orderloom.sources.tables import Tables

SECONDS_PER_DAY = 86_400
# Durations outside this range of days are treated as data errors and clamped to the nearest bound.
DELIVERY_DAYS_BOUNDS = (0.5, 365.0)

_FEATURE_COLUMNS = ("km", "root_km", "log_units", "log_weight", "log_promised_days")
_TARGET = "log_days"
# These columns are target-encoded using the delivery times of past orders with the same value.
_TARGET_ENCODING_KEYS = ("seller_id", "customer_state", "week_of_year")
# Smoothing pseudo-count that shrinks the encodings of small groups towards the global mean.
_PRIOR_ORDERS = 8


@self_contained
def predict_delivery_days(tables: Tables, train_before: datetime) -> DataFrame:
    """Return actual and predicted days for deliveries purchased at or after `train_before`."""
    deliveries = _filter_valid_deliveries(clean_orders(tables["shop_orders"]))
    predictions = _predict(
        deliveries, F.col(PURCHASED) < time_literal(train_before), tables
    )
    return predictions.select("order_id", "delivery_days", "predicted_days")


@self_contained
def predict_lateness(tables: Tables, train_before: datetime) -> DataFrame:
    """Return `is_late` and `late_probability` for deliveries purchased at or after `train_before`."""
    deliveries = _filter_valid_deliveries(
        clean_orders(tables["shop_orders"]).filter(F.isnotnull(ESTIMATED))
    )
    predictions = _predict(
        deliveries, F.col(PURCHASED) < time_literal(train_before), tables
    )
    return predictions.select("order_id", "is_late", "late_probability")


@self_contained
def predict_open_orders(tables: Tables, as_of: datetime) -> DataFrame:
    """Train on all deliveries and predict delivery time and lateness for each open order.

    Predictions are conditioned on the order not having arrived by `as_of`: `late_probability` is 1
    once the estimate has passed, and `predicted_days` is never less than the elapsed days.

    An order is open if none of its rows has a terminal status. It must have a purchase time and a
    delivery estimate; if its rows conflict on those, the row with the earliest purchase is used.
    """
    orders = clean_orders(tables["shop_orders"])
    has_timestamps = F.isnotnull(PURCHASED) & F.isnotnull(ESTIMATED)
    open_orders = (
        orders.groupBy("order_id")
        .agg(
            F.bool_or(F.col("order_status").isin(TERMINAL_STATUSES)).alias(
                "is_finished"
            ),
            F.min(
                F.when(has_timestamps, F.struct(PURCHASED, ESTIMATED, "customer_id"))
            ).alias("first"),
        )
        .filter(~F.col("is_finished") & F.isnotnull("first"))
        .select("order_id", "first.*")
    )
    combined_orders = _filter_valid_deliveries(orders).unionByName(
        open_orders, allowMissingColumns=True
    )
    return _predict(
        combined_orders, F.isnotnull("delivery_days"), tables, as_of
    ).select("order_id", PURCHASED, "seller_id", "predicted_days", "late_probability")


def _filter_valid_deliveries(orders: DataFrame) -> DataFrame:
    """Return deliveries with a known duration, excluding order ids duplicated among them."""
    columns = [
        "customer_id",
        PURCHASED,
        DELIVERED,
        ESTIMATED,
        "delivery_days",
        "is_late",
    ]
    return (
        orders.filter(F.isnotnull("delivery_days"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("rows"), *[F.first(name).alias(name) for name in columns]
        )
        .filter(F.col("rows") == 1)
    )


def _predict(
    orders: DataFrame,
    is_training: Column,
    tables: Tables,
    as_of: datetime | None = None,
) -> DataFrame:
    """Fit on the training orders and return the rest with `predicted_days` and `late_probability`.

    Residuals are assumed to follow a logistic distribution. The outputs are the median duration and
    the probability of exceeding the promised time, both conditioned on no delivery by `as_of`
    (the purchase time by default).
    """
    examples = materialize(
        _build_features(orders, tables).withColumn("is_training", is_training)
    )
    predictions, rmse = _fit_predict(examples)
    scale = max(rmse, 0.01) * math.sqrt(3) / math.pi
    reference_time = time_literal(as_of) if as_of else F.col(PURCHASED)
    elapsed_days = F.greatest(
        _days_between(F.col(PURCHASED), reference_time), F.lit(0.0)
    )

    def standardise(log_days: Column) -> Column:
        return (log_days - F.col("prediction")) / scale

    elapsed_z = F.coalesce(standardise(F.log(elapsed_days)), F.lit(-math.inf))
    promised_z = standardise(F.col("log_promised_days"))
    median_days = F.exp(
        F.col("prediction") + scale * _softplus(elapsed_z + math.log(2))
    )
    late_probability = F.least(
        F.exp(_softplus(elapsed_z) - _softplus(promised_z)), F.lit(1.0)
    )
    # Calendar days count date boundaries, and a purchase late in the day crosses the first sooner.
    time_of_day = _days_between(F.col(PURCHASED).cast("date"), F.col(PURCHASED))
    return predictions.withColumns(
        {
            "predicted_days": F.greatest(
                _clamp_days(median_days) + time_of_day - 0.5,
                elapsed_days,
                F.datediff(reference_time, PURCHASED),
            ),
            "late_probability": F.when(
                reference_time >= F.col(ESTIMATED), 1.0
            ).otherwise(late_probability),
        }
    )


def _softplus(value: Column) -> Column:
    """Compute log(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def _fit_predict(examples: DataFrame) -> tuple[DataFrame, float]:
    """Return the non-training rows with a `prediction` of `log_days`, and the training RMSE."""
    mean_exprs = [F.avg(name).alias(name) for name in (_TARGET, *_FEATURE_COLUMNS)]
    means = examples.filter("is_training").agg(*mean_exprs).first().asDict()
    if means[_TARGET] is None:
        fallback_prediction = F.zeroifnull("log_promised_days")
        return examples.withColumn("prediction", fallback_prediction), 1.0

    # Centre on the training means, so filling nulls with zero is equivalent to mean imputation.
    examples = examples.withColumns(
        {
            f"{name}_excess": F.zeroifnull(F.col(name) - F.lit(mean))
            for name, mean in means.items()
        }
    )
    features = examples
    for key in _TARGET_ENCODING_KEYS:
        features = _with_target_encoding(features, examples.filter("is_training"), key)
    encoded_cols = [name for name in features.columns if name not in examples.columns]
    input_cols = [*(f"{name}_excess" for name in _FEATURE_COLUMNS), *encoded_cols]
    vectors = materialize(
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(features)
        .drop(*input_cols)
    )
    regression = LinearRegression(labelCol=_TARGET, regParam=0.001, solver="normal")
    model = regression.fit(vectors.filter("is_training"))
    predictions = model.transform(vectors.filter(~F.col("is_training")))
    return predictions, model.summary.rootMeanSquaredError


def _build_features(orders: DataFrame, tables: Tables) -> DataFrame:
    """Return each order's labels, plus the features and keys available at purchase time."""
    item_stats = (
        skew_aware_join(tables["order_items"], tables["products"], "product_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("units"),
            F.sum("product_weight_g").alias("weight"),
            F.min(F.struct("order_item_id", "seller_id"))["seller_id"].alias(
                "seller_id"
            ),
        )
    )
    shipments = orders.join(item_stats, "order_id", "left")
    locations = materialize(compute_zip_coordinates(tables["geolocation"]))
    for role, table_name in (("customer", "shop_customers"), ("seller", "sellers")):
        shipments = skew_aware_join(
            shipments,
            with_party_location(tables[table_name], locations, role),
            f"{role}_id",
        )

    def log_days_until(timestamp_col: str) -> Column:
        return F.log(_clamp_days(_days_between(F.col(PURCHASED), F.col(timestamp_col))))

    return shipments.withColumn("km", shipping_km()).select(
        "order_id",
        PURCHASED,
        ESTIMATED,
        "delivery_days",
        "is_late",
        log_days_until(DELIVERED).alias(_TARGET),
        "km",
        F.sqrt("km").alias("root_km"),
        F.log("units").alias("log_units"),
        F.log1p("weight").alias("log_weight"),
        log_days_until(ESTIMATED).alias("log_promised_days"),
        "seller_id",
        "customer_state",
        F.weekofyear(PURCHASED).alias("week_of_year"),
    )


def _with_target_encoding(df: DataFrame, train_df: DataFrame, key: str) -> DataFrame:
    """Add smoothed training means of the centred log delivery time and distance for each `key`.

    Encoding both lets the regression distinguish a slow seller from a remote one. Training rows use
    leave-one-out means to avoid target leakage.
    """
    value_cols = (_TARGET, "km")
    group_totals = train_df.groupBy(key).agg(
        F.count("*").alias("past_orders"),
        *[F.sum(f"{name}_excess").alias(f"past_{name}") for name in value_cols],
    )
    training_indicator = F.col("is_training").cast("int")
    smoothed_count = F.col("past_orders") - training_indicator + _PRIOR_ORDERS
    encodings = {
        f"{key}_{name}": F.zeroifnull(
            (F.col(f"past_{name}") - training_indicator * F.col(f"{name}_excess"))
            / smoothed_count
        )
        for name in value_cols
    }
    return (
        skew_aware_join(df, group_totals, key)
        .withColumns(encodings)
        .select(*df.columns, *encodings)
    )


def _days_between(start: Column, end: Column) -> Column:
    return (end - start.cast("timestamp_ntz")).cast("long") / SECONDS_PER_DAY


def _clamp_days(days: Column) -> Column:
    min_days, max_days = DELIVERY_DAYS_BOUNDS
    return (
        F.when(days < min_days, min_days)
        .when(days > max_days, max_days)
        .otherwise(days)
    )
