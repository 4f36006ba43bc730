"""Order anomaly scoring to detect errors that rule-based cleaning misses."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.orders import FULFILLMENT_STEPS
from orderloom.cleaning.products import LOCAL_CATEGORY
from orderloom.functions.money import money_sum
from orderloom.operators.joins import skew_aware_join
from orderloom.scratch import materialize, self_contained

ANOMALY_THRESHOLD = 6.0
# Minimum number of priced sales for a product's median price to be reliable.
MIN_SALES = 3
# Width of the central 90% of a normal distribution, in standard deviations.
_CENTRAL_RANGE_STDDEVS = 3.29
_STEP_SIGNALS = {
    f"{step}_time": endpoints for step, endpoints in FULFILLMENT_STEPS.items()
}
_LINE_SIGNALS = ("price_for_product", "price_for_category", "freight_for_weight")
# Minimum standard deviation for each log-scale signal. A 10% difference in an amount is notable,
# while counts and durations vary far more among valid orders.
SIGNALS = {
    **dict.fromkeys([*_LINE_SIGNALS, "paid_for_total"], 0.1),
    **dict.fromkeys(["units", "payments", *_STEP_SIGNALS], 0.5),
}


@self_contained
def anomaly_scores(
    orders: DataFrame, lines: DataFrame, payments: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Return one row per cleaned order id with `anomaly_score`, `main_signal` and `is_anomaly`.

    Each signal is converted to a robust z-score, with its median and scale estimated from quantiles
    so that outliers cannot distort them. The anomaly score is the Euclidean norm of the z-scores.
    Missing signals get a z-score of zero.
    """
    signals = materialize(
        _order_signals(orders, _line_signals(lines, raw_products), payments)
    )
    quantiles = signals.approxQuantile(list(SIGNALS), [0.05, 0.5, 0.95], 0.001)
    z_scores = {
        name: _robust_z_score(name, *signal_quantiles)
        for name, signal_quantiles in zip(SIGNALS, quantiles)
    }
    score = F.sqrt(reduce(add, [F.pow(name, 2) for name in SIGNALS]))
    main_signal = F.greatest(
        *[
            F.struct(F.abs(name).alias("size"), F.lit(name).alias("name"))
            for name in SIGNALS
        ]
    )
    return signals.withColumns(z_scores).select(
        "order_id",
        "order_total",
        "total_paid",
        score.alias("anomaly_score"),
        main_signal["name"].alias("main_signal"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def _robust_z_score(
    name: str, p05: float = 0.0, median: float = 0.0, p95: float = 0.0
) -> Column:
    scale = max((p95 - p05) / _CENTRAL_RANGE_STDDEVS, SIGNALS[name])
    return F.zeroifnull((F.col(name) - median) / scale)


def _line_signals(lines: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Compute each line's log price and log freight deviations from the medians of similar products.

    Free shipping is a promotion rather than an error, so it produces a null signal.
    """
    product_groups = raw_products.select(
        "product_id",
        LOCAL_CATEGORY,
        F.floor(F.log2("product_weight_g")).alias("weight_band"),
    )
    enriched_lines = materialize(
        skew_aware_join(lines, product_groups, "product_id").select(
            "order_id",
            *product_groups.columns,
            "item_total",
            F.log("price").alias("log_price"),
            F.log("freight_value").alias("log_freight"),
        )
    )
    comparisons = [
        ("log_price", "product_id"),
        ("log_price", LOCAL_CATEGORY),
        ("log_freight", "weight_band"),
    ]
    result = enriched_lines
    for signal, (value_col, group_key) in zip(_LINE_SIGNALS, comparisons):
        median = F.when(
            F.count(value_col) >= MIN_SALES, F.percentile_approx(value_col, 0.5, 100)
        )
        group_medians = enriched_lines.groupBy(group_key).agg(median.alias(signal))
        result = skew_aware_join(result, group_medians, group_key).withColumn(
            signal, F.col(value_col) - F.col(signal)
        )
    return result


def _order_signals(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    def log_days(start_col: str, end_col: str) -> Column:
        # asinh behaves like a logarithm for long durations but is also defined for negative ones.
        return F.asinh((F.col(end_col) - F.col(start_col)).cast("long") / 86_400)

    step_durations = orders.groupBy("order_id").agg(
        *[
            _max_by_abs(log_days(*endpoints)).alias(name)
            for name, endpoints in _STEP_SIGNALS.items()
        ]
    )
    line_stats = lines.groupBy("order_id").agg(
        money_sum("item_total").alias("order_total"),
        F.log(F.count("*")).alias("units"),
        *[_max_by_abs(F.col(name)).alias(name) for name in _LINE_SIGNALS],
    )
    payment_stats = payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("total_paid"),
        F.log(F.count("*")).alias("payments"),
    )
    overpayment = F.log1p("total_paid") - F.log1p("order_total")
    return (
        step_durations.join(line_stats, "order_id", "left")
        .join(payment_stats, "order_id", "left")
        .withColumn("paid_for_total", F.nanvl(overpayment, F.lit(None)))
    )


def _max_by_abs(value: Column) -> Column:
    """Aggregate to the value with the largest magnitude, preserving its sign."""
    return F.when(F.max(value) >= -F.min(value), F.max(value)).otherwise(F.min(value))
