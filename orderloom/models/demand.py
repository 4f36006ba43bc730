"""Daily order forecasting by customer state."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.orders import PURCHASED
from orderloom.scratch import materialize, self_contained

WEEK, MONTHS, YEAR = 7, 12, 365
# Training uses the full history, with sample weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = YEAR
# L2 penalty: a trend, weekday or month effect backed by about this many orders is shrunk by half.
PRIOR_ORDERS = 20.0


@self_contained
def forecast_demand(master: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Return forecast and actual orders per `customer_state` for `days` days from `first_day`.

    Most states have too few orders to estimate their own trend or weekly and yearly seasonality.
    A single regularised Poisson regression is therefore fitted to the pooled history of all
    states, and its forecast is allocated proportionally to each state. Training uses only
    purchases before `first_day`; states with no such purchases are omitted.
    """
    day_offset = F.datediff(PURCHASED, F.lit(first_day)).alias("day")
    daily_orders = materialize(
        master.groupBy("customer_state", day_offset).count().dropna()
    )
    history = daily_orders.filter(F.col("day") < 0)
    daily_rates = _forecast_daily_rates(
        dict(history.groupBy("day").sum("count").collect()), first_day, days
    )

    weighted_orders = F.sum(
        F.col("count") * F.pow(F.lit(2.0), F.col("day") / HALF_LIFE_DAYS)
    )
    return (
        history.groupBy("customer_state")
        .agg(weighted_orders.alias("weighted_orders"))
        .select("*", F.posexplode(F.lit(daily_rates)).alias("day", "rate"))
        .join(daily_orders, ["customer_state", "day"], "left")
        .select(
            "customer_state",
            F.date_add(F.lit(first_day), "day").alias("forecast_date"),
            F.zeroifnull("count").alias("actual_orders"),
            (F.col("weighted_orders") * F.col("rate")).alias("forecast_orders"),
        )
    )


def _forecast_daily_rates(
    daily_totals: Mapping[int, int], first_day: date, days: int
) -> list[float]:
    """Fit `daily_totals` and return each day's expected orders per weighted historical order."""
    day_offsets = np.arange(min(daily_totals, default=0), 0)
    counts = np.zeros(len(day_offsets))
    counts[list(daily_totals)] = list(daily_totals.values())
    weights = 2.0 ** (day_offsets / HALF_LIFE_DAYS)
    if weights @ counts < 1e-9:
        return [0.0] * days

    features = _calendar_features(day_offsets, first_day)
    baseline = weights @ counts / weights.sum()
    penalty = np.diag([1e-6] + [PRIOR_ORDERS] * (features.shape[1] - 1))
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        expected = baseline * np.exp(features @ coefficients)
        gradient = features.T @ (weights * (counts - expected)) - penalty @ coefficients
        step = np.linalg.solve(
            (features.T * (weights * expected)) @ features + penalty, gradient
        )
        coefficients += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return (
        np.exp(_calendar_features(np.arange(days), first_day) @ coefficients)
        / weights.sum()
    ).tolist()


def _calendar_features(days: np.ndarray, first_day: date) -> np.ndarray:
    """Build the design matrix: intercept, saturating trend, and one-hot weekday and month."""
    month = (np.datetime64(first_day) + days).astype("datetime64[M]").astype(
        int
    ) % MONTHS
    trend = 5 * np.tanh(days / (5 * YEAR))
    intercept = np.ones(len(days))
    return np.column_stack(
        [intercept, trend, np.eye(WEEK)[days % WEEK], np.eye(MONTHS)[month]]
    )
