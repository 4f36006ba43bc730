"""Registry of queries and streaming jobs, for lookup by name at runtime."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning import queries as cleaning
from orderloom.geo import queries as geo
from orderloom.graphs import queries as graphs
from orderloom.models import queries as models
from orderloom.plans import queries as plans
from orderloom.quality import queries as quality
from orderloom.reports import queries as reports
from orderloom.streaming import aggregates, alerts, orders

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (cleaning, quality, reports, geo, graphs, models, plans)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}


class StreamJob(NamedTuple):
    """A streaming job and its inputs in argument order: streaming sources, then static tables."""

    run: Callable[..., DataFrame]
    streams: tuple[str, ...]
    tables: tuple[str, ...] = ()


STREAM_JOBS = {
    "order_ingest": StreamJob(orders.ingest_orders, ("shop_orders",)),
    "order_upsert": StreamJob(orders.keep_current_orders, ("order_updates",)),
    "overdue_orders": StreamJob(orders.watch_overdue_orders, ("order_updates",)),
    "status_windows": StreamJob(aggregates.count_status_windows, ("order_updates",)),
    "state_daily_orders": StreamJob(
        aggregates.count_state_days, ("shop_orders",), ("shop_customers",)
    ),
    "geo_centroid": StreamJob(aggregates.track_zip_centroids, ("geolocation",)),
    "payment_match": StreamJob(
        aggregates.track_payment_match, ("order_items", "order_payments")
    ),
    "bad_review_alerts": StreamJob(
        alerts.alert_on_bad_reviews, ("shop_orders", "order_reviews")
    ),
}
