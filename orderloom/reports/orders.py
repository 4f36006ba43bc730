"""Standard reports on the master table. Each requires only the columns it references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.orders import MONTH_COLUMNS, PURCHASED, is_delivered
from orderloom.functions.money import money_sum, round_mean
from orderloom.operators.ranking import top_per_group


def status_scores(master: DataFrame) -> DataFrame:
    """Return the order count and mean `review_score` for each `order_status`."""
    return master.groupBy("order_status").agg(
        F.count("*").alias("orders"),
        round_mean(F.avg("review_score")).alias("avg_score"),
    )


def main_payment_types(master: DataFrame) -> DataFrame:
    """Count orders by `main_payment_type`; unpaid orders are grouped under null."""
    return master.groupBy("main_payment_type").agg(F.count("*").alias("orders"))


def top_states(master: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top `customer_state` values by order count, with mean `geo_lat` and `geo_lng`."""
    states = master.groupBy("customer_state").agg(
        F.count("*").alias("orders"),
        round_mean(F.avg("geo_lat"), 4).alias("avg_lat"),
        round_mean(F.avg("geo_lng"), 4).alias("avg_lng"),
    )
    order_by = [F.desc("orders"), F.asc_nulls_last("customer_state")]
    return top_per_group(states, [], order_by, top_n).select("place", *states.columns)


def late_rate(master: DataFrame) -> DataFrame:
    """Return one row with `is_late` orders as a percentage of all and of delivered orders."""
    counts = master.agg(
        F.count("*").alias("total_orders"),
        F.count_if(is_delivered()).alias("delivered_orders"),
        F.count_if("is_late").alias("late_orders"),
    )
    pct_numerator = 100.0 * F.col("late_orders")
    return counts.withColumns(
        {
            "late_pct": F.try_divide(pct_numerator, "total_orders"),
            "late_pct_delivered": F.try_divide(pct_numerator, "delivered_orders"),
        }
    )


def ranked_sections(master: DataFrame, top_n: int = 20) -> DataFrame:
    """Union the reports above with `section`, `place` and `label`, breaking ties by label."""

    def rank_by_metric(df: DataFrame, label_col: str, metric_col: str) -> DataFrame:
        labelled = df.withColumnRenamed(label_col, "label")
        return top_per_group(
            labelled, [], [F.desc(metric_col), F.asc_nulls_last("label")], top_n
        )

    statuses = status_scores(master)
    late_summary = late_rate(master).select(
        F.lit(1), F.lit("late"), "late_orders", "late_pct"
    )
    sections = {
        "status": rank_by_metric(statuses.drop("avg_score"), "order_status", "orders"),
        "payment": rank_by_metric(
            main_payment_types(master), "main_payment_type", "orders"
        ),
        "score": rank_by_metric(statuses, "order_status", "avg_score"),
        "state": top_states(master).withColumnRenamed("customer_state", "label"),
        "late": late_summary.toDF("place", "label", "orders", "late_pct"),
    }
    section_dfs = [
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), section_dfs
    ).select(
        "section",
        "place",
        "label",
        "orders",
        "avg_score",
        "avg_lat",
        "avg_lng",
        "late_pct",
    )


def monthly_summary(master: DataFrame) -> DataFrame:
    """Count orders and late orders by purchase month and `order_status`."""
    return master.groupBy(*MONTH_COLUMNS, "order_status").agg(
        F.count("*").alias("orders"), F.count_if("is_late").alias("late_orders")
    )


def month_totals(orders: DataFrame, *group_keys: str, **amount_cols: str) -> DataFrame:
    """Compute control totals by purchase month and `group_keys` to validate a loaded table.

    Each group has `records`, `first_purchase` and the sum of each column in `amount_cols`,
    aliased to its keyword, as in `revenue="order_total"`.
    """
    return orders.groupBy(*MONTH_COLUMNS, *group_keys).agg(
        F.count("*").alias("records"),
        F.min(PURCHASED).alias("first_purchase"),
        *[money_sum(column).alias(name) for name, column in amount_cols.items()],
    )
