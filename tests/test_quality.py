"""Test data quality reports against reference SQL, and estimates against exact counts."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from orderloom.cleaning.orders import clean_orders
from orderloom.errors import MetricsGateError
from orderloom.quality import queries, sql
from orderloom.quality.completeness import daily_volume
from orderloom.quality.profile import (
    JOIN_KEYS,
    TRACKED_KEYS,
    column_cardinality,
    approx_frequent_keys,
)
from orderloom.quality.runs import require_passed_attempt, require_passed_file
from orderloom.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    make_order,
    make_raw_df,
    collect_sorted_rows,
    fetch_sql_rows,
)


@parametrize_queries(
    (queries.input_row_counts, sql.INPUT_ROW_COUNTS),
    (queries.master_null_profile, sql.MASTER_NULL_PROFILE),
    (queries.source_distributions, sql.SOURCE_DISTRIBUTIONS),
    (queries.stage_row_counts, sql.STAGE_ROW_COUNTS),
    (queries.cleaning_rule_counts, sql.CLEANING_RULE_COUNTS),
    (queries.duplicate_key_audit, sql.DUPLICATE_KEY_AUDIT),
    (queries.orphan_key_audit, sql.ORPHAN_KEY_AUDIT),
    (queries.join_fanout_check, sql.JOIN_FANOUT_CHECK),
    (queries.order_timeline_check, sql.ORDER_TIMELINE_CHECK),
    (queries.payment_reconciliation, sql.PAYMENT_RECONCILIATION),
    (queries.daily_volume_check, sql.DAILY_VOLUME),
    (queries.enrichment_gaps, sql.ENRICHMENT_GAPS),
    (queries.metrics_gate, sql.METRICS_GATE),
    (queries.run_summary, sql.RUN_SUMMARY),
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count({column}), count(DISTINCT {column}) FROM {table}"
        for table, schema in INPUT_SCHEMAS.items()
        for column in schema.names
    )
    assert collect_sorted_rows(queries.approx_column_cardinality(spark, data_dir)) == [
        (
            table,
            column,
            non_null_count,
            pytest.approx(distinct_count, rel=0.05, abs=min(2, distinct_count / 2)),
        )
        for table, column, non_null_count, distinct_count in fetch_sql_rows(
            data_dir, exact_sql
        )
    ]


def test_cardinality_estimate_is_accurate_beyond_sketch_capacity(spark):
    (stats,) = column_cardinality({"numbers": spark.range(500_000)}).collect()
    assert stats.distinct_estimate == pytest.approx(500_000, rel=0.03)


def test_all_hot_keys_are_detected_with_counts_within_tolerance(spark, data_dir):
    estimates = queries.approx_hot_keys(spark, data_dir).collect()
    for table, column in JOIN_KEYS:
        count_sql = f"SELECT {column}, count({column}) FROM {table} GROUP BY {column}"
        exact_counts = dict(fetch_sql_rows(data_dir, count_sql))
        total = sum(exact_counts.values())
        hot_keys = {
            row.key_value: row for row in estimates if row.column_name == column
        }
        assert hot_keys.keys() >= {
            key for key, count in exact_counts.items() if count >= 0.01 * total
        }
        for key, row in hot_keys.items():
            assert row.total_rows == total and exact_counts[key] >= 0.005 * total
            assert row.rows_estimate == pytest.approx(
                exact_counts[key], abs=0.005 * total
            )


def test_key_at_frequency_threshold_is_detected_beyond_sketch_capacity(spark):
    total = 50 * TRACKED_KEYS
    key = F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id")).alias("key")
    frequent_keys = approx_frequent_keys(
        {"table": spark.range(total).select(key)}, [("table", "key")]
    )
    assert collect_sorted_rows(frequent_keys) == [
        ("key", "-1", pytest.approx(total / 100, rel=0.1), total)
    ]


def test_daily_volume_flags_surges_and_drops_but_not_weekends(spark):
    days = [date(2024, 1, 1) + timedelta(i) for i in range(60)]
    counts = {day: 20 if day.weekday() > 4 else 50 for day in days}
    counts |= {date(2024, 2, 7): 100, date(2024, 2, 15): 0}
    orders = [
        make_order("o", str(day)) for day, count in counts.items() for _ in range(count)
    ]
    volume = daily_volume(clean_orders(make_raw_df(spark, "shop_orders", *orders)))
    assert collect_sorted_rows(volume.filter("finding <> 'usual'")) == [
        (date(2024, 2, 7), 100, 50, "surge"),
        (date(2024, 2, 15), 0, 50, "drop"),
    ]


# The truncated JSON is synthetic.
@pytest.mark.parametrize(
    ("text", "verdict"),
    [
        (None, "missing"),
        ('{"status": "SUCC', "unreadable"),
        ('{"status": "success"}', "failed"),
    ],
)
def test_metrics_gates_reject_missing_unreadable_or_failed_metrics(
    spark, tmp_path, text, verdict
):
    path = tmp_path / "metrics.json"
    if text is not None:
        path.write_text(text)
    with pytest.raises(MetricsGateError, match=f"do not pass: {verdict}"):
        require_passed_file(spark, str(path))
    with pytest.raises(MetricsGateError, match=f"do not pass: {verdict}"):
        require_passed_attempt(
            make_raw_df(spark, "job_runs", {"run_id": 1, "metrics_json": text}), 1
        )


def test_metrics_gate_rejects_mismatched_run_id(spark, tmp_path):
    path = tmp_path / "metrics.json"
    path.write_text('{"run_id": "monday", "status": "SUCCESS", "total_records": 7}')
    assert require_passed_file(spark, str(path), "monday").total_records == 7
    with pytest.raises(MetricsGateError, match="not from run tuesday"):
        require_passed_file(spark, str(path), "tuesday")
