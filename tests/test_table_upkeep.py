"""Tests for the table load, upsert, backfill and compaction jobs."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderloom.cleaning.master import MASTER_SCHEMA
from orderloom.cleaning.orders import MONTH_COLUMNS, clean_orders
from orderloom.cleaning.queries import master_table
from orderloom.cleaning.sql import ITEM_FACTS, MASTER_TABLE
from orderloom.plans import queries, sql
from orderloom.plans.maintenance import (
    backfill_months,
    compact_months,
    open_monthly_table,
    rebuild_master_months,
)
from orderloom.plans.quarantine import load_item_lines
from orderloom.plans.updates import MonthlySummary, advance_watermark
from orderloom.reports.orders import month_totals
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sinks.watermark import load_watermark
from orderloom.sources.tables import ParquetInputs
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    make_order,
    make_raw_df,
    collect_sorted_rows,
    stopping_at,
    update,
)


@parametrize_queries(
    (queries.rejected_orders, sql.REJECTED_ORDERS),
    (queries.item_csv_quarantine, sql.ITEM_CSV_QUARANTINE),
    (queries.item_fact_table, ITEM_FACTS),
    (queries.master_upsert, sql.MASTER_UPSERT),
    (queries.watermark_advance, sql.WATERMARK_ADVANCE),
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


@parametrize_queries(
    (queries.item_fact_table, ITEM_FACTS), (queries.master_upsert, sql.MASTER_UPSERT)
)
def test_matches_sql_with_hot_keys(spark, awkward_dir, with_hot_keys, query, expected):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, expected)


def test_loads_valid_lines_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = ['"o,1",1,p,s,,-2.5,', "o2,1,p", "o3,one,p,s,,1,1", " "]
    records = [
        {"line_id": i, "file_name": "f", "line_text": line}
        for i, line in enumerate(lines)
    ]
    load_item_lines(make_raw_df(spark, "item_csv_lines", *records), str(tmp_path))
    expected_items = [(0, "o,1", 1, "p", "s", None, -2.5, None)]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "items")))
        == expected_items
    )
    expected_quarantined = [
        (1, "f", lines[1], "bad_shape"),
        (2, "f", lines[2], "bad_value"),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine")))
        == expected_quarantined
    )


def test_watermark_is_monotonic_and_persisted(spark, tmp_path):
    updates = [
        update(1, "a", "2025-01-01"),
        update(2, "b", "2024-05-01"),
        update(3, "c"),
    ]
    path = str(tmp_path / "last_run.json")
    watermark = datetime(2025, 1, 1, 12)
    history_df = advance_watermark(
        make_raw_df(spark, "order_updates", *updates, updates[0]), None, path
    )
    assert collect_sorted_rows(history_df) == [
        (date(2025, 1, 1), None, 1, 0, 0, watermark),
        (date(2025, 1, 2), watermark, 0, 1, 0, watermark),
        (date(2025, 1, 3), watermark, 0, 0, 1, watermark),
    ]
    assert load_watermark(spark, path) == watermark


def test_summary_retracts_superseded_rows_exactly_once(spark, tmp_path):
    summary = MonthlySummary(spark, str(tmp_path))
    snapshot = [
        make_order("a", "2024-01-05"),
        make_order("a", "2024-01-05"),
        make_order("b"),
        make_order("b"),
    ]
    summary.load_snapshot(make_raw_df(spark, "shop_orders", *snapshot))
    latest_df = make_raw_df(
        spark, "order_updates", update(2, "a", "2024-02-05", order_status="Canceled")
    )
    stale_df = make_raw_df(spark, "order_updates", update(1, "a", "2024-03-05"))

    with stopping_at(PartitionedTable, "partitions_of"):
        summary.refresh(latest_df)
    for batch_df in (latest_df, latest_df, stale_df):
        summary.refresh(batch_df)
        expected = [(None, None, "shipped", 2, 0), (2024, 2, "canceled", 1, 0)]
        assert collect_sorted_rows(summary.read()) == expected


def test_backfill_across_year_boundary_rebuilds_only_requested_months(
    spark, awkward_dir, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), MASTER_SCHEMA, MONTH_COLUMNS)
    table.replace(
        master_table(spark, awkward_dir).withColumn("sentiment", F.lit("outdated"))
    )
    inputs = ParquetInputs(spark, awkward_dir)
    rebuild_master_months(table.path, inputs, date(2023, 12, 15), date(2024, 2, 1))
    expected_sql = f"""
        SELECT * REPLACE (
            CASE WHEN 100 * purchase_year + purchase_month BETWEEN 202312 AND 202402
                THEN sentiment ELSE 'outdated' END AS sentiment
        ) FROM ({MASTER_TABLE})"""
    assert_matches_sql(table.read(), awkward_dir, expected_sql)
    with pytest.raises(ValueError, match="before it starts"):
        backfill_months(table, table.read(), date(2024, 2, 1), date(2024, 1, 31))


def test_compaction_recovers_from_interruption_and_preserves_merged_schema(
    spark, tmp_path
):
    orders_df = clean_orders(
        make_raw_df(
            spark, "shop_orders", make_order("a", "2024-01-05"), make_order("b")
        )
    )
    for df in (orders_df, orders_df, orders_df.withColumn("paid", F.lit(2.5))):
        PartitionedTable(spark, str(tmp_path), df.schema, MONTH_COLUMNS).append(df)
    table = open_monthly_table(spark, str(tmp_path))
    expected_totals = [
        (None, None, 3, None, 2.5),
        (2024, 1, 3, datetime(2024, 1, 5, 12), 2.5),
    ]

    with stopping_at(PartitionedTable, "_overwrite"):
        compact_months(table, max_files=2)
    assert (
        collect_sorted_rows(month_totals(table.read(), paid="paid")) == expected_totals
    )
    report_df = compact_months(table, max_files=2)
    assert (
        collect_sorted_rows(report_df, "records", "distinct_orders", "files_after")
        == [(3, 1, 1)] * 2
    )
    assert (
        collect_sorted_rows(month_totals(table.read(), paid="paid")) == expected_totals
    )
