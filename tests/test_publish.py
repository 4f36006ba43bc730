"""Publish job tests: full and incremental loads, failure recovery, and output reconciliation."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from orderloom.cleaning.orders import MONTH_COLUMNS, clean_orders
from orderloom.errors import MetricsGateError, MissingInputError
from orderloom.plans import publish
from orderloom.plans.maintenance import open_monthly_table
from orderloom.plans.publish import purchased_after, read_stored_master, run_publish
from orderloom.plans.reconcile import compare_months, reconcile_output
from orderloom.quality.runs import require_passed_file
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sinks.watermark import load_watermark, save_watermark
from tests.support import (
    list_data_files,
    get_executed_plan,
    make_df,
    make_order,
    make_raw_df,
    collect_sorted_rows,
    stopping_at,
)

LAST_RUN = datetime(2024, 11, 15, 2)
INITIAL_ORDERS = [
    make_order("a", "2023-12-31"),
    make_order("b", str(LAST_RUN)),
    make_order("undated"),
]
INCREMENTAL_ORDERS = [
    make_order("c", "2024-11-15 02:00:01"),
    make_order("d", "2025-01-02"),
    make_order("d", "2025-01-02"),
]
ALL_IDS = ["a", "b", "c", "d", "d", "undated"]


class BatchJobHarness:
    """Test harness that runs the batch job with all of its paths under one directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.paths = [
            str(folder / name) for name in ("master", "output", "last.json", "run.json")
        ]
        self.master, self.output, self.checkpoint, self.metrics = self.paths

    def store_master(self, orders):
        df = clean_orders(make_raw_df(self.spark, "shop_orders", *orders))
        PartitionedTable(self.spark, self.master, df.schema, MONTH_COLUMNS).replace(df)

    def run(self, orders=None):
        if orders is not None:
            self.store_master(orders)
        metrics = run_publish(self.spark, *self.paths)
        return metrics.total_records, metrics.output_records

    def published(self):
        return [
            row[0]
            for row in collect_sorted_rows(
                self.spark.read.parquet(self.output), "order_id"
            )
        ]


@pytest.fixture
def job(spark, tmp_path):
    return BatchJobHarness(spark, tmp_path)


def test_future_dated_order_warning_persists_across_runs(job):
    def read_warning():
        return json.loads(Path(job.metrics).read_text())["warning"]

    job.run(INITIAL_ORDERS)
    assert read_warning() is None
    for orders in (
        [*INITIAL_ORDERS, make_order("typo", "2142-01-01")],
        INITIAL_ORDERS + INCREMENTAL_ORDERS,
    ):
        job.run(orders)
        assert "2142-01-01" in read_warning()


def test_missing_master_raises_actionable_error(job):
    with pytest.raises(MissingInputError, match="Run the ETL job first"):
        job.run()
    assert not Path(job.checkpoint).exists()


def test_partially_written_master_is_not_published(spark, job):
    job.store_master(INITIAL_ORDERS)
    master = open_monthly_table(spark, job.master)
    with stopping_at(PartitionedTable, "_overwrite"):
        master.replace_partitions(master.read(), [master.partition(2023, 12)])
    with pytest.raises(MissingInputError, match="half-written"):
        job.run()
    master.recover()
    assert job.run() == (3, 3)


def test_first_run_overwrites_output_with_full_load(spark, job):
    spark.range(3).write.parquet(job.output)
    assert job.run(INITIAL_ORDERS) == (3, 3)
    assert collect_sorted_rows(spark.read.parquet(job.output)) == collect_sorted_rows(
        spark.read.parquet(job.master)
    )
    assert load_watermark(spark, job.checkpoint) == LAST_RUN
    metrics = json.loads(Path(job.metrics).read_text())
    assert (metrics["input_path"], metrics["output_path"]) == (job.master, job.output)
    assert metrics["status"] == "SUCCESS" and metrics["duration_seconds"] >= 0
    assert datetime.fromisoformat(metrics["job_run_at"]) <= datetime.now()


def test_incremental_load_includes_only_orders_strictly_after_watermark(spark, job):
    save_watermark(spark, job.checkpoint, LAST_RUN)
    assert job.run(INITIAL_ORDERS + INCREMENTAL_ORDERS) == (6, 3)
    assert job.published() == ["c", "d", "d"]


def test_incremental_loads_preserve_existing_files_even_when_empty(spark, job):
    job.run(INITIAL_ORDERS)
    initial_files = list_data_files(job.output)
    job.run(INITIAL_ORDERS + INCREMENTAL_ORDERS)
    files_after_append = list_data_files(job.output)
    assert job.run() == (6, 0)
    assert initial_files < files_after_append == list_data_files(job.output)
    assert job.published() == ALL_IDS
    assert load_watermark(spark, job.checkpoint) == datetime(2025, 1, 2, 12)


@pytest.mark.parametrize("data_was_complete", [True, False])
def test_retry_after_failure_does_not_lose_or_duplicate_rows(
    spark, job, data_was_complete
):
    job.run(INITIAL_ORDERS)
    with stopping_at(publish, "save_watermark"):
        job.run(INITIAL_ORDERS + INCREMENTAL_ORDERS)
    if not data_was_complete:
        next(Path(job.output, "purchase_year=2025").rglob("*.parquet")).unlink()
    with pytest.raises(MetricsGateError):
        require_passed_file(spark, job.metrics)

    assert job.run() == (6, 3)
    assert job.published() == ALL_IDS
    assert require_passed_file(spark, job.metrics).output_records == 3


def test_stale_task_output_from_killed_append_is_not_committed(spark, job):
    job.run(INITIAL_ORDERS)
    stale_task_dir = Path(
        job.output, "_temporary", "0", "task_202501010200_0001_m_000000"
    )
    uncommitted_orders = clean_orders(
        make_raw_df(spark, "shop_orders", *INCREMENTAL_ORDERS)
    )
    uncommitted_orders.write.partitionBy(*MONTH_COLUMNS).parquet(str(stale_task_dir))
    job.run(INITIAL_ORDERS + INCREMENTAL_ORDERS)
    assert job.published() == ALL_IDS


@pytest.mark.parametrize("orders", [[], [make_order("undated")]])
def test_every_run_is_full_load_without_dated_orders(spark, job, orders):
    assert job.run(orders) == job.run() == (len(orders), len(orders))
    assert load_watermark(spark, job.checkpoint) is None
    assert len(list_data_files(job.output)) == len(orders)


def test_incremental_load_prunes_older_partitions(spark, job):
    job.store_master(INITIAL_ORDERS + INCREMENTAL_ORDERS)
    plan = get_executed_plan(
        read_stored_master(spark, job.master).filter(purchased_after(LAST_RUN))
    )
    assert (
        "purchase_year"
        in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    )


def test_reconcile_repairs_only_out_of_sync_partitions(spark, job):
    def reconcile(repair):
        months = reconcile_output(spark, job.master, job.output, job.checkpoint, repair)
        return collect_sorted_rows(months.filter("NOT in_sync").drop("in_sync"))

    job.run(
        [
            *INITIAL_ORDERS,
            make_order("moved", "2024-01-10"),
            make_order("changed", "2024-03-10"),
        ]
    )
    updated_orders = [
        make_order("moved", "2024-11-01"),
        make_order("changed", "2024-03-10", order_status="lost"),
    ]
    job.store_master(INITIAL_ORDERS + INCREMENTAL_ORDERS + updated_orders)
    unaffected_files = {
        name for name in list_data_files(job.output) if "=2024" not in name
    }

    differences = [(2024, 1, 0, 1), (2024, 3, 1, 1), (2024, 11, 2, 1)]
    assert reconcile(repair=False) == reconcile(repair=True) == differences
    assert reconcile(repair=False) == []
    job.run()
    assert job.published() == sorted([*ALL_IDS, "changed", "moved"])
    assert unaffected_files < list_data_files(job.output)


def test_compare_months_detects_changed_duplicates_and_shifted_nulls(spark):
    schema = "purchase_year int, purchase_month int, a string, b string"
    master = make_df(spark, schema, [(2024, 1, "x", "x")] * 2 + [(2024, 2, "x", None)])
    published = make_df(
        spark, schema, [(2024, 1, "y", "y")] * 2 + [(2024, 2, None, "x")]
    )
    assert collect_sorted_rows(compare_months(master, published), "in_sync") == [
        (False,),
        (False,),
    ]
