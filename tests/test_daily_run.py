"""Tests for the exploration and ETL jobs and the daily pipeline that runs them on CSV inputs."""

from __future__ import annotations

import csv
import json
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from orderloom.cleaning.sql import CLEAN_PRODUCTS, GEO_CENTROID, MASTER_TABLE
from orderloom.errors import DeliveryError, MetricsGateError, MissingInputError
from orderloom.plans import daily
from orderloom.plans.daily import run_daily
from orderloom.plans.etl import rebuild_master, run_etl
from orderloom.plans.exploration import run_exploration
from orderloom.quality import sql as quality_sql
from orderloom.quality.accounting import count_unparseable_values
from orderloom.reports import sql as reports_sql
from orderloom.sources.landing import InputLayout, LandingFolder, apply_input_schemas
from orderloom.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_matches_sql,
    list_data_files,
    collect_sorted_rows,
    saved_steps,
    fetch_sql_rows,
    stopping_at,
)

RUN_DATE = date(2025, 1, 1)


@pytest.fixture
def base_dir(tmp_path, landed):
    (tmp_path / "data").symlink_to(landed.csv_dir)
    return tmp_path


def read_json_report(base_dir, filename):
    return json.loads((base_dir / "reports" / str(RUN_DATE) / filename).read_text())


def test_exploration_profiles_every_column(spark, landed, tmp_path):
    reports = run_exploration(spark, landed.csv_dir, str(tmp_path))
    assert_matches_sql(
        reports.column_profile, landed.data_dir, quality_sql.INPUT_NULL_PROFILE
    )
    distributions_df = spark.read.parquet(str(tmp_path / "distributions"))
    assert_matches_sql(
        distributions_df, landed.data_dir, quality_sql.SOURCE_DISTRIBUTIONS
    )


def test_etl_overwrites_master_and_writes_side_outputs(spark, landed, tmp_path):
    run_etl(spark, landed.csv_dir, str(tmp_path))
    result = run_etl(spark, landed.csv_dir, str(tmp_path), max_files=1)
    assert_matches_sql(result.master, landed.data_dir, MASTER_TABLE)
    files_per_partition = Counter(
        Path(name).parent for name in list_data_files(tmp_path / "master_table")
    )
    assert (
        files_per_partition[Path("purchase_year=2024/purchase_month=2")]
        == max(files_per_partition.values())
        == 1
    )

    side_outputs = {
        "clean_products": CLEAN_PRODUCTS,
        "geo_centroid": GEO_CENTROID,
        "input_row_counts": quality_sql.INPUT_ROW_COUNTS,
        "stage_row_counts": quality_sql.STAGE_ROW_COUNTS,
        "report_status_scores": reports_sql.STATUS_SCORES,
        "report_main_payment_types": reports_sql.MAIN_PAYMENT_TYPES,
        "report_top_states": reports_sql.TOP_STATES,
        "report_late_rate": reports_sql.LATE_RATE,
    }
    for name, expected_sql in side_outputs.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)), landed.data_dir, expected_sql
        )


def test_invalid_inputs_do_not_overwrite_master(spark, landed, tmp_path):
    input_dir = Path(shutil.copytree(landed.csv_dir, tmp_path / "data"))
    with open(
        input_dir / "order_items.csv", "r+", encoding="utf-8", newline=""
    ) as file:
        records = [["extra", *reversed(record)] for record in csv.reader(file)]
        file.seek(0)
        csv.writer(file).writerows(records)
    master_path = tmp_path / "output" / "master_table"
    master_df = rebuild_master(spark, str(input_dir), str(master_path))
    original_files = list_data_files(master_path)

    # These synthetic corruptions accumulate; each takes precedence over the earlier ones.
    for name, expected_verdict, corrupt in [
        (
            "shop_customers",
            "repeated_customer",
            lambda content: content + b"twin,,,,\r\n" * 2,
        ),
        (
            "shop_orders",
            "broken_record",
            lambda content: content.replace(b",delivered", b',"x', 1),
        ),
        (
            "sellers",
            "missing_column",
            lambda content: content.replace(b"seller_city", b"town", 1),
        ),
    ]:
        path = input_dir / f"{name}.csv"
        path.write_bytes(corrupt(path.read_bytes()))
        with pytest.raises(DeliveryError) as exc_info:
            run_daily(spark, str(tmp_path), RUN_DATE)
        assert (exc_info.value.input_name, exc_info.value.verdict) == (
            name,
            expected_verdict,
        )
        assert (
            read_json_report(tmp_path, "tasks.json")["tasks"][-1]["status"] == "FAILED"
        )
    assert list_data_files(master_path) == original_files
    assert_matches_sql(master_df, landed.data_dir, MASTER_TABLE)


def test_rebuild_does_not_materialize_inputs(spark, landed, tmp_path, with_hot_keys):
    with saved_steps() as saved_dfs:
        master_df = rebuild_master(spark, landed.csv_dir, str(tmp_path))
    assert [df.columns for df in saved_dfs] == [
        ["zip_prefix", "geo_lat", "geo_lng", "geo_city"]
    ]
    assert_matches_sql(master_df, landed.data_dir, MASTER_TABLE)


def test_rebuild_validates_unused_inputs(spark, landed, tmp_path):
    input_dir = Path(shutil.copytree(landed.csv_dir, tmp_path / "data"))
    # A synthetic record with too few fields.
    (input_dir / "late.csv").write_text(
        ",".join(INPUT_SCHEMAS["sellers"].names) + "\ns,1"
    )
    layout = InputLayout({"sellers": ["sellers.csv", "late.csv"]})
    with pytest.raises(DeliveryError) as exc_info:
        rebuild_master(spark, str(input_dir), str(tmp_path / "master"), layout)
    assert (exc_info.value.input_name, exc_info.value.verdict) == (
        "sellers",
        "broken_record",
    )
    assert not (tmp_path / "master").exists()


def test_nonstandard_numbers_profile_as_non_null_and_parse_failures_are_counted(
    spark, tmp_path
):
    for name, schema in INPUT_SCHEMAS.items():
        payment_rows = (
            '\no,1,t,3.0,"12,90"\no,2,t, 3,5' if name == "order_payments" else ""
        )
        (tmp_path / f"{name}.csv").write_text(",".join(schema.names) + payment_rows)
    profile_df = run_exploration(
        spark, str(tmp_path), str(tmp_path / "reports")
    ).column_profile
    assert profile_df.filter("null_count > 0").isEmpty()
    untyped_tables = LandingFolder(spark, str(tmp_path)).read(typed=False)
    payments_df = apply_input_schemas(untyped_tables)["order_payments"]
    assert collect_sorted_rows(
        payments_df, "payment_installments", "payment_value"
    ) == [(3, None), (3, 5.0)]
    assert collect_sorted_rows(
        count_unparseable_values(untyped_tables).filter("unreadable > 0")
    ) == [("payment_value", 2, 1)]


def test_run_stops_at_failed_task_and_can_resume(spark, landed, base_dir):
    with stopping_at(daily, "run_publish"):
        run_daily(spark, str(base_dir), RUN_DATE)
    statuses = [
        task["status"] for task in read_json_report(base_dir, "tasks.json")["tasks"]
    ]
    assert statuses == ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED"]
    master_files = list_data_files(base_dir / "output" / "master_table")

    task_log_df = run_daily(spark, str(base_dir), RUN_DATE, resume=True)
    input_row_count = sum(
        count
        for _, count in fetch_sql_rows(landed.data_dir, quality_sql.INPUT_ROW_COUNTS)
    )
    order_count = len(fetch_sql_rows(landed.data_dir, MASTER_TABLE))
    assert collect_sorted_rows(task_log_df.drop("duration_seconds")) == [
        (1, "check_inputs", "SUCCESS", len(INPUT_SCHEMAS)),
        (2, "explore", "SUCCESS", input_row_count),
        (3, "build_master", "SUCCESS", order_count),
        (4, "publish", "SUCCESS", order_count),
        (5, "check_results", "SUCCESS", order_count),
        (6, "summarize", "SUCCESS", order_count),
    ]
    assert list_data_files(base_dir / "output" / "master_table") == master_files
    summary = read_json_report(base_dir, "summary.json")
    assert (summary["date"], summary["records"]) == (str(RUN_DATE), order_count)
    assert (
        summary["warning"] == read_json_report(base_dir, "job_metrics.json")["warning"]
    )
    assert spark.read.parquet(summary["output_path"]).count() == order_count


def test_summary_is_not_written_when_metrics_check_fails(spark, base_dir, monkeypatch):
    monkeypatch.setattr(daily, "run_publish", lambda *args: None)
    with pytest.raises(MetricsGateError, match="do not pass: missing"):
        run_daily(spark, str(base_dir), RUN_DATE)
    assert not list(base_dir.rglob("summary.json"))


def test_run_fails_fast_on_missing_inputs(spark, tmp_path):
    with pytest.raises(MissingInputError, match="shop_orders"):
        run_daily(spark, str(tmp_path), RUN_DATE)
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "tasks.json"
    ]
