"""End-to-end tests for the CLI, invoking commands as a scheduler would."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from orderloom.catalog import QUERIES, STREAM_JOBS
from orderloom.cleaning.sql import CLEAN_ORDERS
from orderloom.cli import main
from orderloom.plans.sql import UPDATED_ORDERS
from orderloom.plans.updates import versioned_master
from orderloom.reports.sql import LATE_RATE
from orderloom.sources.schemas import SCHEMAS
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
    write_raw,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_batch_commands_run_in_sequence(spark, landed, tmp_path, capsys):
    master_path = tmp_path / "master_table"
    output_path = tmp_path / "published"
    checkpoint_path = tmp_path / "last_run.json"
    metrics_path = tmp_path / "metrics.json"

    def assert_published(orders_sql):
        published_df = spark.read.parquet(str(output_path)).select(
            "order_id", "order_status"
        )
        expected_sql = f"SELECT order_id, order_status FROM ({orders_sql})"
        assert collect_sorted_rows(published_df) == fetch_sql_rows(
            landed.data_dir, expected_sql
        )

    assert run("check-inputs", landed.csv_dir) == 0
    assert run("explore", landed.csv_dir, tmp_path / "reports") == 0
    assert run("etl", landed.csv_dir, tmp_path, "--max-files", 2) == 0
    assert "Orders by status\n  1. delivered" in capsys.readouterr().out
    assert run("report", master_path) == 0
    assert "late_pct" in capsys.readouterr().out.splitlines()[-1]
    assert run("backfill", landed.data_dir, master_path, "2024-10", "2024-12") == 0
    assert (
        run(
            "publish",
            master_path,
            output_path,
            checkpoint_path,
            metrics_path,
            "--run-id",
            "first",
        )
        == 0
    )
    assert run("check-metrics", metrics_path, "--run-id", "first") == 0
    assert_published(CLEAN_ORDERS)

    assert run("merge", landed.data_dir, master_path) == 0
    merged_rows = collect_sorted_rows(versioned_master(spark, str(master_path)).read())
    assert run("backfill", landed.data_dir, master_path, "2024-01", "2024-11") == 0
    assert (
        collect_sorted_rows(versioned_master(spark, str(master_path)).read())
        == merged_rows
    )
    assert run("publish", master_path, output_path, checkpoint_path, metrics_path) == 0
    assert run("reconcile", master_path, output_path, checkpoint_path, "--repair") == 0
    assert run("compact", output_path, 1) == 0
    assert_published(UPDATED_ORDERS)


def test_daily_run_succeeds_and_appears_in_history(landed, tmp_path, capsys):
    (tmp_path / "data").symlink_to(landed.csv_dir)
    assert run("daily", tmp_path, "2025-01-01") == 0
    assert capsys.readouterr().out.count("SUCCESS") == 6
    assert run("history", tmp_path) == 0
    assert "|2025-01-01|true " in capsys.readouterr().out


def test_discover_infers_schema_of_undeclared_inputs(spark, tmp_path, capsys):
    (tmp_path / "stock.csv").write_text("shelf,units\n007,3\n008,\n")
    (tmp_path / "readme.txt").write_text("not an input")
    assert run("discover", tmp_path, tmp_path / "found") == 0
    assert "|stock|units|2|integer|2|1|3.0|3.0|" in capsys.readouterr().out.replace(
        " ", ""
    )
    stock_df = spark.read.parquet(str(tmp_path / "found" / "stock.parquet"))
    assert collect_sorted_rows(stock_df) == [("007", 3), ("008", None)]


def test_query_runs_on_imported_inputs(spark, landed, tmp_path):
    assert run("import", landed.csv_dir, tmp_path) == 0
    query_args = (
        "query",
        tmp_path,
        "report_late_rate",
        "--output",
        tmp_path / "result",
    )
    assert run(*query_args) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        run(*query_args)
    assert run(*query_args, "--overwrite") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), landed.data_dir, LATE_RATE
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streaming_jobs_accept_header_only_csv_files(spark, tmp_path, job):
    write_raw(tmp_path / "shop_customers.parquet", "shop_customers", [])
    for name in STREAM_JOBS[job].streams:
        (tmp_path / name).mkdir()
        (tmp_path / name / "first.csv").write_text(",".join(SCHEMAS[name].names))
    options = ("--format", "csv", "--output", tmp_path / "result")
    assert run("stream", tmp_path, tmp_path / "job", job, *options) == 0
    assert spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_failed_checks_exit_with_an_error(tmp_path, caplog):
    assert run("check-inputs", tmp_path, "--file", "sellers=shops.csv") == 1
    assert run("check-metrics", tmp_path / "metrics.json") == 1
    assert run("history", tmp_path) == 1
    assert run("compact", tmp_path / "absent", 4) == 1
    assert "sellers" in caplog.text and "do not pass: missing" in caplog.text


@pytest.mark.parametrize("option", [("--max-files", 0), ("--file", "shops=shops.csv")])
def test_invalid_options_fail_fast(option):
    with pytest.raises(SystemExit):
        run("etl", "input", "output", *option)


def test_list_shows_every_query_with_description(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and "master_table" in descriptions
