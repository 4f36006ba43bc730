"""Clean, publish and analyze marketplace order data on Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom import files
from orderloom.catalog import QUERIES, STREAM_JOBS
from orderloom.errors import JobError
from orderloom.plans.daily import read_run_history, run_daily
from orderloom.plans.discovery import run_discovery
from orderloom.plans.etl import MASTER_FOLDER, import_inputs, rebuild_master, run_etl
from orderloom.plans.exploration import run_exploration
from orderloom.plans.maintenance import (
    compact_months,
    open_monthly_table,
    rebuild_master_months,
)
from orderloom.plans.publish import run_publish
from orderloom.plans.reconcile import reconcile_output
from orderloom.plans.report import run_report
from orderloom.plans.updates import merge_into_master
from orderloom.quality.runs import daily_summaries, require_passed_file
from orderloom.sources.landing import InputLayout, LandingFolder
from orderloom.sources.schemas import INPUT_SCHEMAS
from orderloom.sources.tables import ParquetInputs, read_table
from orderloom.streaming.runner import read_file_stream

PREVIEW_ROWS = 20
REPORT_ROWS = 1_000

log = logging.getLogger("orderloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if one of the job's checks fails."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.appName("orderloom").getOrCreate(), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser and its subcommands."""
    csv_options = ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--file",
        action="append",
        default=[],
        type=input_file,
        metavar="INPUT=FILE",
        help="read an input from this file or folder rather than from INPUT.csv",
    )
    limit_options = ArgumentParser(add_help=False)
    limit_options.add_argument(
        "--max-files", type=file_limit, help="write at most so many files a month"
    )
    export_options = ArgumentParser(add_help=False)
    export_options.add_argument(
        "--output", help="store the whole result here as Parquet"
    )
    export_options.add_argument(
        "--overwrite", action="store_true", help="replace what is stored there"
    )

    parser = ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, path_args: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        command = commands.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        command.set_defaults(run=handler)
        for path_arg in path_args.split():
            command.add_argument(path_arg)
        return command

    daily = add_command("daily", _daily, "base_dir", csv_options, limit_options)
    daily.add_argument("run_date", type=date.fromisoformat, help="such as 2025-01-31")
    daily.add_argument(
        "--resume", action="store_true", help="skip the tasks that succeeded"
    )
    add_command("check-inputs", _check_inputs, "input_dir", csv_options)
    add_command("explore", _explore, "input_dir reports_dir", csv_options)
    add_command("etl", _etl, "input_dir output_dir", csv_options, limit_options)
    add_command("rebuild", _rebuild, "input_dir master", csv_options)
    add_command("report", _report, "master")
    add_command("discover", _discover, "input_dir output_dir")
    add_command(
        "publish", _publish, "master output checkpoint metrics", limit_options
    ).add_argument("--run-id")
    add_command("check-metrics", _check_metrics, "metrics").add_argument("--run-id")
    add_command("history", _history, "base_dir")
    reconcile = add_command("reconcile", _reconcile, "master output checkpoint")
    reconcile.add_argument(
        "--repair", action="store_true", help="rewrite the months that differ"
    )
    add_command("import", _import, "input_dir data_dir", csv_options)
    add_command("merge", _merge, "data_dir master")
    backfill = add_command("backfill", _backfill, "data_dir master")
    backfill.add_argument("first", type=month, help="such as 2024-10")
    backfill.add_argument("last", type=month, help="such as 2024-12")
    add_command("compact", _compact, "table").add_argument("max_files", type=file_limit)
    stream = add_command("stream", _stream, "data_dir job_dir", export_options)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    stream.add_argument(
        "--multi-line", action="store_true", help="any field may hold line breaks"
    )
    stream.add_argument(
        "--crlf", action="store_true", help="the files have Windows line endings"
    )
    query = add_command("query", _query, "data_dir", export_options)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see `orderloom list`"
    )
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)
    return parser


def input_file(text: str) -> tuple[str, str]:
    """Parse `INPUT=FILE` into an input name and a file name."""
    name, file_name = text.split("=", 1)
    if name not in INPUT_SCHEMAS:
        raise ValueError(text)
    return name, file_name


def file_limit(text: str) -> int:
    """Parse a file limit, which must be a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def month(text: str) -> date:
    """Parse `yyyy-MM` into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Check, explore, clean and publish the CSV inputs in <base_dir>/data."""
    layout = _layout(args)
    _show(
        run_daily(
            spark, args.base_dir, args.run_date, args.resume, args.max_files, layout
        )
    )


def _check_inputs(spark: SparkSession, args: Namespace) -> None:
    """Show the sizes of the nine CSV inputs, and fail if any is missing."""
    folder = LandingFolder(spark, args.input_dir, _layout(args))
    _show(folder.inventory())
    folder.require_inputs()


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Report the sizes, missing values and key distributions of the CSV inputs."""
    reports = run_exploration(spark, args.input_dir, args.reports_dir, _layout(args))
    _show(reports.column_profile.orderBy("table_name", "column_name"))
    _show(reports.distributions.orderBy("report", "place"))


def _etl(spark: SparkSession, args: Namespace) -> None:
    """Build the master table and its reports from the CSV inputs."""
    result = run_etl(
        spark, args.input_dir, args.output_dir, args.max_files, _layout(args)
    )
    for name in ("input_row_counts", "unreadable_values", "stage_row_counts"):
        _show(result.reports[name].orderBy(result.reports[name].columns))
    print(run_report(spark, files.join(args.output_dir, MASTER_FOLDER)).text)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Validate a delivery of CSV inputs and replace the master table only if it passes."""
    master = rebuild_master(spark, args.input_dir, args.master, _layout(args))
    log.info("Accepted the delivery and stored %d orders", master.count())


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print the ranked standard reports for the master table."""
    print(run_report(spark, args.master).text)


def _discover(spark: SparkSession, args: Namespace) -> None:
    """Convert any folder of CSV inputs to Parquet with inferred types, and describe it."""
    _show(
        run_discovery(spark, args.input_dir, args.output_dir).orderBy(
            "table_name", "column_no"
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the master table: a full load first, then incrementally from the checkpoint."""
    paths = (args.master, args.output, args.checkpoint, args.metrics)
    run_publish(spark, *paths, args.run_id, args.max_files)


def _check_metrics(spark: SparkSession, args: Namespace) -> None:
    """Fail unless a metrics file shows a successful run."""
    log.info("Passed: %s", require_passed_file(spark, args.metrics, args.run_id))


def _history(spark: SparkSession, args: Namespace) -> None:
    """Show the outcome, record counts and duration of the daily runs, latest first."""
    summaries = daily_summaries(read_run_history(spark, args.base_dir))
    _show(summaries.drop("attempts").orderBy("run_date", ascending=False))


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Find the months in which the published output differs from the master table."""
    months = reconcile_output(
        spark, args.master, args.output, args.checkpoint, args.repair
    )
    _show(months.orderBy(months.columns))


def _import(spark: SparkSession, args: Namespace) -> None:
    """Convert the CSV inputs to the Parquet exports that the commands below read."""
    import_inputs(spark, args.input_dir, args.data_dir, _layout(args))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the order_updates export into the master table."""
    updates = read_table(spark, args.data_dir, "order_updates")
    months = merge_into_master(
        args.master, updates, ParquetInputs(spark, args.data_dir)
    )
    log.info("Rewrote %d months", len(months))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of purchase months in the master table."""
    rebuild_master_months(
        args.master, ParquetInputs(spark, args.data_dir), args.first, args.last
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored order table to a few files per purchase month."""
    months = compact_months(open_monthly_table(spark, args.table), args.max_files)
    _show(months.orderBy(months.columns))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new files in the <data_dir>/<export> folders."""
    job = STREAM_JOBS[args.job]
    options = {
        "multiline": args.multi_line,
        "line_ending": "\r\n" if args.crlf else None,
    }
    streams = [
        read_file_stream(
            spark, files.join(args.data_dir, name), name, args.format, **options
        )
        for name in job.streams
    ]
    tables = [read_table(spark, args.data_dir, name) for name in job.tables]
    result = job.run(*streams, *tables, args.job_dir)
    if args.output:
        _export(result, args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the Parquet exports, and write its result or show the first rows."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        _export(result, args)
    else:
        result.show(PREVIEW_ROWS)


def _export(result: DataFrame, args: Namespace) -> None:
    result.write.parquet(args.output, mode="overwrite" if args.overwrite else "error")


def _layout(args: Namespace) -> InputLayout:
    return InputLayout(dict(args.file))


def _show(report: DataFrame) -> None:
    report.show(REPORT_ROWS, truncate=False)
