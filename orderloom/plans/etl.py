"""ETL job: build the master table and its reports from the nine CSV inputs."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import files
from orderloom.cleaning.locations import (
    sum_coordinates_by_city,
    compute_prefix_centroids,
    compute_state_centroids,
    with_location,
)
from orderloom.cleaning.master import (
    MASTER_SCHEMA,
    build_master,
    join_master,
    build_order_details,
)
from orderloom.cleaning.orders import MONTH_COLUMNS, clean_orders
from orderloom.cleaning.products import clean_products
from orderloom.concurrency import run_concurrently
from orderloom.errors import DuplicateCustomerError
from orderloom.operators.joins import union_all
from orderloom.quality.accounting import STAGE_INPUTS, count_unparseable_values
from orderloom.quality.profile import row_counts
from orderloom.reports import orders as order_reports
from orderloom.scratch import ScratchFolder
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sinks.tables import overwrite_tables
from orderloom.sources.landing import (
    DEFAULT_LAYOUT,
    InputLayout,
    LandingFolder,
    apply_input_schemas,
)
from orderloom.sources.literals import literal_table
from orderloom.sources.schemas import LONG, TEXT, schema_of
from orderloom.sources.tables import Tables

MASTER_FOLDER = "master_table"
_INPUT_COUNTS = schema_of(table_name=TEXT, row_count=LONG)

log = logging.getLogger(__name__)


class EtlResult(NamedTuple):
    """The stored master table, plus the row counts and reports keyed by output directory name."""

    master: DataFrame
    reports: dict[str, DataFrame]


def run_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    max_files: int | None = None,
    layout: InputLayout = DEFAULT_LAYOUT,
) -> EtlResult:
    """Build and overwrite `master_table` in `output_dir`, partitioned by purchase month.

    The cleaned products and locations, row counts and standard reports are written alongside it.
    `max_files` limits the number of data files per partition.

    All nine inputs are validated first. A missing column, malformed record or duplicate customer
    ID, checked in that order, raises a `DeliveryError` and leaves `output_dir` unchanged.
    """
    with LandingFolder(spark, input_dir, layout).loaded() as raw_tables:
        return store_master(spark, raw_tables, output_dir, max_files)


def rebuild_master(
    spark: SparkSession,
    input_dir: str,
    master_path: str,
    layout: InputLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Rebuild only the master table, with the same validation as `run_etl`.

    The inputs are validated and read in place, so no files are written if validation fails.
    """
    table = PartitionedTable(spark, master_path, MASTER_SCHEMA, MONTH_COLUMNS)
    raw_tables = LandingFolder(spark, input_dir, layout).checked()
    _require_unique_customers(raw_tables["shop_customers"])
    table.replace(build_master(apply_input_schemas(raw_tables), find_hot_orders=True))
    return table.read()


def store_master(
    spark: SparkSession,
    raw_tables: Tables,
    output_dir: str,
    max_files: int | None = None,
) -> EtlResult:
    """Run the ETL job on inputs that are already loaded as string columns.

    Each rollup is materialized once and reused for joins and counts. The reports scan only a few
    columns of the written output.
    """
    tables = apply_input_schemas(raw_tables)
    path = files.join(output_dir, MASTER_FOLDER)
    table = PartitionedTable(spark, path, MASTER_SCHEMA, MONTH_COLUMNS, max_files)
    with ScratchFolder(spark, "rollups") as scratch:
        _, order_details, city_sums, input_counts = run_concurrently(
            spark,
            lambda: _require_unique_customers(tables["shop_customers"]),
            lambda: scratch.save(build_order_details(tables)),
            lambda: scratch.save(sum_coordinates_by_city(tables["geolocation"])),
            lambda: dict(row_counts(raw_tables).collect()),
        )

        def write_master() -> None:
            customers = with_location(
                tables["shop_customers"],
                compute_prefix_centroids(city_sums),
                "customer_zip_code_prefix",
            )
            table.replace(
                join_master(
                    clean_orders(tables["shop_orders"]), customers, order_details
                )
            )
            log.info("Stored the master table at %s", path)

        side_outputs = {
            "clean_products": clean_products(
                tables["products"], tables["category_translation"]
            ),
            "geo_centroid": compute_state_centroids(city_sums),
            "input_row_counts": literal_table(
                spark, input_counts.items(), _INPUT_COUNTS
            ),
            "unreadable_values": count_unparseable_values(raw_tables),
        }
        _, written_tables = run_concurrently(
            spark, write_master, lambda: overwrite_tables(side_outputs, output_dir)
        )

        master = table.read()
        stage_outputs = {
            "orders": master,
            "items": order_details.dropna(subset="item_count"),
            "payments": order_details.dropna(subset="payment_count"),
            "reviews": order_details.dropna(subset="sentiment"),
            "products": written_tables.pop("clean_products"),
            "geolocation": written_tables.pop("geo_centroid"),
        }
        reports = {
            "stage_row_counts": _stage_counts(input_counts, stage_outputs),
            "report_status_scores": order_reports.status_scores(master),
            "report_main_payment_types": order_reports.main_payment_types(master),
            "report_top_states": order_reports.top_states(master),
            "report_late_rate": order_reports.late_rate(master),
        }
        return EtlResult(master, written_tables | overwrite_tables(reports, output_dir))


def import_inputs(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    layout: InputLayout = DEFAULT_LAYOUT,
) -> None:
    """Convert the nine CSV inputs, without cleaning, to the Parquet exports that the queries read."""
    with LandingFolder(spark, input_dir, layout).loaded() as raw_tables:
        tables = apply_input_schemas(raw_tables)
        overwrite_tables(
            {f"{name}.parquet": df for name, df in tables.items()}, data_dir
        )


def _stage_counts(input_counts: dict[str, int], stage_outputs: Tables) -> DataFrame:
    return union_all(
        df.select(
            F.lit(stage).alias("stage"),
            F.lit(input_counts[STAGE_INPUTS[stage]]).cast("long").alias("rows_in"),
            F.count("*").alias("rows_out"),
        )
        for stage, df in stage_outputs.items()
    )


def _require_unique_customers(customers: DataFrame) -> None:
    duplicates = customers.groupBy("customer_id").count().dropna().filter("count > 1")
    if duplicate := duplicates.first():
        raise DuplicateCustomerError(
            "shop_customers", f"customer_id {duplicate[0]} is repeated"
        )
