"""Reconcile the published output with the master table.

The publish job only loads orders purchased after its watermark, so it misses late-arriving orders,
orders with a null purchase time and updates to orders that were already published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.orders import MONTH_COLUMNS
from orderloom.plans.publish import purchased_after, read_stored_master
from orderloom.scratch import materialize
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sinks.watermark import load_watermark


def reconcile_output(
    spark: SparkSession,
    master_path: str,
    output_path: str,
    checkpoint_path: str,
    repair: bool = False,
) -> DataFrame:
    """Compare the output with the master table by month; with `repair`, overwrite mismatched months.

    Returns the comparison from before the repair. Orders purchased after the watermark are left
    for the next publish run.
    """
    expected_df = read_stored_master(spark, master_path)
    watermark = load_watermark(spark, checkpoint_path)
    if watermark:
        expected_df = expected_df.filter(~purchased_after(watermark).eqNullSafe(True))
    output = PartitionedTable(spark, output_path, expected_df.schema, MONTH_COLUMNS)
    if not repair:
        return compare_months(expected_df, output.read())

    output.recover()
    comparison = materialize(compare_months(expected_df, output.read()))
    output.replace_partitions(
        expected_df, output.partitions_of(comparison.filter(~F.col("in_sync")))
    )
    return comparison


def compare_months(master: DataFrame, published: DataFrame) -> DataFrame:
    """Return both tables' row counts per month and whether their rows match, including duplicates.

    Avoids shuffling full rows by summing one table's row hashes and subtracting the other's.
    """
    # xxhash64 skips nulls, so include null flags to detect a value shifted to an adjacent column.
    row_hash = F.xxhash64(*master.columns, *map(F.isnull, master.columns)).cast(
        "decimal(20, 0)"
    )

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *MONTH_COLUMNS, F.lit(sign).alias("sign"), row_hash.alias("digest")
        )

    return (
        select_signed_hashes(master, 1)
        .union(select_signed_hashes(published, -1))
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count_if(F.col("sign") > 0).alias("master_records"),
            F.count_if(F.col("sign") < 0).alias("published_records"),
            (F.sum(F.col("sign") * F.col("digest")) == 0).alias("in_sync"),
        )
    )
