"""Data quality reports for a directory of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning import queries as cleaned
from orderloom.quality import accounting, completeness, consistency, keys, profile, runs
from orderloom.sources.tables import ParquetInputs, read_table


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the nine input tables."""
    return profile.row_counts(ParquetInputs(spark, data_dir))


def master_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each master table column to measure enrichment join coverage."""
    return profile.missing_values(
        {"master_table": cleaned.master_table(spark, data_dir)}
    )


def source_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent raw statuses, payment types, scores, states and categories."""
    return profile.distributions(ParquetInputs(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the nine input tables."""
    return profile.column_cardinality(ParquetInputs(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which zip prefixes, sellers and products make up at least 1% of their table."""
    return profile.approx_frequent_keys(ParquetInputs(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and output rows of each of the six cleaning stages."""
    return accounting.stage_row_counts(ParquetInputs(spark, data_dir))


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows each cleaning rule drops, nulls, clamps or fills."""
    return accounting.rule_counts(ParquetInputs(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the keys of the raw exports for exact duplicates and conflicting versions."""
    return keys.duplicate_keys(ParquetInputs(spark, data_dir))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched rows for each foreign key relationship between the nine input tables."""
    return keys.orphan_keys(ParquetInputs(spark, data_dir))


def join_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-state zip prefixes and the extra order rows a join on prefix alone would add."""
    tables = ParquetInputs(spark, data_dir)
    return keys.prefix_fanout(
        tables["geolocation"], tables["shop_customers"], tables["shop_orders"]
    )


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of order or conflict with their status."""
    return consistency.find_timeline_violations(cleaned.clean_orders(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment and item totals differ by over 1.00, or where one is missing."""
    return consistency.find_payment_mismatches(
        cleaned.clean_item_lines(spark, data_dir),
        cleaned.clean_payments(spark, data_dir),
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order count with its weekday baseline and flag surges and drops."""
    return completeness.daily_volume(cleaned.clean_orders(spark, data_dir))


def enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders missing items, payments, a review, a buyer or a location, by purchase month."""
    return completeness.enrichment_gaps(cleaned.master_table(spark, data_dir))


def metrics_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recorded batch job attempt passes, based on its JSON metrics."""
    return runs.evaluate_metrics_gate(read_table(spark, data_dir, "job_runs"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, duration and output path of each run date's latest attempt."""
    return runs.daily_summaries(read_table(spark, data_dir, "job_runs"))
