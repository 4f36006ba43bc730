"""Discovery job: infer types for and profile CSV inputs that have no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom import files
from orderloom.concurrency import for_each
from orderloom.errors import MissingInputError
from orderloom.quality.profile import value_ranges
from orderloom.scratch import ScratchFolder, session_path
from orderloom.sinks.tables import overwrite_table
from orderloom.sources.csv_files import open_inputs
from orderloom.sources.inference import with_inferred_types


def run_discovery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each `<name>.csv` file or directory with inferred types and profile its columns.

    Writes the typed data to `<name>.parquet` and the profile to `column_profile` in `output_dir`.
    Without `output_dir`, the outputs last only as long as the Spark application.
    """
    output_dir = output_dir or session_path(spark, "discovered")
    names = [
        n.removesuffix(".csv")
        for n in files.list_directory(spark, input_dir)
        if n.endswith(".csv")
    ]
    if not names:
        raise MissingInputError(f"There are no CSV inputs in {input_dir}")
    sources = open_inputs(
        spark, {name: files.join(input_dir, f"{name}.csv") for name in names}
    )

    def convert_to_parquet(name: str) -> DataFrame:
        with ScratchFolder(spark, "text") as scratch, sources[
            name
        ].naming_broken_records():
            typed_df = with_inferred_types(scratch.save(sources[name].read()))
            return overwrite_table(typed_df, files.join(output_dir, f"{name}.parquet"))

    profile = value_ranges(for_each(spark, names, convert_to_parquet))
    return overwrite_table(profile, files.join(output_dir, "column_profile"))
