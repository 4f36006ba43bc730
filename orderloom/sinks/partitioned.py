"""A plain partitioned Parquet table with crash-recoverable partition overwrites."""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.scratch import ScratchFolder
from orderloom.sinks.tables import read_stored

TARGET_FILE_BYTES = 128 * 1024 * 1024
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclasses.dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table, partitioned by integer or boolean columns.

    A partition's name is its relative path, such as `purchase_year=2024/purchase_month=7`.
    `max_files` caps the number of files, and therefore tasks, per partition in each write. If it
    is unset, Spark sizes the files and splits large partitions across tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    max_files: int | None = None

    def __post_init__(self) -> None:
        if self.max_files is not None and self.max_files < 1:
            raise ValueError(f"max_files must be at least 1, not {self.max_files}")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table is read as empty."""
        df = read_stored(self.spark, self.path, self.schema)
        return df if partitions is None else self._within(df, partitions)

    def partition(self, *values: int | bool | None) -> str:
        """Return the partition name for the given partition column values."""
        return "/".join(
            f"{name}={_NULL_PARTITION if value is None else str(value).lower()}"
            for name, value in zip(self.partition_by, values, strict=True)
        )

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names of the rows in `df`."""
        return {
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        }

    def file_counts(self) -> DataFrame:
        """Return each partition's file count (`files`) and size (`bytes`) without reading data."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        columns = [
            F.col(name).cast(self.schema[name].dataType) for name in self.partition_by
        ]
        if not set(self.partition_by) <= set(files_df.columns):
            files_df = files_df.withColumns(
                dict.fromkeys(self.partition_by, F.lit(None))
            )
        return (
            files_df.select(*columns, "length")
            .groupBy(*self.partition_by)
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        )

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table with `df`.

        Set `clustered` if `df` was read from a table with the same partitioning. This skips the
        shuffle unless `max_files` requires one.
        """
        self._writer(df, clustered).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append `df` to the table as new files."""
        self._writer(df, clustered).parquet(self.path, mode="append")

    def is_half_written(self) -> bool:
        """Return whether a write is in progress or was interrupted.

        If so, rows may be missing, and an append could also commit the other write's files.
        """
        has_task_output = files.exists(self.spark, files.join(self.path, "_temporary"))
        return has_task_output or bool(files.read_json(self.spark, self._pending_file))

    def replace_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite `partitions` with their rows from `df`, leaving other partitions untouched.

        `df` may be derived from the table itself, provided `recover` was called before it was
        read. Spark overwrites partitions one at a time, so an interruption could lose rows.
        The new data is therefore fully staged in a folder that readers ignore and recorded in a
        pending manifest. From that point, `recover` can always complete the rewrite.
        """
        if not partitions:
            return
        self.recover()
        new_df = self._within(df, partitions).select(self.schema.names)
        staging = ScratchFolder(self.spark, "_staged", parent=self.path)
        manifest = {
            "rows": files.join(staging.name, "rows"),
            "partitions": sorted(partitions),
            "schema": new_df.schema.jsonValue(),
            # Shuffle only once: while staging, or in the final write if `max_files` is set.
            "clustered": not self.max_files,
        }
        try:
            writer = self._writer(new_df) if manifest["clustered"] else new_df.write
            writer.parquet(files.join(self.path, manifest["rows"]))
        except BaseException:
            staging.remove()
            raise
        files.write_json(self.spark, self._pending_file, manifest)
        self.recover()
        staging.remove()

    def recover(self) -> None:
        """Complete the pending rewrite, if there is one."""
        manifest = files.read_json(self.spark, self._pending_file)
        if manifest:
            schema = StructType.fromJson(manifest["schema"])
            df = self.spark.read.schema(schema).parquet(
                files.join(self.path, manifest["rows"])
            )
            self._overwrite(df, manifest["partitions"], manifest["clustered"])
            files.write_json(self.spark, self._pending_file, {})

    def compact(self, max_files: int) -> set[str]:
        """Compact the partitions that have more than `max_files` files, and return their names."""
        self.recover()
        fragmented_df = self.file_counts().filter(F.col("files") > max_files)
        sizes = dict(fragmented_df.select(self.partition_name(), "bytes").collect())
        if sizes:
            num_files = min(
                max_files, math.ceil(max(sizes.values()) / TARGET_FILE_BYTES)
            )
            dataclasses.replace(self, max_files=num_files).replace_partitions(
                self.read(), sizes
            )
        return set(sizes)

    @property
    def _pending_file(self) -> str:
        return files.join(self.path, "_pending_rewrite.json")

    def _within(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        return df.filter(self.partition_name().isin(sorted(partitions)))

    def _overwrite(
        self, df: DataFrame, partitions: Collection[str], clustered: bool
    ) -> None:
        self._writer(df, clustered).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        # Dynamic overwrite skips partitions with no new rows, so clear their stale rows explicitly.
        for empty_partition in set(partitions) - self.partitions_of(df):
            path = files.join(self.path, empty_partition)
            if files.exists(self.spark, path):
                df.drop(*self.partition_by).limit(0).write.parquet(
                    path, mode="overwrite"
                )

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        if self.max_files:
            salt = F.pmod(F.xxhash64(*df.columns), F.lit(self.max_files))
            salted_df = df.repartition(*self.partition_by, salt)
            return salted_df.write.partitionBy(*self.partition_by).option(
                "maxRecordsPerFile", 0
            )
        clustered_df = df if clustered else df.hint("rebalance", *self.partition_by)
        return clustered_df.write.partitionBy(*self.partition_by)
