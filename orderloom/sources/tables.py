"""Read raw exports from a folder containing one `<name>.parquet` table per export."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom import files
from orderloom.sources.schemas import INPUT_SCHEMAS, SCHEMAS

Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


@dataclass(frozen=True)
class ParquetInputs(Tables):
    """Lazy mapping of the nine inputs by name. A table's files are listed only on access."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise KeyError(name)
        return read_table(self.spark, self.data_dir, name)

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)
