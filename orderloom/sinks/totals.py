"""Running totals per key, updated exactly once for each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.sources.literals import literal_table


class TotalsTable:
    """A table of sums per key that is small enough to be rewritten by every batch.

    Writes alternate between two folders, and a commit marker then records the completed batch. An
    interrupted batch therefore leaves the previous totals intact, and replays are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._marker = files.join(path, "_last_batch.json")

    def read(self) -> DataFrame:
        """Return the totals of all committed batches."""
        commit = files.read_json(self._spark, self._marker)
        if not commit:
            return literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            files.join(self._path, commit["folder"])
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the totals unless it is already committed.

        `batch_df` must have the table's columns and may contain multiple rows per key.
        """
        commit = files.read_json(self._spark, self._marker)
        if commit and commit["batch_id"] >= batch_id:
            return
        folder = "even" if commit.get("folder") == "odd" else "odd"
        sums = [
            F.sum(name).alias(name)
            for name in self._schema.names
            if name not in self._keys
        ]
        totals_df = self.read().unionByName(batch_df).groupBy(*self._keys).agg(*sums)
        totals_df.write.parquet(files.join(self._path, folder), mode="overwrite")
        files.write_json(
            self._spark, self._marker, {"batch_id": batch_id, "folder": folder}
        )
