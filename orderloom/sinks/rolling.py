"""A sink for streaming aggregates whose write cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.operators.ranking import latest_per_key
from orderloom.sinks.partitioned import PartitionedTable
from orderloom.sources.schemas import INTEGER, LONG, schema_of

DEFAULT_SLOTS = 32


class RingBufferTable:
    """A merge-on-read table of the latest row per key.

    A batch updates keys across the whole table, so merging on write would rewrite everything.
    Instead, each batch overwrites the next slot of a fixed-size ring buffer with its own rows, and
    `read` deduplicates by key. Slots are compacted into slot 0 before they are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        slots: int = DEFAULT_SLOTS,
    ) -> None:
        storage_schema = StructType([*schema, *schema_of(batch_id=LONG, slot=INTEGER)])
        self._table = PartitionedTable(spark, path, storage_schema, ["slot"])
        self._keys = keys
        self._slots = slots

    def read(self) -> DataFrame:
        """Return the latest row per key, as of the last written batch."""
        return self._newest().drop("batch_id", "slot")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the rows updated by a batch. Replaying the same batch is idempotent."""
        slot = batch_id % self._slots + 1
        if slot == 1 and batch_id > 0:
            self._table.recover()
            self._table.replace_partitions(
                self._newest().withColumn("slot", F.lit(0)), ["slot=0"]
            )
        batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(
            files.join(self._table.path, f"slot={slot}"), mode="overwrite"
        )

    def _newest(self) -> DataFrame:
        return latest_per_key(self._table.read(), self._keys, ["batch_id"])
