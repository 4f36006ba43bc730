"""Run NumPy code in Spark tasks on size-bounded chunks of a DataFrame."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import files
from orderloom.llm.arrays import sizes_to_offsets, is_run_start
from orderloom.scratch import session_path

# Intermediate arrays use roughly 50 times the chunk size in memory.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 64
_BUNDLE_BYTES = 8 << 20

Compute = Callable[..., Sequence[Any]]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame, inputs: Sequence[Column], compute: Compute, schema: str
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing any with the same name.

    `compute` takes one Arrow array per input and returns one sequence per new column. Pass the
    largest input first, as it determines chunk boundaries. Other columns never leave the JVM.
    """
    distribute_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in pieces(map(pa.RecordBatch.from_struct_array, batches)):
            yield _to_record_batch(
                compute(*chunk.columns), arrow_schema
            ).to_struct_array()

    input_struct = F.struct(
        *[column.alias(f"input_{index}") for index, column in enumerate(inputs)]
    )
    passthrough_cols = [
        "`" + name.replace("`", "``") + "`"
        for name in df.drop(*result_type.names).columns
    ]
    # A generator expression stops Spark from re-evaluating the UDF for a filter on its result.
    return df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(process_batches, result_type)(input_struct))),
    )


def map_chunks(df: DataFrame, compute: Compute, schema: str) -> DataFrame:
    """Map each chunk of `df` to any number of `schema` rows. The largest column must be first."""
    return _map_in_arrow(df, pieces, compute, schema)


def map_bundles(
    df: DataFrame, compute: Compute, pack: Compute, schema: str
) -> DataFrame:
    """Like `map_chunks`, but buffer results across chunks and build the output rows with `pack`."""
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for chunk in pieces(batches):
            buffer.append(compute(*chunk.columns))
            buffered_bytes += sum(array.nbytes for array in buffer[-1])
            if buffered_bytes >= _BUNDLE_BYTES:
                yield _to_record_batch(
                    pack(*map(np.concatenate, zip(*buffer))), arrow_schema
                )
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _to_record_batch(
                pack(*map(np.concatenate, zip(*buffer))), arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def map_groups(df: DataFrame, key: str, compute: Compute, schema: str) -> DataFrame:
    """Like `map_chunks`, but keep rows with the same numeric `key` together. Groups must be small.

    Each `compute` call receives many groups, sorted by key, to avoid per-group call overhead.
    """

    def split_on_group_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for chunk in pieces(batches):
            chunk = pa.concat_batches([*pending, chunk])
            keys = chunk[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield chunk.slice(0, last_group_start)
            pending = [chunk.slice(last_group_start)]
        yield from pending

    return _map_in_arrow(
        df.repartition(key).sortWithinPartitions(key),
        split_on_group_boundaries,
        compute,
        schema,
    )


def _map_in_arrow(
    df: DataFrame, split_batches: Callable, compute: Compute, schema: str
) -> DataFrame:
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield _to_record_batch(compute(*chunk.columns), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks whose first column is about `CHUNK_BYTES`."""
    for batch in batches:
        payload = batch.column(0)
        length_fn = (
            pc.list_value_length if pa.types.is_list(payload.type) else pc.binary_length
        )
        offsets = sizes_to_offsets(
            length_fn(payload).fill_null(0).to_numpy() + _ROW_BYTES
        )
        starts = np.flatnonzero(is_run_start(offsets[:-1] // CHUNK_BYTES)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _to_record_batch(columns: Sequence[Any], arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, unless imported from an archive."""
    package_dir = Path(files.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    file_system, archive_path = files.resolve_hadoop_path(
        spark, session_path(spark, "orderloom-tasks.zip")
    )
    stream = file_system.create(archive_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(archive_path).toString())
    _contexts_with_library.add(spark.sparkContext)
