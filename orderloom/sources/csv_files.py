"""Read and write RFC 4180 CSV: a header row, doubled inner quotes and quoted multiline fields.

Spark can split a file across tasks only if no field contains a line break, and it matches columns
by position. A splittable plain-text prescan therefore records each file's header and whether any
line has an unclosed quote. Each file is then read with the schema and options it needs.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.errors import MalformedRecordError, MissingColumnError
from orderloom.files import as_list, resolve_hadoop_path
from orderloom.functions.parsing import parse_as
from orderloom.functions.text import column_named
from orderloom.sources.schemas import TEXT, schema_of

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
# Disable column pruning so that Spark detects records with too many or too few fields.
READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    "columnPruning": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_PARSER_ERROR_PATTERN = re.compile(
    r"(?:Malformed CSV record|Unescaped quote character)[^\n]{0,200}"
)


class _CsvLayout(NamedTuple):
    """The header and parser options that files must share to be read together."""

    header: tuple[str, ...]
    multiline: bool
    line_ending: str | None


class CsvInput:
    """CSV files or folders prescanned by `open_inputs`, identified by `name` in error messages."""

    def __init__(
        self, spark: SparkSession, name: str, paths: list[str], metadata: Iterable[Row]
    ) -> None:
        self._spark = spark
        self._name = name
        self._paths = paths
        self._files: dict[_CsvLayout, list[str]] = defaultdict(list)
        self._unbalanced: list[str] = []
        for file in sorted(metadata):
            header = _deduplicate_column_names(next(csv.reader([file.header])))
            line_ending = (
                "\r\n" if file.multiline and file.has_windows_endings else None
            )
            self._files[_CsvLayout(header, file.multiline, line_ending)].append(
                unquote(file.path)
            )
            if file.is_unbalanced:
                self._unbalanced.append(unquote(file.path))

    def require_columns(self, required: Sequence[str]) -> None:
        """Raise `MissingColumnError` listing any required columns missing from a file's header."""
        headers = {layout.header: files[0] for layout, files in self._files.items()}
        for header, file in (headers or {(): self._paths[0]}).items():
            if missing := [name for name in required if name not in header]:
                raise MissingColumnError(
                    self._name, f"{file} lacks {', '.join(missing)}"
                )

    def read(self) -> DataFrame:
        """Read all columns as strings, by header name. Empty fields and missing columns are null.

        Unbalanced quotes raise immediately, and a record with the wrong number of fields fails the
        job that reads it. Records are never dropped or padded.
        """
        if self._unbalanced:
            raise MalformedRecordError(
                self._name, f"{self._unbalanced[0]} has unbalanced quotes"
            )
        if not self._files:
            raise MissingColumnError(self._name, f"{self._paths[0]} has no header")
        dfs = [
            self._spark.read.options(**READ_OPTIONS).csv(
                (
                    self._paths
                    if len(self._files) == 1
                    else list(map(_escape_glob, files))
                ),
                schema_of(**dict.fromkeys(layout.header, TEXT)),
                multiLine=layout.multiline,
                lineSep=layout.line_ending,
            )
            for layout, files in self._files.items()
        ]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)

    @contextmanager
    def naming_broken_records(self) -> Iterator[None]:
        """Re-raise CSV parser errors in the block as `MalformedRecordError` with the input name."""
        try:
            yield
        except (Py4JJavaError, PySparkException) as error:
            if error_match := _PARSER_ERROR_PATTERN.search(str(error)):
                raise MalformedRecordError(self._name, error_match[0]) from error
            raise


def open_inputs(
    spark: SparkSession, paths: Mapping[str, str | Sequence[str]]
) -> dict[str, CsvInput]:
    """Prescan the files of all named inputs in a single job. An input may have several paths."""
    inputs = {name: as_list(input_paths) for name, input_paths in paths.items()}
    metadata = _prescan_files(spark, sorted(set().union(*inputs.values()))).collect()

    def to_path_prefix(path: str) -> str:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        return file_system.makeQualified(hadoop_path).toUri().getPath() + "/"

    def filter_metadata(input_paths: list[str]) -> Iterator[Row]:
        prefixes = tuple(map(to_path_prefix, input_paths))
        return (
            row
            for row in metadata
            if f"{unquote(urlsplit(row.path).path)}/".startswith(prefixes)
        )

    return {
        name: CsvInput(
            spark,
            name,
            input_paths,
            filter_metadata(input_paths) if len(inputs) > 1 else metadata,
        )
        for name, input_paths in inputs.items()
    }


def read_csv(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Read with `CsvInput.read`. The `required` columns must be in every file and come first."""
    source = open_inputs(spark, {path: path})[path]
    source.require_columns(required)
    df = source.read()
    return df.select(*map(column_named, dict.fromkeys([*required, *df.columns])))


def with_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in `schema` and parse them from strings. Invalid values become null."""
    return raw_df.select(
        *[
            parse_as(column_named(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def write_csv(
    df: DataFrame, path: str, mode: str = "error", **options: str | int
) -> None:
    """Write a folder of CSV files whose values round-trip through `read_csv`.

    The only exception is the empty string, which CSV cannot distinguish from null. `options`, such
    as `compression`, are passed to Spark's writer.
    """
    # Casting emits fractional seconds only when present, which no timestamp format can do.
    timestamp_casts = {
        name: F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamp_casts).write.options(
        **_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **options,
    ).csv(path, mode)


def _prescan_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per non-empty file with its header, quoting and line-ending metadata."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    has_embedded_cr = line.contains("\r") & (F.instr(line, "\r") < F.length(line))
    lines_df = spark.read.text(paths, lineSep="\n").select(
        line,
        F.col("_metadata.file_path").alias("path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        quote_count.alias("quotes"),
    )
    file_stats_df = lines_df.groupBy("path").agg(
        F.min_by(line, F.when(~line.isin("", "\r"), F.col("place"))).alias("first"),
        (F.sum("quotes") % 2 == 1).alias("is_unbalanced"),
        # Including `collect_set` makes Spark use hash-based rather than sort-based aggregation.
        F.collect_set((F.col("quotes") % 2 == 1) | has_embedded_cr).alias("breaks"),
    )
    header = F.substring_index("first", "\r", 1)
    return file_stats_df.dropna().select(
        "path",
        "is_unbalanced",
        header.alias("header"),
        F.array_contains("breaks", True).alias("multiline"),
        (F.col("first") == F.concat(header, F.lit("\r"))).alias("has_windows_endings"),
    )


def _deduplicate_column_names(header: Sequence[str]) -> tuple[str, ...]:
    """Append `_c<index>` to each name that is empty or repeats an earlier one, ignoring case."""
    lowercase_names = [name.lower() for name in header]
    return tuple(
        (
            name
            if name and lowercase_names.index(name.lower()) == index
            else f"{name}_c{index}"
        )
        for index, name in enumerate(header)
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
