"""Read and validate the daily run's nine CSV inputs from the landing folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderloom import files
from orderloom.concurrency import for_each
from orderloom.errors import MissingInputError
from orderloom.scratch import ScratchFolder
from orderloom.sources.csv_files import CsvInput, open_inputs, with_schema
from orderloom.sources.literals import literal_table
from orderloom.sources.schemas import BOOLEAN, DOUBLE, INPUT_SCHEMAS, TEXT, schema_of
from orderloom.sources.tables import Tables

BYTES_PER_MB = 1_000_000
INVENTORY_SCHEMA = schema_of(
    input_name=TEXT, present=BOOLEAN, size_mb=DOUBLE, folder_ok=BOOLEAN
)


@dataclass(frozen=True)
class InputLayout:
    """Overrides for the default layout of one `<name>.csv` file or folder per input.

    `file_names` maps an input to a custom file name, or to several for a multi-part input.
    """

    file_names: Mapping[str, str | Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_inputs = self.file_names.keys() - INPUT_SCHEMAS.keys()
        if unknown_inputs:
            raise ValueError(f"No such inputs: {', '.join(sorted(unknown_inputs))}")


DEFAULT_LAYOUT = InputLayout()


@dataclass(frozen=True)
class LandingFolder:
    """Locates, validates and reads the required inputs in a landing folder."""

    spark: SparkSession
    path: str
    layout: InputLayout = DEFAULT_LAYOUT

    def paths_of(self, name: str) -> list[str]:
        """Return the expected path of each part of an input."""
        parts = files.as_list(self.layout.file_names.get(name) or f"{name}.csv")
        return [files.join(self.path, part) for part in parts]

    def require_inputs(self) -> list[str]:
        """Return the input names, or raise `MissingInputError` listing all missing inputs."""
        missing_inputs = [
            name
            for name in INPUT_SCHEMAS
            if not all(files.exists(self.spark, path) for path in self.paths_of(name))
        ]
        if missing_inputs:
            raise MissingInputError(
                f"Missing from {self.path}: {', '.join(missing_inputs)}"
            )
        return list(INPUT_SCHEMAS)

    def size_mb(self, name: str) -> float | None:
        """Return an input's total file size in MB, or None if any part is missing."""
        sizes = [files.get_size_bytes(self.spark, path) for path in self.paths_of(name)]
        return None if None in sizes else sum(sizes) / BYTES_PER_MB

    def inventory(self) -> DataFrame:
        """Return one row per required input: its presence, size and whether all inputs exist."""
        sizes = {name: self.size_mb(name) for name in INPUT_SCHEMAS}
        all_present = None not in sizes.values()
        rows = [
            (name, size is not None, size, all_present) for name, size in sizes.items()
        ]
        return literal_table(self.spark, rows, INVENTORY_SCHEMA)

    def read(self, typed: bool = True) -> Tables:
        """Read all inputs with their declared schemas, or all columns as strings if not `typed`."""
        raw_tables = {name: source.read() for name, source in self._sources().items()}
        return apply_input_schemas(raw_tables) if typed else raw_tables

    def checked(self) -> Tables:
        """Validate all inputs and read them as strings directly from CSV.

        Intended for jobs that scan the inputs about once. Every record is parsed up front. Missing
        columns in any input are reported first, then malformed records. The data is not copied, so
        the source files must not change until the job ends.
        """

        def validate_records(df: DataFrame) -> DataFrame:
            df.write.format("noop").mode("append").save()
            return df

        return self._through(validate_records)

    @contextmanager
    def loaded(self) -> Iterator[Tables]:
        """Yield all inputs as strings, staged in Parquet for jobs that scan them repeatedly.

        Errors are raised on entry: missing columns in any input first, then malformed records.
        """
        with ScratchFolder(self.spark, "inputs") as scratch:
            yield self._through(scratch.save)

    def _through(self, action: Callable[[DataFrame], DataFrame]) -> Tables:
        sources = self._sources()

        def process_input(name: str) -> DataFrame:
            with sources[name].naming_broken_records():
                return action(sources[name].read())

        return for_each(self.spark, sources, process_input)

    def _sources(self) -> dict[str, CsvInput]:
        paths = {name: self.paths_of(name) for name in self.require_inputs()}
        sources = open_inputs(self.spark, paths)
        for name, source in sources.items():
            source.require_columns(INPUT_SCHEMAS[name].names)
        return sources


def apply_input_schemas(raw_tables: Tables) -> Tables:
    """Select each input's declared columns and convert the strings to their declared types."""
    return {
        name: with_schema(df, INPUT_SCHEMAS[name]) for name, df in raw_tables.items()
    }
