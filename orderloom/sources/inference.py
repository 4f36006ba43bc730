"""Type inference for CSV columns, with a warning where the inferred type would damage values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.parsing import (
    DOUBLE_PATTERN,
    INTEGER_PATTERN,
    matches,
    parse_time,
)
from orderloom.functions.text import column_named
from orderloom.operators.joins import union_all
from orderloom.sources.tables import Tables

# Each value sets one bit, so a single aggregate per column tells which kinds of value occur.
_INTEGER = 1
_ZERO_PADDED = 2
_OVERSIZED = 4
_DOUBLE = 8
_TIME = 16
_OTHER = 32
# The inferred types, narrowest first, and the kinds of value that each can hold.
_TYPE_MASKS = {
    "integer": _INTEGER | _ZERO_PADDED | _OVERSIZED,
    "double": _INTEGER | _ZERO_PADDED | _OVERSIZED | _DOUBLE,
    "timestamp": _TIME,
}


def infer_column_types(tables: Tables) -> DataFrame:
    """The narrowest type that fits every value of each text column, from one scan per table.

    Empty fields are ignored, and a single malformed value makes a column a string.
    `loses_leading_zeros` marks integer columns, such as zip prefixes, that must stay text.
    """
    return union_all(
        _type_flags_per_column(name, rows) for name, rows in tables.items()
    ).select(
        "table_name",
        "column_name",
        _narrowest_type().alias("inferred_type"),
        (
            _has_only_flags(_TYPE_MASKS["integer"])
            & ~_has_only_flags(_INTEGER | _OVERSIZED)
        ).alias("loses_leading_zeros"),
    )


def with_inferred_types(texts: DataFrame) -> DataFrame:
    """Text columns as their narrowest types, at the price of a scan. No value becomes null.

    Whole numbers stay text if a 64-bit integer would lose their leading zeros or cannot hold them.
    """
    stored_as = {"integer": "long", "double": "double", "timestamp": "timestamp_ntz"}
    is_unsafe = _has_only_flags(_TYPE_MASKS["integer"]) & ~_has_only_flags(_INTEGER)
    safe = _type_flags_per_column("", texts).filter(~is_unsafe)
    types = dict(safe.select("column_name", _narrowest_type()).collect())
    kinds = {name: stored_as.get(types.get(name), "string") for name in texts.columns}
    return texts.select(
        *[column_named(name).cast(kinds[name]).alias(name) for name in kinds]
    )


def _type_flags_per_column(table_name: str, rows: DataFrame) -> DataFrame:
    columns = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.bit_or(_type_flag(column_named(name)))).alias("kinds"),
        )
        for name in rows.columns
    ]
    summary = rows.agg(F.array(*columns).alias("columns"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def _type_flag(text: Column) -> Column:
    """The bit of one value. Plain searches come first, so that most values meet one pattern."""
    number_kind = (
        F.when(text.contains(".") | ~matches(text, INTEGER_PATTERN), _DOUBLE)
        .when(text.startswith("0") & (text != "0"), _ZERO_PADDED)
        .when(text.try_cast("long").isNull(), _OVERSIZED)
        .otherwise(_INTEGER)
    )
    return (
        F.when(text.isNull() | (text == ""), 0)
        .when(
            text.contains(":"),
            F.when(parse_time(text).isNull(), _OTHER).otherwise(_TIME),
        )
        .when(matches(text, DOUBLE_PATTERN), number_kind)
        .otherwise(_OTHER)
    )


def _has_only_flags(allowed: int) -> Column:
    return F.col("kinds").bitwiseAND(~allowed) == 0


def _narrowest_type() -> Column:
    has_values = F.col("kinds") != 0
    fitting = [
        F.when(has_values & _has_only_flags(kinds), name)
        for name, kinds in _TYPE_MASKS.items()
    ]
    return F.coalesce(*fitting, F.lit("string"))
