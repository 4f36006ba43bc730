"""Strict parsers for numbers and timestamps stored as strings.

Spark's casts also accept values such as `1d`, `NaN` or `2024-1-5`, so each parser validates the
format first. Unparseable values become null; nothing raises, whether ANSI mode is on or off.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DOUBLE_PATTERN = rf" *+(?:{NUMBER_PATTERN}|NaN|[+-]?Infinity) *+"
# yyyy-MM-dd HH:mm:ss. The calendar has no year 0, though Spark's cast would accept it.
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_number(text: Column) -> Column:
    """Check whether the string is a finite decimal number, allowing surrounding spaces."""
    return matches(text, f" *+{NUMBER_PATTERN} *+") & (
        F.abs(text.try_cast("double")) < math.inf
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double; null if invalid."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing surrounding spaces; null if invalid."""
    return F.when(matches(text, f" *+{INTEGER_PATTERN} *+"), text.try_cast("int"))


def parse_time(text: Column) -> Column:
    """Parse a string in exactly `yyyy-MM-dd HH:mm:ss` as `timestamp_ntz`; null if invalid."""
    return F.when(matches(text, TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse an exported field as `data_type`; null if invalid. Integers may be written as `3.0`."""
    if isinstance(data_type, IntegralType):
        is_integer = matches(text, rf" *+{INTEGER_PATTERN}(?:\.0*+)? *+")
        return F.when(is_integer, F.substring_index(text, ".", 1).try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(matches(text, DOUBLE_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def time_literal(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` alone would shift it by the system time zone."""
    return F.lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")
