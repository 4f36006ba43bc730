"""Text normalization and tokenization. "Space" always means U+0020, never a tab or line break."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a status or type label."""
    return F.lower(F.trim(text))


def title_case(text: Column) -> Column:
    """Trim a name and capitalize each space-separated word."""
    return F.initcap(F.trim(text))


def has_text(text: Column) -> Column:
    """Check whether the string contains a non-space character; false for null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def fold_name(text: Column) -> Column:
    """Normalize a name for matching regardless of case, accents, Unicode form and extra spaces."""

    # Spark has no Unicode normalization, so this one step runs in Arrow.
    @F.arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFD")

    unaccented = F.regexp_replace(decompose(text), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), " +", " "))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
