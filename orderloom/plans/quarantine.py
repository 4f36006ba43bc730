"""Jobs that quarantine invalid records so they can be repaired instead of dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.orders import get_rejected_orders
from orderloom.scratch import materialize
from orderloom.sinks.tables import overwrite_table, overwrite_tables
from orderloom.sources.item_lines import (
    INVALID_VERDICTS,
    ITEM_COLUMNS,
    parse_item_lines,
)


def quarantine_orders(raw_orders: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the raw orders rejected by cleaning and return the stored table."""
    return overwrite_table(get_rejected_orders(raw_orders), quarantine_path)


def load_item_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse raw item lines once and return each line's `verdict` and parsed values.

    Valid lines are written to `items`, and invalid lines to `quarantine` with their file name and
    raw text. Headers and blank lines are excluded from both.
    """
    parsed_df = materialize(parse_item_lines(lines))
    valid_df = parsed_df.filter(F.col("verdict") == "ok")
    invalid_df = parsed_df.filter(F.col("verdict").isin(INVALID_VERDICTS))
    outputs = {
        "items": valid_df.select("line_id", *ITEM_COLUMNS),
        "quarantine": invalid_df.select("line_id", "file_name", "line_text", "verdict"),
    }
    overwrite_tables(outputs, output_dir)
    return parsed_df.select("line_id", "verdict", *ITEM_COLUMNS)
