"""Parse raw order item CSV lines independently, so a malformed line cannot affect the next."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.parsing import matches, parse_integer, parse_number, parse_time
from orderloom.functions.text import has_text
from orderloom.sources.schemas import SCHEMAS

ITEM_COLUMNS = SCHEMAS["order_items"].names
INVALID_VERDICTS = ["bad_shape", "bad_value"]

_PARSERS = {
    "order_item_id": parse_integer,
    "shipping_limit_date": parse_time,
    "price": parse_number,
    "freight_value": parse_number,
}
# A field is either fully quoted or contains no quotes. Possessive quantifiers prevent
# backtracking, so very long lines match in linear time.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_item_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text` into a `verdict` and seven typed item columns, set only for 'ok' lines.

    The other verdicts are 'blank', 'header', 'bad_shape' (wrong field count or invalid quoting) and
    'bad_value' (unparseable number or timestamp). Empty fields become null and are always valid.
    """
    line = F.col("line_text")
    is_well_formed = matches(line, ",".join([_FIELD_PATTERN] * len(ITEM_COLUMNS)))
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_fields
    )
    structure_verdict = (
        F.when(~has_text(line), "blank")
        .when(line == ",".join(ITEM_COLUMNS), "header")
        .when(~F.array_size("fields").eqNullSafe(len(ITEM_COLUMNS)), "bad_shape")
    )
    raw_columns = {
        f"{name}_text": _unquote(F.get("fields", index))
        for index, name in enumerate(ITEM_COLUMNS)
    }
    typed_columns = {name: F.col(f"{name}_text") for name in ITEM_COLUMNS}
    typed_columns.update(
        {name: parse(typed_columns[name]) for name, parse in _PARSERS.items()}
    )
    parse_errors = [
        F.col(f"{name}_text").isNotNull() & F.col(name).isNull() for name in _PARSERS
    ]
    verdict = F.coalesce(
        structure_verdict, F.when(reduce(or_, parse_errors), "bad_value"), F.lit("ok")
    )

    parsed_df = (
        lines_df.withColumn("fields", fields)
        .withColumns(raw_columns)
        .withColumns(typed_columns)
    )
    return parsed_df.withColumn("verdict", verdict).select(
        *lines_df.columns,
        "verdict",
        *[
            F.when(F.col("verdict") == "ok", F.col(name)).alias(name)
            for name in ITEM_COLUMNS
        ],
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
