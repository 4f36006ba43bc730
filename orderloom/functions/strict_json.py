"""Strict JSON parsing: `from_json` alone coerces 12 to "12" and ignores trailing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct with the string and numeric fields of `schema`.

    The result is null unless the text is exactly one JSON object. Fields that are missing or have
    the wrong JSON type are null.
    """
    variant_fields = [StructField(name, VariantType()) for name in schema.names]
    parsed = F.from_json(
        text,
        StructType(variant_fields).add(_CORRUPT_RECORD_COLUMN, "string"),
        _STRICT_JSON_OPTIONS,
    )

    def cast_fields(record: Column) -> Column:
        fields = [
            _cast_if_type_matches(record[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return F.when(
            record.isNotNull() & record[_CORRUPT_RECORD_COLUMN].isNull(),
            F.struct(*fields),
        )

    # Passing the parsed value through a one-element array parses the text once, not per field.
    return F.when(_is_single_value(text), F.transform(F.array(parsed), cast_fields)[0])


def _is_single_value(text: Column) -> Column:
    """Check whether the text is a single JSON value with no trailing content.

    Only a single value gives an array of length 1 when wrapped in brackets, and of length 2 with
    an element appended. Text that closes the array itself gives the same length in both cases.
    """

    def get_wrapped_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return (get_wrapped_length("]") == 1) & (get_wrapped_length(",0]") == 2)


def _cast_if_type_matches(value: Column, data_type: DataType) -> Column:
    json_type = F.schema_of_variant(value)
    if isinstance(data_type, StringType):
        type_matches = json_type == "STRING"
    else:
        type_matches = json_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    if isinstance(data_type, IntegralType):
        type_matches &= value.try_cast("double") % 1 == 0
    return F.when(type_matches, value.try_cast(data_type))
