"""Expressions for parsing text lines into typed fields and formatting output lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LINE_HASH_FIELD = "line_hash"


def split_fields(line: Column, schema: StructType) -> Column:
    """Split a line on commas into a struct of strings, mapped to the schema's fields by position.

    Values are not unquoted or trimmed. Extra fields are ignored and missing fields are null.
    """
    parts = split(line, ",", len(schema) + 1)
    return struct(
        *[
            get(parts, position).alias(name)
            for position, name in enumerate(schema.names)
        ]
    )


def parse_rating_label(text: Column) -> Column:
    """Parse a decimal string as a double; null if invalid. A plain cast would accept ``4d``, ``0x4p0`` or ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_profile_fields(line: Column, schema: StructType) -> Column:
    """Parse the schema's top-level fields from a line; return null unless it is exactly one JSON object.

    Fields with a mismatched type are null. String fields are returned as variants for ``variant_to_string``,
    because parsing them as strings would also accept numbers and objects. The line is wrapped in a two-element
    array because the parser otherwise ignores content after the closing brace. The second element is a sentinel
    containing the line's hash, so the input cannot forge it and close the array early.
    """
    fields = [
        StructField(f.name, VariantType()) if f.dataType == StringType() else f
        for f in schema
    ]
    line_hash = xxhash64(line)
    wrapped = concat(
        lit("["),
        line,
        lit(f',{{"{_LINE_HASH_FIELD}":'),
        line_hash.cast("string"),
        lit("}]"),
    )
    parsed = array(
        from_json(
            wrapped,
            ArrayType(StructType(fields).add(_LINE_HASH_FIELD, "long")),
            _STRICT_JSON_OPTIONS,
        )
    )
    validated = F.filter(
        parsed,
        lambda elements: (size(elements) == 2)
        & (get(elements, 1)[_LINE_HASH_FIELD] == line_hash),
    )
    return get(
        transform(validated, lambda elements: elements[0].dropFields(_LINE_HASH_FIELD)),
        0,
    )


def variant_to_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def format_prediction(user_id: Column, business_id: Column, score: Column) -> Column:
    """Format a prediction as a CSV line with verbatim ids (empty if null) and the unrounded score."""
    return array_join(
        array(user_id, business_id, score.cast("string")), ",", null_replacement=""
    )
