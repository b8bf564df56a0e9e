"""Extract typed values from JSON strings, one field at a time.

``from_json`` coerces between types and rejects a whole array if one element is invalid. These
functions use Spark's variant type, so a value of the wrong JSON type becomes null without
affecting other values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    lit,
    schema_of_variant,
    size,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column


def parse_json_documents(column: ColumnOrName) -> Column:
    """Parse a complete JSON object into a one-element variant array; empty for any other input.

    Exploding the result drops malformed records and stops downstream filters from reparsing JSON.
    """
    text = as_column(column)
    # The parser ignores content after the first value; wrapping it in an array makes that an error.
    wrapped = when(text.rlike(r"^\s*\{"), concat(lit("["), text, lit(",0]")))
    values = try_parse_json(wrapped).try_cast("array<variant>")
    return F.slice(
        flatten(F.filter(array(values), lambda parsed: size(parsed) == 2)), 1, 1
    )


def _value_at(variant: ColumnOrName, path: str) -> Column:
    return (
        as_column(variant) if path == "$" else try_variant_get(variant, path, "variant")
    )


def json_number(variant: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON number at ``path`` as a double. Quoted numbers are strings and yield null."""
    return to_json(_value_at(variant, path)).try_cast("double")


def json_integer(variant: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON number at ``path`` as a long; null if it is not an integer."""
    long_value = try_variant_get(variant, path, "long")
    return when(long_value == json_number(variant, path), long_value)


def json_text(variant: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON string at ``path``."""
    value = _value_at(variant, path)
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_array(variant: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON array at ``path`` as an array of variants."""
    return try_variant_get(variant, path, "array<variant>")
