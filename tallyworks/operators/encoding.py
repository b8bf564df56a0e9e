"""Ordinal encoding of categorical columns."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from tallyworks.functions.text import map_values
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.ordering import row_numbers
from tallyworks.storage import materialize

# Columns with at most this many distinct values are encoded inline; all others use a lookup join.
MAX_INLINE_CODES = 32


def encode_sorted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode each column's string values as zero-based codes in lexicographic order."""
    return _encode(df, columns, first_by=None)


def encode_by_appearance(
    df: DataFrame, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Encode each column's values as zero-based codes in order of first appearance.

    ``order_by`` is a unique column that defines the row order.
    """
    return _encode(df, columns, first_by=order_by)


def _encode(df: DataFrame, columns: Sequence[str], first_by: str | None) -> DataFrame:
    """Build the code mappings for all columns in one pass, then apply them. Nulls are preserved."""
    string_cols = {name: _to_canonical_string(df, name) for name in columns}
    unpivoted_df = df.select(
        "*", posexplode(array(*string_cols.values())).alias("_column", "_value")
    )
    distinct_df = (
        unpivoted_df.dropna(subset="_value")
        .groupBy("_column", "_value")
        .agg(F.min(first_by or lit(0)).alias("_first"))
    )
    ranked_df = row_numbers(
        distinct_df, ["_column"], ["_first", "_value"], "_number", size="_size"
    )
    codes_df = materialize(
        ranked_df.selectExpr("_column", "_value", "_number - 1 AS _code", "_size")
    )

    inline_mappings: dict[str, dict[str, int]] = defaultdict(dict)
    for position, value, code, _ in codes_df.filter(
        col("_size") <= MAX_INLINE_CODES
    ).collect():
        inline_mappings[columns[position]][value] = code
    encoded_df = df.withColumns(string_cols).withColumns(
        {
            name: map_values(name, mapping).cast("long")
            for name, mapping in inline_mappings.items()
        }
    )
    for position, name in enumerate(columns):
        if name not in inline_mappings:
            lookup = codes_df.filter(col("_column") == position)
            lookup = lookup.select(col("_value").alias(name), "_code")
            encoded_df = join_lookup(encoded_df, lookup, [name], "left").drop(name)
            encoded_df = encoded_df.withColumnRenamed("_code", name)
    return encoded_df.select(*df.columns)


def _to_canonical_string(df: DataFrame, name: str) -> Column:
    """Cast to strings that are equal exactly when the values are. Adding 0 turns -0.0 into 0.0."""
    is_float = df.schema[name].dataType.simpleString() in ("double", "float")
    return (col(name) + 0.0 if is_float else col(name)).cast("string")
