"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

from tallyworks.functions.columns import ColumnOrName, unique_column_name

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split a text into words, preserving order. Return an empty array for null."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def deterministic_uniform(seed: int, *key: ColumnOrName) -> Column:
    """Hash the seed and key to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark would otherwise evaluate an expression inside an array function once per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    Each pass doubles the stride, which takes O(n log n) steps, whereas appending to an
    accumulator array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(items: Column) -> Column:
        max_exponent = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), items, scan_step)

    return let(values, scan)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named fields of ``struct`` as columns, replacing columns of the same names."""
    temp_col = unique_column_name("_fields", df.columns)
    fields = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)
