"""String cleaning and value mapping."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    substring,
    try_element_at,
    upper,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(column: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    text = as_column(column)
    # Trimming by a character set is slow, and most values begin and end in visible ASCII.
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize_text(
    column: ColumnOrName, case: Literal["lower", "upper"] | None = None
) -> Column:
    """Strip whitespace, convert empty strings to null, and optionally change the case."""
    text = nullif(strip(column), lit(""))
    return {"lower": lower, "upper": upper}[case](text) if case else text


def map_values(
    column: ColumnOrName, mapping: Mapping, keep_unmapped: bool = False
) -> Column:
    """Map values using a small dictionary. Unmapped values become null unless ``keep_unmapped``."""
    value = as_column(column)
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    mapped = try_element_at(lookup, value)
    return coalesce(mapped, value) if keep_unmapped else mapped


def leading_integer(column: ColumnOrName, strict: bool = False) -> Column:
    """Extract the leading integer of a label such as ``20% - 30%`` as a sort key; null if absent.

    Whitespace and a minus sign may precede the digits, unless ``strict`` is set.
    """
    pattern = r"^(\d+)" if strict else r"^\s*(-?\d+)"
    return regexp_extract(column, pattern, 1).try_cast("long")
