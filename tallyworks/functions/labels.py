"""Format numbers and names as human-readable labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    format_string,
    greatest,
    initcap,
    length,
    lit,
    lpad,
    translate,
    when,
)

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.numbers import round_percent

# Threshold for each magnitude suffix, largest first.
MAGNITUDES = {"B": 10**9, "M": 10**6, "K": 10**3}


def format_compact_currency(column: ColumnOrName) -> Column:
    """Format as ``$1.25M``, or whole dollars below 1,000, rounding half to even; null is ``-``."""
    amount = as_column(column).cast("double")
    text = when(amount.isNotNull(), format_string("%.0f", bround(amount)))
    for suffix, magnitude in reversed(MAGNITUDES.items()):
        abbreviated = format_string(f"%.2f{suffix}", bround(amount / magnitude, 2))
        text = when(F.abs(amount) >= magnitude, abbreviated).otherwise(text)
    return coalesce(concat(lit("$"), text), lit("-"))


def format_share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Two counts as ``1,250 of 2,000 (62.5%)``; null if the share is undefined."""
    share = round_percent(part, total, 1).cast("decimal(38,1)").cast("string")
    counts = concat(format_number(part, 0), lit(" of "), format_number(total, 0))
    return concat(counts, lit(" ("), share, lit("%)"))


def format_title(column: ColumnOrName) -> Column:
    """Convert snake case to title case: ``cost_per_click`` becomes ``Cost Per Click``."""
    return initcap(translate(column, "_", " "))


def format_padded_id(column: ColumnOrName, prefix: str, width: int) -> Column:
    """Format a number as an id such as ``EXP0042``, zero-padded to at least ``width`` digits."""
    text = as_column(column).cast("string")
    return concat(lit(prefix), lpad(text, greatest(length(text), lit(width)), "0"))
