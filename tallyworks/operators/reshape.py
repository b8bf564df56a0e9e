"""Reshape data to long format so that several columns or slices can be aggregated in one pass."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    explode,
    inline,
    lit,
    when,
)

from tallyworks.functions.columns import ColumnOrName, build_struct
from tallyworks.functions.numbers import percent
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.storage import materialize


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    names: tuple[str, str] = ("dimension", "member"),
) -> DataFrame:
    """Unpivot ``columns`` into (column name, value) rows, dropping null values."""
    return df.unpivot(list(id_cols), list(columns), *names).filter(
        col(names[1]).isNotNull()
    )


def labelled_rows(name: str, rows: Mapping[object, Mapping[str, Column]]) -> Column:
    """Build a ``select`` expression that emits each entry as a row, with its key in ``name``."""
    return inline(
        array(
            *[
                build_struct(**{name: lit(label)}, **fields)
                for label, fields in rows.items()
            ]
        )
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Build a ``select`` expression that emits one row per matching label, or none if no match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return explode(array_compact(array(*labels)))


def repartition_by_group(df: DataFrame, *by: str) -> DataFrame:
    """Hash-partition groups across all shuffle partitions before a compute-heavy step.

    The count is explicit because AQE sizes partitions by bytes and would coalesce these into a
    few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union DataFrames, recording each one's key in the column ``tag``."""
    return union_all(df.withColumn(tag, lit(label)) for label, df in dfs.items())


def compare_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of both DataFrames, with the flags ``in_left`` and ``in_right``.

    This gives the union, the intersection and both differences in a single shuffle.
    """
    tagged_df = union_tagged({"left": left, "right": right}, "_side")
    return tagged_df.groupBy(*left.columns).agg(
        *[
            bool_or(col("_side") == side).alias(f"in_{side}")
            for side in ("left", "right")
        ]
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``count`` for non-null values of same-typed columns."""
    names = ("column_name", "value")
    return stack_columns(df, columns, names=names).groupBy(*names).count()


def with_shares(
    df: DataFrame, shares: Mapping[str, ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's percent of the group or grand total; ``shares`` maps new names to measures."""
    totals = {f"_{name}": F.sum(measure) for name, measure in shares.items()}
    with_totals_df = with_group_aggregates(materialize(df), by, **totals)
    percents = {name: percent(measure, f"_{name}") for name, measure in shares.items()}
    return with_totals_df.withColumns(percents).drop(*totals)
