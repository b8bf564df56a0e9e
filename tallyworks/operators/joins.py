"""Skew-aware joins between a large table and per-key lookups or aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyworks.functions.columns import alias_columns, quoted, unique_column_name
from tallyworks.storage import materialize_and_measure

# Session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_LIMIT_SETTING = "spark.tallyworks.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with at most one row per join key, using null-safe equality.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The lookup is materialized and its size
    estimated first. A small lookup is broadcast to avoid shuffling ``df``. A large one uses a
    sort-merge join, in which adaptive query execution splits skewed keys across tasks. If ``on`` is
    empty, the lookup must be a single row of global values, which are added to every row.
    """
    if not on:
        global_values = lookup.select(struct("*")).scalar()
        return df.withColumn("_values", global_values).select(
            *map(quoted, df.columns), "_values.*"
        )
    materialized_df, is_small = _materialize_and_check_size(lookup)
    if is_small:
        return join_null_safe(df, broadcast(materialized_df), on, how)
    # Spark skips skew join optimization if the next operator could reuse the join's partitioning.
    # Prevent that by adding a temporary join key and dropping it afterwards.
    key_schema = df.select(*on).union(materialized_df.select(*on)).schema
    key_hash = xxhash64(*[col(key.name).cast(key.dataType) for key in key_schema])
    hash_col = unique_column_name("_route", [*df.columns, *materialized_df.columns])
    left, right = (
        side.withColumn(hash_col, key_hash) for side in (df, materialized_df)
    )
    return join_null_safe(left, right.hint("merge"), [hash_col, *on], how).drop(
        hash_col
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row without moving a whole group into one task.

    ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    return join_lookup(df, df.groupBy(*by).agg(*alias_columns(aggregates)), by)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it fits the limit, else a sort-merge join."""
    materialized_df, is_small = _materialize_and_check_size(df)
    return broadcast(materialized_df) if is_small else materialized_df.hint("merge")


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    materialized_df, metrics = materialize_and_measure(
        df, size=F.sum(_estimate_row_bytes(df))
    )
    return materialized_df, (metrics["size"] or 0) <= max_bytes


def _estimate_row_bytes(df: DataFrame) -> Column:
    size_exprs = [f"{16 + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"coalesce(4 * octet_length(to_json({quoted(field.name)})), 0)"
            )
    return expr(" + ".join(size_exprs))


def join_null_safe(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns of ``df``.

    Null-safe keys also force a fresh shuffle on both sides, even if one was just grouped by the
    same keys. Skew join optimization requires those shuffles.
    """
    key_aliases = {
        key: unique_column_name(f"_other_{key}", [*df.columns, *other.columns])
        for key in on
    }
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def outer_join_fill_zero(
    left: DataFrame, right: DataFrame, on: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Full outer join two aggregated DataFrames, filling null ``measures`` with 0."""
    joined_df = left.join(right, list(on), "full")
    return joined_df.withColumns({name: coalesce(name, lit(0)) for name in measures})
