"""Schema enforcement, missing-value handling and deduplication for raw exports."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from tallyworks.errors import InputError
from tallyworks.functions.columns import ColumnOrName, as_column, quoted
from tallyworks.functions.numbers import finite_or_null, parse_number


def normalize_title(title: str) -> str:
    """Convert a column header to snake case, dropping bracketed units.

    For example, ``# of Purchase`` becomes ``n_purchase`` and ``Spend [USD]`` becomes ``spend``.
    """
    without_unit = re.sub(r"\[[^\]]*\]", "", title.lower().replace("# of ", "n_"))
    return "_".join(without_unit.split())


def conform_columns(
    df: DataFrame,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Select the columns of ``schema`` by header and cast them to the declared types.

    Headers are normalised and underscores are ignored, so ``customerID`` matches ``customer_id``.
    ``aliases`` maps alternative headers to column names. For duplicate headers, the leftmost column
    is used. Values that cannot be cast become null. A missing column raises ``InputError`` unless
    it is ``optional``, in which case it is omitted from the result.
    """
    positions: dict[str, int] = {}
    for position, header in enumerate(map(normalize_title, df.columns)):
        positions.setdefault(
            (aliases or {}).get(header, header).replace("_", ""), position
        )

    columns, missing_cols = [], []
    for field in schema:
        position = positions.get(field.name.replace("_", ""))
        if position is not None:
            source_type = df.schema[position].dataType
            columns.append(
                _cast(col(f"_{position}"), source_type, field.dataType).alias(
                    field.name
                )
            )
        elif field.name not in optional:
            missing_cols.append(field.name)
    if missing_cols:
        raise InputError(
            f"No column for {', '.join(missing_cols)} among the titles {df.columns}."
        )
    return df.toDF(*[f"_{position}" for position in range(len(df.columns))]).select(
        *columns
    )


def _cast(column: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, DoubleType):
        return parse_number(column)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        # Spreadsheets and dataframe libraries export integers as '5.0' when a column has nulls.
        integer_part = regexp_extract(column, r"(?U)^\s*([+-]?[0-9]+)(?:\.0*)?\s*\z", 1)
        return coalesce(
            column.try_cast(target_type), integer_part.try_cast(target_type)
        )
    return column.try_cast(target_type)


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite_or_null(quoted(name)) for name in float_cols})


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace null, NaN and infinite values in the given columns with a per-column constant."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    return df.withColumns(
        {
            name: coalesce(
                finite_or_null(name) if name in float_cols else name, lit(value)
            )
            for name, value in fill_values.items()
        }
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions before expensive parsing. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown without changing the rows.

    Catalyst inlines a column's expression into each filter on it, so expensive parsing would be
    repeated for every predicate. This also blocks column pruning, so select the required columns
    first.
    """
    return df.select(inline(array(struct("*"))))


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    This avoids ``dropna``, whose single predicate over all columns cannot be pushed down to Parquet
    and takes exponential time to optimize once those columns are renamed.
    """
    return df.filter(~any_null(columns or df.columns))


def one_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    last: bool = False,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first (or ``last``) row. Nulls in ``order_by`` sort first.

    Unlike a window function, this aggregates map-side before the shuffle, so hot keys cause no skew.
    """
    value_cols = [name for name in df.columns if name not in key]
    agg_fn = max_by if last else min_by
    deduped_df = df.groupBy(*key).agg(
        agg_fn(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduped_df.select(*key, "_row.*").select(*df.columns)


def first_non_null(column: ColumnOrName, order_by: Sequence[str]) -> Column:
    """Return an aggregate for the first non-null value. Nulls in ``order_by`` sort last."""
    value = as_column(column)
    sort_key = struct(
        *[part for name in order_by for part in (isnull(name), col(name))]
    )
    return min_by(value, when(value.isNotNull(), sort_key))
