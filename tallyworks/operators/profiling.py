"""Data profiling: missing values, duplicates, sequence gaps and grain violations."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    isnan,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from tallyworks.functions.columns import quoted
from tallyworks.functions.numbers import (
    finite_or_null,
    parse_number,
    percent,
    safe_divide,
    sum_or_zero,
)
from tallyworks.operators.cleaning import any_null, missing_as_null
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.operators.ordering import with_successor
from tallyworks.operators.reshape import labelled_rows
from tallyworks.sources.tables import literal_table
from tallyworks.storage import materialize


def table_profile(df: DataFrame) -> DataFrame:
    """Profile missing values, zeros and min/max in one pass, with one row per column of any type.

    A final row, with a null ``column_name``, counts the rows with a missing value or a zero in
    any column.
    """
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    is_zero = {
        name: f"{quoted(name)} = 0" if name in numeric else "false"
        for name in df.columns
    }

    def build_stats(
        name: str | None, dtype: str | None, missing: Column, zero_sql: str
    ) -> Column:
        value_sql = quoted(name) if name else "NULL"
        return struct(
            lit(name).cast("string").alias("column_name"),
            lit(dtype).cast("string").alias("data_type"),
            expr("count(*) AS row_count"),
            count_if(missing).alias("missing_count"),
            expr(f"count_if({zero_sql}) AS zero_count"),
            expr(f"string(min({value_sql})) AS min_value"),
            expr(f"string(max({value_sql})) AS max_value"),
        )

    rows = [
        build_stats(name, dtype, any_null([name]), is_zero[name])
        for name, dtype in df.dtypes
    ]
    rows.append(
        build_stats(None, None, any_null(df.columns), " OR ".join(is_zero.values()))
    )
    profile_df = (
        missing_as_null(df).agg(array(*rows).alias("rows")).select(inline("rows"))
    )
    return profile_df.withColumns(_profile_percents())


def numeric_profile(df: DataFrame) -> DataFrame:
    """Profile a table expected to be all numeric in one pass, with one row per column.

    String columns are parsed as numbers and flagged ``stored_as_text``. Null, NaN, infinite and
    unparseable values count as missing. ``position`` is the 0-based column index.
    """
    string_flags = [isinstance(field.dataType, StringType) for field in df.schema]
    # In string columns, NaN is a sentinel for non-null values that fail to parse.
    cells = [
        (
            when(isnotnull(name), coalesce(parse_number(name), lit(math.nan)))
            if is_string
            else col(name).cast("double")
        )
        for name, is_string in zip(map(quoted, df.columns), string_flags)
    ]
    finite_value = finite_or_null("cell")
    counts = {
        "row_count": F.count("*"),
        "missing_count": count_if(finite_value.isNull()),
        "unreadable_count": count_if(isnan("cell")),
        "zero_count": count_if(finite_value == 0),
        "negative_count": count_if(finite_value < 0),
    }
    stats_df = (
        df.select(posexplode(array(*cells)).alias("position", "cell"))
        .groupBy("position")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    columns_df = literal_table(
        df.sparkSession,
        [
            (position, name, string_flags[position])
            for position, name in enumerate(df.columns)
        ],
        "position int, column_name string, stored_as_text boolean",
    )
    profile_df = columns_df.join(stats_df, "position", "left").fillna(0, list(counts))
    parse_failures = when(col("stored_as_text"), col("unreadable_count")).otherwise(0)
    return profile_df.withColumns(
        {"unreadable_count": parse_failures, **_profile_percents()}
    )


def _profile_percents() -> dict[str, Column]:
    return {
        "missing_pct": percent("missing_count", "row_count"),
        "zero_pct": percent("zero_count", "row_count"),
    }


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes to shuffle in place of a wide row.

    Spark's hash skips nulls, so each value is hashed together with a null indicator.
    """
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, columns))
    return [
        expr(f"xxhash64({seed}, {hash_args})").alias(f"_hash_{seed}") for seed in (1, 2)
    ]


def find_duplicate_rows(
    df: DataFrame, output_cols: Sequence[str], subset: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per group of duplicates on ``output_cols`` and ``subset``.

    ``subset`` defaults to all columns, and nulls compare equal. ``copies`` is the group size and
    ``surplus`` is ``copies - 1``. Only ``output_cols`` and a 128-bit fingerprint are shuffled.
    """
    counts_df = df.groupBy(*output_cols, *row_fingerprint(subset or df.columns)).count()
    return counts_df.filter("count > 1").select(
        *output_cols, col("count").alias("copies"), (col("count") - 1).alias("surplus")
    )


def find_sequence_breaks(
    df: DataFrame, seq_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Find gaps and duplicates in a sequence that should increment by 1, ignoring nulls.

    A ``gap`` row has the number after the gap, the ``previous`` one and the ``count`` skipped. A
    ``repeat`` row has the ``count`` of extra rows. For pre-aggregated input, ``weight`` names the
    column of row counts.
    """
    counts_df = (
        df.dropna(subset=seq_col)
        .groupBy(*by, col(seq_col).alias("_at"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("_rows"))
    )
    seq, next_seq = col("_at"), col("next__at")
    break_types = {
        "gap": {seq_col: next_seq, "previous": seq, "count": next_seq - seq - 1},
        "repeat": {seq_col: seq, "previous": seq, "count": col("_rows") - 1},
    }
    breaks_df = with_successor(counts_df, by, "_at").filter(
        "_rows > 1 OR next__at - 1 > _at"
    )
    return breaks_df.select(*by, labelled_rows("kind", break_types)).filter("count > 0")


def find_entity_violations(
    df: DataFrame, entity: str, constant: str, unique: str
) -> DataFrame:
    """Find entities with multiple values in column ``constant`` or duplicates in column ``unique``.

    Returns ``constant_values``, ``unique_rows`` and ``unique_values``, which count non-null values,
    and the flags ``several_values`` and ``repeats``.
    """
    combinations_df = df.dropna(subset=entity).groupBy(entity, constant, unique).count()
    counts_df = combinations_df.groupBy(entity).agg(
        count_distinct(constant).alias("constant_values"),
        sum_or_zero(when(isnotnull(unique), col("count"))).alias("unique_rows"),
        count_distinct(unique).alias("unique_values"),
    )
    return counts_df.selectExpr(
        "*",
        "constant_values > 1 AS several_values",
        "unique_rows > unique_values AS repeats",
    ).filter("several_values OR repeats")


def summarize_defect_impact(
    df: DataFrame,
    defects: Mapping[str, Column],
    by: Sequence[str],
    entity: str,
    amount: str,
) -> DataFrame:
    """Return affected rows, entities, amount and row percent per group and observed ``defect``."""
    value = finite_or_null(amount)
    counts = [f"_rows_{index}" for index in range(len(defects))]
    sums = [f"_sum_{index}" for index in range(len(defects))]
    per_entity_df = df.groupBy(*by, entity).agg(
        F.count("*").alias("_all"),
        *[count_if(cond).alias(name) for name, cond in zip(counts, defects.values())],
        *[
            F.sum(when(cond, value)).alias(name)
            for name, cond in zip(sums, defects.values())
        ],
    )
    impacts = [
        struct(
            lit(defect).alias("defect"),
            F.sum(count_col).alias("affected_rows"),
            F.count(when(col(count_col) > 0, col(entity))).alias("affected_entities"),
            sum_or_zero(sum_col).alias("affected_amount"),
            percent(F.sum(count_col), F.sum("_all")).alias("affected_pct"),
        )
        for defect, count_col, sum_col in zip(defects, counts, sums)
    ]
    per_group_df = per_entity_df.groupBy(*by).agg(array(*impacts).alias("_impacts"))
    return per_group_df.select(*by, inline("_impacts")).filter("affected_rows > 0")


def events_per_entity(df: DataFrame, entity: str, by: Sequence[str] = ()) -> DataFrame:
    """Count ``entities`` by number of ``events`` per group, and add the group's ``mean_events``."""
    counts_df = df.groupBy(*by, entity).agg(F.count("*").alias("events"))
    histogram_df = materialize(
        counts_df.groupBy(*by, "events").agg(F.count("*").alias("entities"))
    )
    mean = safe_divide(F.sum(col("events") * col("entities")), F.sum("entities"))
    return with_group_aggregates(histogram_df, by, mean_events=mean)
