"""Running totals, row numbers and top-k over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.numbers import floor_divide, safe_divide
from tallyworks.operators.joins import join_null_safe
from tallyworks.storage import materialize_and_measure


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    around: float | None = None,
) -> DataFrame:
    """Add the cumulative sum ``<column>_through`` and the group total ``<column>_total``.

    Nulls count as 0. ``order_by`` should be unique within each group.

    A window partitioned by group would send the largest group to a single task. To avoid that
    skew, rows are range-partitioned and summed per partition, and groups that span partitions
    are offset by their subtotals from the others. Range boundaries are sampled, so the
    partitioned data is checkpointed before use.

    Set ``around`` to a fraction if only the rows where the first column (a count) crosses that
    fraction of its total are needed. Ranges whose subtotals rule them out are then pruned before
    the shuffle.
    """
    ranged_df, metrics = materialize_and_measure(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        last_range=F.max("_range"),
    )
    window = Window.partitionBy(*by, "_range")
    cumulative = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        f"{name}_{suffix}": coalesce(F.sum(name).over(frame), lit(0))
        for name in columns
        for suffix, frame in (("through", cumulative), ("total", unbounded))
    }
    if metrics["last_range"]:
        # Safe to broadcast: only a range's first and last groups can span other ranges, so there
        # are at most two rows per partition.
        offsets_df = broadcast(_compute_range_offsets(ranged_df, by, columns))
        ranged_df = join_null_safe(ranged_df, offsets_df, [*by, "_range"], "left")
        if around is not None:
            offset = coalesce(f"{columns[0]}_through", lit(0))
            target = around * (col(f"{columns[0]}_total") + col("_own"))
            is_near_target = target.between(offset - 2, offset + col("_own") + 2)
            ranged_df = ranged_df.filter(isnull("_own") | is_near_target)
        # Hash partitioning would assign several ranges to some tasks and none to others.
        ranged_df = ranged_df.drop("_own").repartitionById(
            metrics["last_range"] + 1, "_range"
        )
        sums = {
            name: local_sum + coalesce(name, lit(0)) for name, local_sum in sums.items()
        }
    return ranged_df.withColumns(sums).drop("_range")


def _compute_range_offsets(
    ranged_df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each range of a multi-range group, sum the preceding ranges and all other ranges."""
    sums_df = ranged_df.groupBy(*by, "_range").agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    # A group has at most one subtotal per partition, which bounds the window size.
    window = Window.partitionBy(*by).orderBy("_range")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets_df = sums_df.select(
        *by,
        "_range",
        count("*").over(unbounded).alias("_parts"),
        col(columns[0]).alias("_own"),
        *[F.sum(name).over(preceding).alias(f"{name}_through") for name in columns],
        *[
            (F.sum(name).over(unbounded) - coalesce(name, lit(0))).alias(
                f"{name}_total"
            )
            for name in columns
        ],
    )
    return offsets_df.filter("_parts > 1").drop("_parts")


def row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``name`` and, optionally, group size as ``size``."""
    numbered_df = running_totals(df.withColumn("_row", lit(1)), by, order_by, ["_row"])
    renames = {"_row_through": name, **({"_row_total": size} if size else {})}
    return numbered_df.withColumnsRenamed(renames).drop("_row", "_row_total")


def running_mean(
    df: DataFrame, value: str, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``running_count`` and ``running_mean`` of the non-null values up to each row."""
    terms_df = df.withColumns(
        {"_n": col(value).isNotNull().cast("int"), "_sum": col(value)}
    )
    return running_totals(terms_df, by, order_by, ["_n", "_sum"]).select(
        *df.columns,
        col("_n_through").alias("running_count"),
        safe_divide("_sum_through", "_n_through").alias("running_mean"),
    )


def with_successor(
    df: DataFrame, by: Sequence[str], position: str, block_size: int = 65_536
) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher ``position`` in the group.

    ``position`` must be a non-null integer, unique within its group. The last row gets nulls.
    ``lead`` is applied within blocks of positions and then across block boundaries, so a window
    holds at most ``block_size`` rows of a group or one row per block.
    """
    interior_df, boundary_df = split_successors_by_block(df, by, position, block_size)
    return interior_df.unionByName(boundary_df)


def split_successors_by_block(
    df: DataFrame, by: Sequence[str], position: str, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`with_successor` split into rows with an in-block successor and the rest."""
    lead_cols = [name for name in df.columns if name not in by]
    blocks_df = df.withColumn("_block", floor_divide(position, block_size))

    in_block = Window.partitionBy(*by, "_block").orderBy(position)
    interior_df = blocks_df.select(
        *by,
        *lead_cols,
        *[lead(name).over(in_block).alias(f"next_{name}") for name in lead_cols],
    ).filter(col(f"next_{position}").isNotNull())

    endpoints_df = blocks_df.groupBy(*by, "_block").agg(
        *[min_by(name, position).alias(f"_first_{name}") for name in lead_cols],
        *[max_by(name, position).alias(f"_last_{name}") for name in lead_cols],
    )
    across_blocks = Window.partitionBy(*by).orderBy("_block")
    boundary_df = endpoints_df.select(
        *by,
        *[col(f"_last_{name}").alias(name) for name in lead_cols],
        *[
            lead(f"_first_{name}").over(across_blocks).alias(f"next_{name}")
            for name in lead_cols
        ],
    )
    return interior_df, boundary_df


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark applies the limit in each task before the shuffle, so large groups are not fully shuffled.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= k)


def sample_rows(df: DataFrame, size: int, key: Sequence[str], seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Selects the rows with the smallest hashes of the seed and the unique ``key``, so the result is
    independent of partitioning. A limit alone would send ``size`` rows from every partition to one
    task, so a hash threshold first filters the input down to slightly more than ``size`` rows.
    """
    row_hash = xxhash64(lit(seed), *key)
    candidates_df, metrics = materialize_and_measure(df, count=count("*"))
    fraction = (1.1 * size + 100) / max(metrics["count"], 1)
    if fraction < 1:
        filtered_df = candidates_df.filter(row_hash < int(fraction * 2**64) - 2**63)
        candidates_df = filtered_df if filtered_df.count() >= size else candidates_df
    return candidates_df.orderBy(row_hash, *key).limit(size)


def label_of_largest(label: str, measure: str) -> Column:
    """Aggregate to the label with the largest non-null measure; ties go to the smallest label."""
    value = col(measure)
    return min_by(label, when(value.isNotNull(), struct(-value, col(label))))


def label_of_smallest(label: str, measure: str) -> Column:
    """Aggregate to the label with the smallest non-null measure; ties go to the smallest label."""
    return min_by(label, when(col(measure).isNotNull(), struct(measure, label)))
