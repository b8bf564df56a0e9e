"""Bootstrap estimation of the standard error of the mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop

from tallyworks.functions.numbers import finite_or_null, percent, has_multiple_values
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ordering import row_numbers
from tallyworks.operators.reshape import repartition_by_group, labelled_rows
from tallyworks.storage import materialize

# Trials are distributed across tasks in batches of this size.
TRIALS_PER_BATCH = 250


def bootstrap_standard_error(
    df: DataFrame,
    value_col: str,
    id_col: str,
    by: Sequence[str] = (),
    sample_sizes: Sequence[int] = (1, 2, 5, 30, 100),
    trials: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Compare bootstrap and theoretical standard errors of the mean per group and ``sample_size``.

    Draws ``trials`` samples with replacement from all finite values of each group. ``id_col`` must
    uniquely identify rows. Rows are numbered in value order and each draw hashes to a row number,
    so the result does not depend on input order or partitioning. Within a trial, the smaller
    samples are prefixes of the largest.
    """
    values_df = df.select(
        *by, id_col, finite_or_null(value_col).alias("_value")
    ).dropna(subset="_value")
    numbered_df = row_numbers(values_df, [], [*by, "_value", id_col], "_number")
    # Row numbers are consecutive within a group, so the first one serves as the group key.
    population_stats_df = materialize(
        numbered_df.groupBy(*by).agg(
            F.min("_number").alias("_first"),
            count("*").alias("population_size"),
            avg("_value").alias("population_mean"),
            (stddev_pop("_value") * has_multiple_values("_value").cast("int")).alias(
                "_deviation"
            ),
        )
    )

    def explode_sequence(start: str, stop: str | int, step: int = 1) -> Column:
        return expr(f"explode(sequence({start}, {stop}, {step}))")

    batches_df = population_stats_df.filter("population_size > 0").select(
        "_first",
        "population_size",
        explode_sequence("1", trials, TRIALS_PER_BATCH).alias("_lot"),
    )
    sampled_row_sql = (
        f"_first + pmod(xxhash64({seed}, _first, _trial, _draw), population_size)"
    )
    draws_df = (
        repartition_by_group(batches_df, "_first", "_lot")
        .withColumn(
            "_trial",
            explode_sequence("_lot", f"least(_lot + {TRIALS_PER_BATCH - 1}, {trials})"),
        )
        .withColumn("_draw", explode_sequence("1", max(sample_sizes)))
        .selectExpr(
            "_first", "_lot", "_trial", "_draw", f"{sampled_row_sql} AS _number"
        )
    )
    samples_df = draws_df.join(
        broadcast_if_small(numbered_df.select("_number", "_value")), "_number"
    )
    sample_means_df = samples_df.groupBy("_first", "_lot", "_trial").agg(
        *[
            expr(f"avg(if(_draw <= {n}, _value, NULL)) AS _mean_{n}")
            for n in sample_sizes
        ]
    )
    aggs_by_size = {
        n: {"mean_of_means": avg(f"_mean_{n}"), "_spread": stddev_pop(f"_mean_{n}")}
        for n in sample_sizes
    }
    bootstrap_df = sample_means_df.groupBy("_first").agg(
        labelled_rows("sample_size", aggs_by_size)
    )
    comparison_df = population_stats_df.join(bootstrap_df, "_first").select(
        *by,
        "sample_size",
        "population_size",
        "population_mean",
        expr("_deviation / sqrt(sample_size) AS theoretical_se"),
        "mean_of_means",
        expr("if(_deviation > 0, _spread, 0) AS observed_se"),
    )
    abs_diff = F.abs(col("observed_se") - col("theoretical_se"))
    return comparison_df.withColumn("gap_pct", percent(abs_diff, "theoretical_se"))
