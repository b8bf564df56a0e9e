"""Pearson correlations and trend lines."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    expr,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    when,
)

from tallyworks.functions.distributions import student_t_p_value
from tallyworks.functions.numbers import (
    clamp,
    finite_or_null,
    safe_divide,
    has_multiple_values,
)
from tallyworks.operators.reshape import union_tagged
from tallyworks.sources.tables import literal_table
from tallyworks.storage import materialize

_PAIR_MOMENTS = """a bigint, b bigint, n double, moment_ab double,
    mean_a double, moment_aa double, low_a double, high_a double,
    mean_b double, moment_bb double, low_b double, high_b double"""


def _paired(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Select ``_x`` and ``_y``, nulling both if either is missing so that no group is dropped."""
    is_complete = finite_or_null(x).isNotNull() & finite_or_null(y).isNotNull()
    return df.select(
        *by,
        when(is_complete, col(x).cast("double")).alias("_x"),
        when(is_complete, col(y).cast("double")).alias("_y"),
    )


def _pearson(x: str, y: str) -> Column:
    """Aggregate to Pearson's r; null if a column is constant, where Spark's ``corr`` raises."""
    r = safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), clamp(r, -1.0, 1.0))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``r`` for each pair of columns, over the rows where both are finite.

    Each task computes partial moments per pair using matrix products, which is many times faster
    than hundreds of SQL aggregates. Spark then merges the partial moments.
    """
    numeric_df = df.select(*[col(name).cast("double") for name in columns])
    moments_df = numeric_df.mapInArrow(_pair_moments, _PAIR_MOMENTS)

    def offset_from_mean(side: str) -> Column:
        # A pair has one row per task, which bounds the window size.
        window = Window.partitionBy("a", "b")
        task_mean = col(f"mean_{side}")
        return task_mean - F.sum(task_mean * col("n")).over(window) / F.sum("n").over(
            window
        )

    def pool_moments(first: str, second: str) -> Column:
        return expr(f"sum(moment_{first}{second} + n * off_{first} * off_{second})")

    r = safe_divide(
        pool_moments("a", "b"), sqrt(pool_moments("a", "a") * pool_moments("b", "b"))
    )
    both_vary = expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b)")
    centred_df = moments_df.withColumns(
        {f"off_{side}": offset_from_mean(side) for side in "ab"}
    )
    corr_df = centred_df.groupBy("a", "b").agg(
        F.sum("n").cast("long").alias("n"),
        when(both_vary, clamp(r, -1.0, 1.0)).alias("r"),
    )
    pairs_df = literal_table(
        df.sparkSession,
        [
            (a, b, columns[a], columns[b])
            for a, b in combinations(range(len(columns)), 2)
        ],
        "a bigint, b bigint, column_a string, column_b string",
    )
    return pairs_df.join(corr_df, ["a", "b"], "left").fillna(0, ["n"]).drop("a", "b")


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute pairwise moments for one partition.

    In each matrix, entry (a, b) describes column a over the rows where b is also finite.
    """
    shift = np.nan
    sums = 0.0
    low = np.inf
    high = -np.inf
    for batch in filter(len, batches):
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        values[~is_finite] = np.nan
        # Shift each column by one of its own values to avoid precision loss with a large mean.
        shift = np.where(np.isnan(shift), np.fmin.reduce(values, axis=1), shift)
        shifted = np.where(is_finite, values - shift[:, None], 0)
        mask = is_finite.astype(float)
        sums += np.stack(
            [mask @ mask.T, shifted @ mask.T, shifted**2 @ mask.T, shifted @ shifted.T]
        )
        subsets = [
            values if row_mask.all() else values[:, row_mask] for row_mask in is_finite
        ]
        low = np.fmin(
            low, np.stack([np.fmin.reduce(v, 1, initial=np.inf) for v in subsets], 1)
        )
        high = np.fmax(
            high, np.stack([np.fmax.reduce(v, 1, initial=-np.inf) for v in subsets], 1)
        )
    if np.ndim(sums):
        count, total, squares, products = sums
        a, b = np.nonzero(np.triu(count, 1))
        n = count[a, b]
        row = {
            "a": a,
            "b": b,
            "n": n,
            "moment_ab": products[a, b] - total[a, b] * total[b, a] / n,
        }
        for side, index in (("a", (a, b)), ("b", (b, a))):
            row |= {
                f"mean_{side}": shift[index[0]] + total[index] / n,
                f"moment_{side}{side}": squares[index] - total[index] ** 2 / n,
                f"low_{side}": low[index],
                f"high_{side}": high[index],
            }
        yield pa.record_batch(row)


def trend_line(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, with ``n``, ``r`` and ``p_value``."""
    fits_df = (
        _paired(df, x, y, by)
        .groupBy(*by)
        .agg(
            F.count("_x").alias("n"),
            when(has_multiple_values("_x"), regr_slope("_y", "_x")).alias("slope"),
            when(has_multiple_values("_x"), regr_intercept("_y", "_x")).alias(
                "intercept"
            ),
            _pearson("_x", "_y").alias("r"),
        )
    )
    t = expr("if(abs(r) = 1, double('inf'), r * sqrt((n - 2) / (1 - r * r)))")
    return fits_df.withColumn("p_value", student_t_p_value(t, col("n") - 2))


def within_between_correlation(df: DataFrame, x: str, y: str, group: str) -> DataFrame:
    """Return ``n``, ``mean_x``, ``mean_y`` and ``r`` within each group and between group means.

    ``scope`` is ``within`` or ``between``. The two can differ even in sign, so a correlation
    between group means does not imply one between individuals (the ecological fallacy).
    """

    def build_aggs(x_col: str, y_col: str) -> list[Column]:
        def mean(name: str) -> Column:
            # Use min for constant groups so that rounding error cannot make equal means differ.
            return when(has_multiple_values(name), avg(name)).otherwise(F.min(name))

        return [
            F.count("*").alias("n"),
            mean(x_col).alias("mean_x"),
            mean(y_col).alias("mean_y"),
            _pearson(x_col, y_col).alias("r"),
        ]

    pairs_df = _paired(df, x, y, [group]).dropna(subset="_x")
    within_df = materialize(pairs_df.groupBy(group).agg(*build_aggs("_x", "_y")))
    between_df = within_df.agg(*build_aggs("mean_x", "mean_y"))
    return union_tagged({"within": within_df, "between": between_df}, "scope")
