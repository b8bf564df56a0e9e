"""Calendar summaries of time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyworks.functions.dates import period_end
from tallyworks.functions.numbers import safe_divide
from tallyworks.operators.ordering import label_of_largest, label_of_smallest
from tallyworks.operators.quantiles import describe
from tallyworks.operators.reshape import labelled_rows
from tallyworks.operators.timeseries.series import Series


def resample_means(df: DataFrame, series: Series, grains: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``mean`` per series, ``grain`` and period, labelled by ``period_end``."""
    daily_df = df.groupBy(
        *series.keys, col(series.time).cast("date").alias("_day")
    ).agg(count(series.value).alias("n"), F.sum(series.value).alias("_sum"))
    period_ends = {grain: {"period_end": period_end("_day", grain)} for grain in grains}
    return (
        daily_df.select("*", labelled_rows("grain", period_ends))
        .groupBy(*series.keys, "grain", "period_end")
        .agg(
            F.sum("n").alias("n"), safe_divide(F.sum("_sum"), F.sum("n")).alias("mean")
        )
    )


def seasonal_profile(df: DataFrame, series: Series, phase_col: str) -> DataFrame:
    """Compute summary statistics per series and ``phase_col``, a calendar column such as the hour.

    ``is_peak`` and ``is_trough`` flag the phases with the highest and lowest mean. Ties are broken
    by the earliest phase.
    """
    window = Window.partitionBy(*series.keys)
    return describe(df, series.value, [*series.keys, phase_col]).withColumns(
        {
            "is_peak": col(phase_col)
            == label_of_largest(phase_col, "mean").over(window),
            "is_trough": col(phase_col)
            == label_of_smallest(phase_col, "mean").over(window),
        }
    )


def calendar_matrix(
    df: DataFrame,
    series: Series,
    row_col: str,
    facet_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Build a pivot table of means for heat maps.

    Returns one row per series, ``facet_col`` and ``row_col``, with one column per condition. Rows
    with a null ``facet_col`` aggregate across all facets.
    """
    value = col(series.value)
    cells_df = df.groupBy(*series.keys, facet_col, row_col).agg(
        *[
            F.sum(when(cond, value)).alias(f"_sum_{name}")
            for name, cond in conditions.items()
        ],
        *[
            count(when(cond, value)).alias(f"_n_{name}")
            for name, cond in conditions.items()
        ],
    )
    grouping_sets = [[*series.keys, facet_col, row_col], [*series.keys, row_col]]
    return cells_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *[
            safe_divide(F.sum(f"_sum_{name}"), F.sum(f"_n_{name}")).alias(name)
            for name in conditions
        ]
    )
