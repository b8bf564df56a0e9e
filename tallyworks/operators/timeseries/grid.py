"""Deduplication and gap filling to give irregular readings exactly one value per grid point."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, min_by

from tallyworks.functions.numbers import finite_or_null
from tallyworks.operators.ordering import split_successors_by_block, with_successor
from tallyworks.operators.reshape import repartition_by_group
from tallyworks.operators.timeseries.series import Series


def _deduplicate_grid_points(df: DataFrame, series: Series, order_by: str) -> DataFrame:
    """Return the row count and first ``reading`` (null if not finite) per observed ``tick``."""
    on_grid_df = df.withColumn("tick", series.tick()).filter(
        series.time_at("tick") == col(series.time)
    )
    return on_grid_df.groupBy(*series.keys, "tick").agg(
        finite_or_null(min_by(series.value, order_by)).cast("double").alias("reading"),
        count("*").alias("rows"),
    )


def _get_valid_readings(df: DataFrame, series: Series, order_by: str) -> DataFrame:
    return (
        _deduplicate_grid_points(df, series, order_by)
        .drop("rows")
        .dropna(subset="reading")
    )


def repair_series(df: DataFrame, series: Series, order_by: str) -> DataFrame:
    """Return one row per grid point from each series' first reading to its last.

    Off-grid rows are ignored. Rows with the same timestamp are deduplicated by keeping the first by
    the non-null column ``order_by``, even if its value is missing. Points without a reading are
    filled by linear interpolation and flagged as ``interpolated``.
    """
    end_tick_sql = "coalesce(next_tick - 1, tick)"
    block_size = series.block_size
    in_block_df, cross_block_df = split_successors_by_block(
        _get_valid_readings(df, series, order_by), series.keys, "tick", block_size
    )
    # Only gaps that cross a block boundary can be long, so distribute them in block-sized chunks.
    chunks_df = cross_block_df.withColumn(
        "_from", expr(f"explode(sequence(tick, {end_tick_sql}, {block_size}))")
    )
    points_df = (
        in_block_df.withColumn("_from", col("tick"))
        .unionByName(repartition_by_group(chunks_df, *series.keys, "_from"))
        .withColumn(
            "_at",
            expr(
                f"explode(sequence(_from, least(_from + {block_size - 1}, {end_tick_sql})))"
            ),
        )
    )
    interpolation_sql = (
        "reading + (next_reading - reading) * (_at - tick) / (next_tick - tick)"
    )
    return points_df.select(
        *series.keys,
        series.time_at("_at").alias(series.time),
        expr(f"if(_at = tick, reading, {interpolation_sql})").alias(series.value),
        expr("_at > tick AS interpolated"),
    )


def find_gaps(df: DataFrame, series: Series, order_by: str) -> DataFrame:
    """Return the start, end and ``missing`` point count of each gap :func:`repair_series` fills."""
    pairs_df = with_successor(
        _get_valid_readings(df, series, order_by),
        series.keys,
        "tick",
        series.block_size,
    )
    gaps_df = pairs_df.filter("next_tick > tick + 1")
    return gaps_df.select(
        *series.keys,
        series.time_at(col("tick") + 1).alias("gap_start"),
        series.time_at(col("next_tick") - 1).alias("gap_end"),
        expr("next_tick - tick - 1 AS missing"),
    )


def repair_summary(df: DataFrame, series: Series, order_by: str) -> DataFrame:
    """Count each series' ``readings``, dropped duplicates (``repeated``) and ``missing`` points."""
    valid_tick_sql = "if(reading IS NULL, NULL, tick)"
    return (
        _deduplicate_grid_points(df, series, order_by)
        .groupBy(*series.keys)
        .agg(
            count("reading").alias("readings"),
            expr("sum(rows - 1) AS repeated"),
            expr(
                f"coalesce(max({valid_tick_sql}) - min({valid_tick_sql}) + 1 - count(reading), 0) AS missing"
            ),
        )
    )
