"""Seasonality, fleet sizing and demand forecasting for daily rentals per bike-share scheme."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_format,
    isnotnull,
    lit,
    max_by,
    rint,
    sqrt,
    when,
)

from tallyworks.functions.numbers import (
    floor_divide,
    percent,
    safe_divide,
    sum_or_zero,
    inverse_min_max_scale,
)
from tallyworks.functions.text import map_values
from tallyworks.operators.cleaning import drop_null_rows, missing_as_null
from tallyworks.operators.histograms import histogram
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.operators.models.trees import fit_forest_regressor
from tallyworks.operators.quantiles import (
    BOX_STAT_COLUMNS,
    QUARTILES,
    VALUE_STATS,
    box_stats,
    describe,
    frequency_table,
)
from tallyworks.operators.reshape import stack_columns
from tallyworks.operators.timeseries.features import holdout_last_rows
from tallyworks.sources.delimited import CsvExport
from tallyworks.storage import materialize

RENTAL_DAYS = CsvExport(
    """scheme_id bigint, rental_date date, season int, yr int, mnth int, holiday int,
    weekday_no int, workingday int, weathersit int, temp_norm double, atemp_norm double,
    hum double, windspeed double, casual int, registered int, cnt int""",
    aliases={
        "dteday": "rental_date",
        "weekday": "weekday_no",
        "temp": "temp_norm",
        "atemp": "atemp_norm",
    },
    optional=("scheme_id",),
)
DAY_KEY = ("scheme_id", "rental_date")
CATEGORICAL_COLUMNS = (
    "season",
    "yr",
    "mnth",
    "holiday",
    "weekday_no",
    "workingday",
    "weathersit",
)
FEATURES = (*CATEGORICAL_COLUMNS, "temp_norm", "atemp_norm", "hum", "windspeed")
RIDER_TYPES = ("casual", "registered")

SEASON_NAMES = {1: "Winter", 2: "Spring", 3: "Summer", 4: "Fall"}
# Bounds of the export's min-max temperature scaling, in degrees Celsius.
TEMPERATURE_RANGE = (-8, 39)
RENTALS_PER_BIKE = 12


def distinct_days(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``DAY_KEY`` and ``columns``, deduplicate the rows and replace NaN with null."""
    return missing_as_null(raw.select(*DAY_KEY, *columns).distinct())


def compute_bikes_needed(
    raw: DataFrame, rentals_per_bike: int = RENTALS_PER_BIKE
) -> DataFrame:
    """Compute the ``bikes`` needed, rounded up, for each day with a non-null rental count."""
    days = distinct_days(raw, ["cnt"]).filter(isnotnull("cnt"))
    return days.withColumn(
        "bikes", -floor_divide(-col("cnt").cast("long"), rentals_per_bike)
    )


def fleet_plan(bikes_needed: DataFrame, service_level: float = 0.95) -> DataFrame:
    """Compute each scheme's fleet size at peak daily demand and at the ``service_level`` quantile."""
    day = col("rental_date")
    frequencies = frequency_table(
        bikes_needed, "bikes", ["scheme_id"], first=F.min(day), last=F.max(day)
    )
    quantile_column = f"p{round(service_level * 100)}_bikes"
    fleet_size = rint(VALUE_STATS.quantile(service_level)).cast("long")
    covered_days = F.sum(when(col("value") <= col("fleet"), col("count")))
    return (
        with_group_aggregates(frequencies, ["scheme_id"], fleet=fleet_size)
        .groupBy("scheme_id")
        .agg(
            VALUE_STATS.size().alias("day_count"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            F.max("value").alias("max_bikes"),
            max_by("first", "value").alias("peak_date"),
            F.max("fleet").alias(quantile_column),
            percent(covered_days, VALUE_STATS.size()).alias("covered_pct"),
        )
    )


def summarize_seasonal_demand(raw: DataFrame) -> DataFrame:
    """Aggregate each scheme's days, rentals, rental share and mean temperature by season and by month."""
    days = distinct_days(raw, ["season", "temp_norm", "cnt"]).withColumns(
        {
            "season": map_values("season", SEASON_NAMES),
            "month": date_format("rental_date", "yyyy-MM"),
            "celsius": inverse_min_max_scale("temp_norm", *TEMPERATURE_RANGE),
        }
    )
    period_columns = ("grain", "period_name")
    stacked = stack_columns(
        days, ["season", "month"], ["scheme_id", "cnt", "celsius"], period_columns
    )
    periods = stacked.groupBy("scheme_id", *period_columns).agg(
        count("*").alias("day_count"),
        sum_or_zero("cnt").alias("rentals"),
        avg("celsius").alias("mean_temp_c"),
    )
    # Window partitions stay small: each scheme has one row per season or calendar month.
    grain_total = F.sum("rentals").over(Window.partitionBy("scheme_id", "grain"))
    share = percent("rentals", grain_total).alias("rentals_pct")
    return periods.select(
        "scheme_id", *period_columns, "day_count", "rentals", share, "mean_temp_c"
    )


def summarize_temperatures(raw: DataFrame) -> DataFrame:
    """Summarize each scheme's temperatures in Celsius, including the 5th and 95th percentiles."""
    celsius = inverse_min_max_scale("temp_norm", *TEMPERATURE_RANGE)
    days = distinct_days(raw, ["temp_norm"]).withColumn("celsius", celsius)
    quantiles = {"p5": 0.05, **QUARTILES, "p95": 0.95}
    return describe(days, "celsius", ["scheme_id"], quantiles).drop("total")


def compute_rider_histograms(raw: DataFrame, bins: int = 10) -> DataFrame:
    """Bin daily rentals per scheme and ``rider_type``, returning day counts and rental totals."""
    days = distinct_days(raw, RIDER_TYPES)
    rider_rentals = stack_columns(
        days, RIDER_TYPES, ["scheme_id"], ("rider_type", "rentals")
    )
    bin_counts = histogram(
        rider_rentals, "rentals", bins, ["scheme_id", "rider_type"], sums=["rentals"]
    )
    return bin_counts.drop("density").withColumnRenamed("count", "day_count")


def compute_yearly_box_stats(raw: DataFrame) -> DataFrame:
    """Compute box plot statistics of daily rentals per scheme and year code."""
    group_columns = ["scheme_id", "yr"]
    stats = box_stats(
        distinct_days(raw, ["yr", "cnt"]).filter(isnotnull("yr")), "cnt", group_columns
    )
    return stats.select(*group_columns, col("n").alias("day_count"), *BOX_STAT_COLUMNS)


def forecast_demand(
    raw: DataFrame, holdout_days: int = 30, trees: int = 100, seed: int = 0
) -> DataFrame:
    """Predict rentals for each scheme's last ``holdout_days`` from calendar and weather features.

    Schemes with at least twice ``holdout_days`` complete days share one random forest. The target
    is normalized by each scheme's training mean, returned as ``baseline``, so that small and large
    schemes contribute on the same scale.
    """
    days = drop_null_rows(distinct_days(raw, [*FEATURES, "cnt"]))
    split = holdout_last_rows(
        days, ["scheme_id"], "rental_date", holdout_days, 2 * holdout_days
    )
    is_training = ~col("is_holdout")
    with_baseline = with_group_aggregates(
        materialize(split), ["scheme_id"], baseline=avg(when(is_training, col("cnt")))
    )
    relative_demand = coalesce(safe_divide("cnt", "baseline"), lit(1.0))
    train = with_baseline.filter(is_training).select(
        *DAY_KEY, *FEATURES, relative_demand.alias("relative")
    )
    model = fit_forest_regressor(
        train, DAY_KEY, "relative", FEATURES, trees=trees, seed=seed
    )

    predicted = col("predicted") * col("baseline")
    predictions = model.predict(with_baseline.filter("is_holdout")).select(
        *DAY_KEY,
        col("cnt").cast("long").alias("actual"),
        "baseline",
        predicted.alias("predicted"),
        (col("cnt") - predicted).alias("residual"),
    )
    scheme_window = Window.partitionBy("scheme_id")
    return predictions.withColumn(
        "scheme_rmse", sqrt(avg(F.pow("residual", 2)).over(scheme_window))
    )
