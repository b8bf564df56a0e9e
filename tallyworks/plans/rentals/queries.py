"""Analytical queries on the ``rental_days`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyworks.operators.ordering import row_numbers
from tallyworks.operators.quantiles import cumulative_distribution
from tallyworks.operators.reshape import value_counts
from tallyworks.operators.stats.correlation import (
    correlation_matrix,
    trend_line,
    within_between_correlation,
)
from tallyworks.operators.stats.regression import least_squares
from tallyworks.plans.rentals import demand
from tallyworks.plans.rentals.demand import distinct_days
from tallyworks.sources.tables import read_table

WEATHER_COLUMNS = ("temp_norm", "hum", "windspeed")
CORRELATION_COLUMNS = (
    "mnth",
    "holiday",
    "weekday_no",
    "weathersit",
    *WEATHER_COLUMNS,
    "cnt",
)
HUMIDITY_MODELS = {
    "simple": ["hum"],
    "adjusted": ["hum", "weathersit", "temp_norm", "windspeed"],
}


def _read_rental_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rental_days", demand.RENTAL_DAYS.schema)


def fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet sizes each scheme needs to cover its peak day and 95 percent of days."""
    return demand.fleet_plan(
        demand.compute_bikes_needed(_read_rental_days(spark, data_dir))
    )


def fleet_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of days that each fleet size would cover, per scheme."""
    curve = cumulative_distribution(
        demand.compute_bikes_needed(_read_rental_days(spark, data_dir)),
        "bikes",
        ["scheme_id"],
    )
    return curve.withColumnsRenamed({"count": "day_count", "covered": "covered_days"})


def seasonal_rental_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scheme's rentals, rental share and mean temperature by season and by month."""
    return demand.summarize_seasonal_demand(_read_rental_days(spark, data_dir))


def rental_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature summary statistics per scheme."""
    return demand.summarize_temperatures(_read_rental_days(spark, data_dir))


def rental_rider_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of daily rentals for casual and registered riders in each scheme."""
    return demand.compute_rider_histograms(_read_rental_days(spark, data_dir))


def rental_yearly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily rentals per scheme for year-over-year comparison."""
    return demand.compute_yearly_box_stats(_read_rental_days(spark, data_dir))


def rental_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each calendar and weather code to check their ranges."""
    counts = value_counts(
        distinct_days(_read_rental_days(spark, data_dir), demand.CATEGORICAL_COLUMNS),
        demand.CATEGORICAL_COLUMNS,
    )
    return row_numbers(
        counts, ["column_name"], [desc("count"), "value"], "rank"
    ).selectExpr(
        "column_name",
        "value AS code",
        "count AS day_count",
        "int(rank) AS frequency_rank",
    )


def rental_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of calendar, weather and rental columns across all schemes."""
    return correlation_matrix(
        distinct_days(_read_rental_days(spark, data_dir), CORRELATION_COLUMNS),
        CORRELATION_COLUMNS,
    )


def rental_weather_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rentals on each weather feature per scheme, reporting correlation and significance."""
    days = distinct_days(_read_rental_days(spark, data_dir), [*WEATHER_COLUMNS, "cnt"])
    measures = days.unpivot(
        ["scheme_id", "cnt"], list(WEATHER_COLUMNS), "feature", "measure"
    )
    return trend_line(measures, "measure", "cnt", ["scheme_id", "feature"])


def rental_within_between_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and rentals within each scheme and between scheme means."""
    days = distinct_days(_read_rental_days(spark, data_dir), ["temp_norm", "cnt"])
    return within_between_correlation(days, "temp_norm", "cnt", "scheme_id").selectExpr(
        "scope", "scheme_id", "n", "mean_x AS mean_temp", "mean_y AS mean_rentals", "r"
    )


def rental_adjusted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rentals on humidity, with and without controlling for other weather features."""
    days = distinct_days(
        _read_rental_days(spark, data_dir), [*HUMIDITY_MODELS["adjusted"], "cnt"]
    )
    return least_squares(days, "cnt", HUMIDITY_MODELS)


def rental_demand_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rentals for the last 30 days of each scheme with a random forest."""
    return demand.forecast_demand(_read_rental_days(spark, data_dir))
