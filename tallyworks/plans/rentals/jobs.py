"""Job that reads the daily rental export and writes the fleet plan as a CSV report."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from tallyworks.errors import InputError
from tallyworks.functions.numbers import sum_or_zero
from tallyworks.plans.rentals import demand
from tallyworks.sources.delimited import CsvOptions
from tallyworks.sources.reports import JobResult, publish
from tallyworks.storage import materialize_and_measure


def fleet_report(
    spark: SparkSession,
    rentals: str,
    output: str,
    rentals_per_bike: int = demand.RENTALS_PER_BIKE,
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Write each scheme's required fleet size to OUTPUT/fleet.

    An export without a ``scheme_id`` column is treated as a single scheme with ID 1.
    """
    if rentals_per_bike < 1:
        raise InputError("A bicycle must serve at least one rental a day.")
    raw = demand.RENTAL_DAYS.read(spark, rentals, csv_options)
    if "scheme_id" not in raw.columns:
        raw = raw.withColumn("scheme_id", lit(1).cast("long"))
    days, metrics = materialize_and_measure(
        raw.groupBy(*raw.columns).count(),
        repeated_rows=sum_or_zero(col("count") - 1),
        **{name: count_if(isnull(name)) for name in raw.columns},
    )
    return publish(
        demand.fleet_plan(demand.compute_bikes_needed(days, rentals_per_bike)),
        f"{output}/fleet",
        ["scheme_id"],
        repeated_rows=metrics["repeated_rows"],
        missing_values={name: metrics[name] for name in raw.columns if metrics[name]},
    )
