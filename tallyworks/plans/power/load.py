"""Schema and repair helpers for the hourly load export."""

from pyspark.sql import DataFrame

from tallyworks.functions.numbers import sum_or_zero
from tallyworks.operators.timeseries.grid import repair_series, repair_summary
from tallyworks.operators.timeseries.series import Series
from tallyworks.sources.delimited import CsvExport
from tallyworks.storage import materialize, measure

LOAD_HOURS = CsvExport(
    "row_id bigint, zone_id bigint, reading_time timestamp_ntz, load_mw double",
    aliases={"datetime": "reading_time"},
    optional=("row_id", "zone_id"),
)
LOAD_SERIES = Series(keys=("zone_id",), time="reading_time", value="load_mw")
HOUR_KEY = (*LOAD_SERIES.keys, LOAD_SERIES.time)


def hourly_load(raw: DataFrame) -> DataFrame:
    """Return each zone's deduplicated, gap-filled hourly load, materialized for reuse."""
    return materialize(repair_series(raw, LOAD_SERIES, "row_id").drop("interpolated"))


def count_repairs(raw: DataFrame) -> dict[str, int]:
    """Count the duplicate readings dropped and the missing hours filled across all zones."""
    zone_summary = repair_summary(raw, LOAD_SERIES, "row_id")
    return measure(
        zone_summary,
        repeated_hours=sum_or_zero("repeated"),
        missing_hours=sum_or_zero("missing"),
    )
