"""CSV report I/O and the result type returned by jobs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyworks.functions.columns import ColumnOrName
from tallyworks.sources.delimited import READ_OPTIONS
from tallyworks.sources.files import StoredPath, require_path

log = logging.getLogger(__name__)

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}


@dataclass(frozen=True)
class JobResult:
    """A job's main output (``table``), read back from storage, and run metrics (``figures``)."""

    table: DataFrame
    figures: Mapping[str, Any] = field(default_factory=dict)


def write_report(
    df: DataFrame, path: str, order_by: Sequence[ColumnOrName] = ()
) -> int:
    """Overwrite the CSV report at ``path`` and return the number of rows written.

    The report is a directory of part files, each with a header. Reading them in filename order
    preserves the sort order.
    """
    StoredPath(df.sparkSession, path).require_only_output("csv")
    observation = Observation()
    sorted_df = df.orderBy(*order_by) if order_by else df
    observed_df = sorted_df.observe(observation, count("*").alias("rows"))
    observed_df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return observation.get["rows"]


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report`, failing on a mismatched header or value."""
    require_path(spark, path)
    reader = spark.read.options(**READ_OPTIONS, **_TIMESTAMP_OPTIONS)
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def publish(
    df: DataFrame, path: str, order_by: Sequence[ColumnOrName] = (), **figures: Any
) -> JobResult:
    """Write a job's main report, log its run metrics and return both as a :class:`JobResult`."""
    figures["rows_written"] = write_report(df, path, order_by)
    log.info("Wrote %s: %s", path, figures)
    return JobResult(read_report(df.sparkSession, path, df.schema), figures)
