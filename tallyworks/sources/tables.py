"""Read Parquet tables from a data directory and build DataFrames from literal rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def get_table_glob(data_dir: str, table_name: str) -> str:
    """Return the table's path as a glob. Streams accept a directory or glob, but not a file."""
    return f"{data_dir.rstrip('/')}/{{{table_name}.parquet}}"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read a table from ``data_dir``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(get_table_path(data_dir, table_name))


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a small list of rows, with an exact size known to the planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
