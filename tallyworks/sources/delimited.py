"""Readers for delimited text exports."""

import csv
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyworks.errors import InputError
from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.operators.cleaning import conform_columns
from tallyworks.sources.files import require_path

CsvOptions = Mapping[str, str]

# Quotes inside a field are escaped by doubling. Empty fields are read as null; setting nullValue
# to a sentinel that no export uses keeps a quoted "" as an empty string.
READ_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\0"}

# Matches one comma-terminated field: quoted with inner quotes doubled, or up to the next comma.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


@dataclass(frozen=True)
class CsvExport:
    """The expected schema and format of a CSV export with a header row.

    ``schema`` is a DDL string of column names and types. ``aliases`` and ``optional`` are passed to
    :func:`~tallyworks.operators.cleaning.conform_columns`.
    """

    schema: str
    separator: str = ","
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    def read(
        self, spark: SparkSession, path: str, options: CsvOptions | None = None
    ) -> DataFrame:
        """Read a file, or a directory of files with the same header, matching columns by name.

        ``options`` are passed to Spark's CSV reader. Set ``multiLine`` if fields contain line
        breaks; it is off by default because it prevents Spark from splitting large files.
        """
        reader_options = {**READ_OPTIONS, "sep": self.separator, **(options or {})}
        header = _read_column_names(spark, path, reader_options["sep"])
        # Using the actual column names lets Spark reject files whose header differs from the first.
        is_valid_header = all(header) and len({name.lower() for name in header}) == len(
            header
        )
        column_names = (
            header
            if is_valid_header
            else [f"_{position}" for position in range(len(header))]
        )
        string_schema = StructType(
            [StructField(name, StringType()) for name in column_names]
        )
        raw_df = spark.read.options(**reader_options).csv(
            path, string_schema, enforceSchema=not is_valid_header
        )
        target_schema = StructType.fromDDL(self.schema)
        return conform_columns(
            raw_df.toDF(*header), target_schema, self.aliases, self.optional
        )


def _read_column_names(spark: SparkSession, path: str, separator: str) -> list[str]:
    require_path(spark, path)
    first_line = spark.read.text(path).filter("trim(value) != ''").first()
    if first_line is None:
        raise InputError(f"{path} has no header line.")
    return next(csv.reader([first_line.value], delimiter=separator))


def file_order() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position within the file.

    This is needed because Spark reads the largest files first.
    """
    position = monotonically_increasing_id().alias("position")
    return struct("_metadata.file_path", "_metadata.file_block_start", position)


def read_headers(
    spark: SparkSession, directory: str, pattern: str = "*.csv"
) -> DataFrame:
    """Return ``path``, ``folder``, ``file_name`` and ``header_text`` per file under ``directory``.

    Spark's CSV reader applies one header to all files. Use this with :func:`read_records` when
    headers vary by file. Only each file's first block is read, and all reads run inside tasks.
    """
    require_path(spark, directory)
    # Paths are percent-encoded. Escape plus signs so url_decode does not turn them into spaces.
    decoded_path = url_decode(replace(col("path"), lit("+"), lit("%2B")))
    return (
        spark.read.text(directory, recursiveFileLookup=True, pathGlobFilter=pattern)
        .filter("_metadata.file_block_start = 0 AND trim(value) != ''")
        .select("value", _path(), monotonically_increasing_id().alias("position"))
        .groupBy("path")
        .agg(min_by("value", "position").alias("header_text"))
        .withColumn("folder", regexp_replace(decoded_path, "/[^/]*$", ""))
        .withColumn("file_name", substring_index(decoded_path, "/", -1))
    )


def read_records(
    spark: SparkSession,
    directory: str,
    num_fields: int,
    pattern: str = "*.csv",
    multi_line: bool = True,
) -> DataFrame:
    """Return each non-header record's ``path`` and its first ``num_fields`` values as ``fields``.

    Supporting line breaks in quoted fields requires reading each file in a single task. Disable
    ``multi_line`` to let Spark split large files that are known to have none.
    """
    column_names = [f"_{position}" for position in range(num_fields)]
    schema = StructType([StructField(name, StringType()) for name in column_names])
    raw_df = spark.read.options(**READ_OPTIONS).csv(
        directory,
        schema,
        multiLine=multi_line,
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    return raw_df.select(_path(), array(*column_names).alias("fields"))


def _path() -> Column:
    return col("_metadata.file_path").alias("path")


def split_fields(line: ColumnOrName) -> Column:
    """Split a comma-separated line into an array of unquoted fields."""

    def unquote(text: Column) -> Column:
        unescaped = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"') & text.endswith('"'), unescaped).otherwise(
            text
        )

    raw_fields = regexp_extract_all(
        concat(as_column(line), lit(",")), lit(_FIELD_PATTERN), 1
    )
    return transform(raw_fields, unquote)
