"""Reader for directories of Feather files."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.feather
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.files import require_path


def read_feather(
    spark: SparkSession,
    directory: str,
    schema: str,
    aliases: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
    pattern: str = "*.feather",
) -> DataFrame:
    """Read all Feather files under ``directory`` and conform them to ``schema``.

    Columns are matched by name, ignoring case and underscores, or through ``aliases``. If a file
    is missing a column not covered by ``defaults``, or has a value that cannot be cast, the job
    fails with an error naming the file. Files are decoded in parallel, but the format is not
    splittable, so each file must fit in a single task (2 GB at most).
    """
    require_path(spark, directory)
    target_schema = to_arrow_schema(StructType.fromDDL(schema))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    table = pyarrow.feather.read_table(
                        pa.BufferReader(content.as_buffer())
                    )
                    conformed = _conform_to_schema(
                        table, target_schema, aliases or {}, defaults or {}
                    )
                except (KeyError, pa.ArrowException) as error:
                    raise ValueError(
                        f"{path} does not fit the schema: {error}"
                    ) from error
                yield from conformed.to_batches(max_chunksize=10_000)

    files_df = spark.read.format("binaryFile").load(
        directory, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select("path", "content").mapInArrow(decode, schema)


def _conform_to_schema(
    table: pa.Table,
    target_schema: pa.Schema,
    aliases: Mapping[str, str],
    defaults: Mapping[str, object],
) -> pa.Table:
    def normalize_name(name: str) -> str:
        return aliases.get(name, name).lower().replace("_", "")

    columns = {
        normalize_name(name): pa.repeat(value, len(table))
        for name, value in defaults.items()
    }
    columns |= {
        normalize_name(name): table[name] for name in reversed(table.column_names)
    }
    return pa.table(
        {name: columns[normalize_name(name)] for name in target_schema.names}
    ).cast(target_schema)
