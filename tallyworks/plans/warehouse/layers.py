"""Parquet writer for warehouse layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyworks.sources.files import StoredPath


def write_layer(
    tables: Mapping[str, DataFrame], layer_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each table under ``layer_dir`` and read them back for use by the next layer."""
    written_tables = {}
    for name, table in tables.items():
        spark = table.sparkSession
        path = f"{layer_dir}/{name}"
        StoredPath(spark, path).require_only_output("parquet")
        table.write.mode("overwrite").parquet(path)
        written_tables[name] = spark.read.schema(table.schema).parquet(path)
    return written_tables
