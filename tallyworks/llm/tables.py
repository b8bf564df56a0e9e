"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.tables import read_table, get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: one text per row, with its declared language and source."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return read_table(spark, data_dir, "documents", schema)


def read_toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels (1 = toxic, 0 = non-toxic), which cover a subset of documents."""
    return read_table(spark, data_dir, "labels", "doc_id long, toxic int")


def read_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the URLs of crawled pages."""
    return read_table(spark, data_dir, "pages", "page_id long, url string")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one embedding per row, preserving the stored single or double precision."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )
