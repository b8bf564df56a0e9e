"""Queries over the ``book_messages`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.profiling import find_duplicate_rows, find_sequence_breaks
from tallyworks.plans.orderbook import faults, jobs
from tallyworks.sources.tables import read_table, get_table_glob
from tallyworks.storage import new_scratch_path


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_messages", faults.MESSAGE_SCHEMA)


def book_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each of the eleven fault types."""
    return faults.audit_messages(_read_messages(spark, data_dir))


def book_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's storage type, missing values, zeros, negatives and range."""
    return faults.column_profile(_read_messages(spark, data_dir))


def book_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages."""
    return find_duplicate_rows(_read_messages(spark, data_dir), faults.MESSAGE_KEY)


def book_sequence_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each feed's sequence numbers."""
    breaks = find_sequence_breaks(
        _read_messages(spark, data_dir), "msg_seq_num", ["feed_id"]
    )
    return breaks.selectExpr(
        "feed_id",
        "msg_seq_num",
        "kind",
        "previous AS previous_seq_num",
        "count AS message_count",
    )


def book_ladder_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent levels whose prices are out of order."""
    return faults.ladder_violations(_read_messages(spark, data_dir))


def book_faulty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with invalid trades, a crossed book or clock skew above one second."""
    return faults.faulty_messages(_read_messages(spark, data_dir))


def book_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize median and tail latency per feed to help choose a clock skew threshold."""
    return faults.latency_summary(_read_messages(spark, data_dir))


def stream_book_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faults per feed and minute, reading the table's files as a stream."""
    scratch_dir = new_scratch_path(spark, "book-faults")
    landing = get_table_glob(data_dir, "book_messages")
    return jobs.count_faults(
        spark, landing, f"{scratch_dir}/counts", f"{scratch_dir}/progress"
    ).table
