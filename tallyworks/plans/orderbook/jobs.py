"""Order book jobs: a batch audit of capture files and streaming fault counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, when

from tallyworks.plans.orderbook import faults
from tallyworks.sources.feather import read_feather
from tallyworks.sources.reports import JobResult, publish
from tallyworks.storage import measure
from tallyworks.streaming.landing import (
    make_idempotent_sink,
    process_available_batches,
    read_committed_batches,
    read_landing_stream,
)


def audit_report(spark: SparkSession, captures: str, output: str) -> JobResult:
    """Audit a directory of Feather captures, writing OUTPUT/faults and OUTPUT/columns.

    If a capture has no ``feed_id``, it defaults to 1.
    """
    messages = read_feather(
        spark,
        captures,
        faults.MESSAGE_SCHEMA,
        aliases={"type": "msg_type"},
        defaults={"feed_id": 1},
    )
    profile = publish(faults.column_profile(messages), f"{output}/columns").table
    column_name = col("column_name")
    metrics = measure(
        profile,
        stored_as_text=sort_array(
            collect_list(when(col("stored_as_text"), column_name))
        ),
        most_missing=F.max(when(col("most_missing"), column_name)),
    )
    return publish(
        faults.audit_messages(messages), f"{output}/faults", ["fault"], **metrics
    )


def count_faults(
    spark: SparkSession,
    landing: str,
    target: str,
    progress: str,
    files_per_batch: int | None = None,
) -> JobResult:
    """Incrementally update the fault counts per feed and minute in TARGET from new Parquet files.

    Each micro-batch writes partial counts, which are summed on read. Late messages are
    therefore always counted, and the stream is stateless, which avoids unbounded state growth.
    """
    sink = make_idempotent_sink(target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink(faults.faults_per_minute(batch), batch_id)

    process_available_batches(
        read_landing_stream(spark, landing, faults.MESSAGE_SCHEMA, files_per_batch),
        progress,
        write_batch,
    )
    batch_counts = read_committed_batches(spark, target, faults.MINUTE_COUNTS_SCHEMA)
    group_keys = ["feed_id", "minute_start"]
    sums = [F.sum(name).alias(name) for name in batch_counts.drop(*group_keys).columns]
    return JobResult(batch_counts.groupBy(*group_keys).agg(*sums))
