"""Incremental ingestion: streams that process the files added since the last run, then stop."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import InputError
from tallyworks.sources.files import StoredPath, require_path
from tallyworks.sources.tables import literal_table

log = logging.getLogger(__name__)

# By default Spark ignores files a week older than the newest, which can skip moved or restored files.
MAX_FILE_AGE = "365000d"


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob, oldest first, regardless of file age."""
    require_path(spark, landing_path)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> int:
    """Call ``write_batch`` on each available micro-batch, then stop.

    ``checkpoint_dir`` is the shared directory for Spark's commit log and state. An interrupted
    batch is replayed with the same batch ID, so ``write_batch`` must be idempotent.

    Return the number of late rows dropped by a watermark in this run, counted after per-key
    aggregation within each batch. A nonzero count is also logged as a warning.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    dropped_by_batch, terminated = {}, False
    while not terminated:
        # Spark retains only recent progress updates, so poll them while the query runs.
        terminated = query.awaitTermination(timeout=5)
        for progress in query.recentProgress:
            dropped_by_batch[progress.batchId] = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
    if total_dropped := sum(dropped_by_batch.values()):
        log.warning(
            "The stream of %s dropped %d rows that came too late.",
            checkpoint_dir,
            total_dropped,
        )
    return total_dropped


def make_idempotent_sink(target_path: str) -> Callable[[DataFrame, int], None]:
    """Return an exactly-once append sink for :func:`process_available_batches`.

    Each batch is written to its own directory. Batch IDs are only unique within a checkpoint, so
    a marker file records the ID of the query that created the table. The sink rejects any other
    query, as well as a query that started out writing to a different target.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_dir = StoredPath(batch_df.sparkSession, target_path)
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        owner_marker = table_dir / f"_stream-{query_id}"
        if not owner_marker.exists():
            if batch_id > 0 or table_dir.children():
                raise InputError(
                    f"{target_path} was not begun with this progress folder."
                )
            owner_marker.touch()
        batch_dir = table_dir / f"batch-{batch_id:010d}"
        if (batch_dir / "_SUCCESS").exists():
            # Leave committed files intact for readers, but run the batch to update operator state.
            batch_df.write.format("noop").mode("append").save()
        else:
            batch_df.write.mode("overwrite").parquet(batch_dir.location)

    return write_batch


def read_committed_batches(
    spark: SparkSession, target_path: str, schema: str
) -> DataFrame:
    """Read all batches committed to ``target_path`` by a :func:`make_idempotent_sink` sink."""
    success_markers = StoredPath(spark, target_path).matching("batch-*/_SUCCESS")
    if not success_markers:
        return literal_table(spark, [], schema)
    batch_dirs = [
        marker.location.removesuffix("/_SUCCESS") for marker in success_markers
    ]
    return spark.read.schema(schema).parquet(*batch_dirs)
