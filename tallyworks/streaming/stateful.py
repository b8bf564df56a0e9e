"""Stateful operators for streams in update mode. A watermark keeps their state bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    current_timestamp,
    min_by,
    struct,
    unix_seconds,
    window,
)

from tallyworks.functions.dates import to_zoned_timestamp, from_epoch_seconds


def deduplicate_stream(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
    watermark_delay: str,
) -> DataFrame:
    """Emit one row per key and event time: the first by ``order_by`` in its earliest batch.

    Event times are compared at second precision. Once the stream is ``watermark_delay`` past a
    key's event time, its state is evicted and late rows for it are dropped. ``dropDuplicates``
    would keep an arbitrary row from the batch and shuffle every duplicate; an aggregation
    respects ``order_by`` and combines duplicates map-side.
    """
    events_df = stream_df.select(
        *key_cols,
        to_zoned_timestamp(time_col).alias("_time"),
        struct(*stream_df.columns).alias("_row"),
        struct(*order_by).alias("_order"),
        # In a stream this is the batch timestamp, which is restored from the offset log on restart.
        current_timestamp().alias("_batch"),
    )
    deduplicated_df = (
        events_df.withWatermark("_time", watermark_delay)
        .groupBy(*key_cols, "_time")
        .agg(
            min_by("_row", "_order").alias("_row"),
            (F.min("_batch") == F.max("_batch")).alias("_is_new"),
        )
    )
    return deduplicated_df.filter("_is_new").select("_row.*")


def aggregate_tumbling_windows(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    window_duration: str,
    watermark_delay: str,
) -> DataFrame:
    """Compute running ``n``, ``mean``, ``min_value`` and ``max_value`` per key and tumbling window.

    Windows are aligned to UTC and identified by ``window_start``. Each batch emits the windows it
    updated. A window closes once the stream is ``watermark_delay`` past its end.
    """
    events_df = stream_df.withColumn(
        "_time", to_zoned_timestamp(time_col)
    ).withWatermark("_time", watermark_delay)
    windowed_df = events_df.groupBy(*key_cols, window("_time", window_duration)).agg(
        count(value_col).alias("n"),
        avg(value_col).alias("mean"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    )
    window_start = from_epoch_seconds(unix_seconds("window.start"))
    return windowed_df.withColumn("window_start", window_start).drop("window")
