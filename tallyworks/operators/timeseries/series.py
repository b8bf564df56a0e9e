"""Time series table layout and partitioning into overlapping blocks."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, sequence

from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.functions.dates import epoch_seconds, from_epoch_seconds
from tallyworks.functions.numbers import floor_divide


@dataclass(frozen=True)
class Series:
    """Column names and grid settings for a table of regularly spaced time series.

    ``keys`` identify a series, which has a ``value`` at each ``time`` on the grid. A grid point is
    indexed by its tick, the number of steps since the Unix epoch. ``block_size`` is the number of
    grid points of one series that are processed together.
    """

    keys: tuple[str, ...]
    time: str
    value: str
    step_seconds: int = 3600
    block_size: int = 8192

    def tick(self) -> Column:
        """Return the tick at or before the row's timestamp."""
        return floor_divide(epoch_seconds(self.time), self.step_seconds)

    def time_at(self, tick: ColumnOrName) -> Column:
        """Convert a tick to its timestamp."""
        return from_epoch_seconds(as_column(tick) * self.step_seconds)

    def in_blocks(self, df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Assign each row to a block and replicate it to other blocks whose window frames need it.

        Adds ``_tick``, ``_block`` and ``_own``, which is false for replicated rows. Frames over
        :meth:`block_window` with at most ``before`` preceding and ``after`` following points are
        exact on the rows where ``_own`` is true.
        """
        tick, size = col("_tick"), self.block_size
        block_ids = sequence(
            floor_divide(tick - after, size), floor_divide(tick + before, size)
        )
        exploded_df = df.withColumn("_tick", self.tick()).withColumn(
            "_block", explode(block_ids)
        )
        return exploded_df.withColumn("_own", col("_block") == floor_divide(tick, size))

    def block_window(self) -> WindowSpec:
        """Return a time-ordered window partitioned by series and :meth:`in_blocks` block."""
        return Window.partitionBy(*self.keys, "_block").orderBy("_tick")

    def with_moving_sums(
        self, blocks_df: DataFrame, frames: Mapping[str, range]
    ) -> DataFrame:
        """Add a moving sum column for each named range of row offsets in ``frames``.

        Spark recomputes a sliding frame for every row. Precomputing partial sums over short chunks
        and combining them needs far fewer additions and, unlike subtracting cumulative sums, loses
        no precision. Sums are only valid where the entire frame lies within the series.
        """
        window = self.block_window()
        chunk_size = math.isqrt(max(map(len, frames.values())))
        partial_sums_df = blocks_df.withColumn(
            "_run", F.sum(self.value).over(window.rowsBetween(0, chunk_size - 1))
        )

        def sum_frame(frame: range) -> Column:
            chunked_length = len(frame) - len(frame) % chunk_size
            terms = [
                lead("_run", offset) for offset in frame[:chunked_length:chunk_size]
            ]
            terms += [lead(self.value, offset) for offset in frame[chunked_length:]]
            return reduce(add, [term.over(window) for term in terms])

        return partial_sums_df.withColumns(
            {name: sum_frame(frame) for name, frame in frames.items()}
        ).drop("_run")


def drop_block_overlap(blocks_df: DataFrame) -> DataFrame:
    """Drop the replicated rows and helper columns added by :meth:`Series.in_blocks`."""
    return blocks_df.filter("_own").drop("_tick", "_block", "_own")
