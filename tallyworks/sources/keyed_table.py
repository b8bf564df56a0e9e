"""Upserts into partitioned Parquet tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count_if, expr

from tallyworks.errors import InputError
from tallyworks.sources.files import StoredPath
from tallyworks.sources.tables import literal_table
from tallyworks.storage import materialize_and_measure

PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one row per key. Concurrent writers are not supported.

    ``partition_by`` is a low-cardinality SQL expression over the key columns, such as a date. It
    is recorded with the table, and upserts that use a different expression are rejected.
    ``merge`` reduces rows to one per key. Its result must not depend on row order or duplicates,
    which makes upserts idempotent. It also populates the ``derived`` columns, which updates may
    omit.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    merge: Callable[[DataFrame], DataFrame]
    derived: tuple[str, ...] = ()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Returns no rows before the first upsert."""
        root = StoredPath(self.spark, self.path)
        if partitions is None:
            return self._scan([root] if root.exists() else [])
        return self._scan(
            root.matching(f"{PARTITION_COLUMN}={{{','.join(partitions)}}}")
        )

    def upsert(self, updates: DataFrame) -> list[str]:
        """Merge ``updates`` into the table and return the affected partitions.

        Partition overwrites are not atomic, so merged rows are first written to a staging
        directory and kept there until the overwrite completes. If a run is interrupted, the next
        upsert recovers the staged rows and merges them again, so no existing data is lost.
        """
        self._require_same_layout()
        pending_dirs = self._unfinished()
        recovered_df = self._scan(pending_dirs)
        projected_df = updates.select(*recovered_df.drop(*self.derived).columns)
        incoming_df, metrics = materialize_and_measure(
            self.merge(
                recovered_df.unionByName(projected_df, allowMissingColumns=True)
            ),
            partitions=collect_set(expr(f"string({self.partition_by})")),
            unplaced=count_if(expr(f"({self.partition_by}) IS NULL")),
        )
        if metrics["unplaced"]:
            raise ValueError(
                f"{metrics['unplaced']} rows for {self.path} have a null key."
            )
        affected_partitions = sorted(metrics["partitions"])
        existing_df = self.read(affected_partitions)
        if existing_df.inputFiles():
            with self._pending().work_folder() as staging_dir:
                self.merge(existing_df.unionByName(incoming_df)).write.parquet(
                    staging_dir.location
                )
                (staging_dir / "_READY").touch()
                self._replace_partitions(self._scan([staging_dir]))
        elif affected_partitions:
            self._replace_partitions(incoming_df)
        for directory in pending_dirs:
            (directory / "_APPLIED").touch()
        return affected_partitions

    def _require_same_layout(self) -> None:
        layout_dir = StoredPath(self.spark, self.path) / "_layout"
        expected_marker = layout_dir / quote(self.partition_by, safe="")
        if any(marker != expected_marker for marker in layout_dir.children()):
            raise InputError(f"{self.path} is not partitioned by {self.partition_by}.")
        expected_marker.touch()

    def _pending(self) -> StoredPath:
        return StoredPath(self.spark, self.path) / "_pending"

    def _unfinished(self) -> list[StoredPath]:
        return [
            directory
            for directory in self._pending().children()
            if (directory / "_READY").exists() and not (directory / "_APPLIED").exists()
        ]

    def _replace_partitions(self, df: DataFrame) -> None:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        partitioned_df = df.withColumn(PARTITION_COLUMN, expr(self.partition_by)).hint(
            "rebalance", PARTITION_COLUMN
        )
        writer = partitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(PARTITION_COLUMN).parquet(self.path)

    def _scan(self, directories: Sequence[StoredPath]) -> DataFrame:
        if not directories:
            return literal_table(self.spark, [], self.schema)
        locations = [directory.location for directory in directories]
        return (
            self.spark.read.schema(self.schema)
            .parquet(*locations)
            .drop(PARTITION_COLUMN)
        )
