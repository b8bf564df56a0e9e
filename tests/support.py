"""Helpers for writing tests."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from textwrap import dedent

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.joins import BROADCAST_LIMIT_SETTING

# Simulate large inputs by disabling partition coalescing and broadcast joins, so that groups
# span partitions and lookup tables are shuffled.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def write_text(path: Path, text: str) -> str:
    """Write dedented text to a file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(dedent(text).lstrip("\n"), encoding="utf-8")
    return str(path)
