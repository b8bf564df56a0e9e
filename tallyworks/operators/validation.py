"""Data quality checks: table-level tests, row-level rules, load validation and source freshness."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyworks.errors import DataQualityError
from tallyworks.functions.columns import build_struct
from tallyworks.functions.dates import epoch_seconds
from tallyworks.operators.cleaning import any_null
from tallyworks.operators.reshape import union_all

Tables = Mapping[str, DataFrame]
Ranges = Mapping[str, tuple[object, object]]


@dataclass(frozen=True)
class DataTest:
    """Base class for a data quality test on one column of a named table."""

    kind: ClassVar[str]
    table: str
    column: str

    def failures(self, tables: Tables) -> Column:
        """Return the failure count as an expression for use in an aggregation of the table."""
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(DataTest):
    """Counts one failure per row where the column is null."""

    kind = "not_null"

    def failures(self, tables: Tables) -> Column:
        return count_if(isnull(self.column))


@dataclass(frozen=True)
class AcceptedValues(DataTest):
    """Counts one failure per row whose non-null value is not in ``values``."""

    kind = "accepted_values"
    values: tuple

    def failures(self, tables: Tables) -> Column:
        return count_if(~col(self.column).isin(*self.values))


@dataclass(frozen=True)
class Unique(DataTest):
    """Counts one failure per distinct non-null value that has duplicates."""

    kind = "unique"

    def failures(self, tables: Tables) -> Column:
        duplicates = _count_rows_per_value(tables[self.table], self.column).filter(
            "_rows > 1"
        )
        return duplicates.agg(F.count("*")).scalar()


@dataclass(frozen=True)
class Relationship(DataTest):
    """Counts one failure per row whose non-null foreign key is missing from the parent table."""

    kind = "relationship"
    parent_table: str
    parent_column: str

    def failures(self, tables: Tables) -> Column:
        parent_keys = tables[self.parent_table].select(
            col(self.parent_column).alias(self.column)
        )
        orphans = find_orphan_keys(tables[self.table], parent_keys, self.column)
        return orphans.agg(coalesce(F.sum("orphan_rows"), lit(0))).scalar()


def _count_rows_per_value(df: DataFrame, column: str) -> DataFrame:
    return df.filter(isnotnull(column)).groupBy(column).agg(F.count("*").alias("_rows"))


def find_orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return non-null ``child`` keys missing from ``parent``, with counts in ``orphan_rows``."""
    orphans = _count_rows_per_value(child, key).join(
        parent.select(key).distinct(), key, "anti"
    )
    return orphans.withColumnRenamed("_rows", "orphan_rows")


def run_data_tests(tables: Tables, tests: Sequence[DataTest]) -> DataFrame:
    """Run all tests and return one result row each. Row-level tests on a table share one scan."""

    def run_table_tests(table: str) -> DataFrame:
        table_tests = [test for test in tests if test.table == table]
        metrics = tables[table].agg(
            F.count("*").alias("rows"),
            array(*[test.failures(tables) for test in table_tests]).alias("failures"),
        )
        result_structs = [
            build_struct(
                table_name=lit(table),
                column_name=lit(test.column),
                test_kind=lit(test.kind),
                checked_rows=col("rows"),
                failures=col("failures")[index],
            )
            for index, test in enumerate(table_tests)
        ]
        return metrics.select(inline(array(*result_structs)))

    table_names = dict.fromkeys(test.table for test in tests)
    return union_all(map(run_table_tests, table_names)).withColumn(
        "passed", col("failures") == 0
    )


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true; null for a valid row."""
    return coalesce(*[when(is_violated, name) for name, is_violated in rules.items()])


def out_of_range(ranges: Ranges) -> Column:
    """Return whether any value is outside its column's inclusive range. Nulls count as in range."""
    violations = [~col(name).between(low, high) for name, (low, high) in ranges.items()]
    return coalesce(reduce(or_, violations, lit(False)), lit(False))


def load_gate(
    loaded: DataFrame,
    required_columns: Sequence[str],
    ranges: Ranges,
    by: Sequence[str] = (),
    expected_loads: DataFrame | None = None,
) -> DataFrame:
    """Check that each load has rows, no nulls in ``required_columns`` and values within ``ranges``.

    Returns one result per load, identified by the ``by`` columns. ``expected_loads`` has one row
    per attempted load, so that empty loads also fail.
    """
    counts = {
        "loaded_rows": F.count("*"),
        "null_rows": count_if(any_null(required_columns)),
        "out_of_bounds_rows": count_if(out_of_range(ranges)),
    }
    results = loaded.groupBy(*by).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    if expected_loads is not None:
        results = expected_loads.join(results, list(by), "left").fillna(0, list(counts))
    is_valid = expr("loaded_rows > 0 AND null_rows = 0 AND out_of_bounds_rows = 0")
    return results.withColumn("passed", is_valid)


def require_passed(results: DataFrame, subject: str, max_examples: int = 5) -> None:
    """Raise ``DataQualityError`` with example failures if ``passed`` is false for any result."""
    failed = results.filter(~col("passed")).take(max_examples)
    if failed:
        raise DataQualityError(
            f"{subject} did not pass: {[row.asDict() for row in failed]}"
        )


def source_freshness(
    df: DataFrame,
    timestamp_column: str,
    as_of: datetime,
    warn_after_hours: float,
    error_after_hours: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each source's ``newest`` timestamp, ``age_hours`` at ``as_of`` (UTC) and ``status``.

    The status is ``pass``, ``warn`` or ``error``. A source with no timestamps gets ``error``.
    """
    now = lit(as_of.isoformat()).cast("timestamp_ntz")
    latest = df.groupBy(*by).agg(F.max(timestamp_column).alias("newest"))
    with_age = latest.withColumn(
        "age_hours", (epoch_seconds(now) - epoch_seconds("newest")) / 3600
    )
    age = col("age_hours")
    status = when(age <= warn_after_hours, "pass").when(
        age <= error_after_hours, "warn"
    )
    return with_age.withColumn("status", status.otherwise("error"))
