"""Test table cleaning, joins, encoding, profiling and validation."""

import math
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5
from pyspark.sql.types import StructType

from tallyworks import storage
from tallyworks.errors import DataQualityError, InputError
from tallyworks.operators import (
    cleaning,
    encoding,
    joins,
    profiling,
    reshape,
    validation,
)
from tallyworks.operators.ordering import row_numbers
from tests.support import LARGE_DATA_SETTINGS, get_physical_plan, rows, settings


def test_conform_columns_matches_normalized_names(table):
    df = table(
        [("7", "1.5", "9", "5.0", "x")],
        "a string, b string, c string, d string, e string",
    )
    raw_df = df.toDF(" userID", "Spend [USD]", "cost", "# of Purchase", "when.ever")
    schema = StructType.fromDDL(
        "user_id string, spend double, n_purchase int, note string"
    )
    conformed_df = cleaning.conform_columns(
        raw_df, schema, {"cost": "spend"}, optional=["note"]
    )
    assert conformed_df.first().asDict() == {
        "user_id": "7",
        "spend": 1.5,
        "n_purchase": 5,
    }
    with pytest.raises(InputError, match="note"):
        cleaning.conform_columns(raw_df, schema)


def test_fill_missing_replaces_null_and_non_finite_values(table):
    df = table([(None,), (math.nan,), (-math.inf,), (2.0,)], "v double")
    assert rows(cleaning.fill_missing(df, {"v": 0.0})) == [(0,), (0,), (0,), (2,)]


def test_deduplication_keeps_nulls_and_first_non_null_skips_them(table):
    df = table(
        [("k", 1, None), ("k", 2, "second"), ("k", None, "undated")],
        "k string, at int, v string",
    )
    assert rows(cleaning.one_row_per_key(df.dropna(subset="at"), ["k"], ["at"])) == [
        ("k", 1, None)
    ]
    assert rows(df.agg(cleaning.first_non_null("v", ["at"]))) == [("second",)]


def test_pushdown_barrier_prevents_inlining_expressions_into_filters(spark):
    parsed_df = spark.range(3).select(md5(col("id").cast("string")).alias("v"))
    filtered_df = cleaning.with_pushdown_barrier(parsed_df).filter(
        "v > '1' AND v < 'f'"
    )
    assert get_physical_plan(filtered_df).count("md5(") == 1


def test_join_lookup_matches_null_keys(table, any_size):
    facts_df = table([("a", 1), (None, 2), ("b", 3)], "k string, n int")
    lookup_df = table([("a", "x"), (None, "y")], "k string, v string")
    actual = rows(joins.join_lookup(facts_df, lookup_df, ["k"], "left"), "n", "v")
    assert actual == [(1, "x"), (2, "y"), (3, None)]
    assert rows(joins.join_lookup(facts_df, lookup_df, ["k"], "semi"), "n") == [
        (1,),
        (2,),
    ]
    assert rows(joins.join_lookup(facts_df, lookup_df, ["k"], "anti"), "n") == [(3,)]


def test_join_lookup_broadcasts_based_on_size_in_bytes(spark):
    facts_df = spark.range(10)
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: "1000"}):
        for length, is_broadcast in ((1, True), (1000, False)):
            joined_df = joins.join_lookup(
                facts_df, spark.range(3).withColumn("v", lit("x" * length)), ["id"]
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_hot_key_uses_skew_join_when_lookup_is_large(spark):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    facts_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
    )
    with settings(spark, LARGE_DATA_SETTINGS | skew_settings):
        with_size_df = joins.with_group_aggregates(facts_df, ["k"], size=count("*"))
        with_min_df = joins.with_group_aggregates(with_size_df, ["k"], least=F.min("v"))
        assert len(with_min_df.collect()) == 60_000
        assert get_physical_plan(with_min_df).count("skew=true") == 2


def test_join_lookup_matches_equal_keys_of_different_types(table, any_size):
    facts_df = table([(1, -0.0)], "a int, b double")
    lookup_df = table([(1, 0)], "a long, b int")
    assert joins.join_lookup(facts_df, lookup_df, ["a", "b"]).count() == 1


def test_materialize_checkpoints_to_shared_dir(spark):
    shared_dir = Path(storage.get_shared_dir(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert checkpoint_dir.is_relative_to(shared_dir)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    materialized_df = storage.materialize(spark.range(5))
    assert (
        set(checkpoint_dir.rglob("part-*")) - existing_files
        and materialized_df.count() == 5
    )


def test_task_retries_do_not_affect_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test.")

    flaky_df = spark.range(40_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    _, metrics = storage.materialize_and_measure(flaky_df, count=count("*"))
    assert metrics == {"count": 40_000}
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            row_numbers(flaky_df, [], ["id"], "n").filter("n = id + 1").count()
            == 40_000
        )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
            "sparkContext.master": "yarn",
        }
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster_session)


def test_compare_keys_flags_presence_in_each_table(table):
    left_df = table([(1,), (1,), (2,)], "k int")
    right_df = table([(2,), (None,)], "k int")
    assert rows(reshape.compare_keys(left_df, right_df)) == [
        (None, False, True),
        (1, True, False),
        (2, True, True),
    ]


def test_encodes_low_and_high_cardinality_columns(table, any_size):
    size = encoding.MAX_INLINE_CODES + 5
    df = table(
        [(n, "ba"[n % 2], f"{size - n:03}") for n in range(size)],
        "n int, few string, many string",
    )
    df = df.union(table([(size, None, None)], "n int, few string, many string"))
    by_sort_order = [(n, 1 - n % 2, size - 1 - n) for n in range(size)]
    assert rows(encoding.encode_sorted(df, ["few", "many"])) == [
        *by_sort_order,
        (size, None, None),
    ]
    by_appearance = rows(encoding.encode_by_appearance(df, ["few", "many"], "n"))
    assert by_appearance == [*[(n, n % 2, n) for n in range(size)], (size, None, None)]


def test_table_profile_reports_column_and_row_metrics(table):
    df = table(
        [("b", 0.0), (None, 2.0), ("a", math.nan), ("a", 5.0)], "name string, v double"
    )
    columns = ("column_name", "missing_count", "zero_pct", "min_value", "max_value")
    assert rows(profiling.table_profile(df), *columns) == [
        (None, 2, 25, None, None),
        ("name", 1, 0, "a", "b"),
        ("v", 1, 25, "0.0", "5.0"),
    ]


def test_numeric_profile_distinguishes_unparseable_from_missing(table):
    df = table([(" -1", math.nan), ("err", 0.0), (None, 3.0)], "text string, v double")
    columns = (
        "column_name",
        "missing_count",
        "unreadable_count",
        "negative_count",
        "max_value",
    )
    assert rows(profiling.numeric_profile(df), *columns) == [
        ("text", 2, 1, 1, -1),
        ("v", 1, 0, 0, 3),
    ]
    assert rows(profiling.numeric_profile(df.limit(0)), "row_count") == [(0,), (0,)]


def test_duplicate_detection_respects_null_positions(table):
    df = table(
        [(1, None, 5.0), (1, 5.0, None), *[(2, None, math.nan)] * 3],
        "k int, a double, b double",
    )
    assert rows(profiling.find_duplicate_rows(df, ["k"])) == [(2, 3, 2)]


def test_first_sequence_number_is_not_flagged_as_break(table):
    df = table([(n,) for n in (5, 6, 6, 6, 9, None, 200_000)], "n long")
    assert rows(profiling.find_sequence_breaks(df, "n")) == [
        ("gap", 9, 6, 2),
        ("gap", 200_000, 9, 199_990),
        ("repeat", 6, 6, 2),
    ]


def test_all_data_tests_run_despite_failures(table):
    tables = {
        "child": table([(1,), (1,), (7,), (7,), (7,), (None,), (None,)], "k int"),
        "parent": table([(1,), (None,)], "id int"),
    }
    tests = [
        validation.Unique("child", "k"),
        validation.NotNull("child", "k"),
        validation.AcceptedValues("child", "k", (1, 7)),
        validation.Relationship("child", "k", "parent", "id"),
    ]
    results_df = validation.run_data_tests(tables, tests)
    expected_failures = {
        "unique": 2,
        "not_null": 2,
        "accepted_values": 0,
        "relationship": 3,
    }
    assert dict(rows(results_df, "test_kind", "failures")) == expected_failures
    with pytest.raises(DataQualityError, match="relationship"):
        validation.require_passed(results_df, "The child table")


def test_load_gate_rejects_empty_or_invalid_data(table):
    def passes_validation(*readings) -> bool:
        df = table(readings, "t int, wind int")
        return validation.load_gate(df, ["t"], {"wind": (0, 9)}).first().passed

    assert passes_validation((1, 9), (1, None))
    assert not any(
        [passes_validation(), passes_validation((None, 1)), passes_validation((1, 10))]
    )


def test_freshness_thresholds_are_inclusive(table):
    timestamps = [
        datetime(2026, 1, 2, 1),
        datetime(2026, 1, 1, 18),
        datetime(2026, 1, 1),
        datetime(2025, 1, 1),
        None,
    ]
    df = table(list(enumerate(timestamps)), "source int, at timestamp_ntz")
    freshness_df = validation.source_freshness(
        df, "at", datetime(2026, 1, 2), 6, 24, ["source"]
    )
    assert [status for _, status in rows(freshness_df, "source", "status")] == [
        "pass",
        "pass",
        "warn",
        "error",
        "error",
    ]
