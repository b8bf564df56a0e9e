"""Test running totals, successor lookups, quantiles and histograms against Python references."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if, desc, expr, lit, spark_partition_id
from pytest import approx

from tallyworks.operators import histograms, ordering, quantiles
from tests.support import LARGE_DATA_SETTINGS, rows, settings


@pytest.fixture(scope="module")
def groups() -> dict:
    """Return samples by key: a hot key with many ties, a null key, a constant and a singleton."""
    rng = random.Random(1)
    return {
        "hot": [rng.choice([0.0, round(rng.gauss(50, 30), 1)]) for _ in range(600)],
        None: [1e9 + rng.random() for _ in range(40)],
        "flat": [0.1] * 7,
        "single": [-3.0],
    }


@pytest.fixture(scope="module")
def values(table, groups):
    valid_rows = [(key, value) for key, sample in groups.items() for value in sample]
    missing_rows = [
        ("hot", None),
        ("hot", math.nan),
        ("hot", math.inf),
        ("empty", None),
    ]
    return table(valid_rows + missing_rows, "key string, v double")


def test_running_totals_accumulate_across_range_partitions(table, any_size):
    amounts = {
        "hot": [None if n % 7 == 0 else n for n in range(300)],
        None: [5, 6],
        "void": [None],
    }
    df = table(
        [(k, -n, v) for k, vs in amounts.items() for n, v in enumerate(vs)],
        "k string, at int, v int",
    )
    totals_df = ordering.running_totals(df, ["k"], [desc("at")], ["v"])
    expected = {
        (key, -n, running_total, sum(filter(None, group_values)))
        for key, group_values in amounts.items()
        for n, running_total in enumerate(accumulate(v or 0 for v in group_values))
    }
    assert set(rows(totals_df, "k", "at", "v_through", "v_total")) == expected


def test_row_numbers_distributes_hot_key_across_partitions(spark):
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = ordering.row_numbers(
            spark.range(8000).withColumn("k", lit(1)), ["k"], ["id"], "n"
        )
        counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count_if(expr("n = id + 1"))
        )
        partition_sizes = [row[1] for row in counts_df.collect()]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 10


def test_with_successor_crosses_block_boundaries(table):
    positions = [-9, -1, 0, 1, 3, 4, 1000]
    df = table(
        [("a", n, str(n)) for n in positions] + [(None, 2, None)],
        "k string, at long, v string",
    )
    actual = rows(
        ordering.with_successor(df, ["k"], "at", block_size=4), "k", "at", "next_v"
    )
    next_values = [*map(str, positions[1:]), None]
    assert actual == [
        (None, 2, None),
        *[("a", *pair) for pair in zip(positions, next_values)],
    ]


def test_top_k_and_extremes_break_ties_by_label(table):
    df = table(
        [("b", 5), ("a", 5), ("d", 1), ("c", 1), ("e", None)], "label string, v int"
    )
    top_df = ordering.top_k(df.withColumn("k", lit(0)), ["k"], [desc("v"), "label"], 3)
    assert rows(top_df, "rank", "label") == [(1, "a"), (2, "b"), (3, "c")]
    extremes_df = df.agg(
        ordering.label_of_largest("label", "v"),
        ordering.label_of_smallest("label", "v"),
    )
    assert rows(extremes_df) == [("a", "c")]


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    sample = rows(ordering.sample_rows(spark.range(10_000), 2000, ["id"], seed=42))
    assert sample == rows(
        ordering.sample_rows(spark.range(10_000).repartition(7), 2000, ["id"], seed=42)
    )
    assert len(set(sample)) == 2000
    assert np.abs(np.bincount([n // 1000 for (n,) in sample]) - 200).max() < 60


def test_describe_matches_numpy(values, groups, any_size):
    probs = {"p0": 0, "p25": 0.25, "p50": 0.5, "p9999": 0.9999, "p100": 1}
    actual = {
        row.key: row
        for row in quantiles.describe(values, "v", ["key"], probs).collect()
    }
    assert actual.keys() == groups.keys()
    for key, sample in groups.items():
        row = actual[key]
        assert [row[name] for name in probs] == approx(
            np.quantile(sample, [*probs.values()]), rel=1e-12
        )
        assert (row.n, row.mean) == (len(sample), approx(np.mean(sample)))
        assert row.std == (approx(np.std(sample, ddof=1)) if row.n > 1 else None)
    assert actual["flat"].std == 0


def test_describe_handles_all_null_input(values):
    summary_df = quantiles.describe(values.filter("key = 'empty'"), "v")
    assert rows(summary_df, "n", "mean", "median") == [(0, None, None)]


def test_quantile_at_observed_value_is_exact(table):
    df = table([(n,) for n in range(101)], "v int")
    assert quantiles.trim_by_percentile(df, "v", 0.29).count() == 30
    assert quantiles.trim_by_percentile(df, "v", 0.29, inclusive=False).count() == 29
    assert rows(
        quantiles.exceedance(df, "v", {"tail": 0.57}), "threshold", "above"
    ) == [(57, 43)]


def test_whiskers_end_at_most_extreme_non_outliers(table):
    df = table([(v,) for v in (-50, 1, 2, 3, 4, 5, 6, 12, 13)], "v int")
    box_df = quantiles.box_stats(df, "v")
    assert rows(box_df, "q1", "q3", "whisker_low", "whisker_high", "outliers") == [
        (2, 6, 1, 12, 2)
    ]


def test_histogram_matches_numpy(values, groups, any_size):
    bins = rows(
        histograms.histogram(values, "v", 23, ["key"]), "key", "bin", "count", "density"
    )
    hot_bins = [row for row in bins if row[0] == "hot"]
    assert [row[2] for row in hot_bins] == np.histogram(groups["hot"], 23)[0].tolist()
    assert [row[3] for row in hot_bins] == approx(
        np.histogram(groups["hot"], 23, density=True)[0]
    )
    assert [row for row in bins if row[0] == "flat"] == [("flat", 0, 7, None)]


def test_kernel_density_includes_grid_points_far_from_data(table):
    sample = np.r_[np.linspace(0, 1, 3000), 500]
    df = table(
        [("far", float(v)) for v in sample] + [("flat", 0.1)] * 3,
        "key string, v double",
    )
    curve = rows(histograms.kernel_density(df, "v", ["key"], points=50), "x", "density")
    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    grid = np.linspace(-3 * bandwidth, 500 + 3 * bandwidth, 50)
    expected = (
        np.exp(-(((grid[:, None] - sample) / bandwidth) ** 2) / 2).mean(1)
        / bandwidth
        / math.tau**0.5
    )
    assert np.array(curve) == approx(
        np.column_stack([grid, expected]), rel=1e-9, abs=1e-25
    )


@pytest.mark.parametrize("p", [0, 0.25, 0.5, 0.99, 1])
def test_single_quantile_uses_only_nearby_ranges(spark, p):
    df = spark.range(1000).selectExpr("id * id AS v")
    with settings(spark, LARGE_DATA_SETTINGS):
        frequency_df = quantiles.frequency_table(df, "v", around=p)
        num_rows, actual = frequency_df.agg(
            count("*"), quantiles.VALUE_STATS.quantile(p)
        ).first()
    assert num_rows < 650 and actual == approx(np.quantile(np.arange(1000) ** 2, p))
