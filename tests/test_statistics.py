"""Test statistics against published values and reference code, including degenerate samples."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tallyworks.operators.stats import (
    correlation,
    fitting,
    normality,
    regression,
    significance,
)
from tallyworks.operators.stats.resampling import bootstrap_standard_error
from tallyworks.operators.stats.significance import Arms
from tallyworks.operators.stats.strata import stratified_rates
from tests import brute
from tests.support import rows


@pytest.fixture
def two_arms(table):
    def build_df(**cases):
        records = [
            (case, arm, value)
            for case, samples in cases.items()
            for arm, sample in zip("ABC", samples)
            for value in sample
        ]
        return table(records, "name string, arm string, v double")

    return build_df


def collect_by_name(df) -> dict:
    return {row.name: row for row in df.collect()}


def test_mann_whitney(two_arms, any_size):
    a, b = np.random.default_rng(0).integers(0, 9, (2, 150)).tolist()
    df = two_arms(
        apart=([4, 5, 6], [1, 2, 3, None], [9]),
        tied=(a, b),
        flat=([1, 1], [1]),
        lone=([1, 2], []),
    )
    result_df = significance.mann_whitney(df, "v", Arms(), ["name"])
    actual = collect_by_name(
        result_df.withColumn("effect", significance.rank_biserial("u_a"))
    )
    assert (actual["apart"].u_a, actual["apart"].effect) == (9, -1)
    assert actual["apart"].p_value == approx(0.080856, abs=1e-6)
    assert actual["tied"].u_a == sum((x > y) + (x == y) / 2 for x in a for y in b)
    assert actual["tied"].u_a + actual["tied"].u_b == 150 * 150
    assert (actual["tied"].median_b, actual["tied"].std_a) == approx(
        (np.median(b), np.std(a))
    )
    assert (actual["flat"].u_a, actual["flat"].p_value) == (1, None)
    assert (actual["lone"].n_b, actual["lone"].u_a, actual["lone"].p_value) == (
        0,
        None,
        None,
    )


def test_welch_t(two_arms):
    df = two_arms(
        spread=([1, 2, 3, 4, math.nan], [2, 4, 6, 8, 10]),
        flat=([0.1] * 3, [0.7] * 3),
        short=([1], [1, 2]),
    )
    actual = collect_by_name(significance.welch_t(df, "v", Arms(), ["name"]))
    t = -3.5 / math.sqrt(5 / 12 + 2)
    dof = (5 / 12 + 2) ** 2 / ((5 / 12) ** 2 / 3 + 1)
    assert tuple(actual["spread"])[-3:] == approx(
        (t, dof, brute.student_two_sided_p_value(t, dof))
    )
    assert (
        tuple(actual["flat"])[-3:] == tuple(actual["short"])[-3:] == (None, None, None)
    )


def test_chi_square(table):
    cases = {
        "real": (452, 18736, 540, 18916),
        "no buyers": (0, 5, 0, 9),
        "too many": (6, 5, 1, 9),
    }
    counts = [
        (name, *arm)
        for name, c in cases.items()
        for arm in (("A", *c[:2]), ("B", *c[2:]))
    ]
    df = table(counts, "name string, arm string, hits int, seen int")
    actual = collect_by_name(
        significance.chi_square(df, "hits", "seen", Arms(), ["name"])
    )
    assert (actual["real"].chi_square, actual["real"].p_value) == approx(
        (7.17698, 0.007384), rel=1e-4
    )
    assert actual["no buyers"].p_value is actual["too many"].chi_square is None


def test_wilcoxon_and_paired_t(table, any_size):
    differences = [15, -7, 5, 20, 0, -9, 17, -12, 5, -10]
    df = table([(float(diff),) for diff in differences] + [(math.nan,)], "d double")
    result = significance.wilcoxon(df, "d").first()
    assert (result.n, result.statistic, result.z) == (
        9,
        18,
        approx(-4.5 / math.sqrt(71.125)),
    )
    assert tuple(significance.wilcoxon(df.where("d = 0"), "d").first()) == (
        0,
        None,
        None,
        None,
    )
    t = np.mean(differences) / np.std(differences, ddof=1) * math.sqrt(10)
    assert tuple(significance.paired_t(df, "d").first()) == approx(
        (10, t, brute.student_two_sided_p_value(t, 9))
    )


def test_shapiro_wilk(table, any_size):
    rng = np.random.default_rng(3)
    samples = {
        str(n): rng.gamma(2, size=n).round(1).tolist() for n in (4, 5, 6, 12, 400)
    }
    # The weights of eleven men from Shapiro and Wilk (1965), and the example from Royston (1995).
    samples["men"] = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    samples["royston"] = [
        0.139,
        0.157,
        0.175,
        0.256,
        0.344,
        0.413,
        0.503,
        0.577,
        0.614,
        0.655,
        0.954,
        1.392,
        1.557,
        1.648,
        1.690,
        1.994,
        2.174,
        2.206,
        3.245,
        3.510,
        3.571,
        4.354,
        4.980,
        6.084,
        8.351,
    ]
    samples["three"] = [1, 2, 4]
    degenerate_samples = {"one": [1], "two": [1, 2], "flat": [0.1] * 9}
    records = [
        (name, *item)
        for name, sample in (samples | degenerate_samples).items()
        for item in enumerate(sample)
    ]
    df = table(records, "name string, id int, v double")
    actual = collect_by_name(normality.shapiro_wilk(df, "v", "id", ["name"]))
    assert {name: actual[name].w for name in samples} == approx(
        {k: brute.shapiro_w(v) for k, v in samples.items()}
    )
    assert (actual["men"].w, actual["men"].p_value) == approx(
        (0.78881, 0.006704), rel=1e-3
    )
    assert (actual["royston"].w, actual["royston"].p_value) == approx(
        (0.83467, 0.000914), rel=1e-3
    )
    assert actual["three"].p_value == approx(0.6369, abs=1e-4)
    assert all(
        actual[name].w is actual[name].p_value is None for name in degenerate_samples
    )


def test_correlations_use_pairwise_complete_rows(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(5).normal(size=(300, 3)), columns=list("abc")
    )
    pdf["b"] += pdf["a"]
    pdf.loc[:120, "c"] = np.nan
    pdf["flat_with_c"] = np.where(pdf["c"].isna(), pdf["a"], 0.1)
    pdf["void"] = np.nan
    shifted_df = spark.createDataFrame(pdf.assign(a=pdf["a"] + 1e8)).coalesce(3)
    actual = {
        (a, b): (n, r)
        for a, b, n, r in correlation.correlation_matrix(
            shifted_df, list(pdf)
        ).collect()
    }
    for pair in combinations(pdf, 2):
        complete_pdf = pdf[list(pair)].dropna()
        r = (
            approx(complete_pdf.corr().iloc[0, 1])
            if complete_pdf.nunique().min() > 1
            else None
        )
        assert actual[pair] == (len(complete_pdf), r)


def test_degenerate_trend_lines(table):
    points = {
        "line": [(1, 3), (2, 5), (3, 7)],
        "level": [(1, 2), (2, 2)],
        "upright": [(1, 1), (1, 2)],
        "void": [(None, 1)],
    }
    df = table(
        [(name, *p) for name, ps in points.items() for p in ps],
        "name string, x int, y int",
    )
    assert rows(correlation.trend_line(df, "x", "y", ["name"])) == [
        ("level", 2, 0, 2, None, None),
        ("line", 3, 2, 1, 1, 0),
        ("upright", 2, None, None, None, None),
        ("void", 0, None, None, None, None),
    ]


def test_least_squares(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(8).normal(size=(80, 3)), columns=list("aby")
    )
    pdf = pdf.assign(y=pdf["y"] + 2 * pdf["a"], twin=pdf["a"] * 3, flat=0.1)
    models = {"full": ["a", "b"], "collinear": ["a", "twin"], "constant": ["flat"]}
    fits = regression.least_squares(spark.createDataFrame(pdf), "y", models).toPandas()
    full_fit = fits[fits["model"] == "full"]
    coefficients, std_errors, r_squared = brute.fit_least_squares(
        pdf[["a", "b"]].values, pdf["y"].values
    )
    assert full_fit["coefficient"].tolist() == approx(coefficients)
    assert full_fit["std_error"].tolist() == approx(std_errors)
    assert full_fit["p_value"].tolist() == approx(
        [brute.student_two_sided_p_value(t, 77) for t in coefficients / std_errors]
    )
    assert full_fit["r_squared"].tolist() == approx([r_squared] * 3)
    assert len(fits) == 8 and fits.loc[
        fits["model"] != "full", "coefficient":
    ].isna().all(axis=None)
    empty_fit = regression.least_squares(
        spark.createDataFrame(pdf).limit(0), "y", {"m": ["a"]}
    )
    assert rows(empty_fit, "n", "coefficient") == [(0, None), (0, None)]


def test_fit_counts_handles_all_zeros(table):
    fit_df = fitting.fit_counts(table([(0,), (0,), (None,)], "k int"), "k", trials=2)
    actual = rows(fit_df.where("family = 'poisson'"), "k", "count", "expected_share")
    assert actual == [(0, 2, 1), (1, 0, 0), (2, 0, 0)]


def test_constant_sample_has_full_sigma_coverage(table):
    coverage_df = fitting.sigma_coverage(table([(0.1,)] * 7, "v double"), "v")
    assert rows(coverage_df, "sigmas", "within") == [(1, 7), (2, 7), (3, 7)]


def test_bootstrap_matches_theoretical_se_and_is_independent_of_partitioning(
    table, any_size
):
    values = [("wide", n, float(n * n)) for n in range(200)] + [
        ("flat", n, 0.1) for n in range(3)
    ]
    df = table([*values, ("void", 0, math.nan)], "name string, id int, v double")

    def estimate_se(input_df):
        se_df = bootstrap_standard_error(
            input_df, "v", "id", ["name"], (1, 9), trials=3001
        )
        return rows(se_df, "name", "sample_size", "observed_se", "theoretical_se")

    actual = estimate_se(df)
    assert actual[:2] == [("flat", 1, 0, 0), ("flat", 9, 0, 0)] and len(actual) == 4
    assert all(
        observed == approx(theoretical, rel=0.05)
        for _, _, observed, theoretical in actual
    )
    assert [row[2] for row in estimate_se(df.repartition(3))] == approx(
        [row[2] for row in actual]
    )


def test_simpsons_paradox(table):
    counts = [
        ("A", "hard", 30, 100),
        ("A", "easy", 870, 900),
        ("B", "hard", 210, 400),
        ("B", "easy", 590, 600),
    ]
    df = table(counts, "arm string, kind string, hits int, tries int")
    rates_df = stratified_rates(df, Arms(), "kind", "hits", "tries")
    assert rows(rates_df, "kind", "lead", "reverses_pooled", "reversed_strata") == [
        (None, 1, False, 2),
        ("easy", -1, True, 2),
        ("hard", -1, True, 2),
    ]
