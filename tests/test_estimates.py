"""Test queries with no full SQL equivalent using reference results, error bounds and holdouts."""

import math
from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pytest import approx

from tallyworks.plans.churn import queries as churn
from tallyworks.plans.churn import sql as churn_sql
from tallyworks.plans.claims import queries as claims
from tallyworks.plans.claims import sql as claims_sql
from tallyworks.plans.experiments import queries as experiments
from tallyworks.plans.experiments import sql as experiments_sql
from tallyworks.plans.marketing import queries as marketing
from tallyworks.plans.marketing import sql as marketing_sql
from tallyworks.plans.power import queries as power
from tallyworks.plans.power import sql as power_sql
from tallyworks.plans.power.backtest import Backtest
from tallyworks.plans.rentals import queries as rentals
from tallyworks.plans.rentals import sql as rentals_sql
from tallyworks.plans.steps import queries as steps
from tallyworks.plans.steps import sql as steps_sql
from tests import brute
from tests.compare import assert_same_table, run_sql
from tests.support import rows


@pytest.fixture
def frame(rough_dir):
    return lambda statement: run_sql(statement, rough_dir).to_pandas()


def add_double_column(table: pa.Table, position: int, name: str, values) -> pa.Table:
    return table.add_column(position, name, pa.array(values, pa.float64()))


def test_approximate_buyer_counts_are_within_tolerance(spark, rough_dir, frame):
    actual = marketing.monthly_buyers_approx(spark, rough_dir)
    exact = run_sql(marketing_sql.EXACT_MONTHLY_BUYERS, rough_dir)
    assert_same_table(
        actual.drop("buyers", "revenue_per_buyer"), exact.drop_columns("buyers")
    )
    joined = actual.toPandas().merge(exact.to_pandas(), on=["month_start", "ad_source"])
    assert joined["buyers_x"].tolist() == approx(
        joined["buyers_y"].tolist(), rel=0.05, abs=3
    )


def test_approximate_percentiles_are_within_rank_tolerance(spark, rough_dir, frame):
    groups = (
        frame(claims_sql.VALID_CLAIMS)
        .dropna()
        .groupby(["payer", "service_category"])["paid"]
    )
    actual = claims.claims_percentiles_approx(spark, rough_dir).collect()
    assert len(actual) == 3 * groups.ngroups
    for payer, category, pct, count, amount in actual:
        paid = groups.get_group((payer, category))
        assert count == len(paid) and amount in paid.values
        assert (paid < amount).sum() <= (pct / 100 + 0.001) * count + 1
        assert (paid <= amount).sum() >= (pct / 100 - 0.001) * count - 1


def test_charges_bootstrap_matches_theoretical_standard_error(spark, rough_dir, frame):
    populations = frame(churn_sql.CHARGE_POPULATIONS).set_index("contract")
    actual = churn.charges_bootstrap_error(spark, rough_dir).collect()
    assert len(actual) == 5 * len(populations)
    for row in actual:
        size, mean, stddev, kurtosis = populations.loc[row.contract]
        expected_se = stddev / math.sqrt(row.sample_size)
        stats = (row.population_size, row.population_mean, row.theoretical_se)
        assert stats == approx((size, mean, expected_se))
        assert abs(row.mean_of_means - mean) <= 0.06 * expected_se
        assert row.observed_se**2 == approx(
            expected_se**2, rel=0.01 + 0.06 * math.sqrt(2 + kurtosis / row.sample_size)
        )


def test_churn_forest_ranks_predictive_features_higher_and_is_deterministic(
    spark, small_dir
):
    ranked = rows(churn.churn_forest_importance(spark, small_dir))
    ranks = {feature: rank for feature, _, rank in ranked}
    assert sorted(ranks.values()) == list(range(1, 20))
    assert sum(importance for _, importance, _ in ranked) == approx(1)
    assert (
        max(ranks["tenure"], ranks["total_charges"], ranks["contract"])
        < ranks["gender"]
    )
    assert rows(churn.churn_forest_importance(spark, small_dir)) == ranked


def test_campaign_normality_check_matches_reference(spark, rough_dir, frame):
    samples = frame(experiments_sql.RATIO_SAMPLES).groupby(
        ["experiment_id", "metric", "arm"]
    )["v"]
    actual = experiments.campaign_normality_check(spark, rough_dir).collect()
    assert 2 * len(actual) == samples.ngroups
    for row in actual:
        a, b = (samples.get_group((row.experiment_id, row.metric, arm)) for arm in "AB")
        assert (row.n_a, row.n_b, row.w_a, row.w_b) == approx(
            (len(a), len(b), brute.shapiro_w(a), brute.shapiro_w(b))
        )
        assert (row.recommended_test == "t_test") == (min(row.p_a, row.p_b) >= 0.05)


def test_revenue_normality_check_matches_reference(spark, rough_dir, frame):
    arms = frame(experiments_sql.EXPERIMENT_DAILY_METRICS).groupby(
        ["experiment_id", "arm"]
    )
    actual = experiments.revenue_normality_check(spark, rough_dir).collect()
    assert len(actual) == arms.ngroups
    for row in actual:
        a, b = (
            arms.get_group((row.experiment_id, arm))[row.metric].dropna()
            for arm in "AB"
        )
        assert (row.w_a, row.w_b) == approx((brute.shapiro_w(a), brute.shapiro_w(b)))


def test_qq_points_match_reference(spark, rough_dir, frame):
    group_keys = ["experiment_id", "arm", "metric"]
    plots = (
        experiments.campaign_qq_points(spark, rough_dir)
        .toPandas()
        .sort_values("point_no")
        .groupby(group_keys)
    )
    for key, sample in frame(experiments_sql.RATIO_SAMPLES).groupby(group_keys)["v"]:
        n, plot = len(sample), plots.get_group(key)
        probabilities = [
            1 - 0.5 ** (1 / n),
            *[(i - 0.3175) / (n + 0.365) for i in range(2, n)],
            0.5 ** (1 / n),
        ]
        quantiles = [NormalDist().inv_cdf(p) for p in probabilities]
        assert plot["observed"].tolist() == sorted(sample)
        assert plot["theoretical"].tolist() == approx(quantiles)
        assert plot[["slope", "intercept"]].iloc[0].tolist() == approx(
            np.polyfit(quantiles, sorted(sample), 1)
        )


def test_arm_comparison_matches_reference(spark, rough_dir):
    expected_rows = run_sql(experiments_sql.ARM_TEST_STATISTICS, rough_dir).to_pylist()
    for row in expected_rows:
        if dof := row.pop("dof"):
            row["p_value"] = brute.student_two_sided_p_value(row["statistic"], dof)
        significant = row["p_value"] is not None and row["p_value"] < 0.05
        row["winner"] = "AB"[row["value_b"] > row["value_a"]] if significant else None
    actual = experiments.experiment_arm_comparison(spark, rough_dir).toArrow()
    assert_same_table(actual, pa.Table.from_pylist(expected_rows, actual.schema))


def test_step_impact_paired_tests_match_reference(spark, rough_dir, frame):
    changes = frame(steps_sql.STEP_USER_CHANGE)["diff"]
    wilcoxon = run_sql(steps_sql.STEP_SIGNED_RANK_TEST, rough_dir)
    expected = add_double_column(wilcoxon, 4, "normality_w", [brute.shapiro_w(changes)])
    assert_same_table(steps.step_impact_test(spark, rough_dir), expected)

    choice = steps.step_paired_test_choice(spark, rough_dir).first()
    t = changes.mean() / changes.sem()
    assert choice.t_test_p == approx(
        brute.student_two_sided_p_value(t, len(changes) - 1)
    )
    assert choice.wilcoxon_p == approx(wilcoxon["p_value"][0].as_py())
    assert (choice.recommended_test == "wilcoxon") == (choice.normality_p < 0.05)


def test_platform_two_sample_test_matches_reference(spark, rough_dir):
    stats = run_sql(steps_sql.PLATFORM_TEST_STATISTICS, rough_dir)
    p_value = brute.student_two_sided_p_value(
        stats["t_statistic"][0].as_py(), stats["t_dof"][0].as_py()
    )
    expected = add_double_column(stats, 9, "t_p_value", [p_value])
    assert_same_table(steps.platform_steps_two_sample_test(spark, rough_dir), expected)


def test_weather_trend_lines_match_reference(spark, rough_dir):
    trend_lines = run_sql(rentals_sql.WEATHER_TREND_LINES, rough_dir)
    p_values = [
        brute.student_two_sided_p_value(r * math.sqrt((n - 2) / (1 - r * r)), n - 2)
        for n, r in zip(trend_lines["n"].to_pylist(), trend_lines["r"].to_pylist())
    ]
    assert_same_table(
        rentals.rental_weather_trend_lines(spark, rough_dir),
        add_double_column(trend_lines, 6, "p_value", p_values),
    )


def test_humidity_regressions_match_reference(spark, rough_dir, frame):
    days = frame(rentals_sql.DISTINCT_DAYS).dropna(
        subset=["cnt", *rentals.HUMIDITY_MODELS["adjusted"]]
    )
    fits = (
        rentals.rental_adjusted_regression(spark, rough_dir)
        .toPandas()
        .set_index(["model", "term"])
    )
    for model, predictors in rentals.HUMIDITY_MODELS.items():
        coefficients, standard_errors, r_squared = brute.fit_least_squares(
            days[predictors].values, days["cnt"].values
        )
        fit = fits.loc[model].loc[["intercept", *predictors]]
        assert fit["coefficient"].tolist() == approx(coefficients)
        assert fit["t_statistic"].tolist() == approx(coefficients / standard_errors)
        assert (fit["n"].max(), fit["r_squared"].max()) == approx(
            (len(days), r_squared)
        )


def test_demand_forest_outperforms_mean_baseline_on_holdout(spark, rough_dir, frame):
    result = (
        rentals.rental_demand_forest(spark, rough_dir)
        .toPandas()
        .sort_values("rental_date")
    )
    days = (
        frame(rentals_sql.DISTINCT_DAYS).drop(columns=["casual", "registered"]).dropna()
    )
    for scheme_id, counts in days.sort_values("rental_date").groupby("scheme_id")[
        "cnt"
    ]:
        holdout = result[result["scheme_id"] == scheme_id]
        assert holdout["actual"].tolist() == (
            counts.tail(30).tolist() if len(counts) >= 60 else []
        )
        assert np.allclose(holdout["baseline"], counts.iloc[:-30].mean())
        assert np.allclose(
            holdout["scheme_rmse"], (holdout["residual"] ** 2).mean() ** 0.5
        )
    assert (result["residual"] ** 2).sum() < (
        (result["actual"] - result["baseline"]) ** 2
    ).sum()


def test_sample_larger_than_table_returns_all_rows(spark, rough_dir):
    expected = run_sql(power_sql.LOAD_SERIES_REPAIR, rough_dir).drop_columns(
        "interpolated"
    )
    assert_same_table(power.load_hours_sample(spark, rough_dir), expected)


def test_loess_components_sum_to_observed_load_with_small_residuals(
    spark, rough_dir, frame
):
    components = power.load_robust_loess_decompose(spark, rough_dir).toPandas()
    assert len(components) == 2 * len(frame(power_sql.LOAD_SERIES_REPAIR))
    fitted = components.dropna()
    np.testing.assert_allclose(
        fitted[["trend_mw", "seasonal_mw", "residual_mw"]].sum(axis=1),
        fitted["observed_mw"],
    )
    assert fitted["residual_mw"].abs().mean() < 0.3 * fitted["seasonal_mw"].abs().mean()


def relative_error(forecast: pd.DataFrame) -> float:
    actual = forecast["actual_mw"]
    return (actual - forecast["predicted_mw"]).abs().sum() / (
        actual - forecast["baseline_mw"]
    ).abs().sum()


def test_seasonal_ar_forecast_matches_reference_per_zone(spark, rough_dir, frame):
    result = (
        power.load_seasonal_ar_forecast(spark, rough_dir)
        .toPandas()
        .sort_values("hours_ahead")
    )
    for zone_id, hours in (
        frame(power_sql.CLIPPED_SPLIT_SERIES)
        .sort_values("reading_time")
        .groupby("zone_id")
    ):
        loads = hours["target_mw"].to_numpy()
        zone_forecast = result[result["zone_id"] == zone_id]
        assert zone_forecast["actual_mw"].tolist() == approx(loads[-720:])
        assert zone_forecast["predicted_mw"].tolist() == approx(
            brute.seasonal_ar(loads[:-720], 720)
        )


@pytest.mark.parametrize(
    "query", [power.load_boosted_forecast, power.load_trend_season_forecast]
)
def test_forecast_outperforms_mean_baseline(spark, rough_dir, frame, query):
    forecast = query(spark, rough_dir).toPandas()
    hours = frame(power_sql.CLIPPED_SPLIT_SERIES)
    baselines = hours[~hours["is_holdout"]].groupby("zone_id")["target_mw"].mean()
    assert len(forecast.dropna()) == 720 * len(baselines)
    assert np.allclose(forecast["baseline_mw"], forecast["zone_id"].map(baselines))
    assert relative_error(forecast) < 0.7


def test_arima_outperforms_mean_baseline_on_first_day(spark, rough_dir):
    forecast = power.load_seasonal_arima_forecast(spark, rough_dir).toPandas()
    assert forecast["predicted_mw"].notna().all()
    assert relative_error(forecast[forecast["hours_ahead"] <= 24]) < 0.7


def test_residuals_cover_every_model_and_holdout_hour(spark, small_dir):
    result = power.load_forecast_residuals(spark, small_dir).toPandas()
    groups = result.groupby(["zone_id", "model"])["residual_mw"]
    assert (
        set(groups.size()) == {720} and len(groups) == 3 * result["zone_id"].nunique()
    )
    np.testing.assert_allclose(
        result["residual_mw"], result["actual_mw"] - result["predicted_mw"]
    )
    for statistic in ("mean", "std", "min", "max"):
        np.testing.assert_allclose(
            result[f"{statistic}_mw"], groups.transform(statistic)
        )


def test_weekly_lag_has_highest_feature_importance(spark, small_dir):
    ranked = rows(
        power.load_feature_importance(spark, small_dir), "importance_rank", "feature"
    )
    assert len(ranked) == 11 and ranked[0] == (1, "lag_168")


def test_holdout_does_not_leak_into_training(spark, small_dir):
    hours = (
        power.load_series_repair(spark, small_dir)
        .where("zone_id = 1")
        .drop("interpolated")
    )
    max_time = lit(str(hours.agg(F.max("reading_time")).first()[0])).cast(
        "timestamp_ntz"
    )
    is_holdout = col("reading_time") > max_time - expr("INTERVAL 24 HOURS")
    perturbed_df = hours.withColumn(
        "load_mw", when(is_holdout, 1e6).otherwise(col("load_mw"))
    )

    original = Backtest(hours, horizon=24, boosted_trees=2)
    # The boosted model predicts one hour ahead from actuals, so score both fits on the same features.
    features = original.relative_features.where("is_holdout")

    def collect_predictions(backtest: Backtest) -> list[float]:
        forecasts = [
            rows(backtest.seasonal_ar(), "reading_time", "predicted_mw"),
            rows(backtest.trend_season(), "reading_time", "predicted_mw"),
            rows(backtest.boosted_model.predict(features), "reading_time", "predicted"),
        ]
        return [predicted for forecast in forecasts for _, predicted in forecast]

    assert collect_predictions(replace(original, hours=perturbed_df)) == approx(
        collect_predictions(original)
    )
