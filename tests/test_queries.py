"""Test every query against its reference SQL on dirty data and check its physical plans."""

import inspect
import re
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from tallyworks.plans.warehouse.queries import flight_marts_build
from tallyworks.plans.warehouse.sql import ROUTE_PUNCTUALITY
from tests.compare import assert_same_table, run_sql
from tests.rough_tables import TABLES, write_copy_with_huge_amounts
from tests.support import get_physical_plan

DOMAINS = (
    "marketing",
    "subscriptions",
    "churn",
    "claims",
    "orderbook",
    "experiments",
    "steps",
    "rentals",
    "power",
    "weather",
    "warehouse",
)

# SQL constants are named after their queries, except for these streaming queries.
STREAM_SQL = {
    "stream_book_fault_counts": "BOOK_FAULTS_PER_MINUTE",
    "stream_weather_dedupe": "FIRST_TIMELY_READINGS",
    "stream_weather_daily_means": "DAILY_TEMPERATURES",
    "stream_current_conditions": "CURRENT_CONDITIONS",
}

NONEMPTY_ON_EMPTY_INPUT = (
    "account_numeric_summary",
    "book_column_profile",
    "book_fault_summary",
    "churned_addon_usage",
    "rental_correlation_matrix",
    "simple_ltv",
    "stratified_churn_rates",
    "step_missing_platform_profile",
)

MONEY_SUM_QUERIES = (
    "cac_by_channel",
    "user_ltv",
    "marketing_kpis",
    "unit_economics_breakdown",
    "cost_revenue_trend",
    "monthly_plan_mix",
    "discount_trend",
    "cohort_ltv",
    "cohort_age_curves",
    "simple_ltv",
    "missed_fee_revenue",
    "tenure_cohorts",
    "claims_sign_mix",
    "experiment_daily_metrics",
    "experiment_arm_totals",
    "reported_rates_pooled",
)

# Operators that do not scale: cross or nested loop joins, row-wise Python UDFs and global windows.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
)


def queries_with_sql():
    for domain in DOMAINS:
        queries, sql = (
            import_module(f"tallyworks.plans.{domain}.{module}")
            for module in ("queries", "sql")
        )
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            statement = getattr(sql, STREAM_SQL.get(name, name.upper()), None)
            if (
                statement
                and query.__module__ == queries.__name__
                and not name.startswith("_")
            ):
                yield pytest.param(query, statement, id=name)


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    """Capture intermediate physical plans, which checkpointing truncates from the final plan."""
    plans, dataframe_cls = [], type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df, eager=True):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df, eager)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    return plans


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
def test_query_matches_reference_sql(
    spark, rough_dir, checkpointed_plans, query, statement
):
    result_df = query(spark, rough_dir)
    for plan in [*checkpointed_plans, get_physical_plan(result_df)]:
        assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
    assert_same_table(result_df, run_sql(statement, rough_dir))


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in queries_with_sql() if case.id in NONEMPTY_ON_EMPTY_INPUT],
)
def test_query_returns_fixed_rows_on_empty_input(
    spark, small_dir, tmp_path, query, statement
):
    for name in TABLES:
        empty_table = pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    expected = run_sql(statement, str(tmp_path))
    assert len(expected) > 0
    assert_same_table(query(spark, str(tmp_path)), expected)


@pytest.fixture(scope="module")
def huge_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("huge")
    write_copy_with_huge_amounts(small_dir, data_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in queries_with_sql() if case.id in MONEY_SUM_QUERIES],
)
def test_huge_amounts_are_summed_correctly(spark, huge_dir, query, statement):
    assert_same_table(query(spark, huge_dir), run_sql(statement, huge_dir))


def test_route_mart_matches_reference_sql(spark, small_dir):
    routes_df = flight_marts_build(spark, small_dir)
    assert_same_table(routes_df, run_sql(ROUTE_PUNCTUALITY, small_dir))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    claims = import_module("tallyworks.plans.claims.queries")
    plan = get_physical_plan(claims.claims_sign_mix(spark, small_dir), "formatted")
    assert "GreaterThanOrEqual(claim_month,100000)" in plan
    assert "claim_specialty" not in plan
