"""Retention and lifetime value (LTV) for cohorts defined by first payment month.

After the first aggregation, tables have one row per user and month or per cohort and age, so
every window partition is bounded by the number of calendar months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count_distinct, expr, first

from tallyworks.functions.dates import calendar_months_between, period_start
from tallyworks.functions.numbers import (
    exact_sum,
    round_product,
    round_ratio,
    safe_divide,
)
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.storage import materialize


def build_cohort_table(
    payments: DataFrame,
    user_col: str = "user_id",
    date_col: str = "transaction_date",
    amount_col: str = "amount_paid",
) -> DataFrame:
    """Aggregate payments to one row per ``cohort_month`` and ``age`` in calendar months.

    Ages with no payments are omitted. ``retention`` is the share of the cohort that paid at that
    age; users may lapse and reactivate. ``ltv`` is the revenue per cohort member rounded to cents,
    and ``cumulative_ltv`` is its running total by age.
    """
    user_months = payments.groupBy(
        user_col, period_start(date_col, "month").alias("month")
    ).agg(exact_sum(amount_col).alias("revenue"))
    cohort_activity = (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(user_col))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("age"),
        )
        .agg(F.count("*").alias("active_users"), exact_sum("revenue").alias("revenue"))
    )
    age_window = Window.partitionBy("cohort_month").orderBy("age")
    with_size = cohort_activity.withColumn(
        "cohort_users", first("active_users").over(age_window)
    )
    with_ltv = with_size.withColumn("ltv", round_ratio("revenue", "cohort_users", 2))
    return with_ltv.select(
        "cohort_month",
        "age",
        "active_users",
        "cohort_users",
        safe_divide("active_users", "cohort_users").alias("retention"),
        "revenue",
        "ltv",
        exact_sum("ltv", age_window).alias("cumulative_ltv"),
    )


def compute_age_curves(cohorts: DataFrame) -> DataFrame:
    """Average retention and cumulative LTV over the cohorts present at each age.

    The ``overall_*`` columns average those means across ages. All means are unweighted.
    """
    # Rates such as 1/3 have no exact decimal representation. Summing at a higher scale and then
    # rounding off the extra digits recovers a sum that falls exactly on a rounding tie.
    retention_sql = (
        "cast(active_users AS decimal(12)) / cast(cohort_users AS decimal(20))"
    )
    sum_sql = f"cast(sum({retention_sql}) AS decimal(27, 21))"
    mean_retention = expr(f"round({sum_sql} / cast(count(*) AS decimal(6)), 18)")
    age_means = cohorts.groupBy("age").agg(
        F.count("*").alias("cohorts"),
        bround(mean_retention, 2).cast("double").alias("mean_retention"),
        _rounded_mean(exact_sum("cumulative_ltv"), F.count("*")).alias(
            "mean_cumulative_ltv"
        ),
    )
    return with_group_aggregates(
        materialize(age_means),
        [],
        overall_retention=safe_divide(exact_sum("mean_retention"), F.count("*")),
        overall_ltv=_rounded_mean(exact_sum("mean_cumulative_ltv"), F.count("*")),
    )


def simple_ltv(invoices: DataFrame) -> DataFrame:
    """Estimate LTV as mean payment times invoices per user, each rounded to two decimal places."""
    totals = invoices.agg(
        F.count("*").alias("invoice_count"),
        count_distinct("user_id").alias("users"),
        exact_sum("amount_paid").alias("paid"),
    )
    mean_payment = _rounded_mean(col("paid"), col("invoice_count"))
    invoices_per_user = _rounded_mean(col("invoice_count"), col("users"))
    return totals.select(
        "invoice_count",
        "users",
        mean_payment.alias("mean_payment"),
        invoices_per_user.alias("invoices_per_user"),
        round_product(mean_payment, invoices_per_user).alias("ltv"),
    )


def _rounded_mean(total: Column, count: Column) -> Column:
    return round_ratio(total, count, 2)
