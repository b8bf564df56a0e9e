"""Churn metrics by customer segment, computed on cleaned accounts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyworks.functions.bands import Bands, classify_sign
from tallyworks.functions.numbers import (
    exact_sum,
    round_percent,
    round_ratio,
    safe_divide,
)
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.operators.reshape import labelled_rows, stack_columns
from tallyworks.operators.stats.significance import Arms
from tallyworks.operators.stats.strata import stratified_rates
from tallyworks.plans.churn.accounts import NO, YES, has_churned
from tallyworks.storage import materialize

MAIN_ATTRIBUTES = (
    "gender",
    "senior_citizen",
    "multiple_lines",
    "internet_service",
    "contract",
    "payment_method",
)
ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

# Cohorts by months of tenure: 0-3, 4-6, 7-12, 13-24, and 25 or more.
TENURE_COHORTS = Bands(
    (0, 4, 7, 13, 25, math.inf),
    (
        "New Customers",
        "Early Adopters",
        "Settling Customers",
        "Established Users",
        "Loyal Customers",
    ),
)


def churn_by_category(
    accounts: DataFrame, attributes: Sequence[str] = MAIN_ATTRIBUTES
) -> DataFrame:
    """Compute the count and percentage of accounts by churn status within each attribute value."""
    segment_cols = ("attribute", "category")
    as_strings = accounts.select(
        "churn", *[col(name).cast("string") for name in attributes]
    )
    counts = (
        stack_columns(as_strings, attributes, ["churn"], segment_cols)
        .groupBy(*segment_cols, "churn")
        .agg(count("*").alias("accounts"))
    )
    with_totals = with_group_aggregates(
        materialize(counts), segment_cols, size=F.sum("accounts")
    )
    share = round_percent("accounts", "size", 1)
    return with_totals.withColumn("share_pct", share).drop("size")


def churned_addon_usage(
    accounts: DataFrame, add_ons: Sequence[str] = ADD_ONS
) -> DataFrame:
    """Count churned internet customers with and without each add-on."""
    usage = {
        name: {
            "with_service": count_if(col(name) == YES),
            "without_service": count_if(col(name) == NO),
        }
        for name in add_ons
    }
    churned = accounts.filter(has_churned() & (col("internet_service") != NO))
    return churned.agg(labelled_rows("service", usage))


def churn_by_tenure(accounts: DataFrame) -> DataFrame:
    """Compute the churn rate for each exact tenure value. This is not a survival curve."""
    counts = accounts.groupBy("tenure").agg(
        count_if(col("churn") == NO).alias("retained"),
        count_if(has_churned()).alias("churned"),
    )
    return counts.select(
        "tenure",
        TENURE_COHORTS.label("tenure").alias("cohort"),
        "retained",
        "churned",
        safe_divide("churned", col("retained") + col("churned")).alias("churn_rate"),
    )


def tenure_cohorts(accounts: DataFrame, cohorts: Bands = TENURE_COHORTS) -> DataFrame:
    """Compute size, churn and mean charges per tenure cohort, rounded to two decimal places."""
    charge_cols = ("monthly_charges", "total_charges")
    with_cohort = accounts.withColumn("cohort_order", cohorts.order("tenure"))
    totals = (
        with_cohort.dropna(subset="cohort_order")
        .groupBy("cohort_order")
        .agg(
            count("*").alias("accounts"),
            count_if(has_churned()).alias("churned"),
            *[exact_sum(name).alias(name) for name in charge_cols],
        )
    )
    return totals.select(
        cohorts.label_of_order("cohort_order").alias("cohort"),
        "cohort_order",
        "accounts",
        "churned",
        round_percent("churned", "accounts", 2).alias("churn_pct"),
        *[
            round_ratio(name, "accounts", 2).alias(f"mean_{name}")
            for name in charge_cols
        ],
    )


def billing_churn_by_contract(accounts: DataFrame) -> DataFrame:
    """Compare paperless and paper billing churn by contract. The pooled row has a null contract."""
    billing_arms = Arms("paperless_billing", YES, NO)
    rates = stratified_rates(
        accounts, billing_arms, "contract", has_churned().cast("int"), lit(1)
    )
    return rates.select(
        "contract",
        col("trials_a").alias("paperless_accounts"),
        col("trials_b").alias("paper_accounts"),
        col("rate_a").alias("paperless_rate"),
        col("rate_b").alias("paper_rate"),
        classify_sign("lead", ("paper", "equal", "paperless")).alias("higher"),
        "reverses_pooled",
        "reversed_strata",
    )
