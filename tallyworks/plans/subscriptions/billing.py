"""Billing metrics from accepted invoices: revenue, prices, discounts, fees and plan changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, when

from tallyworks.functions.dates import period_start
from tallyworks.functions.numbers import (
    exact_sum,
    exact_total,
    percent,
    round_percent,
    sum_or_zero,
)
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.operators.ordering import row_numbers
from tallyworks.operators.quantiles import SampleStats, frequency_table
from tallyworks.operators.reshape import stack_columns
from tallyworks.plans.subscriptions.invoices import ANNUAL, MONTHLY
from tallyworks.storage import materialize


def _with_month(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("month_start", period_start("transaction_date", "month"))


def monthly_plan_mix(invoices: DataFrame) -> DataFrame:
    """Aggregate invoice counts and revenue by month for monthly and annual plans.

    ``revenue_share_pct`` is the month's percentage of revenue across all months.
    """
    plan_invoices = _with_month(invoices).filter(
        col("plan_duration").isin(MONTHLY, ANNUAL)
    )
    plan_filters = {
        "monthly": col("plan_duration") == MONTHLY,
        "annual": col("plan_duration") == ANNUAL,
        "total": lit(True),
    }
    monthly_totals = plan_invoices.groupBy("month_start").agg(
        *[
            count_if(condition).alias(f"{name}_invoices")
            for name, condition in plan_filters.items()
        ],
        *[
            exact_total(when(condition, col("amount_paid"))).alias(f"{name}_revenue")
            for name, condition in plan_filters.items()
        ],
    )
    with_total = with_group_aggregates(
        materialize(monthly_totals), [], _all=exact_sum("total_revenue")
    )
    return with_total.withColumn(
        "revenue_share_pct", percent("total_revenue", "_all")
    ).drop("_all")


def build_amount_catalog(invoices: DataFrame) -> DataFrame:
    """Rank the distinct prices, fees and discounts of each plan duration by invoice count."""
    amounts = invoices.selectExpr(
        "plan_duration",
        "subscription_price AS price",
        "fees_charged AS fee",
        "if(discount_applied > 0, discount_applied, NULL) AS discount",
    )
    group_keys = ["plan_duration", "kind"]
    counts = (
        stack_columns(
            amounts, ["price", "fee", "discount"], ["plan_duration"], ("kind", "amount")
        )
        .groupBy(*group_keys, "amount")
        .agg(count("*").alias("invoice_count"))
    )
    ranked = row_numbers(
        counts, group_keys, [desc("invoice_count"), "amount"], "popularity"
    )
    return ranked.withColumn("popularity", col("popularity").cast("int"))


def discount_trend(invoices: DataFrame) -> DataFrame:
    """Compute discount frequency and percentage of list price by plan duration and month.

    Rows with a null ``month_start`` hold each duration's totals across all months.
    """
    count_cols = ("invoice_count", "discounted_count")
    amount_cols = ("list_total", "discount_total")
    group_keys = ["plan_duration", "month_start"]
    monthly_totals = (
        _with_month(invoices)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("invoice_count"),
            count_if(col("discount_applied") > 0).alias("discounted_count"),
            exact_sum("subscription_price").alias("list_total"),
            exact_sum("discount_applied").alias("discount_total"),
        )
    )
    rollup = monthly_totals.groupingSets([group_keys, group_keys[:1]], *group_keys).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        *[exact_sum(name).alias(name) for name in amount_cols],
    )
    return rollup.select(
        *group_keys,
        *count_cols,
        round_percent("discounted_count", "invoice_count", 2).alias("discounted_pct"),
        *amount_cols,
        round_percent("discount_total", "list_total", 2).alias("discount_pct_of_list"),
    )


def find_plan_switchers(invoices: DataFrame) -> DataFrame:
    """Return users billed for more than one plan.

    ``direction`` treats the plan duration with the latest billing month as the one switched to.
    """
    plan_invoices = _with_month(invoices).filter(
        col("plan_duration").isin(MONTHLY, ANNUAL)
    )
    user_plans = plan_invoices.groupBy("user_id", "plan_duration", "plan_id").agg(
        count("*").alias("invoices"), F.max("month_start").alias("last_month")
    )

    def last_billed_month(duration: str) -> Column:
        return F.max(when(col("plan_duration") == duration, col("last_month")))

    user_stats = user_plans.groupBy("user_id").agg(
        count("*").alias("plan_count"),
        F.sum("invoices").alias("invoice_count"),
        last_billed_month(MONTHLY).alias("last_monthly"),
        last_billed_month(ANNUAL).alias("last_annual"),
    )
    last_monthly = col("last_monthly")
    last_annual = col("last_annual")
    direction = when(last_annual > last_monthly, "from monthly to annual").when(
        last_annual < last_monthly, "from annual to monthly"
    )
    return user_stats.filter("plan_count > 1").withColumn("direction", direction)


def summarize_switches(switchers: DataFrame) -> DataFrame:
    """Return the user count and mean invoice count per :func:`find_plan_switchers` direction."""
    return switchers.groupBy("direction").agg(
        count("*").alias("users"), avg("invoice_count").alias("mean_invoice_count")
    )


def missed_fee_revenue(invoices: DataFrame) -> DataFrame:
    """Estimate revenue missed on zero-fee invoices using each duration's median positive fee."""
    fee = col("fees_charged")
    charged_stats = SampleStats("charged")
    fee_frequencies = frequency_table(
        invoices,
        "fees_charged",
        ["plan_duration"],
        {charged_stats: fee > 0},
        waived=count_if(fee == 0),
    )
    duration_stats = fee_frequencies.groupBy("plan_duration").agg(
        F.sum("waived").alias("zero_fee_invoices"),
        charged_stats.quantile(0.5).alias("median_fee"),
        (F.sum("waived") * charged_stats.quantile(0.5)).alias("missed_revenue"),
    )
    total = sum_or_zero("missed_revenue")
    return with_group_aggregates(
        materialize(duration_stats), [], total_missed_revenue=total
    )
