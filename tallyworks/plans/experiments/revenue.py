"""Clean experiment orders and compare arms on conversion and revenue metrics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, when

from tallyworks.functions.columns import alias_columns
from tallyworks.functions.numbers import (
    exact_total,
    finite_or_null,
    safe_divide,
    sum_or_zero,
    has_multiple_values,
)
from tallyworks.operators.cleaning import drop_null_rows
from tallyworks.operators.histograms import histogram
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.quantiles import trim_by_percentile
from tallyworks.operators.reshape import labelled_rows, stack_columns, union_tagged
from tallyworks.operators.stats.normality import arm_normality
from tallyworks.operators.stats.significance import (
    chi_square,
    is_significant,
    mann_whitney,
    welch_t,
)
from tallyworks.plans.experiments.campaigns import ARM_KEY, ARMS, DAY_KEY, report_date
from tallyworks.storage import materialize

ORDER_SCHEMA = """transaction_id bigint, experiment_id bigint, visitor_id bigint, order_date date,
    revenue double, arm string"""

VISITOR_KEY = ("experiment_id", "visitor_id")
OUTLIER_QUANTILE = 0.99

# Each metric's numerator and denominator.
METRICS = {
    "conversion": ("buyers", "visitors"),
    "order_value": ("revenue", "order_count"),
    "revenue_per_visitor": ("revenue", "visitors"),
}


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Drop orders with null values or non-finite revenue, then deduplicate."""
    return (
        drop_null_rows(raw_orders)
        .filter(finite_or_null("revenue").isNotNull())
        .distinct()
    )


def flag_contaminated(orders: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag for visitors who ordered in multiple arms of an experiment."""
    visitors = orders.groupBy(*VISITOR_KEY).agg(
        has_multiple_values("arm").alias("contaminated")
    )
    flagged_orders = join_lookup(
        orders, visitors.filter("contaminated"), VISITOR_KEY, "left"
    )
    return flagged_orders.fillna(False, ["contaminated"])


def drop_contaminated(flagged_orders: DataFrame) -> DataFrame:
    """Filter out orders flagged as ``contaminated`` and drop the flag column."""
    return flagged_orders.filter(~col("contaminated")).drop("contaminated")


def drop_outliers(orders: DataFrame, quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """Drop orders above their experiment's revenue quantile, evaluating the input only once."""
    materialized_orders = materialize(orders.drop("transaction_id"))
    return trim_by_percentile(
        materialized_orders, "revenue", quantile, ["experiment_id"]
    )


def revenue_histograms(raw_orders: DataFrame, bins: int = 30) -> DataFrame:
    """Bin order revenue per arm ``before`` and ``after`` removing contamination and outliers."""
    stages = {
        "before": raw_orders.filter(isnotnull("arm")).distinct(),
        "after": drop_outliers(
            drop_contaminated(flag_contaminated(clean_orders(raw_orders)))
        ),
    }
    group_cols = [*ARM_KEY, "stage"]
    orders = materialize(union_tagged(stages, "stage").select(*group_cols, "revenue"))
    bin_counts = histogram(orders, "revenue", bins, group_cols)
    return bin_counts.drop("density").withColumnRenamed("count", "order_count")


def contamination_summary(flagged_orders: DataFrame) -> DataFrame:
    """Count buyers and orders per arm before and after removing contaminated visitors."""
    buyers = flagged_orders.groupBy(*ARM_KEY, "visitor_id", "contaminated").agg(
        count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    is_contaminated = col("contaminated")
    return buyers.groupBy(*ARM_KEY).agg(
        count("*").alias("buyers_before"),
        count_if(~is_contaminated).alias("buyers_after"),
        F.sum("orders").alias("orders_before"),
        sum_or_zero(when(~is_contaminated, col("orders"))).alias("orders_after"),
        sum_or_zero(when(is_contaminated, col("revenue"))).alias("revenue_removed"),
    )


def daily_visitors(
    daily_reports: DataFrame, date_col: Column | None = None
) -> DataFrame:
    """Sum visitors per arm and ``report_date``, skipping duplicate reports and invalid dates."""
    deduped_df = daily_reports.select(*DAY_KEY, "visitors").distinct()
    dated_df = deduped_df.withColumn(
        "report_date", report_date() if date_col is None else date_col
    )
    return (
        dated_df.dropna(subset="report_date")
        .groupBy(*ARM_KEY, "report_date")
        .agg(F.sum("visitors").alias("visitors"))
    )


def _metric_columns(column_fn: Callable[[str], Column]) -> dict[str, Column]:
    return {
        name: safe_divide(*map(column_fn, operands))
        for name, operands in METRICS.items()
    }


def daily_metrics(
    orders: DataFrame, visitors: DataFrame, outlier_quantile: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Compute ``METRICS`` per arm and day, with cumulative values in ``cum_<metric>``.

    ``orders`` should be uncontaminated. Orders above the experiment's ``outlier_quantile`` of
    revenue are excluded. Visitors whose orders were removed still count as visitors, and a buyer
    is counted once for each day they place an order.
    """
    trimmed_orders = drop_outliers(orders, outlier_quantile)
    daily_sales = trimmed_orders.groupBy(
        *ARM_KEY, col("order_date").alias("report_date")
    ).agg(
        count_distinct("visitor_id").alias("buyers"),
        count("*").alias("order_count"),
        exact_total("revenue").alias("revenue"),
    )
    daily_df = visitors.join(daily_sales, [*ARM_KEY, "report_date"], "left")
    # Each arm has one row per date, so the window partition size is bounded by the number of days.
    cumulative_window = Window.partitionBy(*ARM_KEY).orderBy("report_date")
    cumulative_metrics = _metric_columns(
        lambda name: exact_total(name, cumulative_window)
    )
    return daily_df.withColumns(
        {
            **_metric_columns(col),
            **{f"cum_{name}": ratio for name, ratio in cumulative_metrics.items()},
        }
    )


def arm_totals(daily_df: DataFrame) -> DataFrame:
    """Compute ``METRICS`` per arm over the whole experiment, as ratios of sums."""
    return daily_df.groupBy(*ARM_KEY).agg(*alias_columns(_metric_columns(exact_total)))


def normality_check(daily_df: DataFrame) -> DataFrame:
    """Check each arm's daily order value and revenue per visitor for normality."""
    metrics = ["order_value", "revenue_per_visitor"]
    samples = stack_columns(
        daily_df, metrics, [*ARM_KEY, "report_date"], ("metric", "amount")
    )
    return arm_normality(
        samples, "amount", "report_date", ARMS, ["experiment_id", "metric"]
    )


def compare_arms(daily_df: DataFrame) -> DataFrame:
    """Return arm values, test results and any winner per metric for each experiment with both arms.

    Uses a chi-square test for conversion, Welch's t-test for daily order value, and a
    Mann-Whitney U test for daily revenue per visitor.
    """
    ab_df = materialize(ARMS.only(daily_df))
    group_cols = ["experiment_id"]
    tests_by_metric = {
        "conversion": (
            chi_square(ab_df, "buyers", "visitors", ARMS, group_cols),
            "chi_square",
        ),
        "order_value": (welch_t(ab_df, "order_value", ARMS, group_cols), "t"),
        "revenue_per_visitor": (
            mann_whitney(ab_df, "revenue_per_visitor", ARMS, group_cols),
            "u_a",
        ),
    }
    test_results = union_tagged(
        {
            metric: result.select(
                *group_cols, col(statistic_col).alias("statistic"), "p_value"
            )
            for metric, (result, statistic_col) in tests_by_metric.items()
        },
        "metric",
    )
    value_exprs = {
        metric: {
            f"value_{arm}": F.max(when(in_arm, col(metric)))
            for arm, in_arm in ARMS.members().items()
        }
        for metric in METRICS
    }
    arm_values = (
        arm_totals(ab_df)
        .groupBy(*group_cols)
        .agg(count("*").alias("arms"), labelled_rows("metric", value_exprs))
    )
    a, b = col("value_a"), col("value_b")
    return (
        arm_values.filter("arms = 2")
        .join(test_results, [*group_cols, "metric"], "left")
        .select(
            *group_cols,
            "metric",
            a,
            b,
            when(isnotnull("p_value"), col("statistic")).alias("statistic"),
            "p_value",
            when(is_significant(), when(a > b, ARMS.a).when(b > a, ARMS.b)).alias(
                "winner"
            ),
        )
    )
