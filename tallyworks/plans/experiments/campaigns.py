"""Funnel ratios and statistical tests based on each experiment arm's daily traffic reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    rint,
    when,
)

from tallyworks.functions.dates import parse_date
from tallyworks.functions.labels import format_share
from tallyworks.functions.numbers import exact_sum, parse_percent, safe_divide
from tallyworks.functions.text import leading_integer
from tallyworks.operators.cleaning import fill_missing
from tallyworks.operators.ordering import row_numbers
from tallyworks.operators.quantiles import BOX_STAT_COLUMNS, box_stats
from tallyworks.operators.reshape import stack_columns
from tallyworks.operators.stats.normality import arm_normality, qq_points
from tallyworks.operators.stats.significance import (
    EFFECT_SIZE_BANDS,
    Arms,
    is_significant,
    mann_whitney,
    rank_biserial,
)

DAILY_REPORT_SCHEMA = """experiment_id bigint, arm string, day_text string, campaign_name string,
    visitors bigint, spend bigint, n_impressions bigint, reach bigint, n_website_clicks bigint,
    n_searches bigint, n_view_content bigint, n_add_to_cart bigint, n_purchase bigint,
    engaged_rate string"""

ARMS = Arms("arm", "A", "B")
ARM_KEY = ("experiment_id", "arm")
DAY_KEY = (*ARM_KEY, "day_text")

FUNNEL = (
    "spend",
    "n_impressions",
    "reach",
    "n_website_clicks",
    "n_searches",
    "n_view_content",
    "n_add_to_cart",
    "n_purchase",
)

# Each ratio's numerator and denominator.
RATIOS = {
    "conversion_rate": ("n_purchase", "n_website_clicks"),
    "cost_per_click": ("spend", "n_website_clicks"),
    "cost_per_purchase": ("spend", "n_purchase"),
    "click_through_rate": ("n_website_clicks", "n_impressions"),
}


def report_date() -> Column:
    """Parse the report date from text such as ``7.08.2025``, returning null if it is invalid."""
    return parse_date("day_text", ["d.MM.yyyy"])


def daily_ratios(daily_reports: DataFrame, fill_value: float | None = 0.0) -> DataFrame:
    """Compute the four ratios for each deduplicated daily report.

    A ratio with a null input or a zero denominator is set to ``fill_value``.
    """
    input_cols = dict.fromkeys(name for pair in RATIOS.values() for name in pair)
    ratios = (
        daily_reports.select(*DAY_KEY, *input_cols)
        .distinct()
        .select(
            *DAY_KEY,
            report_date().alias("report_date"),
            *[safe_divide(*pair).alias(name) for name, pair in RATIOS.items()],
        )
    )
    return fill_missing(ratios, dict.fromkeys(RATIOS, fill_value))


def with_running_sums(ratios: DataFrame) -> DataFrame:
    """Add ``cum_<ratio>``, the running sum per arm by date; null for rows without a date."""
    has_date = isnotnull("report_date")
    # Undated rows get their own partitions, so the number of dates bounds every partition's size.
    window = Window.partitionBy(*ARM_KEY, when(~has_date, col("day_text"))).orderBy(
        "report_date"
    )
    return ratios.withColumns(
        {
            f"cum_{name}": when(has_date & isnotnull(name), F.sum(name).over(window))
            for name in RATIOS
        }
    )


def unpivot_ratios(ratios: DataFrame) -> DataFrame:
    """Unpivot to one row per daily report and ``metric``, with the value in ``ratio``."""
    return stack_columns(ratios, list(RATIOS), DAY_KEY, ("metric", "ratio"))


def rank_tests(ratios: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test of treatment against control for each experiment and ratio.

    Only experiments with both arms are included.
    """
    group_cols = ["experiment_id", "metric"]
    results = mann_whitney(unpivot_ratios(ratios), "ratio", ARMS, group_cols).filter(
        "n_a > 0 AND n_b > 0"
    )
    effect_size = rank_biserial("u_b")
    return results.select(
        *group_cols,
        *[f"{stat}_{arm}" for stat in ("n", "mean", "median", "std") for arm in "ab"],
        (col("median_b") - col("median_a")).alias("median_diff"),
        col("u_b").alias("u_statistic"),
        "p_value",
        is_significant().alias("significant"),
        effect_size.alias("effect_size"),
        EFFECT_SIZE_BANDS.label(F.abs(effect_size)).alias("effect_grade"),
    )


def normality_check(ratios: DataFrame) -> DataFrame:
    """Check each arm for normality and recommend a test for each experiment and ratio.

    Only experiments with both arms are included.
    """
    group_cols = ["experiment_id", "metric"]
    return arm_normality(unpivot_ratios(ratios), "ratio", "day_text", ARMS, group_cols)


def quantile_plots(ratios: DataFrame) -> DataFrame:
    """Compute normal Q-Q plot points for each arm and ratio."""
    return qq_points(unpivot_ratios(ratios), "ratio", "day_text", [*ARM_KEY, "metric"])


def pooled_rates(daily_reports: DataFrame) -> DataFrame:
    """Compute each arm's pooled engagement rate, converting daily percentages to whole visitors.

    If extreme percentages make the total overflow a long, only ``engaged`` and the label are null.
    """
    deduped = (
        daily_reports.select(*DAY_KEY, "visitors", "engaged_rate")
        .filter("visitors > 0")
        .distinct()
    )
    with_rate = deduped.withColumn("rate", parse_percent("engaged_rate")).dropna(
        subset="rate"
    )
    visitors, rate = col("visitors"), col("rate")
    exact_count = bround(visitors * rate.try_cast("decimal(17,10)")).cast("double")
    engaged = exact_sum(coalesce(exact_count, rint(visitors * rate)))
    arm_totals = with_rate.groupBy(*ARM_KEY).agg(
        F.sum("visitors").alias("visitors"),
        engaged.try_cast("long").alias("engaged"),
        safe_divide(engaged, F.sum("visitors")).alias("pooled_rate"),
        avg("rate").alias("mean_daily_rate"),
    )
    return arm_totals.withColumn("rate_label", format_share("engaged", "visitors"))


def funnel_box_stats(daily_reports: DataFrame) -> DataFrame:
    """Compute the mean and box plot statistics of daily spend and each funnel step, per arm."""
    group_cols = [*ARM_KEY, "metric"]
    deduped = daily_reports.select(*DAY_KEY, *FUNNEL).distinct()
    unpivoted = stack_columns(deduped, FUNNEL, ARM_KEY, ("metric", "figure"))
    stats = box_stats(unpivoted, "figure", group_cols, with_mean=True)
    return stats.select(
        *group_cols, col("n").alias("day_count"), "mean", *BOX_STAT_COLUMNS
    )


def count_engagement_labels(daily_reports: DataFrame) -> DataFrame:
    """Count days per arm and engagement label, ranking labels numerically (9% before 10%)."""
    deduped = daily_reports.select(
        *DAY_KEY, col("engaged_rate").alias("label")
    ).distinct()
    counts = deduped.filter(isnotnull("label")).groupBy("arm", "label").count()
    with_bound = counts.withColumn("lower_bound", leading_integer("label", strict=True))
    ranked = row_numbers(
        with_bound, ["arm"], [asc_nulls_last("lower_bound"), "label"], "place"
    )
    return ranked.selectExpr(
        "arm", "label", "lower_bound", "int(place) AS label_order", "count AS day_count"
    )


def blank_days(daily_reports: DataFrame) -> DataFrame:
    """Count each arm's distinct days, and those with zero or null impressions."""
    deduped = daily_reports.select(*DAY_KEY, "n_impressions").distinct()
    return deduped.groupBy(*ARM_KEY).agg(
        count("*").alias("days"),
        count_if(coalesce("n_impressions", lit(0)) == 0).alias(
            "days_without_impressions"
        ),
    )
