"""Daily step counts before and after registration. Registration day is in the "after" period."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    inline_outer,
    isnotnull,
    isnull,
    struct,
    when,
)

from tallyworks.functions.bands import Bands, classify_sign
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import WEEKDAYS
from tallyworks.functions.numbers import percent, round_half_even, safe_divide
from tallyworks.operators.histograms import histogram
from tallyworks.operators.joins import join_lookup, with_group_aggregates
from tallyworks.operators.quantiles import (
    QUARTILES,
    describe_frequencies,
    frequency_table,
)
from tallyworks.operators.reshape import labelled_rows, with_shares
from tallyworks.sources.delimited import CsvExport
from tallyworks.storage import materialize

# The export's first column is an unnamed index.
STEP_DAYS = CsvExport(
    "row_id bigint, user_id string, platform string, reg_date date, steps_date date, steps bigint",
    optional=("row_id",),
)
REGISTRATION_KEY = ("user_id", "reg_date")
PERIOD_FILTERS = {"before": "steps_date < reg_date", "after": "steps_date >= reg_date"}

# Weekday numbers (Monday = 0) included in each slice.
DAY_SLICES = {
    "all": range(7),
    **{name: [weekday] for weekday, name in enumerate(WEEKDAYS)},
    "work_day": range(5),
    "weekend_day": (5, 6),
}

# Bands of absolute percent change: increments of 10 up to 100, then 100-200, then 200+.
_BAND_EDGES = (*range(0, 101, 10), 200, math.inf)
_BAND_LABELS = (
    *[f"{low}% - {high}%" for low, high in zip(_BAND_EDGES, _BAND_EDGES[1:-1])],
    "200% +",
)
GROWTH_BANDS = Bands(_BAND_EDGES, _BAND_LABELS, closed="left")
DECLINE_BANDS = Bands(_BAND_EDGES, _BAND_LABELS, closed="right")


def _build_period_aggregates(
    suffix: str = "", condition: str = "true"
) -> dict[str, Column]:
    """Build aggregate expressions for day counts and step totals before and after registration."""
    aggregates = {}
    for period, period_filter in PERIOD_FILTERS.items():
        predicate = f"{period_filter} AND {condition}"
        aggregates[f"days_{period}{suffix}"] = expr(f"count_if({predicate})")
        aggregates[f"steps_{period}{suffix}"] = expr(
            f"sum(if({predicate}, double(steps), 0))"
        )
    return aggregates


def _get_returning_registrations(
    days: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    last_seen = F.max("steps_date").alias("last_seen")
    registrations = days.groupBy(*REGISTRATION_KEY).agg(
        last_seen, *alias_columns(aggregates)
    )
    return registrations.filter("last_seen > reg_date")


def get_returning_users(
    days: DataFrame, extra_aggregates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return before/after day counts and step totals for users seen after their registration day.

    A user may have several registration dates; only those with a later record are included.
    ``extra_aggregates`` must be additive. Using only two aggregations avoids skew from hot user IDs.
    """
    aggregates = {**_build_period_aggregates(), **(extra_aggregates or {})}
    registrations = _get_returning_registrations(days, aggregates)
    return registrations.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in aggregates]
    )


def has_baseline() -> Column:
    """Check whether a returning user has nonzero steps before registration to compare against."""
    return col("steps_before") != 0


def get_comparable_days(days: DataFrame) -> DataFrame:
    """Return the daily rows underlying :func:`compute_user_changes`, with the period in ``side``."""
    registrations = _get_returning_registrations(days, _build_period_aggregates())
    # Window partitions stay small: each user has one row per registration date.
    user_steps_before = F.sum("steps_before").over(Window.partitionBy("user_id"))
    comparable = registrations.withColumn("steps_before", user_steps_before).filter(
        has_baseline()
    )
    matched_days = join_lookup(
        days, comparable.select(*REGISTRATION_KEY), REGISTRATION_KEY, "semi"
    )
    return matched_days.withColumn(
        "side", when(expr(PERIOD_FILTERS["before"]), "before").otherwise("after")
    )


def compute_user_changes(users: DataFrame) -> DataFrame:
    """Compute before/after mean daily steps and their difference per returning user with a baseline."""
    before, after = (
        safe_divide(f"steps_{period}", f"days_{period}") for period in PERIOD_FILTERS
    )
    return users.filter(has_baseline()).select(
        "user_id",
        "days_before",
        "days_after",
        before.alias("mean_before"),
        after.alias("mean_after"),
        (after - before).alias("diff"),
        (safe_divide(after - before, before) * 100).alias("diff_pct"),
    )


def compute_lift_by_day(days: DataFrame) -> DataFrame:
    """Compute before/after user counts, mean steps and lift per day slice for comparable users."""
    weekday_aggregates = {}
    for weekday in range(7):
        weekday_aggregates |= _build_period_aggregates(
            f"_{weekday}", f"day_of_week = {weekday}"
        )
    users = get_returning_users(
        days.withColumn("day_of_week", F.weekday("steps_date")), weekday_aggregates
    )

    def build_slice_metrics(weekdays) -> dict[str, Column]:
        def build_sum_sql(metric: str, period: str) -> str:
            return " + ".join(f"{metric}_{period}_{weekday}" for weekday in weekdays)

        counts = {
            f"users_{period}": f"count_if({build_sum_sql('days', period)} > 0)"
            for period in PERIOD_FILTERS
        }
        means = {
            f"mean_{period}": f"try_divide(sum({build_sum_sql('steps', period)}), sum({build_sum_sql('days', period)}))"
            for period in PERIOD_FILTERS
        }
        return {name: expr(sql) for name, sql in (counts | means).items()}

    slices = users.filter(has_baseline()).agg(
        labelled_rows(
            "slice",
            {
                name: build_slice_metrics(weekdays)
                for name, weekdays in DAY_SLICES.items()
            },
        )
    )
    return slices.filter("users_before > 0 AND users_after > 0").withColumns(
        {
            "growth_pct_of_after": (1 - safe_divide("mean_before", "mean_after")) * 100,
            "growth_pct_of_before": (safe_divide("mean_after", "mean_before") - 1)
            * 100,
        }
    )


def count_users_by_change_band(changes: DataFrame) -> DataFrame:
    """Count users per growth and decline band. Each band includes its signed lower bound."""
    change = col("change")
    band_order = when(change >= 0, GROWTH_BANDS.order(change)).otherwise(
        DECLINE_BANDS.order(-change)
    )
    counts = (
        changes.select(round_half_even("diff_pct", 6).alias("change"))
        .groupBy(band_order.alias("band_order"))
        .agg(
            count_if(change >= 0).alias("growth_users"),
            count_if(change < 0).alias("decline_users"),
        )
    )
    total_users = F.sum(expr("growth_users + decline_users"))
    return with_group_aggregates(materialize(counts), [], users=total_users).select(
        GROWTH_BANDS.label_of_order("band_order").alias("band"),
        *counts.columns,
        percent("growth_users", "users").alias("growth_pct"),
        percent("decline_users", "users").alias("decline_pct"),
    )


def compute_observation_windows(days: DataFrame) -> DataFrame:
    """Compute the observed span in days before and after each registration, flagging all-zero periods."""
    zero_flag_columns = [f"only_zeros_{period}" for period in PERIOD_FILTERS]
    spans = days.groupBy(*REGISTRATION_KEY).agg(
        datediff("reg_date", F.min("steps_date")).alias("days_before_reg"),
        datediff(F.max("steps_date"), "reg_date").alias("days_after_reg"),
        *[
            expr(f"bool_and(if({period_filter}, steps = 0, NULL))").alias(name)
            for name, period_filter in zip(zero_flag_columns, PERIOD_FILTERS.values())
        ],
    )
    labels = ("max_dt_before_reg", "max_dt_is_reg_date", "max_dt_after_reg")
    return spans.select(
        *spans.drop(*zero_flag_columns).columns,
        classify_sign("days_after_reg", labels).alias("reg_mark"),
        *zero_flag_columns,
    )


def profile_platforms(raw: DataFrame) -> DataFrame:
    """Summarize users, records and zero-step days per platform."""
    users = (
        raw.filter(isnotnull("platform"))
        .groupBy("platform", "user_id")
        .agg(count("*").alias("rows"), count_if(col("steps") == 0).alias("zeros"))
    )
    platforms = users.groupBy("platform").agg(
        F.sum("rows").alias("records"),
        count("user_id").alias("users"),
        safe_divide(F.sum("rows"), count("user_id")).alias("records_per_user"),
        F.sum("zeros").alias("zero_records"),
        count(when(col("zeros") > 0, col("user_id"))).alias("zero_users"),
        percent(F.sum("zeros"), F.sum("rows")).alias("zero_pct"),
    )
    return with_shares(platforms, {"users_pct": "users"})


def count_first_week_active_days(days: DataFrame) -> DataFrame:
    """Count each user's ``active_days`` (steps > 0) in the week starting at their first registration."""
    user_days = days.groupBy("user_id", "steps_date").agg(
        F.min("reg_date").alias("reg_date"), bool_or(col("steps") > 0).alias("walked")
    )
    # Window partitions stay small: each user has one row per date.
    first_reg_date = F.min("reg_date").over(Window.partitionBy("user_id"))
    with_account_age = user_days.withColumn(
        "age", datediff("steps_date", first_reg_date)
    )
    is_active = col("walked") & col("age").between(0, 6)
    return with_account_age.groupBy("user_id").agg(
        count_if(is_active).alias("active_days")
    )


def profile_missing_platform_rows(raw: DataFrame, bins: int = 20) -> DataFrame:
    """Compute a step histogram for rows with a null platform to assess the impact of dropping them.

    Their row count, share and summary statistics are repeated on every bin. If there are no step
    values, a single empty bin is returned.
    """
    is_missing = isnull("platform")
    frequencies = materialize(frequency_table(raw.filter(is_missing), "steps"))
    bin_counts = histogram(frequencies, "value", bins, weight="count")
    collected_bins = bin_counts.agg(
        collect_list(struct(*bin_counts.columns)).alias("bins")
    )
    missing_stats = raw.agg(
        count_if(is_missing).alias("missing_rows"),
        percent(count_if(is_missing), count("*")).alias("missing_pct"),
    )
    summary = join_lookup(
        join_lookup(collected_bins, missing_stats, on=[]),
        describe_frequencies(frequencies),
        on=[],
    )
    return (
        summary.select("*", inline_outer("bins"))
        .fillna(0, ["bin", "count"])
        .selectExpr(
            "bin",
            "bin_low",
            "bin_high",
            "count AS records",
            *missing_stats.columns,
            "n AS value_count",
            "mean AS mean_steps",
            "std AS std_steps",
            "min_value AS min_steps",
            *QUARTILES,
            "max_value AS max_steps",
        )
    )
