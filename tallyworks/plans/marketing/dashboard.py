"""Marketing dashboard tables: KPIs, breakdowns, trends and filter options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    when,
)

from tallyworks.functions.dates import period_start
from tallyworks.functions.labels import format_compact_currency
from tallyworks.functions.numbers import (
    exact_sum,
    exact_total,
    safe_divide,
    sum_or_zero,
)
from tallyworks.functions.text import map_values
from tallyworks.operators.cleaning import first_non_null, with_pushdown_barrier
from tallyworks.operators.joins import broadcast_if_small, join_null_safe
from tallyworks.operators.ordering import row_numbers
from tallyworks.operators.reshape import (
    compare_keys,
    labelled_rows,
    matching_labels,
    stack_columns,
    union_all,
    union_tagged,
)
from tallyworks.plans.marketing.channels import CHANNEL
from tallyworks.plans.marketing.economics import LTV_KEY, cac_by_channel
from tallyworks.sources.tables import literal_table
from tallyworks.storage import materialize, materialize_and_measure

TREND_GRAINS = ("day", "week", "month", "quarter")

# An HLL sketch with 2^14 registers has a standard error of 0.8 percent.
SKETCH_BITS = 14


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. An empty filter matches all values."""

    countries: Sequence[str] = ()
    platforms: Sequence[str] = ()
    sources: Sequence[str] = ()

    def matches(self) -> Column:
        """Return the filter predicate over the channel columns."""
        filters = {
            "country": self.countries,
            "platform": self.platforms,
            "ad_source": self.sources,
        }
        conditions = [
            col(name).isin(*values) for name, values in filters.items() if values
        ]
        return reduce(and_, conditions, lit(True))


Selections = Mapping[str, Selection]


def _is_in_year(column: str, year: int | None) -> Column:
    if year is None:
        return lit(True)
    return col(column).cast("date").between(date(year, 1, 1), date(year, 12, 31))


def aggregate_purchases(purchases: DataFrame, year: int | None) -> DataFrame:
    """Aggregate purchases by user, channel and campaign, and materialize the result.

    Each row has the date and ``row_id`` of the all-time first purchase, plus ``purchase_amount``
    and ``purchase_count`` for the given year. This is sufficient to compute CAC, LTV and revenue.
    """
    projected = with_pushdown_barrier(
        purchases.select(*LTV_KEY, "purchase_date", "row_id", "purchase_amount")
    )
    in_year = _is_in_year("purchase_date", year)
    # This aggregation sorts by the grouping key before the shuffle. Putting campaign_id first keeps
    # the long, repeated campaign strings adjacent, which improves shuffle compression.
    group_keys = ["campaign_id", *[name for name in LTV_KEY if name != "campaign_id"]]
    return materialize(
        projected.groupBy(*group_keys).agg(
            F.min("purchase_date").alias("purchase_date"),
            first_non_null("row_id", ["purchase_date", "row_id"]).alias("row_id"),
            exact_sum(when(in_year, col("purchase_amount"))).alias("purchase_amount"),
            count_if(in_year).alias("purchase_count"),
        )
    )


def daily_spend(ads: DataFrame) -> DataFrame:
    """Aggregate ad spend by channel and day, and materialize the result."""
    day = to_date("campaign_start_date").alias("campaign_start_date")
    return materialize(
        ads.groupBy(*CHANNEL, day).agg(exact_sum("spend_usd").alias("spend_usd"))
    )


def _summarize(cac: DataFrame, ltv: DataFrame, selections: Selections) -> DataFrame:
    """Return one row per ``dimension`` and ``member`` in the reports, computed in a single pass.

    The dimensions are the channel columns, ``report`` (members are the two report names) and
    ``selection`` (members are selection names, with their distinct user count in ``count``).
    """
    reports = {"cac": cac.select(*CHANNEL), "ltv": ltv.select(*CHANNEL, "user_id")}
    selection_by_column = {
        f"users_{index}": name for index, name in enumerate(selections)
    }
    report_rows = union_tagged(reports, "report").withColumns(
        {
            column: when(selections[name].matches(), col("user_id"))
            for column, name in selection_by_column.items()
        }
    )
    distinct_values = stack_columns(
        report_rows, ["report", *CHANNEL, *selection_by_column]
    ).distinct()
    # After deduplication, replace each user ID with its selection name to count users per selection.
    selection = map_values("dimension", selection_by_column)
    return distinct_values.groupBy(
        when(selection.isNull(), col("dimension"))
        .otherwise("selection")
        .alias("dimension"),
        coalesce(selection, "member").alias("member"),
    ).count()


class YearView:
    """Dashboard data for one year, or for all time if ``year`` is None.

    ``cac`` and ``ltv`` hold the report rows whose first purchase falls in the year. Their sources,
    platforms and countries are the known channel values used to filter purchases and ads. The pass
    that collects these values also computes ``reports_with_rows`` (the names of non-empty reports)
    and ``users`` (the distinct user count in ``ltv`` for each of the ``selections``).
    """

    def __init__(
        self,
        cac: DataFrame,
        ltv: DataFrame,
        year: int | None,
        selections: Selections | None = None,
    ) -> None:
        self.year = year
        self.cac = materialize(cac.filter(_is_in_year("first_purchase_date", year)))
        self.ltv = ltv.filter(_is_in_year("first_purchase_date", year))
        summary, metrics = materialize_and_measure(
            _summarize(self.cac, self.ltv, selections or {}),
            reports=collect_set(when(col("dimension") == "report", col("member"))),
        )
        self.reports_with_rows = metrics["reports"]
        self.users = summary.filter(col("dimension") == "selection").selectExpr(
            "member AS selection", "count AS users"
        )
        self._on_offer = broadcast_if_small(summary.select("dimension", "member"))

    @classmethod
    def of_groups(
        cls,
        aggregated_purchases: DataFrame,
        ads: DataFrame,
        year: int | None,
        selections: Selections | None = None,
    ) -> "YearView":
        """Build a view from :func:`aggregate_purchases` output without writing reports first."""
        valid_purchases = aggregated_purchases.dropna(subset=LTV_KEY)
        ltv = valid_purchases.withColumnRenamed("purchase_date", "first_purchase_date")
        return cls(cac_by_channel(aggregated_purchases, ads), ltv, year, selections)

    def purchases(self, purchases: DataFrame) -> DataFrame:
        """Filter purchases by year and known channel values, adding a ``purchase_count`` of 1."""
        rows = self._restrict(
            purchases, "purchase_date", ["user_id", "purchase_amount"]
        )
        return rows.withColumn("purchase_count", lit(1))

    def grouped_purchases(self, aggregated_purchases: DataFrame) -> DataFrame:
        """Filter :func:`aggregate_purchases` output to known channels with purchases in the year."""
        return self._offered(aggregated_purchases.filter("purchase_count > 0"))

    def ads(self, ads: DataFrame) -> DataFrame:
        """Filter ad rows by year and known channel values."""
        return self._restrict(ads, "campaign_start_date", ["spend_usd"])

    def _restrict(
        self, df: DataFrame, date_column: str, value_columns: Sequence[str]
    ) -> DataFrame:
        rows = with_pushdown_barrier(df.select(*CHANNEL, date_column, *value_columns))
        return self._offered(rows.filter(_is_in_year(date_column, self.year)))

    def _offered(self, rows: DataFrame) -> DataFrame:
        """Keep rows whose source, platform and country each appear in the year's reports."""
        for name in CHANNEL:
            members = self._on_offer.filter(col("dimension") == name)
            rows = join_null_safe(
                rows, members.select(col("member").alias(name)), [name], "semi"
            )
        return rows


def marketing_kpis(
    cac: DataFrame, users: DataFrame, purchases: DataFrame, selections: Selections
) -> DataFrame:
    """Compute one row of KPIs per named ``selection`` in a single pass over each table.

    ``users`` must come from a :class:`YearView` built with the same selections.
    """
    selection_label = matching_labels(
        {name: selection.matches() for name, selection in selections.items()}
    )

    def aggregate_by_selection(df: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            df.withColumn("selection", selection_label)
            .groupBy("selection")
            .agg(*aggregates)
        )

    partial_totals = union_all(
        [
            literal_table(
                cac.sparkSession, [(name,) for name in selections], "selection string"
            ),
            aggregate_by_selection(
                cac,
                exact_sum("total_spend_usd").alias("spend"),
                F.sum("new_customers").alias("customers"),
            ),
            aggregate_by_selection(
                purchases, exact_sum("purchase_amount").alias("revenue")
            ),
            users,
        ]
    )
    totals = partial_totals.groupBy("selection").agg(
        *[
            sum_or_zero(name).alias(name)
            for name in ("spend", "revenue", "customers", "users")
        ]
    )
    avg_cac = safe_divide("spend", "customers")
    avg_ltv = safe_divide("revenue", "users")
    return totals.withColumns(
        {
            "cac": avg_cac,
            "ltv": avg_ltv,
            "ltv_cac_ratio": safe_divide(avg_ltv, avg_cac),
            "spend_label": format_compact_currency("spend"),
            "revenue_label": format_compact_currency("revenue"),
        }
    )


def unit_economics(cac: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute CAC, LTV and profit per source, per platform and per country, ranked by revenue."""
    group_keys = ["dimension", "member"]
    costs = cac.selectExpr(
        *CHANNEL, "total_spend_usd AS spend", "new_customers AS customers"
    )
    sales = purchases.groupBy(*CHANNEL).agg(
        exact_sum("purchase_amount").alias("revenue"),
        F.sum("purchase_count").alias("purchase_count"),
    )
    metrics = ["spend", "customers", "revenue", "purchase_count"]
    channel_metrics = stack_columns(union_all([costs, sales]), CHANNEL, metrics)
    # Shuffle by user once for all dimensions. Set sizes are bounded by the known channel values.
    member_sets = {name: {"members": collect_set(name)} for name in CHANNEL}
    user_members = (
        purchases.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(labelled_rows("dimension", member_sets))
    )
    buyers = user_members.selectExpr(
        "dimension", "explode(members) AS member", "1 AS users"
    )
    member_totals = (
        union_all([channel_metrics, buyers])
        .groupBy(*group_keys)
        .agg(
            *[exact_total(name).alias(name) for name in ("spend", "revenue")],
            *[
                sum_or_zero(name).alias(name)
                for name in ("customers", "purchase_count", "users")
            ],
        )
    )
    avg_cac = coalesce(safe_divide("spend", "customers"), lit(0.0))
    avg_ltv = coalesce(safe_divide("revenue", "users"), lit(0.0))
    return row_numbers(
        member_totals, ["dimension"], [desc("revenue"), "member"], "rank"
    ).select(
        *group_keys,
        col("spend").alias("total_spend"),
        "customers",
        avg_cac.alias("avg_cac"),
        col("revenue").alias("total_revenue"),
        "purchase_count",
        "users",
        avg_ltv.alias("avg_ltv"),
        safe_divide(avg_ltv, avg_cac).alias("ltv_cac_ratio"),
        (col("revenue") - col("spend")).alias("profit"),
        col("rank").cast("int").alias("revenue_rank"),
    )


def cost_revenue_trend(
    ads: DataFrame, purchases: DataFrame, grains: Sequence[str] = TREND_GRAINS
) -> DataFrame:
    """Aggregate ``Costs`` and ``Revenue`` at each time grain, for every period that has either."""
    amounts = union_all(
        [
            ads.selectExpr("date(campaign_start_date) AS day", "spend_usd AS Costs"),
            purchases.selectExpr(
                "date(purchase_date) AS day", "purchase_amount AS Revenue"
            ),
        ]
    )
    metrics = ["Costs", "Revenue"]
    daily_totals = (
        amounts.dropna(subset="day")
        .groupBy("day")
        .agg(*[exact_sum(metric).alias(metric) for metric in metrics])
    )
    periods = {grain: {"period_start": period_start("day", grain)} for grain in grains}
    return (
        daily_totals.select(*metrics, labelled_rows("grain", periods))
        .groupBy("grain", "period_start")
        .agg(*[exact_total(metric).alias(metric) for metric in metrics])
        .unpivot(["grain", "period_start"], metrics, "metric", "amount")
    )


def get_filter_options(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """List each filter value with its sort position and whether it is in purchases, ads or both."""
    dimensions = (*CHANNEL, "campaign_id")
    purchase_values, ad_values = (
        stack_columns(df.select(*dimensions).distinct(), dimensions)
        for df in (purchases, ads)
    )
    found_in = (
        when(~col("in_right"), "purchases_only")
        .when(~col("in_left"), "ads_only")
        .otherwise("both")
    )
    members = compare_keys(purchase_values, ad_values).select(
        "dimension", "member", found_in.alias("found_in")
    )
    return row_numbers(members, ["dimension"], ["member"], "sort_position")


def monthly_buyers(purchases: DataFrame) -> DataFrame:
    """Compute revenue and approximate distinct buyers by month and source; null keys mark totals.

    HLL sketches are mergeable, so totals count each user once without a second pass or a shuffle
    of user IDs.
    """
    month = period_start("purchase_date", "month").alias("month_start")
    projected = with_pushdown_barrier(
        purchases.select(month, "ad_source", "user_id", "purchase_amount")
    )
    monthly_metrics = (
        projected.dropna()
        .groupBy("month_start", "ad_source")
        .agg(
            count("*").alias("purchases"),
            exact_sum("purchase_amount").alias("amount"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )
    group_keys = ["month_start", "ad_source"]
    cube = monthly_metrics.cube(*group_keys).agg(
        F.sum("purchases").alias("purchase_count"),
        exact_sum("amount").alias("revenue"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
    # A cube over empty input has no grand total, so add a row of zeros.
    zero_row = literal_table(
        cube.sparkSession, [(None, None, 0, 0, 0)], cube.schema.toDDL()
    )
    totals = cube.union(zero_row).groupBy(*group_keys).sum().toDF(*cube.columns)
    return totals.withColumn("revenue_per_buyer", safe_divide("revenue", "buyers"))
