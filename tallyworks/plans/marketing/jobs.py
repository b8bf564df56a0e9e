"""Marketing jobs that read CSV exports and write CSV reports."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, bool_or, col, count_if, isnull

from tallyworks.errors import InputError
from tallyworks.functions.columns import ColumnOrName
from tallyworks.plans.marketing import dashboard
from tallyworks.plans.marketing.ads import read_ad_folder
from tallyworks.plans.marketing.channels import CHANNEL
from tallyworks.plans.marketing.dashboard import Selection, Selections, YearView
from tallyworks.plans.marketing.economics import CAC_SCHEMA, cac_by_channel, user_ltv
from tallyworks.plans.marketing.purchases import count_unreadable_dates, read_purchases
from tallyworks.sources.delimited import CsvExport, CsvOptions
from tallyworks.sources.reports import JobResult, publish, write_report
from tallyworks.storage import materialize

log = logging.getLogger(__name__)

# Schemas the dashboard uses to read the CAC and LTV reports.
CAC_REPORT = CsvExport(CAC_SCHEMA)
LTV_REPORT = CsvExport(
    "user_id string, ad_source string, platform string, country string, first_purchase_date string"
)


def cac_report(
    spark: SparkSession,
    purchases: str,
    ads: str,
    output: str,
    csv_options: CsvOptions | None = None,
    split_ad_files: bool = False,
) -> JobResult:
    """Write acquisition cost per channel to OUTPUT/cac, from a purchase CSV and an ad folder.

    SPLIT_AD_FILES splits large ad files across tasks. Use it only if no field contains a newline.
    """
    purchases_df = read_purchases(spark, purchases, csv_options)
    ads_df = read_ad_folder(spark, ads, multi_line=not split_ad_files)
    return _publish(
        purchases_df,
        lambda df: cac_by_channel(df, ads_df),
        "new_customers",
        f"{output}/cac",
        CHANNEL,
    )


def ltv_report(
    spark: SparkSession,
    purchases: str,
    output: str,
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Write lifetime value per user, channel and campaign to OUTPUT/ltv, from a purchase CSV."""
    purchases_df = read_purchases(spark, purchases, csv_options)
    order_by = ["user_id", asc_nulls_last("first_purchase_date")]
    return _publish(
        purchases_df,
        lambda df: user_ltv(df, order_by=order_by),
        "purchase_count",
        f"{output}/ltv",
    )


def _publish(
    purchases_df: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    count_column: str,
    path: str,
    order_by: Sequence[ColumnOrName] = (),
) -> JobResult:
    """Publish a purchase report, counting missing or unparseable dates in the same pass.

    ``count_column`` names a report column that is positive only for rows derived from purchases.
    """
    input_observation = Observation()
    output_observation = Observation()
    observed_df = purchases_df.observe(
        input_observation, count_if(isnull("purchase_date")).alias("undated")
    )
    report_df = build_report(observed_df).observe(
        output_observation, bool_or(col(count_column) > 0).alias("has_purchases")
    )
    result = publish(report_df, path, order_by)
    # Spark prunes plan branches that turn out to be empty, which also drops their observations.
    was_observed = (
        result.figures["rows_written"] > 0 and output_observation.get["has_purchases"]
    )
    null_date_count = (
        input_observation.get["undated"]
        if was_observed
        else count_unreadable_dates(purchases_df)
    )
    log.info("%d purchases have no readable date.", null_date_count)
    return JobResult(
        result.table, {"unreadable_dates": null_date_count, **result.figures}
    )


def dashboard_kpis(
    spark: SparkSession,
    reports: str,
    purchases: str,
    output: str,
    year: int | None = None,
    countries: Sequence[str] = (),
    platforms: Sequence[str] = (),
    sources: Sequence[str] = (),
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Write a year's KPIs, overall and for the selected filters, to OUTPUT/kpis.

    REPORTS is the output folder of the CAC and LTV jobs. Omit YEAR to skip the date filter.
    """
    purchases_df = read_purchases(spark, purchases, csv_options)
    selections = {"all": Selection(), "focus": Selection(countries, platforms, sources)}
    view = _load_year_view(spark, reports, year, selections)
    kpis = dashboard.marketing_kpis(
        view.cac, view.users, view.purchases(purchases_df), selections
    )
    return publish(kpis, f"{output}/kpis", ["selection"])


def dashboard_charts(
    spark: SparkSession,
    reports: str,
    purchases: str,
    ads: str,
    output: str,
    year: int | None = None,
    countries: Sequence[str] = (),
    platforms: Sequence[str] = (),
    sources: Sequence[str] = (),
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Write breakdowns and trends for the selected filters to OUTPUT/breakdown and OUTPUT/trend.

    REPORTS is the output folder of the CAC and LTV jobs. Omit YEAR to skip the date filter.
    """
    is_selected = Selection(countries, platforms, sources).matches()
    view = _load_year_view(spark, reports, year)
    purchases_df = view.purchases(read_purchases(spark, purchases, csv_options))
    purchases_df = materialize(purchases_df.filter(is_selected))
    ads_df = view.ads(read_ad_folder(spark, ads)).filter(is_selected)
    trend = dashboard.cost_revenue_trend(ads_df, purchases_df)
    write_report(trend, f"{output}/trend", ["grain", "period_start", "metric"])
    breakdown = dashboard.unit_economics(view.cac.filter(is_selected), purchases_df)
    return publish(breakdown, f"{output}/breakdown", ["dimension", "revenue_rank"])


def _load_year_view(
    spark: SparkSession,
    reports: str,
    year: int | None,
    selections: Selections | None = None,
) -> YearView:
    multiline_options = {"multiLine": "true"}
    view = YearView(
        CAC_REPORT.read(spark, f"{reports}/cac", multiline_options),
        LTV_REPORT.read(spark, f"{reports}/ltv", multiline_options),
        year,
        selections,
    )
    for name in ("cac", "ltv"):
        if name not in view.reports_with_rows:
            raise InputError(
                f"The report {reports}/{name} has no row for {year or 'any year'}."
            )
    return view
