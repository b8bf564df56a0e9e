"""Marketing queries over the ``purchases`` and ``ad_exports`` tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.marketing import dashboard, economics
from tallyworks.plans.marketing.ads import AD_LINES, conform_ads
from tallyworks.plans.marketing.dashboard import Selection, Selections, YearView
from tallyworks.plans.marketing.purchases import (
    PURCHASES,
    conform_purchases,
    count_unreadable_dates,
)
from tallyworks.sources.tables import read_table

log = logging.getLogger(__name__)

# Default dashboard year and filters.
REPORTING_YEAR = 2025
FOCUS_SELECTION = Selection(
    countries=("US", "GB", "DE"), platforms=("ios",), sources=("google", "facebook")
)


def _read_conformed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_purchases(read_table(spark, data_dir, "purchases", PURCHASES.schema))


def _build_year_view(
    purchases: DataFrame, ads: DataFrame, selections: Selections | None = None
) -> tuple[YearView, DataFrame]:
    """Return the reporting year's view and the aggregated purchases filtered by that view."""
    aggregated_purchases = dashboard.aggregate_purchases(purchases, REPORTING_YEAR)
    view = YearView.of_groups(aggregated_purchases, ads, REPORTING_YEAR, selections)
    return view, view.grouped_purchases(aggregated_purchases)


def purchases_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases as typed rows with normalised channels. Logs how many have no readable date."""
    purchases = _read_conformed_purchases(spark, data_dir)
    log.info("%d purchases have no readable date.", count_unreadable_dates(purchases))
    return purchases


def ad_exports_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of all ad files into one typed spend table."""
    return conform_ads(read_table(spark, data_dir, "ad_exports", AD_LINES))


def cac_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition cost by source, platform and country."""
    return economics.cac_by_channel(
        _read_conformed_purchases(spark, data_dir), ad_exports_conform(spark, data_dir)
    )


def affiliate_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition cost by affiliate, campaign, country and platform."""
    return economics.affiliate_cac(
        _read_conformed_purchases(spark, data_dir), ad_exports_conform(spark, data_dir)
    )


def user_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value by user, channel and campaign."""
    return economics.user_ltv(_read_conformed_purchases(spark, data_dir))


def purchase_campaign_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the start date of its attributed campaign."""
    output_columns = ("row_id", "user_id", "purchase_date")
    purchases = _read_conformed_purchases(spark, data_dir).select(
        *output_columns, *economics.CAMPAIGN_KEY
    )
    enriched = economics.attach_campaign_start(
        purchases, ad_exports_conform(spark, data_dir)
    )
    return enriched.drop(*economics.CAMPAIGN_KEY)


def marketing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting year's KPIs, overall and for the focus markets."""
    selections = {"all": Selection(), "focus": FOCUS_SELECTION}
    view, purchases = _build_year_view(
        _read_conformed_purchases(spark, data_dir),
        ad_exports_conform(spark, data_dir),
        selections,
    )
    return dashboard.marketing_kpis(view.cac, view.users, purchases, selections)


def unit_economics_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting year's CAC, LTV and profit per source, per platform and per country."""
    view, purchases = _build_year_view(
        _read_conformed_purchases(spark, data_dir), ad_exports_conform(spark, data_dir)
    )
    return dashboard.unit_economics(view.cac, purchases)


def cost_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reporting year's cost and revenue by day, week, month and quarter."""
    purchases = _read_conformed_purchases(spark, data_dir)
    ads = dashboard.daily_spend(ad_exports_conform(spark, data_dir))
    view, _ = _build_year_view(purchases, ads)
    return dashboard.cost_revenue_trend(view.ads(ads), view.purchases(purchases))


def channel_value_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available filter values and whether each appears in ads, purchases or both."""
    return dashboard.get_filter_options(
        _read_conformed_purchases(spark, data_dir), ad_exports_conform(spark, data_dir)
    )


def monthly_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and revenue per buyer by month and source, with totals."""
    return dashboard.monthly_buyers(_read_conformed_purchases(spark, data_dir))
