"""Customer acquisition cost (CAC) and lifetime value (LTV) from conformed purchases and ad spend.

Amounts are summed as decimals and rounded half to even, so results do not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count, isnotnull, lit

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.dates import format_date
from tallyworks.functions.numbers import exact_sum, round_product, round_ratio
from tallyworks.operators.cleaning import first_non_null, with_pushdown_barrier
from tallyworks.operators.joins import join_lookup, outer_join_fill_zero
from tallyworks.plans.marketing.channels import AFFILIATE, CHANNEL

CAC_SCHEMA = """ad_source string, platform string, country string, new_customers bigint,
    total_spend_usd double, cac_usd double, first_purchase_date string, last_purchase_date string"""

LTV_KEY = ("user_id", "ad_source", "campaign", "campaign_id", "platform", "country")
CAMPAIGN_KEY = ("ad_source", "campaign_id", "campaign", "country", "platform")

# Expected additional revenue per repeat purchase, as a fraction of the customer's revenue to date.
REPEAT_UPLIFT = 0.5


def _count_new_customers(purchases: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count each customer once, grouped by their first non-null value of each dimension."""
    projected = purchases.select("user_id", "purchase_date", "row_id", *dimensions)
    customers = (
        with_pushdown_barrier(projected)
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.min("purchase_date").alias("since"),
            *[
                first_non_null(name, ["purchase_date", "row_id"]).alias(name)
                for name in dimensions
            ],
        )
    )
    return (
        customers.dropna(subset=list(dimensions))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("new_customers"),
            format_date(F.min("since")).alias("first_purchase_date"),
            format_date(F.max("since")).alias("last_purchase_date"),
        )
    )


def _aggregate_spend(ads: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    valid_ads = with_pushdown_barrier(ads.select(*dimensions, "spend_usd")).dropna(
        subset=list(dimensions)
    )
    return valid_ads.groupBy(*dimensions).agg(exact_sum("spend_usd").alias("spend"))


def _cost_columns() -> list[Column]:
    return [
        col("new_customers"),
        bround("spend", 2).alias("total_spend_usd"),
        round_ratio("spend", "new_customers", 2).alias("cac_usd"),
    ]


def cac_by_channel(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """Compute spend, new customers and CAC by source, platform and country.

    Customers are attributed to the channel of their first purchase, with nulls backfilled from
    later purchases. The date columns hold the earliest and latest first purchase in each channel.
    """
    channels = outer_join_fill_zero(
        _count_new_customers(purchases, CHANNEL),
        _aggregate_spend(ads, CHANNEL),
        CHANNEL,
        ["new_customers", "spend"],
    )
    return channels.select(
        *CHANNEL, *_cost_columns(), "first_purchase_date", "last_purchase_date"
    )


def affiliate_cac(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """Compute spend and CAC by affiliate, campaign, country and platform.

    The join key excludes the campaign, so ``new_customers`` is repeated across an affiliate's
    campaigns and must not be summed.
    """
    is_affiliate = col("ad_source") == AFFILIATE
    join_keys = ("affiliate_id", "country", "platform")
    group_keys = ("affiliate_name", "affiliate_id", "campaign", "country", "platform")
    customers = _count_new_customers(purchases.filter(is_affiliate), join_keys)
    spend = _aggregate_spend(ads, ("ad_source", *group_keys)).filter(is_affiliate)
    joined = join_lookup(spend, customers, join_keys, "left").fillna(
        0, ["new_customers"]
    )
    return joined.select(*group_keys, *_cost_columns())


def attach_campaign_start(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """Add the earliest start date of each purchase's campaign, falling back to the purchase date.

    The join uses the ``CAMPAIGN_KEY`` columns present in both tables.
    """
    join_keys = [
        name
        for name in CAMPAIGN_KEY
        if name in purchases.columns and name in ads.columns
    ]
    valid_ads = with_pushdown_barrier(
        ads.select(*join_keys, "campaign_start_date")
    ).dropna()
    campaign_starts = valid_ads.groupBy(*join_keys).agg(
        F.min("campaign_start_date").alias("_start")
    )
    return join_lookup(
        with_pushdown_barrier(purchases), campaign_starts, join_keys, "left"
    ).select(
        *purchases.columns,
        coalesce("_start", "purchase_date").alias("campaign_start_date"),
        isnotnull("_start").alias("from_campaign"),
    )


def user_ltv(
    purchases: DataFrame,
    repeat_uplift: float = REPEAT_UPLIFT,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Compute revenue and LTV by user, channel and, if present in the export, campaign.

    LTV is the revenue plus a ``repeat_uplift`` fraction of it for each purchase after the first.

    ``order_by`` may reference the grouping keys and the two date columns. Sorting evaluates its
    input twice (first to sample range partition bounds), so rounding and formatting run afterwards.
    """
    group_keys = [name for name in LTV_KEY if name in purchases.columns]
    projected = with_pushdown_barrier(
        purchases.select(*group_keys, "purchase_amount", "purchase_date")
    )
    day = col("purchase_date").cast("date")
    totals = (
        projected.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            exact_sum("purchase_amount").alias("total_revenue"),
            count("*").alias("purchase_count"),
            F.min(day).alias("first_purchase_date"),
            F.max(day).alias("last_purchase_date"),
        )
    )
    ordered = totals.orderBy(*order_by) if order_by else totals
    customers = ordered.withColumns(
        {
            "total_revenue": bround("total_revenue", 2),
            "first_purchase_date": format_date("first_purchase_date"),
            "last_purchase_date": format_date("last_purchase_date"),
        }
    )
    uplift = 1 + lit(repeat_uplift).cast("decimal(12,8)") * (col("purchase_count") - 1)
    return customers.withColumn("ltv_usd", round_product("total_revenue", uplift))
