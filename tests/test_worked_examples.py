"""Tests that check analyses of small synthetic datasets against hand-calculated results."""

import logging
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.types import StructType
from pytest import approx

from tallyworks.operators.histograms import histogram, histogram_on_edges
from tallyworks.plans.experiments import campaigns, revenue
from tallyworks.plans.experiments import queries as experiments
from tallyworks.plans.leads.scoring import DEALS, score_funnel
from tallyworks.plans.marketing import economics
from tallyworks.plans.marketing import queries as marketing
from tallyworks.plans.marketing.purchases import PURCHASES
from tallyworks.plans.power import queries as power
from tallyworks.plans.power.backtest import with_residuals
from tallyworks.plans.power.load import LOAD_HOURS
from tallyworks.plans.rentals import demand
from tallyworks.plans.steps import panel
from tallyworks.plans.subscriptions import billing, cohorts
from tallyworks.plans.subscriptions import queries as subscriptions
from tallyworks.plans.subscriptions.invoices import INVOICES, MONEY_COLUMNS
from tallyworks.plans.weather.star import compute_monthly_distribution
from tests.support import rows

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
NEW_YEAR = datetime(2025, 1, 1)


@pytest.fixture
def columns(table):
    """Provide a DataFrame builder taking column lists. Scalars repeat; omitted columns are null."""

    def build(schema: str, **data):
        num_rows = max(
            len(values) for values in data.values() if isinstance(values, list)
        )
        column_values = [data.get(name) for name in StructType.fromDDL(schema).names]
        return table(
            [
                *zip(
                    *[
                        v if isinstance(v, list) else [v] * num_rows
                        for v in column_values
                    ]
                )
            ],
            schema,
        )

    return build


@pytest.fixture
def stored(tmp_path, caplog):
    """Provide a helper that writes Parquet tables to a temp directory, and capture query logs."""
    caplog.set_level(logging.INFO, "tallyworks")

    def write_table(name: str, df) -> str:
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_table


CHANNEL_SCHEMA = "ad_source string, platform string, country string, campaign string, campaign_id string"
PURCHASE_SCHEMA = f"row_id long, user_id string, purchase_date timestamp_ntz, affiliate_id string, {CHANNEL_SCHEMA}"
ADS_SCHEMA = f"""affiliate_name string, affiliate_id string, spend_usd double,
    campaign_start_date timestamp_ntz, {CHANNEL_SCHEMA}"""
IOS_US = {"platform": "ios", "country": "US"}


def test_affiliate_cac_attributes_customers_to_each_campaign_of_first_affiliate(
    columns,
):
    purchases = columns(
        PURCHASE_SCHEMA,
        row_id=[1, 2, 3, 4],
        user_id=["ann", "ann", "bob", "cy"],
        purchase_date=NEW_YEAR,
        affiliate_id=["a1", "a2", "a1", "a1"],
        ad_source=["affiliate"] * 3 + ["google"],
        **IOS_US,
    )
    ads = columns(
        ADS_SCHEMA,
        affiliate_name="shop",
        affiliate_id=["a1", "a1", "a1", "a2"],
        ad_source="affiliate",
        campaign=["x", "x", "y", "x"],
        spend_usd=[1.0, 0.25, 7.0, 3.0],
        **IOS_US,
    )
    actual = economics.affiliate_cac(purchases, ads)
    assert rows(actual, "affiliate_id", "campaign", "new_customers", "cac_usd") == [
        ("a1", "x", 2, 0.62),
        ("a1", "y", 2, 3.5),
        ("a2", "x", 0, None),
    ]


def test_campaign_start_uses_earliest_date_or_falls_back_to_purchase_date(columns):
    channel = {"ad_source": "google", "campaign_id": "1", **IOS_US}
    early = datetime(2024, 5, 1)
    late = datetime(2024, 6, 1)
    purchases = columns(
        PURCHASE_SCHEMA, campaign=["x", "y", None], purchase_date=NEW_YEAR, **channel
    )
    start_dates = [late, early, None, early]
    ads = columns(
        ADS_SCHEMA,
        campaign=["x", "x", "y", None],
        campaign_start_date=start_dates,
        **channel,
    )
    actual = economics.attach_campaign_start(purchases, ads)
    assert rows(actual, "campaign", "campaign_start_date", "from_campaign") == [
        (None, NEW_YEAR, False),
        ("x", early, True),
        ("y", NEW_YEAR, False),
    ]


def test_plan_switchers_are_identified_and_logged(spark, columns, stored, caplog):
    durations = [
        "Monthly",
        "Annual",
        "Annual",
        "Monthly",
        "Monthly",
        "Annual",
        "Monthly",
        "Monthly",
    ]
    invoices = columns(
        INVOICES.schema,
        invoice_id=[*"12345678"],
        user_id=[*"aabbccdd"],
        plan_id=durations,
        plan_duration=durations,
        **dict.fromkeys(MONEY_COLUMNS, "$1,00"),
        transaction_date=[JANUARY, MARCH, JANUARY, MARCH, MARCH, MARCH, JANUARY, MARCH],
    )
    actual = subscriptions.plan_switchers(spark, stored("invoices", invoices))
    assert rows(actual, "user_id", "invoice_count", "direction") == [
        ("a", 2, "from monthly to annual"),
        ("b", 2, "from annual to monthly"),
        ("c", 2, None),
    ]
    assert caplog.text.count("users=1,") == 3


def test_waived_fees_are_valued_at_median_charged_fee(columns):
    invoices = columns(
        "plan_duration string, fees_charged double",
        plan_duration=["Monthly"] * 6 + ["Annual"],
        fees_charged=[0.0, 0.0, 1.0, 2.0, 4.0, 90.0, 0.0],
    )
    assert rows(billing.missed_fee_revenue(invoices)) == [
        ("Annual", 1, None, None, 6),
        ("Monthly", 2, 3, 6, 6),
    ]


def test_age_curves_weight_cohorts_equally(columns):
    payments = columns(
        "user_id string, transaction_date date, amount_paid double",
        user_id=[*"abacc"],
        transaction_date=[JANUARY, JANUARY, FEBRUARY, FEBRUARY, MARCH],
        amount_paid=[10.0, 20.0, 10.0, 5.0, 5.0],
    )
    assert rows(cohorts.compute_age_curves(cohorts.build_cohort_table(payments))) == [
        (0, 2, 1, 10, 0.875, 12.5),
        (1, 2, 0.75, 15, 0.875, 12.5),
    ]


def test_change_bands_include_signed_lower_bound(columns):
    changes = columns("diff_pct double", diff_pct=[0.0, -10.0, 10.0, -100.0, 200.0])
    assert rows(
        panel.count_users_by_change_band(changes), "band", "growth_users", "decline_pct"
    ) == [
        ("0% - 10%", 1, 20),
        ("10% - 20%", 1, 0),
        ("200% +", 1, 0),
        ("90% - 100%", 0, 20),
    ]


def test_lead_funnel_per_score_and_segment(table):
    deals = [
        (-1, False, False),
        (1, True, False),
        (2, True, True),
        (2, False, False),
        (None, True, True),
    ]
    assert rows(score_funnel(table(deals, DEALS.schema))) == [
        ("high", None, 3, 2, 1, 75, 100, 100, approx(1 / 3)),
        ("high", 1, 1, 1, 0, 25, 50, 0, 0),
        ("high", 2, 2, 1, 1, 50, 50, 100, 0.5),
        ("low", None, 1, 0, 0, 25, 0, 0, 0),
        ("low", -1, 1, 0, 0, 25, 0, 0, 0),
    ]


def test_campaign_column_profile_box_stats_and_engagement_labels(
    spark, columns, stored
):
    daily_reports = columns(
        campaigns.DAILY_REPORT_SCHEMA,
        experiment_id=1,
        arm="A",
        day_text=[*"123456"],
        spend=[0, 2, 3, 4, 41, None],
        engaged_rate=["10%", "9%", "<1%", " 5%", "9%", None],
    )
    profile = experiments.campaign_column_profile(
        spark, stored("experiment_days", daily_reports)
    )
    spend_profile = profile.filter("column_name = 'spend'")
    assert rows(
        spend_profile, "missing_count", "zero_count", "min_value", "max_value"
    ) == [(1, 1, "0", "41")]
    duplicated = daily_reports.union(daily_reports)
    assert rows(campaigns.funnel_box_stats(duplicated)) == [
        (1, "A", "spend", 5, 10, 2, 3, 4, 0, 4, 1)
    ]
    assert rows(
        campaigns.count_engagement_labels(duplicated),
        "label_order",
        "label",
        "day_count",
    ) == [(1, "9%", 2), (2, "10%", 1), (3, " 5%", 1), (4, "<1%", 1)]


def test_cleaned_revenue_histograms_exclude_cross_arm_visitor_and_outlier_order(
    columns,
):
    orders = columns(
        revenue.ORDER_SCHEMA,
        transaction_id=[1, 2, 3, 4, 5],
        experiment_id=1,
        order_date=JANUARY,
        visitor_id=[1, 2, 3, 4, 4],
        arm=[*"AAAAB"],
        revenue=[10.0, 20.0, 110.0, 15.0, 15.0],
    )
    assert rows(
        revenue.revenue_histograms(orders, bins=2).drop("experiment_id", "bin")
    ) == [
        ("A", "after", 10, 15, 1),
        ("A", "after", 15, 20, 1),
        ("A", "before", 10, 60, 3),
        ("A", "before", 60, 110, 1),
        ("B", "before", 15, 15, 1),
    ]


def test_rider_histograms_and_yearly_box_stats(columns):
    daily_rentals = columns(
        demand.RENTAL_DAYS.schema,
        scheme_id=1,
        rental_date=[JANUARY, FEBRUARY, MARCH],
        yr=[1, 1, None],
        casual=[0, 1, 9],
        registered=[5, 5, None],
        cnt=[0, 8, 9],
    )
    assert rows(
        demand.compute_rider_histograms(daily_rentals, bins=3).drop("scheme_id", "bin")
    ) == [
        ("casual", 0, 3, 2, 1),
        ("casual", 3, 6, 0, 0),
        ("casual", 6, 9, 1, 9),
        ("registered", 5, 5, 2, 10),
    ]
    assert rows(demand.compute_yearly_box_stats(daily_rentals)) == [
        (1, 1, 2, 2, 4, 6, 0, 8, 0)
    ]


def test_histograms_handle_explicit_edges_and_longs_exceeding_double_precision(columns):
    values = columns("x double", x=[-1.0, 0.0, 1.0, 4.0, 5.0, 6.0, None, float("nan")])
    assert rows(histogram_on_edges(values, "x", [0, 1, 5])) == [
        (0, 0, 1, 1, 1 / 4, 1, 1),
        (1, 1, 5, 3, 3 / 16, 1, 1),
    ]
    with pytest.raises(ValueError, match="do not rise"):
        histogram_on_edges(values, "x", [1, 1])
    longs = columns("x long", x=[0, 2**61 - 1, 2**61, 2**62])
    assert rows(histogram(longs, "x", 2), "count") == [(2,), (2,)]


def test_profiles_rows_with_null_platform(columns):
    daily_steps = columns(
        "platform string, steps long",
        platform=[None] * 3 + [""],
        steps=[0, 10, None, 7],
    )
    summary = (3, 75, 2, 5, approx(50**0.5), 0, 2.5, 5, 7.5, 10)
    assert rows(panel.profile_missing_platform_rows(daily_steps, bins=2)) == [
        (0, 0, 5, 1, *summary),
        (1, 5, 10, 1, *summary),
    ]


def test_monthly_temperature_distribution(columns):
    facts = columns(
        "city_id long, observed_at timestamp_ntz, temperature_c double",
        city_id=1,
        observed_at=[NEW_YEAR + timedelta(days=day) for day in (0, 30, 31)],
        temperature_c=[-4.0, 0.0, 3.0],
    )
    assert rows(compute_monthly_distribution(facts)) == [
        (1, JANUARY, 2, -3, -2, -1, -4, 0, 0),
        (1, FEBRUARY, 1, 3, 3, 3, 3, 3, 0),
    ]


def test_residuals_are_positive_for_underpredictions(columns):
    forecasts = columns(
        "zone_id long, model string, reading_time int, actual_mw double, predicted_mw double",
        model=[*"aaab"],
        reading_time=[1, 2, 3, 1],
        actual_mw=10.0,
        predicted_mw=[7.0, 11.0, None, 9.0],
    )
    residual_stats = (1, approx(8**0.5), -1, 3)
    assert [row[5:] for row in rows(with_residuals(forecasts))] == [
        (3, *residual_stats),
        (-1, *residual_stats),
        (None, *residual_stats),
        (1, 1, None, 1, 1),
    ]


def test_unparseable_dates_are_logged(spark, columns, stored, caplog):
    purchases = columns(
        PURCHASES.schema, purchase_date=["2025-01-01", "2025-02-30", "soon"]
    )
    marketing.purchases_conform(spark, stored("purchases", purchases))
    assert "2 purchases have no readable date" in caplog.text


def test_repairs_and_anomalies_are_reported(spark, table, stored, caplog):
    hours = [0, 0, *range(3, 40)]
    readings = [
        (row_id, 1, NEW_YEAR + timedelta(hours=hour), 500.0 if hour == 20 else 1.0)
        for row_id, hour in enumerate(hours)
    ]
    data_dir = stored("load_hours", table(readings, LOAD_HOURS.schema))
    power.load_series_repair(spark, data_dir)
    assert "{'repeated_hours': 1, 'missing_hours': 2}" in caplog.text
    power.load_anomaly_clip(spark, data_dir)
    report = spark.read.csv(
        re.search(r"summarised in (.*)\.", caplog.text)[1], header=True
    )
    assert rows(report, "zone_id", "anomalies") == [("1", "1")]
