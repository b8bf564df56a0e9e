"""Test jobs end to end on small synthetic exports with hand-calculated expected results."""

import json
import logging
from datetime import date, datetime, timedelta

import pyarrow.feather
import pyarrow.parquet as pq
import pytest
from pytest import approx

from tallyworks import cli
from tallyworks.errors import DataQualityError, InputError
from tallyworks.plans.churn import jobs as churn
from tallyworks.plans.claims import jobs as claims
from tallyworks.plans.experiments import jobs as experiments
from tallyworks.plans.leads import jobs as leads
from tallyworks.plans.marketing import jobs as marketing
from tallyworks.plans.marketing.ads import read_ad_folder
from tallyworks.plans.orderbook import jobs as orderbook
from tallyworks.plans.orderbook.sql import BOOK_FAULT_SUMMARY
from tallyworks.plans.power import jobs as power
from tallyworks.plans.steps import jobs as steps
from tallyworks.plans.subscriptions import jobs as subscriptions
from tallyworks.plans.subscriptions.invoices import MONEY_COLUMNS
from tallyworks.plans.warehouse import jobs as warehouse
from tallyworks.plans.warehouse.flights import AIRPORTS_SCHEMA, RAW_FLIGHTS_SCHEMA
from tallyworks.plans.weather import jobs as weather
from tests.compare import assert_same_table, run_sql
from tests.support import rows, write_text


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def export(tmp_path):
    return lambda text, name="export.csv": write_text(tmp_path / name, text)


def test_ad_files_are_parsed_with_per_file_headers(spark, export, tmp_path):
    export(
        "Date Day,Campaign Start Date,Cost,Spend,Geo,Campaign Name\n"
        '2025-01-01,2025-02-02,1,2,us,"A, ""B"""\n',
        "ads/Google_Ads_2025.csv",
    )
    export(
        "channel,os,date_day,ad_spend,conversions\nTikTok_Ads,,2025-01-03,free\n",
        "ads/mixed.csv",
    )
    export(
        "Affiliate ID,ad_source,geo,date_day\n AF1 ,google,de,2025-01-01\n",
        "ads/partners.csv",
    )
    export("no,spend,here\n1,2,3\n", "ads/Purchases.csv")
    assert rows(read_ad_folder(spark, str(tmp_path / "ads"))) == [
        ("affiliate", None, None, None, None, None, None, "AF1", 0, 0),
        (
            "google",
            "unknown",
            "US",
            'a, "b"',
            "unknown",
            datetime(2025, 2, 2),
            "",
            "",
            1,
            0,
        ),
        (
            "tiktok",
            None,
            "UNKNOWN",
            "unknown",
            "unknown",
            datetime(2025, 1, 3),
            "",
            "",
            0,
            0,
        ),
    ]


def test_invalid_ad_folder_raises_input_error(spark, export, tmp_path):
    export("cost\n1\n", "ads/purchases.csv")
    with pytest.raises(InputError, match="no ad file"):
        read_ad_folder(spark, str(tmp_path / "ads"))
    for csv_text in ("clicks\n1\n", "clicks\n"):
        export(csv_text, "ads/radio.csv")
        with pytest.raises(InputError, match="radio.csv has no spend"):
            read_ad_folder(spark, str(tmp_path / "ads"))


def test_multiline_quoted_field_preserves_spend(spark, export, tmp_path):
    export(
        'geo,campaign,cost\nUS,"two\nlines",5\nDE,plain,7,surplus\n', "ads/google.csv"
    )
    ads_df = read_ad_folder(spark, str(tmp_path / "ads"))
    assert rows(ads_df, "country", "campaign", "spend_usd") == [
        ("DE", "plain", 7),
        ("US", "two\nlines", 5),
    ]


def test_input_files_are_ordered_by_name_not_size(spark, export, tmp_path, output):
    export("Datetime,Load MW\n2025-01-01 00:00:00,10\n", "load/part-0.csv")
    export("Datetime,Load MW\n" + "2025-01-01 00:00:00,99\n" * 50, "load/part-1.csv")
    assert rows(
        power.clean_load(spark, str(tmp_path / "load"), output).table, "load_mw"
    ) == [(10,)]

    header = "user_id,purchase_date,platform,ad_source,purchase_amount,country\n"
    export(f"{header}ann,2025-01-01,ios,google,1,US\n", "bought/part-0.csv")
    export(header + "ann,2025-01-01,ios,google,1,DE\n" * 50, "bought/part-1.csv")
    export("cost\n", "ads/google.csv")
    report = marketing.cac_report(
        spark, str(tmp_path / "bought"), str(tmp_path / "ads"), output
    )
    assert rows(report.table, "country", "new_customers") == [("US", 1)]


def test_unparseable_dates_are_counted_when_report_is_empty(spark, export, output):
    purchases_path = export(
        "user_id,purchase_date,platform,ad_source,purchase_amount,country\n,soon,,,,\n"
    )
    metrics = marketing.ltv_report(spark, purchases_path, output).figures
    assert metrics == {"unreadable_dates": 1, "rows_written": 0}


def test_dashboard_is_built_from_cac_and_ltv_reports(spark, export, tmp_path, output):
    purchases_path = export("""
        UserID,PurchaseDate,Platform,AdSource,PurchaseAmount,Country
        ann,pending,android,tiktok,30,DE
        ann,2025-01-01,iOS,GoogleAds,10,
        ann,2025-01-01,android,tiktok,20,us
        bob,2025-02-01,ios,google,10,US
        bob,2025-03-01,ios,google,20,US
        bob,2025-04-01,ios,google,30,US
    """)
    export("os,geo,cost\nios,US,2.25\nios,FR,5\n", "ads/google_ads.csv")
    ads_path = str(tmp_path / "ads")
    with pytest.raises(InputError, match="cac does not exist"):
        marketing.dashboard_kpis(spark, output, purchases_path, output, 2025)

    cac = marketing.cac_report(spark, purchases_path, ads_path, output)
    assert cac.figures == {"unreadable_dates": 1, "rows_written": 2}
    assert rows(cac.table) == [
        ("google", "ios", "FR", 0, 5, None, None, None),
        ("google", "ios", "US", 2, 2.25, 1.12, "2025-01-01", "2025-02-01"),
    ]
    ltv = marketing.ltv_report(spark, purchases_path, output).table
    assert rows(ltv, "user_id", "total_revenue", "ltv_usd") == [
        ("ann", 20, 20),
        ("ann", 30, 30),
        ("bob", 60, 120),
    ]

    kpis = marketing.dashboard_kpis(
        spark, output, purchases_path, output, 2025, countries=["FR"]
    ).table
    assert rows(kpis, "selection", "spend", "revenue", "ltv") == [
        ("all", 2.25, 80, 40),
        ("focus", 0, 0, None),
    ]
    # Spend with no acquired customers has no date, so it is only included without a year filter.
    all_time = marketing.dashboard_kpis(
        spark, output, purchases_path, output, countries=["FR"]
    ).table
    assert rows(all_time, "selection", "spend", "revenue") == [
        ("all", 7.25, 110),
        ("focus", 5, 0),
    ]
    charts = marketing.dashboard_charts(
        spark, output, purchases_path, ads_path, output, 2025, platforms=["ios"]
    )
    assert rows(charts.table, "member", "profit") == [
        ("US", 57.75),
        ("google", 57.75),
        ("ios", 57.75),
    ]
    with pytest.raises(InputError, match="no row for 1999"):
        marketing.dashboard_kpis(spark, output, purchases_path, output, 1999)


def test_subscription_reports(spark, export, output):
    invoices_path = export(f"""
        invoice_id;user_id;plan_id;plan_duration;transaction_date;{";".join(MONEY_COLUMNS)}
        1;a;p;Monthly;2025-01-31;$10,00;$0;$1,00;$9,00
        1;a;p;Monthly;2025-01-31;$10,00;$0;$1,00;$9,00
        2;a;p;Monthly;2025-02-01;$10,00;$0;$1,00;$9,05
        3;b;p;Monthly;2025-01-05;$10,00;$0;$1,00;$9,00
        4;b;p;Monthly;2025-04-05;$10,00;$0;$1,00;$9,00
        5;c;y;Annual;2025-04-05;$99,00;$0;-$30,00;$129,00
        ;;;;;;;;
    """)
    revenue = subscriptions.revenue_report(spark, invoices_path, output)
    assert revenue.figures == {
        "repeated": 1,
        "incomplete": 1,
        "negative_fee": 1,
        "rows_written": 3,
    }
    assert rows(revenue.table, "total_revenue", "annual_revenue") == [
        (9, 0),
        (9.05, 0),
        (18, 0),
    ]
    cohorts = subscriptions.cohort_report(spark, invoices_path, output).table
    assert rows(cohorts, "age", "retention", "cumulative_ltv") == [
        (0, 1, 9),
        (1, 0.5, 13.52),
        (3, 0.5, 18.02),
    ]


def test_churn_reports(spark, small_dir, tmp_path, output):
    accounts = (
        pq.read_table(f"{small_dir}/telecom_accounts.parquet")
        .to_pandas()
        .dropna()
        .head(6)
    )
    accounts = accounts.assign(
        tenure=[3, 4, 24, 25, -1, 9], total_charges=["5"] * 5 + [" "], churn="Yes"
    )
    accounts.rename(columns=lambda name: name.title().replace("_", "")).to_csv(
        tmp_path / "a.csv", index=False
    )
    result = churn.cohort_report(spark, str(tmp_path / "a.csv"), output)
    assert rows(result.table, "cohort_order", "churn_pct") == [
        (1, 100),
        (2, 100),
        (4, 100),
        (5, 100),
    ]
    assert result.figures["incomplete"] == 1
    # Every account churned, so all feature importances are zero.
    actual = rows(
        churn.factor_report(spark, str(tmp_path / "a.csv"), output).table, "importance"
    )
    assert actual == [(0,)] * 19


def test_claims_trend_zero_fills_months_for_payers_but_not_categories(
    spark, export, output
):
    result = claims.trend_report(
        spark,
        export("""
        MONTH,SERVICE_CATEGORY,CLAIM_SPECIALTY,PAYER,PAID_AMOUNT
        202501,Ward,,North,10
        202502,Lab,,South,4
        202500,Lab,,South,99
    """),
        output,
    )
    assert result.figures["invalid_months"] == 1
    medians = dict(rows(result.table, "member", "median_paid"))
    assert medians == {"all": 7, "Ward": 10, "Lab": 4, "North": 5, "South": 2}
    actual = rows(
        spark.read.csv(f"{output}/invalid_months", header=True), "claim_month"
    )
    assert actual == [("202500",)]


def test_orderbook_audit_reads_feather_files(spark, rough_dir, tmp_path, output):
    messages = pq.read_table(f"{rough_dir}/book_messages.parquet")
    pyarrow.feather.write_feather(messages[:100], tmp_path / "morning.feather")
    pyarrow.feather.write_feather(messages[100:], tmp_path / "noon.feather")
    result = orderbook.audit_report(spark, str(tmp_path), output)
    assert_same_table(result.table, run_sql(BOOK_FAULT_SUMMARY, rough_dir))
    assert result.figures["stored_as_text"] == ["px_sell_7"]
    assert "trade" in result.figures["most_missing"]


def test_campaign_report_for_single_experiment(spark, export, output):
    def write_arm_csv(name: str, purchases: list) -> str:
        header = (
            "Name;Date;Spend [USD];# of Impressions;# of Website Clicks;# of Purchase\n"
        )
        lines = [
            f"{name};{day}.08.2025;9;100;10;{n}\n" for day, n in enumerate(purchases, 1)
        ]
        return export(header + "".join(lines), name)

    result = experiments.campaign_test_report(
        spark, write_arm_csv("old", [1, 2, ""]), write_arm_csv("new", [4, 5, 6]), output
    )
    by_metric = {row.metric: row for row in result.table.collect()}
    conversion = by_metric["conversion_rate"]
    stats = (conversion.u_statistic, conversion.effect_size, conversion.effect_grade)
    assert stats == (9, -1, "large")
    assert (
        by_metric["cost_per_click"].p_value,
        by_metric["cost_per_click"].significant,
    ) == (None, False)


def test_revenue_experiment_excludes_cross_arm_visitors_and_outlier_order(
    spark, export, output
):
    orders = [(n, n, 10, "A") for n in range(5)] + [
        (n, n, 10, "B") for n in range(5, 45)
    ]
    orders += [(50, 50, 10, "A"), (51, 50, 10, "B"), (52, 52, 9999, "A")]
    lines = "".join(
        f"{order},{visitor},2025-08-01,{revenue},{arm}\n"
        for order, visitor, revenue, arm in orders
    )
    orders_path = export("transactionId,visitorId,date,revenue,group\n" + lines)
    visitors_path = export(
        "date,group,visitors\n2025-08-01,A,100\n2025-08-01,B,100\n2025-08-02,B,100\n",
        "v.csv",
    )
    result = experiments.revenue_test_report(spark, orders_path, visitors_path, output)
    assert rows(result.table, "metric", "value_a", "value_b", "winner") == [
        ("conversion", 0.05, 0.2, "B"),
        ("order_value", 10, 10, None),
        ("revenue_per_visitor", 0.5, 2, None),
    ]
    buyers = spark.read.csv(f"{output}/contamination", header=True)
    assert rows(buyers, "arm", "buyers_before", "buyers_after") == [
        ("A", "7", "6"),
        ("B", "41", "40"),
    ]


def test_step_study_reports_user_counts_after_each_filter(spark, export, output):
    result = steps.impact_study(
        spark,
        export("""
        ,user_id,platform,reg_date,steps_date,steps
        0,walker,ios,2025-01-10,2025-01-09,100.0
        1,walker,ios,2025-01-10,2025-01-10,200.0
        2,walker,ios,2025-01-10,2025-01-11,400.0
        3,walker,ios,2025-01-10,2025-01-12,
        4,left,ios,2025-01-10,2025-01-10,5
        5,newcomer,ios,2025-01-10,2025-01-11,5
        6,idle,ios,2025-01-10,2025-01-09,0
        7,idle,ios,2025-01-10,2025-01-11,5
    """),
        output,
    )
    assert list(result.figures.values()) == [1, 4, 3, 2, 1, 1]
    assert rows(result.table, "users", "mean_before", "mean_after", "z") == [
        (1, 100, 300, -1)
    ]


def test_lead_score_thresholds_are_inclusive(spark, export, output):
    counts_by_score = {-1: (1, 35), 0: (2, 20), 2: (1, 7)}
    lines = [
        f"{score},{n < paid_count},{n < paid_count}\n"
        for score, (paid_count, lead_count) in counts_by_score.items()
        for n in range(lead_count)
    ]
    result = leads.score_review(
        spark, export("score,had_meeting,paid\n,true,true\n" + "".join(lines)), output
    )
    assert rows(result.table, "payments_pct", "separation_ok", "passed") == [
        (75, True, True)
    ]


def test_clean_load_keeps_first_duplicate_in_file_order(spark, export, output):
    load_path = export("""
        Datetime,Load MW
        2025-11-02 03:00:00,30
        2025-11-02 01:00:00,10
        2025-11-02 01:00:00,99
    """)
    result = power.clean_load(spark, load_path, output)
    assert rows(result.table, "load_mw") == [(10,), (20,), (30,)]
    assert result.figures == {
        "repeated_hours": 1,
        "missing_hours": 1,
        "rows_written": 3,
    }


def test_forecast_leaderboard_for_single_series(spark, export, output):
    hours = [n for n in range(900) if n != 7] + [3]
    lines = [
        f"{datetime(2025, 1, 1) + timedelta(hours=n)},{5000 if n == 20 else 100 + n % 24}\n"
        for n in hours
    ]
    result = power.forecast_leaderboard(
        spark,
        export("Datetime,East_MW\n" + "".join(lines)),
        output,
        48,
        boosted_trees=2,
        load_title="East_MW",
    )
    assert result.figures == {
        "repeated_hours": 1,
        "missing_hours": 1,
        "clipped_hours": 1,
        "rows_written": 3,
    }
    assert rows(result.table, "model_rank", "holdout_hours") == [
        (1, 48),
        (2, 48),
        (3, 48),
    ]
    assert all(
        row.mae <= row.rmse + 1e-9 < row.baseline_mae for row in result.table.collect()
    )
    assert spark.read.csv(f"{output}/forecasts", header=True).count() == 3 * 48


def test_flight_marts(spark, table, tmp_path, output):
    noon = "2025-05-01 12:00:00"
    records = [
        (1, 7, 8, "Cancelled", noon, None),
        (1, 7, 8, " Arrived", noon, "2025-05-01 12:15:00"),
        (2, 7, 8, "departed", noon, "2025-05-01 12:45:00"),
        (3, 7, 8, "cancelled", noon, noon),
        (4, 7, 8, "lost", noon, None),
        (5, 7, 9, "arrived", noon, noon),
        (None, 7, 8, "arrived", noon, noon),
    ]
    raw_path = str(tmp_path / "raw")
    airports_path = str(tmp_path / "airports")
    table(
        [(row_id, *record) for row_id, record in enumerate(records)], RAW_FLIGHTS_SCHEMA
    ).write.parquet(raw_path)
    table([(7, "North"), (8, None)], AIRPORTS_SCHEMA).write.parquet(airports_path)
    routes = warehouse.flight_marts(spark, raw_path, airports_path, output).table
    assert rows(routes) == [("7-8", 7, 8, "North", None, 3, 1, 2, 50, 30, 45)]
    actual = rows(
        spark.read.parquet(f"{output}/marts/mart_airport_days"), "flight_date"
    )
    assert actual == [(date(2025, 5, 1),)]
    rejected = spark.read.parquet(f"{output}/staging/stg_rejected_flights")
    assert rows(rejected, "reject_reason") == [
        ("incomplete",),
        ("unknown_airport",),
        ("unknown_status",),
    ]


def test_strict_jobs_write_check_results_before_raising(spark, rough_dir, output):
    source_paths = (
        f"{rough_dir}/experiment_{name}.parquet" for name in ("orders", "days")
    )
    with pytest.raises(DataQualityError):
        warehouse.stage_experiments(spark, *source_paths, output, strict=True)
    assert spark.read.csv(f"{output}/tests", header=True).count() == 10
    with pytest.raises(DataQualityError):
        weather.check_loads(
            spark, f"{rough_dir}/weather_responses.parquet", output, strict=True
        )


def test_cli_runs_jobs_and_queries(spark, small_dir, tmp_path, output, capsys, caplog):
    caplog.set_level(logging.INFO, "tallyworks")
    days = (
        pq.read_table(f"{small_dir}/rental_days.parquet").to_pandas().dropna().head(3)
    )
    days = (
        days.assign(cnt=[25, 8714, None]).drop(columns="scheme_id").iloc[[0, 0, 1, 2]]
    )
    days.rename(columns={"rental_date": "dteday"}).to_csv(
        tmp_path / "days.csv", index=False
    )

    exit_code = cli.main(
        ["fleet-plan", "--rentals", str(tmp_path / "days.csv"), "--output", output]
    )
    assert exit_code == 0
    expected_metrics = {
        "repeated_rows": 1,
        "missing_values": {"cnt": 1},
        "rows_written": 1,
    }
    assert json.loads(capsys.readouterr().out) == expected_metrics
    fleet_df = spark.read.csv(f"{output}/fleet", header=True, inferSchema=True)
    assert rows(fleet_df, "max_bikes", "p95_bikes", "covered_pct") == [
        (727, 691, approx(50))
    ]

    query_args = [
        "query",
        "--data-dir",
        small_dir,
        "--output",
        f"{output}/repaired",
        "--name",
    ]
    assert cli.main([*query_args, "power.load_series_repair"]) == 0
    assert "repeated_hours" in caplog.text
    assert cli.main([*query_args, "power.unheard_of"]) == 1
    assert "no query" in capsys.readouterr().err
