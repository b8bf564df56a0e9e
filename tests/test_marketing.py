"""Test input scans, shuffle sizes and edge cases of the marketing jobs on synthetic data."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, concat, lit, sha2, udf

from tallyworks.errors import InputError
from tallyworks.plans.marketing import dashboard, jobs
from tests.support import get_physical_plan, rows, measure_shuffle_bytes, write_text

HEADERS = {
    "purchases": "user_id,purchase_date,ad_source,platform,country,purchase_amount",
    "cac": "ad_source,platform,country,new_customers,total_spend_usd,cac_usd,"
    "first_purchase_date,last_purchase_date",
    "ltv": "user_id,ad_source,platform,country,first_purchase_date",
}
PURCHASE_SCHEMA = """row_id long, user_id string, purchase_date timestamp_ntz, purchase_amount double,
    campaign_id string, campaign string, ad_source string, platform string, country string"""
CHANNEL = ("google", "ios", "US")
LAST_YEAR = datetime(2024, 12, 31)
MARCH = datetime(2025, 3, 1)
MAY = datetime(2025, 5, 1)


@pytest.fixture
def export(tmp_path):
    """Return a helper that writes a named dataset as CSV with a header and returns its directory."""

    def write_csv(name: str, *lines: str) -> str:
        write_text(
            tmp_path / name / "part-0.csv", "\n".join([HEADERS[name], *lines, ""])
        )
        return str(tmp_path / name)

    return write_csv


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a helper that reports how many CSV rows tasks have read, keyed by directory name."""
    counters = defaultdict(lambda: spark.sparkContext.accumulator(0))
    original_read_csv = type(spark.read).csv

    def read_and_count(reader, path, *args, **options):
        counter = counters[Path(path).name]
        count_row = udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
        return original_read_csv(reader, path, *args, **options).filter(count_row())

    monkeypatch.setattr(type(spark.read), "csv", read_and_count)
    return lambda: {
        name: counter.value for name, counter in counters.items() if counter.value
    }


@pytest.mark.parametrize(("day", "undated"), [("2025-01-01", 1), ("soon", 3)])
def test_ltv_report_scans_only_purchases_and_only_once(
    spark, export, tmp_path, rows_read, day, undated
):
    purchases_path = export(
        "purchases", *[f"ann,{day},google,ios,US,1"] * 2, ",,google,ios,US,1"
    )
    metrics = jobs.ltv_report(spark, purchases_path, str(tmp_path)).figures
    assert metrics == {"unreadable_dates": undated, "rows_written": 1}
    assert rows_read() == {"purchases": 3}


@pytest.mark.parametrize("copies", [0, 2])
def test_unparseable_dates_are_counted_when_user_id_is_null(
    spark, export, tmp_path, copies
):
    purchases_path = export("purchases", *[",soon,google,ios,US,1"] * copies)
    write_text(tmp_path / "ads" / "google.csv", "os,geo,cost\nios,US,5\n")
    cac = jobs.cac_report(spark, purchases_path, str(tmp_path / "ads"), str(tmp_path))
    assert cac.figures == {"unreadable_dates": copies, "rows_written": 1}
    ltv = jobs.ltv_report(spark, purchases_path, str(tmp_path))
    assert ltv.figures == {"unreadable_dates": copies, "rows_written": 0}


def test_ltv_report_is_formatted_after_sorting(spark, export, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "publish", Mock(wraps=jobs.publish))
    jobs.ltv_report(
        spark, export("purchases", "ann,2025-01-01,google,ios,US,1"), str(tmp_path)
    )
    post_shuffle, pre_shuffle = get_physical_plan(jobs.publish.call_args.args[0]).split(
        "Exchange rangepartitioning"
    )
    assert "bround(total_revenue" in post_shuffle
    assert "partial_min(cast(purchase_date" in pre_shuffle


def test_ltv_report_is_sorted_across_part_files(spark, export, tmp_path, any_size):
    purchases_path = export(
        "purchases",
        "cat,0999-01-01,google,ios,US,free",
        "bob,soon,google,ios,AT,-3",
        "bob,2025-02-01,google,ios,DE,0.125",
        *["bob,2025-01-09 23:59:59,google,ios,US,10"] * 2,
        "bob,2025-03-09 02:30:00,google,ios,US,40",
        "bob,2025-01-01,google,ios,,1",
        ",2025-01-01,google,ios,US,1",
        "ann,2025-06-01,google,ios,US,1",
        "ann,,google,ios,US,1",
    )
    jobs.ltv_report(spark, purchases_path, str(tmp_path))
    files = sorted((tmp_path / "ltv").glob("part-*.csv"))
    assert [line for file in files for line in file.read_text().splitlines()[1:]] == [
        "ann,google,ios,US,2.0,2,2025-06-01,2025-06-01,3.0",
        "bob,google,ios,US,60.0,3,2025-01-09,2025-03-09,120.0",
        "bob,google,ios,DE,0.12,1,2025-02-01,2025-02-01,0.12",
        "bob,google,ios,AT,-3.0,1,,,-3.0",
        "cat,google,ios,US,0.0,1,0999-01-01,0999-01-01,0.0",
    ]


def test_dashboard_scans_each_input_once(spark, export, tmp_path, rows_read):
    export("cac", "google,ios,US,2,4,2,2025-01-01,2025-01-02")
    export("ltv", "ann,google,ios,US,2025-01-01", "bob,google,ios,US,2025-01-02")
    purchases_path = export("purchases", *["ann,2025-01-01,google,ios,US,1"] * 3)
    jobs.dashboard_kpis(spark, str(tmp_path), purchases_path, str(tmp_path), 2025)
    assert rows_read() == {"cac": 1, "ltv": 2, "purchases": 3}


def test_dashboard_kpis_handle_nulls_and_duplicates(spark, export, tmp_path, any_size):
    export("cac", "google,ios,US,2,4,2,2025-01-01,2025-01-02")
    export(
        "ltv",
        *["ann,google,ios,US,2025-01-01"] * 2,
        "ann,google,web,DE,2025-02-01",
        '"",google,ios,US,2025-02-01',
        "bob,,,,2025-03-01",
        ",tiktok,ios,FR,2025-03-01",
        "cat,google,ios,NZ,2024-12-31",
        "dan,google,ios,DE,",
    )
    purchases_path = export(
        "purchases",
        "ann,2025-01-01,google,ios,US,1",
        ",2025-01-01,tiktok,web,FR,2",
        "cat,2025-01-01,google,ios,NZ,4",
        "bob,2025-01-01,google,ios,,8",
        "bob,2025-01-01,ltv,ios,US,16",
    )
    report_dir = str(tmp_path)
    for country, expected in {"DE": (1, 0), "FR": (0, 2)}.items():
        kpis = jobs.dashboard_kpis(
            spark, report_dir, purchases_path, report_dir, 2025, [country]
        ).table
        assert rows(kpis, "selection", "users", "revenue") == [
            ("all", 3, 3),
            ("focus", *expected),
        ]


def test_dashboard_requires_row_for_year_in_each_report_and_allows_nulls(
    spark, export, tmp_path
):
    def get_user_counts(cac_year: int, ltv_year: int) -> list[tuple]:
        export("cac", f",,,,,,{cac_year}-01-01,")
        export("ltv", f",,,,{ltv_year}-01-01")
        kpis = jobs.dashboard_kpis(
            spark, str(tmp_path), export("purchases"), str(tmp_path), 2025
        )
        return rows(kpis.table, "selection", "users")

    assert get_user_counts(2025, 2025) == [("all", 0), ("focus", 0)]
    with pytest.raises(InputError, match="cac has no row for 2025"):
        get_user_counts(2024, 2025)
    with pytest.raises(InputError, match="ltv has no row for 2025"):
        get_user_counts(2025, 2024)


@pytest.fixture
def unstored_groups(monkeypatch):
    """Return a helper that aggregates 2025 purchases, skipping materialization to keep the plan."""
    monkeypatch.setattr(dashboard, "materialize", lambda df: df)
    return lambda purchases: dashboard.aggregate_purchases(purchases, 2025)


def test_long_campaign_names_add_little_shuffle_overhead(spark, table, unstored_groups):
    template_df = table(
        [(1, "ann", MARCH, 1.0, "c1", "spring", *CHANNEL)], PURCHASE_SCHEMA
    )
    campaign_id = (col("id") % 200).cast("string")
    purchases = (
        spark.range(20_000, numPartitions=2)
        .crossJoin(template_df)
        .withColumns({"user_id": col("id").cast("string"), "campaign_id": campaign_id})
    )
    long_name = concat(
        *[sha2(concat(campaign_id, lit(suffix)), 512) for suffix in "abc"]
    )
    short_name_bytes, long_name_bytes = (
        measure_shuffle_bytes(unstored_groups(purchases.withColumn("campaign", name)))
        for name in (campaign_id, long_name)
    )
    assert long_name_bytes - short_name_bytes < 0.2 * 20_000 * 384


def test_aggregate_purchases_handles_nulls_and_duplicates(table, any_size):
    purchases = table(
        [
            *[(5, "ann", MARCH, 1.0, "c1", "spring", *CHANNEL)] * 2,
            (6, "ann", LAST_YEAR, 2.0, "c1", "spring", *CHANNEL),
            (1, "ann", None, 4.0, "c1", "spring", *CHANNEL),
            (8, "ann", MAY, 8.0, "c1", "renamed", *CHANNEL),
            (7, "ann", MAY, 16.0, "c1", "renamed", *CHANNEL),
            (None, "ann", MARCH, 32.0, None, "spring", *CHANNEL),
            (9, "ann", MAY, 64.0, None, "spring", *CHANNEL),
            (3, None, None, 128.0, None, None, None, None, None),
        ],
        PURCHASE_SCHEMA,
    )
    columns = ("user_id", "campaign_id", "campaign", "purchase_date", "row_id")
    aggregated_df = dashboard.aggregate_purchases(purchases, 2025)
    assert rows(aggregated_df, *columns, "purchase_amount", "purchase_count") == [
        (None, None, None, None, 3, None, 0),
        ("ann", None, "spring", MARCH, 9, 96, 2),
        ("ann", "c1", "renamed", MAY, 7, 24, 2),
        ("ann", "c1", "spring", LAST_YEAR, 6, 2, 2),
    ]
    assert dashboard.aggregate_purchases(table([], PURCHASE_SCHEMA), 2025).isEmpty()
