"""Test the URL range join against brute-force rule matching. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyworks.llm import queries, sql
from tallyworks.llm.urls import RULE_SCHEMA, apply_url_rules
from tests.compare import assert_same_table, run_sql
from tests.support import get_physical_plan, rows, settings

PAGES_SCHEMA = "page_id long, url string"


@pytest.mark.parametrize("rules_per_host", [1000, 10])
def test_nested_rules_across_range_partitions_match_reference(
    spark, table, rules_per_host
):
    rng = random.Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é", "\U0001f600"], k=rng.randint(1, 4))
        )
        return host, "/" + "".join(rng.choices("x/y", k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(2000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "review"))[2:],
            )
        )
    pages_df = table(
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
        PAGES_SCHEMA,
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf_overrides):
        rules_df = table(rules, RULE_SCHEMA)
        result_df = apply_url_rules(
            pages_df, rules_df, "review", rules_per_host=rules_per_host
        )
        assert (get_physical_plan(result_df).count("MapInArrow") > 1) == (
            rules_per_host == 10
        )
        assert rows(result_df) == expected


def test_handles_edge_case_urls_and_rules(table):
    pages = [
        (None, "HTTP://WWW.Example.COM/en/A?x=/y#z"),
        (1, None),
        (1, None),
        (2, "example.com/en/"),
        (3, "http://example.com"),
        (4, "http://notexample.com/en/"),
        (5, "x://a.net?u=http://b.net/es/"),
        (6, "ftp://É.org#/a"),
        (7, "http://m.example.com/en/" + "x" * 100_000),
    ]
    rules = [
        *queries.URL_RULES,
        ("ORG", None, "block"),
        (None, "/", "block"),
        ("net", "", None),
    ]
    colliding_df = table(pages, PAGES_SCHEMA).withColumns(
        {"host": lit(1), "rule": lit("own")}
    )
    assert rows(apply_url_rules(colliding_df, table(rules, RULE_SCHEMA))) == [
        (None, "www.example.com", "/en/A", "www.example.com/en/", "allow"),
        (1, "", "", None, "allow"),
        (1, "", "", None, "allow"),
        (2, "", "", None, "allow"),
        (3, "example.com", "", None, "allow"),
        (4, "notexample.com", "/en/", "com/", "allow"),
        (5, "a.net", "", None, "allow"),
        (6, "É.org", "", "org", "block"),
        (7, "m.example.com", "/en/" + "x" * 100_000, "example.com/en/", "block"),
    ]


def test_handles_empty_input(table):
    assert (
        apply_url_rules(
            table([], PAGES_SCHEMA), table(queries.URL_RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
    unmatched_df = apply_url_rules(
        table([(1, "http://a.com/")], PAGES_SCHEMA), table([], RULE_SCHEMA)
    )
    assert rows(unmatched_df) == [(1, "a.com", "/", None, "allow")]


def test_skewed_url_is_distributed_across_partitions(spark, table):
    pages_df = spark.range(4000).select(
        col("id").alias("page_id"), lit("x://a.net/es/").alias("url")
    )
    result_df = apply_url_rules(pages_df, table(queries.URL_RULES, RULE_SCHEMA))
    partition_counts = (
        result_df.groupBy(spark_partition_id(), "verdict").count().collect()
    )
    assert {row.verdict for row in partition_counts} == {"block"}
    assert max(row["count"] for row in partition_counts) < 1600


def test_query_matches_sql_with_one_shuffle(spark, small_dir):
    verdicts_df = queries.url_verdicts(spark, small_dir)
    assert get_physical_plan(verdicts_df).count("Exchange") == 1
    assert_same_table(verdicts_df, run_sql(sql.URL_VERDICTS, small_dir))
