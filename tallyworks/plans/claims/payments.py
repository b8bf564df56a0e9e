"""Claim payment aggregations. Claims have no ID, so rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    median,
    percentile_approx,
    when,
)

from tallyworks.functions.numbers import (
    finite_or_null,
    round_half_even,
    round_percent,
    sum_or_zero,
)
from tallyworks.operators.cleaning import drop_null_rows, fill_missing
from tallyworks.operators.histograms import histogram_on_edges
from tallyworks.operators.ordering import top_k
from tallyworks.operators.profiling import summarize_defect_impact
from tallyworks.operators.quantiles import describe
from tallyworks.operators.reshape import labelled_rows, stack_columns, union_all
from tallyworks.sources.delimited import CsvExport
from tallyworks.storage import materialize

CLAIMS = CsvExport(
    "claim_month int, service_category string, claim_specialty string, payer string, "
    "paid_amount double",
    aliases={"month": "claim_month"},
)
DIMENSIONS = ("service_category", "payer")
MEMBER_KEY = ("dimension", "member")
UNKNOWN_SPECIALTY = "Not Found"
# Bin edges in dollars. Bins get wider to cover the long tail of payments.
AMOUNT_EDGES = (0, 50, 100, 250, 500, 1000, 2500, 5000, 10_000, 50_000)


def has_valid_month() -> Column:
    """Return whether ``claim_month`` is a valid ``yyyyMM`` month. The result is never null."""
    month = col("claim_month")
    return (
        month.isNotNull()
        & month.between(100_000, 999_999)
        & (month % 100).between(1, 12)
    )


def clean_claims(raw: DataFrame) -> DataFrame:
    """Filter to claims with a valid month and replace non-finite amounts with null."""
    return raw.filter(has_valid_month()).withColumn(
        "paid_amount", finite_or_null("paid_amount")
    )


def _payments_by_member(claims: DataFrame) -> DataFrame:
    return stack_columns(
        claims.dropna(subset="paid_amount"), DIMENSIONS, ["paid_amount"]
    )


def payment_sign_breakdown(claims: DataFrame) -> DataFrame:
    """Summarize negative, zero and positive payments per category and per payer."""
    paid = col("paid_amount")
    signs = {"negative": paid < 0, "zero": paid == 0, "positive": paid > 0}
    counts = (
        _payments_by_member(claims)
        .groupBy(*MEMBER_KEY)
        .agg(
            *[
                count_if(condition).alias(f"{sign}_claims")
                for sign, condition in signs.items()
            ],
            *[
                sum_or_zero(when(signs[s], paid)).alias(f"{s}_paid")
                for s in ("negative", "positive")
            ],
        )
    )
    total = expr("negative_claims + zero_claims + positive_claims")
    return counts.withColumns(
        {
            f"{sign}_pct": round_percent(f"{sign}_claims", total, 2)
            for sign in ("zero", "negative")
        }
    )


def top_paid(claims: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` payers, categories and specialties, ranked by total paid to the cent."""
    filled = fill_missing(claims, {"claim_specialty": UNKNOWN_SPECIALTY})
    totals = (
        stack_columns(filled, [*DIMENSIONS, "claim_specialty"], ["paid_amount"])
        .groupBy(*MEMBER_KEY)
        .agg(
            sum_or_zero("paid_amount").alias("total_paid"),
            count("*").alias("claim_count"),
        )
    )
    sort_keys = [round_half_even("total_paid", 2).desc(), "member"]
    ranked = top_k(totals, ["dimension"], sort_keys, k, "paid_rank")
    return ranked.select(
        "dimension", "paid_rank", "member", "total_paid", "claim_count"
    )


def amount_summary(claims: DataFrame) -> DataFrame:
    """Compute total, mean, max and exact median and p95 of payments per category and per payer."""
    quantiles = {"median_paid": 0.5, "p95_paid": 0.95}
    return describe(
        _payments_by_member(claims), "paid_amount", MEMBER_KEY, quantiles
    ).selectExpr(
        *MEMBER_KEY,
        "n AS claim_count",
        "total AS total_paid",
        "median_paid",
        "mean AS mean_paid",
        "p95_paid",
        "max_value AS max_paid",
    )


def amount_histogram(
    claims: DataFrame, edges: Sequence[float] = AMOUNT_EDGES
) -> DataFrame:
    """Compute payment counts and densities per service category, binned by ``edges``."""
    with_category = claims.filter(isnotnull("service_category"))
    bins = histogram_on_edges(with_category, "paid_amount", edges, ["service_category"])
    return bins.withColumnRenamed("count", "claim_count")


def approximate_percentiles(
    claims: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate payment percentiles per payer and category using mergeable sketches.

    The relative rank error is at most ``1 / accuracy``.
    """
    group_cols = ["payer", "service_category"]
    quantiles = [pct / 100 for pct in percentiles]
    estimates = (
        drop_null_rows(claims, [*group_cols, "paid_amount"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            percentile_approx("paid_amount", quantiles, accuracy).alias("found"),
        )
    )
    rows = {
        pct: {"claim_count": col("n"), "paid_amount": col("found")[index]}
        for index, pct in enumerate(percentiles)
    }
    return estimates.select(*group_cols, labelled_rows("pct", rows))


def payer_defects(raw: DataFrame) -> DataFrame:
    """Summarize the claims, months and paid amounts affected by data quality defects, per payer.

    The defects are an invalid month, a missing specialty and a zero amount.
    """
    defects = {
        "invalid_month": ~has_valid_month(),
        "no_specialty": has_valid_month() & isnull("claim_specialty"),
        "zero_amount": has_valid_month() & (col("paid_amount") == 0),
    }
    with_payer = raw.filter(isnotnull("payer"))
    impact = summarize_defect_impact(
        with_payer, defects, ["payer"], "claim_month", "paid_amount"
    )
    return impact.withColumnsRenamed(
        {
            "affected_rows": "affected_claims",
            "affected_entities": "affected_months",
            "affected_amount": "affected_paid",
        }
    )


def monthly_trend(claims: DataFrame) -> DataFrame:
    """Compute monthly paid totals and their median: overall, per category and per payer.

    A payer's missing months are filled with 0, because a month without payments is meaningful
    for a payer. Categories only include the months in which they have claims.
    """
    unpivoted = stack_columns(
        claims.withColumn("all", lit("all")),
        ["all", *DIMENSIONS],
        ["claim_month", "paid_amount"],
    )
    totals = materialize(
        unpivoted.groupBy(*MEMBER_KEY, "claim_month").agg(
            F.sum("paid_amount").alias("paid")
        )
    )

    # The number of calendar months bounds both the collected set and each window partition.
    payer_totals = totals.filter(col("dimension") == "payer")
    months = payer_totals.agg(collect_set("claim_month")).scalar()
    payer_months = (
        payer_totals.select(*MEMBER_KEY).distinct().withColumn("months", months)
    )
    grid = union_all(
        [
            totals,
            payer_months.select(*MEMBER_KEY, explode("months").alias("claim_month")),
        ]
    )
    month_start = expr(
        "make_date(claim_month div 100, claim_month % 100, 1) AS month_start"
    )
    filled = grid.groupBy(*MEMBER_KEY, month_start).agg(
        sum_or_zero("paid").alias("total_paid")
    )
    return filled.withColumn(
        "median_paid", median("total_paid").over(Window.partitionBy(*MEMBER_KEY))
    )
