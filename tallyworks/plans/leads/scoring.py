"""Funnel metrics and validation for a lead scoring model.

Each deal has a ``score`` and the flags ``had_meeting`` and ``paid``. Deals are segmented by score
into low (negative), medium (zero) and high (positive). Deals with a null score are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from tallyworks.functions.bands import classify_sign
from tallyworks.functions.numbers import percent, safe_divide, sum_or_zero
from tallyworks.operators.joins import join_lookup
from tallyworks.sources.delimited import CsvExport
from tallyworks.storage import materialize

DEALS = CsvExport("score int, had_meeting boolean, paid boolean")
SEGMENTS = ("low", "medium", "high")
STAGES = ("deals", "meetings", "payments")


def _count_stages_per_score(deals: DataFrame) -> DataFrame:
    counts = (
        deals.filter(isnotnull("score"))
        .groupBy("score")
        .agg(
            count("*").alias("deals"),
            count_if("had_meeting").alias("meetings"),
            count_if("paid").alias("payments"),
        )
    )
    return counts.withColumn("segment", classify_sign("score", SEGMENTS))


def score_funnel(deals: DataFrame) -> DataFrame:
    """Compute funnel stage counts and shares per score, plus segment subtotals (null ``score``)."""
    counts = materialize(_count_stages_per_score(deals))
    rollup_df = counts.groupingSets(
        [["segment", "score"], ["segment"]], "segment", "score"
    ).agg(*[F.sum(stage).alias(stage) for stage in STAGES])
    totals = counts.agg(*[F.sum(stage).alias(f"all_{stage}") for stage in STAGES])
    return join_lookup(rollup_df, totals, on=[]).select(
        *rollup_df.columns,
        *[percent(stage, f"all_{stage}").alias(f"{stage}_pct") for stage in STAGES],
        safe_divide("payments", "deals").alias("conversion"),
    )


def validate_scoring_model(
    deals: DataFrame, min_share_pct: float = 70, min_lift: int = 5
) -> DataFrame:
    """Return a single row of model validation metrics with a ``passed`` flag.

    The medium and high segments together must account for at least ``min_share_pct`` of both
    meetings and payments. The high segment's conversion rate must be at least ``min_lift`` times
    the low segment's, with the medium segment's rate in between.
    """
    segment_totals = _count_stages_per_score(deals).agg(
        *[
            sum_or_zero(when(col("segment") == segment, col(stage))).alias(
                f"{segment}_{stage}"
            )
            for segment in SEGMENTS
            for stage in STAGES
        ]
    )

    def priority_pct(stage: str) -> Column:
        priority_count = col(f"medium_{stage}") + col(f"high_{stage}")
        return percent(priority_count, priority_count + col(f"low_{stage}"))

    def meets_lift(target: str, baseline: str, lift: int = 1) -> Column:
        # Cross-multiply the counts: division could misclassify a rate exactly at the threshold.
        return expr(
            f"""{target}_deals > 0 AND {baseline}_deals > 0
            AND cast({target}_payments AS decimal(18)) * {baseline}_deals
                >= cast({baseline}_payments AS decimal(18)) * {target}_deals * {lift}"""
        )

    allocation_ok = (priority_pct("meetings") >= min_share_pct) & (
        priority_pct("payments") >= min_share_pct
    )
    separation_ok = (
        meets_lift("high", "low", min_lift)
        & meets_lift("high", "medium")
        & meets_lift("medium", "low")
    )
    validation_df = segment_totals.select(
        priority_pct("meetings").alias("meetings_pct"),
        priority_pct("payments").alias("payments_pct"),
        *[
            safe_divide(f"{s}_payments", f"{s}_deals").alias(f"{s}_rate")
            for s in SEGMENTS
        ],
        coalesce(allocation_ok, lit(False)).alias("allocation_ok"),
        separation_ok.alias("separation_ok"),
    )
    return validation_df.withColumn(
        "passed", col("allocation_ok") & col("separation_ok")
    )
