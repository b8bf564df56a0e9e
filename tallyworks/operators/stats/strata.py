"""Comparison of stratified and pooled rates to detect Simpson's paradox."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, signum, when

from tallyworks.functions.columns import ColumnOrName, alias_columns, as_column
from tallyworks.functions.numbers import safe_divide, sum_or_zero
from tallyworks.operators.joins import join_lookup, with_group_aggregates
from tallyworks.operators.reshape import union_all
from tallyworks.operators.stats.significance import Arms
from tallyworks.storage import materialize


def stratified_rates(
    df: DataFrame,
    arms: Arms,
    stratum: str,
    successes: ColumnOrName,
    trials: ColumnOrName,
) -> DataFrame:
    """Compute each arm's ``trials`` and ``rate`` per non-null stratum, plus a pooled row.

    The pooled row has a null stratum. ``lead`` is 1 if arm a has the higher rate, -1 if arm b does
    and 0 if the rates are equal. ``reverses_pooled`` flags strata whose lead is opposite to the
    pooled lead, and ``reversed_strata`` counts them.
    """
    count_aggs = {
        f"{name}_{suffix}": sum_or_zero(when(in_arm, as_column(measure)))
        for suffix, in_arm in arms.members().items()
        for name, measure in (("successes", successes), ("trials", trials))
    }
    valid_df = arms.only(df).dropna(subset=stratum)
    strata_df = materialize(valid_df.groupBy(stratum).agg(*alias_columns(count_aggs)))
    pooled_df = strata_df.agg(*[sum_or_zero(name).alias(name) for name in count_aggs])

    rate_a = safe_divide("successes_a", "trials_a")
    rate_b = safe_divide("successes_b", "trials_b")
    diff_sign = signum(rate_a - rate_b).cast("int")
    combined_df = join_lookup(
        union_all([strata_df, pooled_df]),
        pooled_df.select(diff_sign.alias("_pooled_lead")),
        on=[],
    )
    comparison_df = combined_df.select(
        stratum,
        "trials_a",
        "trials_b",
        rate_a.alias("rate_a"),
        rate_b.alias("rate_b"),
        diff_sign.alias("lead"),
        (diff_sign * col("_pooled_lead")).eqNullSafe(-1).alias("reverses_pooled"),
    )
    return with_group_aggregates(
        comparison_df, [], reversed_strata=count_if("reverses_pooled")
    )
