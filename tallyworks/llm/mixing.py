"""Sample a corpus to a target mix of source, language and topic by iterative proportional fitting.

Spark sums the tokens for each combination of values. Those sums are raked until every marginal
matches its target, which gives the sampling probability for the documents in each combination.
"""

import logging
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyworks.errors import InputError
from tallyworks.llm.expressions import deterministic_uniform
from tallyworks.operators.joins import join_lookup

log = logging.getLogger(__name__)

MAX_CELLS = 1_000_000
MAX_RAKING_ITERATIONS = 1000
# Raking has converged when no marginal's error exceeds this fraction of the token budget.
TOLERANCE = 1e-6
# Weights are clipped to within this factor of 1, so they stay bounded even if targets conflict.
MAX_WEIGHT = 1e30


@dataclass(frozen=True)
class Marginal:
    """Target token shares for the values of ``column``, treating null as a regular value.

    Shares are proportional to ``weights``, and unlisted values get zero. Without weights they are
    proportional to the current shares raised to ``exponent``: 1 preserves them, 0 makes them equal.
    """

    column: str
    weights: Mapping[Hashable, float] | None = None
    exponent: float = 1.0

    def targets(
        self, values: Sequence[Hashable], available: np.ndarray, budget: float
    ) -> np.ndarray:
        """Return target tokens per value, capped at ``available`` with shortfalls redistributed."""
        if self.weights is None:
            weights = np.power(
                available, self.exponent, where=available > 0, out=0 * available
            )
        else:
            weights = np.array([self.weights.get(value, 0) for value in values], float)
        targets = np.zeros(len(values))
        is_active = weights > 0
        while is_active.any():
            remaining = budget - targets[~is_active].sum()
            targets[is_active] = (
                remaining * weights[is_active] / weights[is_active].sum()
            )
            is_capped = is_active & (targets > available)
            if not is_capped.any():
                break
            targets[is_capped], is_active = available[is_capped], is_active & ~is_capped
        return targets


# Downweight large sources, languages and topics, with the strongest rebalancing for sources.
BALANCED_MIX = (
    Marginal("topic", exponent=0.9),
    Marginal("lang", exponent=0.7),
    Marginal("source", exponent=0.5),
)
TOKEN_SHARE = 0.6


def build_sampling_plan(
    docs: DataFrame, marginals: Sequence[Marginal], token_share: float, tokens: str
) -> DataFrame:
    """Compute a sampling ``probability`` per combination of marginal columns, over all ``docs``.

    In expectation the plan keeps ``token_share`` of the tokens, or all that the weights allow, and
    matches the marginals. If they conflict, the last takes precedence and a warning is logged.
    """
    columns = [marginal.column for marginal in marginals]
    token_sum = F.sum(greatest(col(tokens).cast("double"), lit(0.0)))
    cells = docs.groupBy(*columns).agg(token_sum).limit(MAX_CELLS + 1).toArrow()
    if len(cells) > MAX_CELLS:
        raise InputError(
            f"{columns} have over {MAX_CELLS} combinations; group their rare values."
        )
    cells = cells.sort_by([(column, "ascending") for column in columns])
    probability = _rake(
        cells, cells.column(len(columns)).to_numpy(), marginals, token_share
    )
    plan = cells.select(columns).append_column("probability", pa.array(probability))
    return docs.sparkSession.createDataFrame(plan)


def sample_to_target_mix(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float,
    seed: int = 0,
    key: str = "doc_id",
    tokens: str = "n_tokens",
) -> DataFrame:
    """Add each row's calibrated ``probability`` and a ``sampled`` flag for inclusion in the mix.

    Sampling is without replacement. The draw is a hash of ``seed`` and ``key``, so reruns and task
    retries select the same rows, and rows with the same key, including null, get the same draw.
    Null or negative ``tokens`` count as 0, and a combination without tokens has probability 0.
    Empty input gives empty output. Existing columns pass through, unless an output column of the
    same name replaces them. ``docs`` is scanned twice, and no source is collected on a single node.
    """
    plan_df = build_sampling_plan(docs, marginals, token_share, tokens)
    joined_df = join_lookup(
        docs.drop("probability"), plan_df, [marginal.column for marginal in marginals]
    )
    draw = deterministic_uniform(seed, lit("mix"), key)
    return joined_df.withColumn("sampled", draw < col("probability"))


def _rake(
    cells: pa.Table,
    tokens: np.ndarray,
    marginals: Sequence[Marginal],
    token_share: float,
) -> np.ndarray:
    """Scale the weights to each marginal in turn. A weight above 1 samples its entire cell."""
    encoded = [
        cells[marginal.column]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        for marginal in marginals
    ]
    axes = [
        (column.dictionary.to_pylist(), column.indices.to_numpy()) for column in encoded
    ]
    budget = token_share * tokens.sum()
    for marginal, (values, codes) in zip(marginals, axes):
        if marginal.weights is not None:
            has_weight = np.array(
                [marginal.weights.get(value, 0) > 0 for value in values]
            )
            tokens = tokens * has_weight[codes]
    if not budget * tokens.sum() > 0:
        return np.zeros(len(cells))
    constraints = [
        (codes, marginal.targets(values, np.bincount(codes, tokens), budget))
        for marginal, (values, codes) in zip(marginals, axes)
    ]
    weights = np.where(tokens > 0, token_share, 0.0)

    def sum_expected_tokens(codes: np.ndarray) -> np.ndarray:
        return np.bincount(codes, tokens * np.minimum(weights, 1))

    for _ in range(MAX_RAKING_ITERATIONS):
        for codes, targets in constraints:
            factors = targets / np.maximum(sum_expected_tokens(codes), 1 / MAX_WEIGHT)
            weights = np.clip(weights * factors[codes], 1 / MAX_WEIGHT, MAX_WEIGHT) * (
                tokens > 0
            )
        max_error = (
            max(
                np.abs(sum_expected_tokens(codes) - targets).max()
                for codes, targets in constraints
            )
            / budget
        )
        if max_error <= TOLERANCE:
            break
    else:
        log.warning(
            "The marginals cannot all be met; one is off by %.2g of the budget.",
            max_error,
        )
    return np.minimum(weights, 1)
