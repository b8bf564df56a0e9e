"""Toxicity scoring with a convolutional classifier and per-language threshold calibration."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    max_by,
    sequence,
    struct,
)

from tallyworks.llm.batches import with_computed_columns
from tallyworks.llm.convnet import ConvNet, ConvNetSettings, train_convnet
from tallyworks.llm.sampling import SampleLimits
from tallyworks.operators.joins import join_lookup

TRAINING_SAMPLE_LIMITS = SampleLimits(rows=10_000, text_bytes=32 << 20)
DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, or just the toxic class prior if either class had no examples."""

    toxic_share: float
    net: ConvNet | None = None

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return (
            self.net.probabilities(texts)
            if self.net
            else np.full(len(texts), self.toxic_share)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE_LIMITS,
    settings: ConvNetSettings = ConvNetSettings(),
    key: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on untruncated texts labelled 0 or 1, sampled within ``limits``.

    The sample is class-balanced where possible, and the bias is then corrected for the true class
    prior. Training texts are deduplicated. Other label values, null keys and null or empty texts
    are ignored. A key with conflicting labels is treated as toxic.
    """
    valid_labels = _get_valid_labels(labels, key, label_col)
    counts = limits.count_labels(valid_labels)
    texts = docs.select(col(key).alias("id"), make_valid_utf8(text_col).alias("text"))
    candidates = join_lookup(texts, limits.shortlist(valid_labels, counts), ["id"])
    examples = limits.collect_texts(candidates, len(counts))
    toxic_prior = counts.get(1, 0) / max(sum(counts.values()), 1)
    if len(examples) < 2:
        return ToxicityModel(toxic_prior)
    net = train_convnet(examples[1], examples[0], settings)
    net.bias += math.log(counts[1] / counts[0]) - math.log(
        len(examples[1]) / len(examples[0])
    )
    return ToxicityModel(toxic_prior, net)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the toxicity probability, using the full text as the only input.

    Null text is scored as an empty string. Long texts are processed in chunks without dropping any
    convolution window. Rows are scored independently, so identical texts get the same score,
    duplicate rows are preserved and empty input yields empty output. Other columns pass through,
    but an existing ``score`` column is overwritten.
    """
    utf8_text = make_valid_utf8(text_col)
    return with_computed_columns(
        docs, utf8_text, "score double", lambda texts: [model.scores(texts)]
    )


def calibrate_thresholds(
    scored_df: DataFrame,
    labels: DataFrame,
    min_examples: int = 20,
    key: str = "doc_id",
    language_col: str = "lang",
    label_col: str = "toxic",
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 over all labelled rows of each language.

    Thresholds are evaluated in steps of 0.01, and ties go to the one closest to the default. A
    null language forms its own group. Languages with fewer than ``min_examples`` rows in either
    class are excluded.
    """
    scores = scored_df.select(
        col(key).alias("id"), col(language_col).alias("language"), "score"
    )
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("reached")
    histogram = (
        join_lookup(scores, _get_valid_labels(labels, key, label_col), ["id"])
        .groupBy("language", score_bin)
        .agg(F.sum("label").alias("toxic"), count("*").alias("rows"))
    )
    threshold_counts = (
        histogram.withColumn("step", explode(sequence(lit(0), "reached")))
        .groupBy("language", "step")
        .agg(F.sum("toxic").alias("caught"), F.sum("rows").alias("flagged"))
    )
    # Step 0 flags every row, so the maxima are the totals. Each window holds only one row per step.
    language_window = Window.partitionBy("language")
    positives = F.max("caught").over(language_window)
    total = F.max("flagged").over(language_window)
    threshold = col("step") / THRESHOLD_STEPS
    metrics_df = threshold_counts.withColumns(
        {
            "f1": 2 * col("caught") / (positives + col("flagged")),
            "examples": least(positives, total - positives),
        }
    )
    sort_key = struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "step")
    return (
        metrics_df.filter((col("examples") >= min_examples) & (col("step") > 0))
        .groupBy(col("language").alias(language_col))
        .agg(max_by(threshold, sort_key).alias("threshold"))
    )


def flag_toxic(
    scored_df: DataFrame, thresholds: DataFrame, language_col: str = "lang"
) -> DataFrame:
    """Add or overwrite the per-language ``threshold`` and ``flagged`` (``score >= threshold``)."""
    joined_df = join_lookup(
        scored_df.drop("threshold"), thresholds, [language_col], "left"
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined_df.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _get_valid_labels(labels: DataFrame, key: str, label_col: str) -> DataFrame:
    typed_labels = labels.select(
        col(key).alias("id"), col(label_col).try_cast("int").alias("label")
    )
    valid_labels = typed_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("id").agg(F.max("label").alias("label"))
