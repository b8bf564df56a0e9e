"""MLlib random forests and gradient-boosted trees, trained on all rows.

Both sample rows by position. Rows are therefore partitioned and sorted by a hash of their unique
``key`` first, so that a seed gives the same model regardless of storage layout, cluster size or
executor loss.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyworks.operators.models.boosting import BoostedTrees, Booster
from tallyworks.sources.tables import literal_table
from tallyworks.storage import materialize_and_measure, measure

# The partition count depends only on the row count. Training runs many short jobs, so use one task
# per MIN_ROWS_PER_TASK rows up to FEW_TASKS, and more only to stay within MAX_ROWS_PER_TASK.
MIN_ROWS_PER_TASK = 5_000
FEW_TASKS = 8
MAX_ROWS_PER_TASK = 500_000
FOREST_DEPTH = 8
# Boosting holds out about one in this many rows for validation.
VALIDATION_INTERVAL = 5


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree model. If the label is constant, it has no ensemble and predicts ``constant``."""

    spark: SparkSession
    features: tuple[str, ...]
    ensemble: Model | BoostedTrees | None
    constant: float | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the column ``predicted``."""
        if self.ensemble is None:
            return df.withColumn("predicted", lit(self.constant).cast("double"))
        scored = self.ensemble.transform(_assemble_features(df, self.features))
        return scored.select(*df.columns, col("prediction").alias("predicted"))

    def ranked_features(self) -> list[tuple[str, float]]:
        """Return features with their impurity-based importance, largest first, ties by name."""
        importances = [0.0] * len(self.features)
        if self.ensemble is not None:
            importances = self.ensemble.featureImportances.toArray().tolist()
        return sorted(
            zip(self.features, importances), key=lambda pair: (-pair[1], pair[0])
        )

    def importances(self) -> DataFrame:
        """Return :meth:`ranked_features` as a DataFrame, with ranks starting at 1."""
        rows = [
            (*pair, rank) for rank, pair in enumerate(self.ranked_features(), start=1)
        ]
        schema = "feature string, importance double, importance_rank int"
        return literal_table(self.spark, rows, schema)


def fit_forest_classifier(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    features: Sequence[str],
    *,
    trees: int,
    seed: int,
    depth: int = FOREST_DEPTH,
) -> TreeModel:
    """Fit a random forest classifier. Labels must be zero-based class indices."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return _fit(forest.setLabelCol(label).fit, df, key, label, features)


def fit_forest_regressor(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    features: Sequence[str],
    *,
    trees: int,
    seed: int,
    depth: int = FOREST_DEPTH,
) -> TreeModel:
    """Fit a random forest regressor that considers all features at each split."""
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=seed
    )
    return _fit(forest.setLabelCol(label).fit, df, key, label, features)


def fit_boosted_regressor(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    features: Sequence[str],
    *,
    trees: int,
    seed: int,
    depth: int = 5,
    learning_rate: float = 0.05,
    sample_share: float = 0.8,
    min_gain: float = 0.005,
) -> TreeModel:
    """Fit gradient-boosted trees, subsampling rows and features at the rate ``sample_share``.

    An early-stopping run selects the number of trees, up to ``trees``. It stops when another tree
    would reduce the squared error on the holdout set by less than the fraction ``min_gain``. That
    many trees are then refitted on all rows. ``df`` is read twice, so materialize it first if it is
    expensive to compute.
    """
    spark = df.sparkSession
    rows = _select_training_examples(df, key, label, features)
    stats = measure(rows, **_label_stats(label))
    if stats["lowest"] == stats["highest"]:
        return TreeModel(spark, tuple(features), None, stats["lowest"])
    is_holdout = pmod(xxhash64("_row"), lit(VALIDATION_INTERVAL)) == 0
    rows = _repartition_examples(rows, stats["count"])
    label_range = stats["highest"] - stats["lowest"]
    booster = Booster(
        rows, col(label), features, is_holdout, depth, learning_rate, sample_share, seed
    )
    n_trees = 1
    if 0 < booster.held_count < booster.row_count:
        # Rescale the label, because min_gain is a relative threshold only for errors above 0.01.
        n_trees = booster.fit(
            trees, min_gain, lambda labels: labels * 1e3 / label_range
        ).getNumTrees
    return TreeModel(spark, tuple(features), booster.fit(n_trees))


def _fit(
    train: Callable[[DataFrame], Model],
    df: DataFrame,
    key: Sequence[str],
    label: str,
    features: Sequence[str],
) -> TreeModel:
    spark = df.sparkSession
    examples = _select_training_examples(df, key, label, features)
    rows, stats = materialize_and_measure(examples, **_label_stats(label))
    if stats["lowest"] == stats["highest"]:
        return TreeModel(spark, tuple(features), None, stats["lowest"])
    repartitioned = _repartition_examples(rows, stats["count"])
    return TreeModel(
        spark, tuple(features), train(_assemble_features(repartitioned, features))
    )


def _select_training_examples(
    df: DataFrame, key: Sequence[str], label: str, features: Sequence[str]
) -> DataFrame:
    return df.select(xxhash64(*key).alias("_row"), col(label).cast("double"), *features)


def _label_stats(label: str) -> dict[str, Column]:
    return {"count": F.count("*"), "lowest": F.min(label), "highest": F.max(label)}


def _repartition_examples(examples: DataFrame, count: int) -> DataFrame:
    n_tasks = max(
        min(count // MIN_ROWS_PER_TASK, FEW_TASKS), math.ceil(count / MAX_ROWS_PER_TASK)
    )
    return examples.repartition(n_tasks, "_row").sortWithinPartitions("_row")


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
