"""Tests for tree model determinism across cluster sizes and validation-based early stopping."""

from pyspark import SparkContext

from tallyworks.operators.models.trees import (
    fit_boosted_regressor,
    fit_forest_classifier,
)

FEATURES = ["a", "b", "c"]


def examples(spark, num_rows: int, label_expr: str):
    """Generate synthetic labeled rows with uniformly distributed features and ``noise``."""
    uniform_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}"
        for name in [*FEATURES, "noise"]
    ]
    return (
        spark.range(num_rows)
        .selectExpr("id", *uniform_exprs)
        .selectExpr("*", f"{label_expr} AS y")
    )


def test_random_forest_is_independent_of_parallelism(spark, monkeypatch):
    train_df = examples(spark, 25_000, "int(a + b / 2 + noise > 1.2)")
    rankings = []
    for cores in (2, 8):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = fit_forest_classifier(
            train_df.repartition(cores), ["id"], "y", FEATURES, trees=3, seed=1
        )
        rankings.append(model.ranked_features())
        assert min(tree.depth for tree in model.ensemble.trees) >= 8
    assert rankings[0] == rankings[1] and [name for name, _ in rankings[0]] == FEATURES


def test_boosting_stops_early_without_validation_improvement(spark):
    def fit_and_count_trees(label_expr: str) -> int:
        train_df = examples(spark, 3000, label_expr)
        model = fit_boosted_regressor(
            train_df, ["id"], "y", FEATURES, trees=5, seed=1, depth=2
        )
        return model.ensemble.getNumTrees

    assert fit_and_count_trees("noise") == 1
    assert fit_and_count_trees("(a + b + c) / 1000") == 5
