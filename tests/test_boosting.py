"""Test that gradient boosting on packed rows matches MLlib while caching far less data."""

import pytest
from pyspark import RDD, SparkContext, cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pytest import approx

from tallyworks.operators.models import boosting
from tallyworks.operators.models.trees import fit_boosted_regressor
from tallyworks.storage import materialize
from tests.support import rows

FEATURES = {
    "a": "pmod(xxhash64(id, 'a'), 1000) / 1000",
    "signed": "pmod(xxhash64(id, 'b'), 101) - 50",
    "month": "id % 12",
    "quarter": "id % 12 div 3",
    "mostly_zero": "if(id % 7 = 0, id, 0)",
    "constant": "3",
}
SETTINGS = {"depth": 3, "learning_rate": 0.2, "sample_share": 0.8, "seed": 7}


def examples(spark, num_rows: int, num_partitions: int):
    """Generate synthetic training data. Splits on month and quarter can have equal gain."""
    feature_exprs = [f"{expr} AS {name}" for name, expr in FEATURES.items()]
    label_expr = "a * signed / 25 + quarter + pmod(xxhash64(id), 1000) / 1000 AS label"
    features_df = spark.range(0, num_rows, numPartitions=num_partitions).selectExpr(
        "id", *feature_exprs
    )
    return materialize(features_df.selectExpr("*", label_expr, "id % 5 = 1 AS held"))


@pytest.mark.parametrize(
    ("count", "tasks", "trees", "validated"),
    [(100_000, 2, 40, True), (11_000, 3, 3, False), (20, 1, 3, True), (3, 4, 2, False)],
)
def test_boosting_matches_mllib(spark, monkeypatch, count, tasks, trees, validated):
    monkeypatch.setattr(boosting, "FAN_IN", 2)
    feature_names = list(FEATURES)
    is_validation = col("held") if validated else None
    df = examples(spark, count, tasks)
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(df)
    gbt = GBTRegressor(
        maxIter=trees,
        maxDepth=3,
        stepSize=0.2,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        seed=7,
        validationTol=0.02,
    )
    expected = (gbt.setValidationIndicatorCol("held") if validated else gbt).fit(
        assembled_df
    )

    actual = boosting.fit_boosted_trees(
        df,
        df.label,
        feature_names,
        trees=trees,
        held=is_validation,
        min_gain=0.02,
        **SETTINGS,
    )

    def collect_predictions(model) -> list[float]:
        scored_df = model.transform(assembled_df.filter("id < 2000"))
        return [value for _, value in rows(scored_df, "id", "prediction")]

    assert actual.getNumTrees == expected.getNumTrees
    assert actual.featureImportances.toArray() == approx(
        expected.featureImportances.toArray()
    )
    assert collect_predictions(actual) == approx(
        collect_predictions(expected), rel=1e-12
    )


def test_boosting_bounds_cached_bytes_per_row_and_unpersists(spark, monkeypatch):
    scala_sc = spark.sparkContext._jsc.sc()
    original_unpersist = RDD.unpersist
    cache_sizes = []
    baseline_rdd_id = spark.sparkContext.emptyRDD().id()

    def get_cached_bytes() -> int:
        new_rdd_infos = [
            info for info in scala_sc.getRDDStorageInfo() if info.id() > baseline_rdd_id
        ]
        return sum(info.memSize() + info.diskSize() for info in new_rdd_infos)

    def measure_and_unpersist(rdd: RDD) -> RDD:
        scala_sc.listenerBus().waitUntilEmpty()
        cache_sizes.append(get_cached_bytes())
        return original_unpersist(rdd, blocking=True)

    monkeypatch.setattr(RDD, "unpersist", measure_and_unpersist)
    df = examples(spark, 20_000, 2)
    fit_boosted_regressor(df, ["id"], "label", list(FEATURES), trees=2, **SETTINGS)
    assert 0 < max(cache_sizes) < 50 * 20_000
    assert get_cached_bytes() == 0


def test_predictions_are_independent_of_block_size(spark, monkeypatch):
    df, predictions = examples(spark, 3000, 2), []
    for block_size in (boosting.BLOCK_ROWS, 7):
        monkeypatch.setattr(boosting, "BLOCK_ROWS", block_size)
        model = fit_boosted_regressor(
            df, ["id"], "label", list(FEATURES), trees=2, **SETTINGS
        )
        predictions.append(rows(model.predict(df), "id", "predicted"))
    assert len(predictions[0]) == 3000 and predictions[0] == predictions[1]


@pytest.mark.parametrize("value", ["NULL", "'NaN'", "'Infinity'"])
def test_boosting_rejects_null_and_non_finite_features(spark, value):
    df = examples(spark, 50, 1).withColumn(
        "a", F.expr(f"if(id = 9, double({value}), a)")
    )
    with pytest.raises(Exception, match="must be finite numbers"):
        boosting.fit_boosted_trees(df, df.label, ["a"], trees=1, **SETTINGS)


def test_importances_are_zero_when_no_tree_can_split(spark):
    df = examples(spark, 50, 1)
    model = boosting.fit_boosted_trees(df, df.label, ["constant"], trees=2, **SETTINGS)
    assert model.featureImportances.toArray().tolist() == [0.0]


def test_coalescing_partitions_does_not_change_model(spark, monkeypatch):
    df = examples(spark, 12_000, 8)
    original_sums = boosting._sums
    partition_counts = []
    models = []

    def record_partition_count(targets: RDD, *args):
        partition_counts.append(targets.getNumPartitions())
        return original_sums(targets, *args)

    monkeypatch.setattr(boosting, "_sums", record_partition_count)
    for cores, expected_partitions in ((8, 8), (1, 2)):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        partition_counts.clear()
        model = boosting.fit_boosted_trees(
            df, df.label, list(FEATURES), trees=2, held=df.held, **SETTINGS
        )
        models.append(
            [
                [*tree.feature, *tree.cut, *tree.value, *tree.gain]
                for tree in model.trees
            ]
        )
        assert set(partition_counts) == {expected_partitions}
    assert len(models[0]) == 2 and models[0] == models[1]


def test_cached_blocks_serialize_without_code(spark, monkeypatch):
    original_persist = RDD.persist
    serialized_sizes = []

    def measure_and_persist(rdd: RDD, storage_level) -> RDD:
        serialized_sizes.extend(
            len(cloudpickle.dumps(block)) for block in rdd.collect()
        )
        return original_persist(rdd, storage_level)

    monkeypatch.setattr(RDD, "persist", measure_and_persist)
    df = examples(spark, 10, 1)
    boosting.fit_boosted_trees(df, df.label, list(FEATURES), trees=2, **SETTINGS)
    assert len(serialized_sizes) == 3 and max(serialized_sizes) < 1000
