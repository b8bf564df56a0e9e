"""Random sampling for boosting, done in Spark so that a seed gives the same samples as in MLlib."""

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rand

# Number of trees whose sampling bits fit in one byte per row.
TREES_PER_DRAW = 8
# A binary chunk of consecutive rows in an input partition, beginning at offset ``start``.
PIECE_SCHEMA = "part long, start long, data binary"


def sample_positions(
    spark: SparkSession, n_parts: int, part_size: int, fraction: float, seed: int
) -> list[np.ndarray]:
    """Sample approximately ``fraction`` of the row indices below ``part_size`` for each partition.

    Uses the JVM sampler because PySpark's samplers would select different rows than MLlib.
    """
    if fraction >= 1:
        return [np.arange(part_size)] * n_parts
    ids = spark.range(0, n_parts * part_size, numPartitions=n_parts).toDF("id")
    sampler_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = ids._jdf.javaRDD().sample(False, fraction, sampler_seed)
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, ids._jdf.schema()), spark
    )
    part_ids, positions = np.divmod(sample.toArrow()["id"].to_numpy(), part_size)
    return [positions[part_ids == part] for part in range(n_parts)]


def sample_row_masks(
    spark: SparkSession, n_parts: int, part_size: int, fraction: float, seed: int
) -> DataFrame:
    """Generate binary chunks with a one-byte mask per row; bit n is set if tree n samples it."""
    bits = [
        (rand(seed + n + 1) < fraction).cast("int") * 2**n
        for n in range(TREES_PER_DRAW)
    ]

    def pack(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            data = batch[0].to_numpy().astype(np.uint8).tobytes()
            yield pa.record_batch({"part": [part], "start": [start], "data": [data]})
            start += len(batch)

    masks = spark.range(0, n_parts * part_size, numPartitions=n_parts).select(
        sum(bits).alias("bits")
    )
    return masks.mapInArrow(pack, PIECE_SCHEMA)


def sample_feature_subsets(
    spark: SparkSession, n_nodes: int, n_features: int, fraction: float, seed: int
) -> list[list[int]]:
    """Reservoir-sample ``fraction`` of the features, rounded up, for each node of a tree."""
    subset_size = math.ceil(n_features * fraction)
    subsets = [list(range(subset_size)) for _ in range(n_nodes)]
    rng = spark._jvm.java.util.Random(seed)
    rand_exprs = [f"rand({rng.nextLong()}L)" for _ in subsets]
    candidates = spark.range(subset_size, n_features, numPartitions=1).selectExpr(
        "id", *rand_exprs
    )
    for feature, *rand_values in candidates.collect():
        for subset, rand_value in zip(subsets, rand_values):
            if (slot := int(rand_value * (feature + 1))) < subset_size:
                subset[slot] = feature
    return subsets
