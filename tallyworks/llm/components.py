"""Connected components for edge DataFrames and small adjacency matrices."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from tallyworks.operators.joins import broadcast_if_small
from tallyworks.storage import materialize_and_measure


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Contract edges from a ``child`` to a smaller ``parent`` into one star graph per component.

    In the result, the minimum id in each component is the parent of all its other nodes. Each
    iteration repoints a node from its minimum parent to that parent's minimum parent, and moves
    its other edges to the parents (Liu and Tarjan 2019). This halves path lengths, and no task
    has to collect all of a node's children. ``edges_df`` is read twice, so materialize it first.
    """
    while True:
        min_parents_df = broadcast_if_small(
            edges_df.groupBy("child").agg(F.min("parent"))
        )
        joined_df = edges_df.join(
            min_parents_df.toDF("child", "own_low"), "child"
        ).join(min_parents_df.toDF("parent", "parent_low"), "parent", "left")
        min_parent = col("own_low")
        ancestor = coalesce("parent_low", "parent")
        is_min = col("parent") == min_parent
        relinked_df = joined_df.select(
            when(is_min, col("child"))
            .otherwise(greatest(min_parent, ancestor))
            .alias("child"),
            least(min_parent, ancestor).alias("parent"),
            (~is_min | col("parent_low").isNotNull()).alias("changed"),
        ).filter("child != parent")
        edges_df, metrics = materialize_and_measure(
            relinked_df.groupBy("child", "parent").agg(
                F.max("changed").alias("changed")
            ),
            changes=count_if("changed"),
        )
        edges_df = edges_df.drop("changed")
        if not metrics["changes"]:
            return edges_df


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the minimum index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
