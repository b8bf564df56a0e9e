"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is small and is sent to every task. The vectors stay in a DataFrame, with adjacent leaves
packed into shards of bounded size. A query is routed only to the shards of the leaves it probes.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyworks.llm.batches import (
    offsets_to_parent_indices,
    iter_key_runs,
    with_computed_columns,
)
from tallyworks.llm.expressions import deterministic_uniform
from tallyworks.llm.kmeans_tree import KMeansTree
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.ordering import top_k
from tallyworks.operators.reshape import repartition_by_group
from tallyworks.sources.tables import literal_table
from tallyworks.storage import materialize, materialize_and_measure

# Each calibration step increases the number of leaf visits by this factor.
PROBE_GROWTH_FACTOR = 1.1
# Maximum number of inner products that a task holds in memory at once.
MAX_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an index.

    The tree is fitted on at most ``sample_values`` vector components, and its leaves hold up to
    ``leaf_size`` of the sampled vectors. A task processes about ``shard_rows`` vectors and
    ``batch_queries`` queries at a time. Recall is calibrated on ``calibration_queries`` queries.
    """

    branching: int = 8
    leaf_size: int = 128
    sample_values: int = 1 << 22
    shard_rows: int = 8192
    batch_queries: int = 1024
    calibration_queries: int = 200
    seed: int = 0


class Leaf(NamedTuple):
    """The number of rows in a leaf, and the consecutive shards that hold them."""

    size: int
    first_shard: int
    shards: int


@dataclass(frozen=True)
class VectorIndex:
    """The ``tree``, its non-empty ``leaves``, and all ``rows`` with id, vector, leaf and shard."""

    tree: KMeansTree
    leaves: Mapping[int, Leaf]
    rows: DataFrame
    settings: IndexSettings


def build_index(
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Fit the tree on a bounded sample and index every valid row.

    A row is skipped if its key is null, or if its vector is null, empty or zero, has a null or
    non-finite component, or does not have the most common length. Rows are deduplicated by key,
    keeping the smallest vector. Empty input produces an empty index, and other columns are not
    read. An oversized leaf, such as one full of duplicates, is split across shards.
    """
    valid_rows = materialize(_get_valid_vectors(vectors, key, vector_col))
    length_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
    dimensions, row_count = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    valid_rows = valid_rows.filter(F.size("vector") == dimensions)
    sample = _sample_vectors(
        valid_rows,
        row_count,
        max(settings.sample_values // dimensions, 1),
        settings.seed,
    )
    points = _to_matrix(sample["vector"].combine_chunks(), dimensions)
    tree = KMeansTree.fit(points, settings.branching, settings.leaf_size, settings.seed)

    def assign_leaves(batch: pa.Array) -> list[np.ndarray]:
        return [tree.leaves_of(_to_matrix(batch, dimensions))]

    assigned_rows = materialize(
        with_computed_columns(valid_rows, col("vector"), "leaf int", assign_leaves)
    )
    leaves = _packed(
        dict(assigned_rows.groupBy("leaf").count().collect()), settings.shard_rows
    )
    layout = literal_table(
        vectors.sparkSession,
        [(leaf_id, leaf.first_shard, leaf.shards) for leaf_id, leaf in leaves.items()],
        "leaf int, first_shard long, shards long",
    )
    shard = col("first_shard") + pmod(xxhash64("id"), "shards")
    rows = assigned_rows.join(broadcast(layout), "leaf").withColumn("shard", shard)
    return VectorIndex(
        tree, leaves, rows.select("id", "vector", "leaf", "shard"), settings
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, 1-based ``rank``, ``key``, ``score``.

    The score is the inner product in double precision, and ties go to the smaller key. The row
    with the query's own key is excluded. Queries are validated as in ``build_index``.

    A sample of queries is first searched by brute force, and the number of leaf visits is increased
    until the sample reaches the target ``recall``. Every row includes the resulting ``leaf_visits``
    and ``calibrated_recall``. A query visits more leaves if needed to get ``k`` candidates.
    """
    valid_rows = _get_valid_vectors(queries, key, vector_col).filter(
        F.size("vector") == index.tree.centres.shape[1]
    )
    valid_queries, metrics = materialize_and_measure(valid_rows, count=count("*"))
    sample = _sample_vectors(
        valid_queries,
        metrics["count"],
        index.settings.calibration_queries,
        index.settings.seed,
    )
    visits, achieved_recall = _calibrate_leaf_visits(index, sample, k, recall)
    return _search_top_k(index, valid_queries, k, visits).select(
        "query_id",
        "rank",
        col("id").alias(key),
        "score",
        lit(visits).alias("leaf_visits"),
        lit(achieved_recall).alias("calibrated_recall"),
    )


def _packed(leaf_sizes: Mapping[int, int], shard_rows: int) -> dict[int, Leaf]:
    """Pack adjacent leaves into shards. A leaf larger than a shard gets several dedicated shards."""
    leaves = {}
    shard = 0
    next_shard = 0
    rows_in_shard = 0
    for leaf_id, size in sorted(leaf_sizes.items()):
        if rows_in_shard + size > shard_rows:
            shard, rows_in_shard = next_shard, 0
        leaves[leaf_id] = Leaf(size, shard, math.ceil(size / shard_rows))
        next_shard = shard + leaves[leaf_id].shards
        rows_in_shard = rows_in_shard + size
    return leaves


def _get_valid_vectors(vectors: DataFrame, key: str, vector_col: str) -> DataFrame:
    rows = vectors.select(key, col(vector_col).cast("array<double>")).toDF(
        "id", "vector"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_rows = rows.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_vectors(
    rows: DataFrame, row_count: int, sample_size: int, seed: int
) -> pa.Table:
    sample_key = deterministic_uniform(seed, "id")
    oversampled = rows.filter(
        sample_key < (1.1 * sample_size + 100) / max(row_count, 1)
    )
    return oversampled.orderBy(sample_key, "id").limit(sample_size).toArrow()


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)


def _calibrate_leaf_visits(
    index: VectorIndex, sample: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the leaf visits needed to reach ``recall`` on ``sample``, and the recall achieved."""
    queries = index.rows.sparkSession.createDataFrame(sample)
    ground_truth = _search_top_k(index, queries, k, visits=len(index.tree.children))
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    )
    required_visits = []
    for query in sample.to_pylist():
        probe_order = index.tree.best_bins(np.array(query["vector"]))
        rank_by_leaf = {leaf: rank for rank, leaf in enumerate(probe_order, 1)}
        required_visits += [
            rank_by_leaf[leaf] for leaf in true_leaves.get(query["id"], ())
        ]
    required_visits = np.array(required_visits or [1])
    visits = 1
    while (achieved_recall := float(np.mean(required_visits <= visits))) < min(
        recall, 1
    ):
        visits = math.ceil(visits * PROBE_GROWTH_FACTOR)
    return visits, achieved_recall


def _search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, visits: int
) -> DataFrame:
    """Return the top ``k`` rows in each query's probed leaves, replicating hot shards per batch."""
    probes = materialize(_build_probes(index, queries, k, visits))
    batch_counts = probes.groupBy("shard").agg(
        ceil(count("*") / index.settings.batch_queries).alias("batches")
    )
    batch_id = pmod(xxhash64("id"), "batches")
    all_batch_ids = explode(sequence(lit(0), col("batches") - 1))
    salted_probes = join_lookup(probes, batch_counts, ["shard"]).withColumn(
        "batch", batch_id
    )
    replicated_rows = join_lookup(index.rows, batch_counts, ["shard"]).withColumn(
        "batch", all_batch_ids
    )
    query_type, id_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, index.rows)
    )
    matches = (
        salted_probes.groupBy("shard", "batch")
        .cogroup(replicated_rows.groupBy("shard", "batch"))
        .applyInArrow(
            lambda probe_batch, shard: _scan_shard(probe_batch, shard, k),
            f"query_id {query_type}, id {id_type}, leaf int, score double",
        )
    )
    return top_k(matches, ["query_id"], [desc("score"), "id"], k)


def _build_probes(
    index: VectorIndex, queries: DataFrame, k: int, visits: int
) -> DataFrame:
    """Return one row per query and probed shard, with the ``leaves`` to scan in that shard."""
    tree, leaves = index.tree, index.leaves

    def route_query(query: np.ndarray) -> Iterator[dict]:
        visited, num_candidates = [], 0
        for rank, leaf_id in enumerate(tree.best_bins(query)):
            if rank >= visits and num_candidates > k:
                break
            if leaf_id in leaves:
                visited.append(leaf_id)
                num_candidates += leaves[leaf_id].size
        for first_shard, group in groupby(
            sorted(visited), lambda leaf_id: leaves[leaf_id].first_shard
        ):
            leaf_ids = list(group)
            yield {
                "first": first_shard,
                "last": first_shard + leaves[leaf_ids[0]].shards - 1,
                "leaves": leaf_ids,
            }

    def route_batch(batch: pa.Array) -> list[list]:
        return [
            [
                [*route_query(query)]
                for query in _to_matrix(batch, tree.centres.shape[1])
            ]
        ]

    schema = "stops array<struct<first: long, last: long, leaves: array<int>>>"
    routed = with_computed_columns(
        repartition_by_group(queries, "id"),
        col("vector"),
        schema,
        route_batch,
        slice_rows=256,
    )
    return routed.select("id", "vector", inline("stops")).select(
        "id", "vector", "leaves", explode(sequence("first", "last")).alias("shard")
    )


def _scan_shard(probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows for each probe from the leaves it lists."""
    dimensions = len(probes["vector"][0])
    shard = _prune_duplicate_vectors(
        shard.sort_by([("leaf", "ascending"), ("id", "ascending")]), k
    )
    queries = _to_matrix(probes["vector"].combine_chunks(), dimensions)
    vectors = _to_matrix(shard["vector"].combine_chunks(), dimensions)
    query_ids = probes["id"].to_numpy()
    ids = shard["id"].to_numpy()
    probe_leaves = probes["leaves"].combine_chunks()
    row_leaves = shard["leaf"].to_numpy()
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)

    candidates = []
    batch_size = max(MAX_SCORES_PER_BATCH // max(len(shard), 1), 1)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        scores = _masked_inner_products(
            queries[batch], probe_leaves[batch], vectors, row_leaves
        )
        scores[query_ids[batch, None] == ids] = -np.inf
        kth_score = (
            np.partition(scores, -k, axis=1)[:, -k] if len(shard) > k else -np.inf
        )
        query_idx, row_idx = np.nonzero(
            (scores >= (kth_score - tolerance[batch])[:, None]) & (scores > -np.inf)
        )
        candidates.append((query_idx + start, row_idx))
    query_idx, row_idx = map(np.concatenate, zip(*candidates))

    # Matrix product rounding depends on position. Sum in a fixed order so that equal vectors tie.
    stable_scores = sum(
        queries[query_idx, axis] * vectors[row_idx, axis] for axis in range(dimensions)
    )
    order = np.lexsort((ids[row_idx], -stable_scores, query_idx))
    top_idx = order[_ranks_within_key(query_idx[order]) < k]
    return pa.table(
        {
            "query_id": probes["id"].take(query_idx[top_idx]),
            "id": shard["id"].take(row_idx[top_idx]),
            "leaf": row_leaves[row_idx[top_idx]],
            "score": stable_scores[top_idx],
        }
    )


def _masked_inner_products(
    queries: np.ndarray,
    probe_leaves: pa.ListArray,
    vectors: np.ndarray,
    row_leaves: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the rows in its probed leaves; others get -inf."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    leaf_ids = probe_leaves.flatten().to_numpy()
    order = np.argsort(leaf_ids, kind="stable")
    query_idx = offsets_to_parent_indices(probe_leaves.offsets.to_numpy())[order]
    leaf_ids = leaf_ids[order]
    for run in iter_key_runs(leaf_ids):
        rows = slice(
            *row_leaves.searchsorted([leaf_ids[run.start], leaf_ids[run.start] + 1])
        )
        scores[query_idx[run], rows] = queries[query_idx[run]] @ vectors[rows].T
    return scores


def _prune_duplicate_vectors(shard: pa.Table, k: int) -> pa.Table:
    """Keep the first ``k + 1`` copies of each vector: copies tie, and one may be a self-match."""
    if not len(shard):
        return shard
    vectors = _to_matrix(shard["vector"].combine_chunks(), len(shard["vector"][0]))
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.argsort(group_ids, kind="stable")
    return shard.take(np.sort(order[_ranks_within_key(group_ids[order]) <= k]))


def _ranks_within_key(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal keys."""
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)
