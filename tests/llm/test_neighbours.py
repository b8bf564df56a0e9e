"""Tests for tree-based approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.neighbours import IndexSettings, build_index, search
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")
SMALL_INDEX_SETTINGS = IndexSettings(
    leaf_size=32, shard_rows=200, batch_queries=40, calibration_queries=60
)


def reference_nearest_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = sum(
            vectors[:, dim] * value for dim, value in enumerate(vectors[query_id])
        )
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    actual, expected = (
        {(row[0], *row[2:]) for row in results} for results in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_clustered_vectors_meet_recall_target_with_few_leaf_visits(table):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 16)) * rng.uniform(0.5, 2, size=(60, 1))
    points = centroids[rng.integers(60, size=4000)] + rng.normal(0, 0.2, (4000, 16))
    vectors_df = table([*enumerate(points.tolist())], VECTORS_SCHEMA)
    index = build_index(vectors_df, SMALL_INDEX_SETTINGS)
    actual = search(index, vectors_df.filter("vec_id % 10 = 0"), k=10).collect()
    expected = reference_nearest_neighbours(points, range(0, 4000, 10), 10)
    assert index.rows.count() == 4000 and len(actual) == len(expected)
    assert compute_recall([row[:4] for row in actual], expected) >= 0.9
    assert actual[0].calibrated_recall >= 0.95
    assert actual[0].leaf_visits < index.tree.children.count(range(0)) / 10


def test_duplicate_vectors_do_not_skew_shards_and_ties_break_by_lowest_id(table):
    points = np.random.default_rng(1).normal(size=(1500, 7))
    points[::3] = 3 * points[0]
    vectors_df = table([*enumerate(points.tolist())], VECTORS_SCHEMA)
    index = build_index(vectors_df, SMALL_INDEX_SETTINGS)
    assert index.rows.groupBy("shard").count().agg(F.max("count")).first()[0] < 260
    neighbours_df = search(index, vectors_df.filter("vec_id % 25 = 0"), k=5, recall=1)
    assert rows(neighbours_df, *RESULT_COLUMNS) == reference_nearest_neighbours(
        points, range(0, 1500, 25), 5
    )


def test_ignores_invalid_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [-1.0, 0.5]),
    ]
    vectors_df = table(
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns({"leaf": lit("own"), "score": lit(0)})
    assert rows(search(build_index(vectors_df), vectors_df), *RESULT_COLUMNS) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -1.5),
        (3, 1, 1, -1.0),
        (3, 2, 2, -1.5),
    ]


def test_returns_no_rows_for_empty_input_or_self_match(table):
    single_row_df = table([(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table([], VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(build_index(vectors_df), queries_df).collect() == []


def test_query_meets_recall_target(spark, small_dir):
    embeddings = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    points = np.array(embeddings["embedding"].to_pylist())
    expected = reference_nearest_neighbours(points, range(0, len(points), 20), 20)
    assert (
        compute_recall(
            rows(queries.nearest_neighbours(spark, small_dir), *RESULT_COLUMNS),
            expected,
        )
        >= 0.9
    )
