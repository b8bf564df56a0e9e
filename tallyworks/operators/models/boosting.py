"""Histogram-based gradient boosting of regression trees, on rows packed into arrays.

MLlib keeps several JVM objects per row and traverses them for every level of every tree. Here a row
takes one byte per feature plus 18 bytes. Each level is one Spark job that aggregates the residuals
by node, feature and bin, and tasks return only these histograms. Binning, sampling and split rules
match ``GBTRegressor``, so both fit the same model given the same partitioning and row order.

A "part" holds the rows of one input partition. Sampling and aggregation are done per part, so a
task can process several parts, and the model does not depend on how parts are assigned to tasks.

RDDs hold the fields of a block as a plain dict. The library is pickled by value, so an instance
would include its class definition, which takes longer to serialize and deserialize than the rows.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby
from operator import attrgetter, itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pandas_udf, spark_partition_id

from tallyworks.operators.models import draws
from tallyworks.storage import materialize

BINS = 32
# Approximate sample size for the quantile bin edges. All rows are then binned and used for fitting.
EDGE_ROWS = 10_000
# A larger sample than expected can produce one or two extra bins.
BIN_ROOM = BINS + 4
# Rows per block, chosen so that the arrays fit in the CPU cache.
BLOCK_ROWS = 32_768
# Maximum parts per task. Parts are batched as task startup costs as much as aggregating one.
PARTS_PER_TASK = 6
# Maximum number of partial histograms merged by one reducer or by the driver.
FAN_IN = 64
# Lower bound on the validation error used to compute the relative gain for early stopping.
LEAST_ERROR = 0.01
_CHUNK = "start long, held_before long, size long, held long, data binary"
_SAMPLE = "row array<double>"
_KEPT = StorageLevel.MEMORY_AND_DISK_DESER
_EPSILON = np.finfo(float).eps


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as arrays indexed by node ID, with the root at 1.

    Rows move from node n to 2n + 1 if their bin exceeds ``cut``, and to 2n otherwise. An unsplit
    node sends all rows to 2n, which inherits its ``value``.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: int

    @classmethod
    def unsplit(cls, depth: int) -> "Tree":
        """Allocate an empty tree with capacity for ``depth`` levels of splits."""
        size = 2 ** (depth + 1)
        thresholds = np.full(size, BIN_ROOM, np.uint8)
        return cls(
            np.zeros(size, np.intp), thresholds, np.zeros(size), np.zeros(size), depth
        )

    def nodes(self, bins: np.ndarray, level: int) -> np.ndarray:
        """Return each row's node ID at ``level``. ``bins`` has shape (features, rows)."""
        node = np.ones(bins.shape[1], np.min_scalar_type(len(self.cut) - 1))
        for level_start in (2**parent_level for parent_level in range(level)):
            parent, node = node, node + node
            for idx in range(level_start, 2 * level_start):
                node += (
                    (parent == idx) & (bins[self.feature[idx]] > self.cut[idx])
                ).view(np.uint8)
        return node

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value.take(self.nodes(bins, self.depth))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble with an MLlib-style model interface."""

    edges: Sequence[np.ndarray]
    trees: Sequence[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the impurity decrease; all 0 if no tree splits."""
        gains = sum(
            np.bincount(tree.feature, tree.gain, len(self.edges)) for tree in self.trees
        )
        return DenseVector(gains / (gains.sum() or 1.0))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the ``features`` vector column."""

        @pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            bins = _assign_bins(np.stack(features).T, self.edges)
            return pd.Series(sum(tree.predict(bins) for tree in self.trees))

        return df.withColumn("prediction", predict(vector_to_array("features")))


@dataclass(frozen=True)
class _Targets:
    """A block's training targets for one tree, and its squared validation errors' count and sum."""

    part: int
    bins: np.ndarray
    target: np.ndarray
    errors: np.ndarray


@dataclass(frozen=True)
class _Block:
    """Consecutive rows of a part. Bit n of ``choices`` marks rows sampled for upcoming tree n."""

    part: int
    bins: np.ndarray
    label: np.ndarray
    held: np.ndarray
    predicted: np.ndarray | float = 0.0
    choices: np.ndarray | None = None

    def after(self, trees: Sequence[Tree]) -> "_Block":
        tree_predictions = (tree.predict(self.bins) for tree in trees)
        return replace(self, predicted=sum(tree_predictions, self.predicted))

    def targets(self, trees: Sequence[Tree], factor: float) -> _Targets:
        residual = self.label - self.after(trees).predicted
        sampled_idx = np.flatnonzero((self.choices & (1 << len(trees))) > 0)
        holdout_residual = residual.compress(self.held)
        error_stats = np.array(
            [len(holdout_residual), np.square(holdout_residual).sum()]
        )
        bins = self.bins.take(sampled_idx, axis=1)
        return _Targets(
            self.part, bins, factor * residual.take(sampled_idx), error_stats
        )


def fit_boosted_trees(
    rows: DataFrame,
    label: Column,
    features: Sequence[str],
    *,
    trees: int,
    depth: int,
    learning_rate: float,
    sample_share: float,
    seed: int,
    held: Column | None = None,
    min_gain: float = 0.0,
) -> BoostedTrees:
    """Fit ``trees`` boosted trees. Each input partition must be small relative to task memory.

    Rows where ``held`` is true are held out for validation. Boosting then stops early, before the
    first tree that reduces their squared error by less than the fraction ``min_gain``.
    """
    booster = Booster(
        rows, label, features, held, depth, learning_rate, sample_share, seed
    )
    return booster.fit(trees, None if held is None else min_gain)


class Booster:
    """A trainer that reads the rows once and reuses the arrays and random samples across fits."""

    def __init__(
        self,
        rows: DataFrame,
        label: Column,
        features: Sequence[str],
        held: Column | None,
        depth: int,
        learning_rate: float,
        sample_share: float,
        seed: int,
    ) -> None:
        if depth < 0 or not (0 < learning_rate <= 1 and 0 < sample_share <= 1):
            raise ValueError(
                "Boosting needs a depth from 0, and a rate and share in (0, 1]."
            )
        self._depth = depth
        self._learning_rate = learning_rate
        self._seed = seed
        self._chunks = _chunks(
            rows, lit(False) if held is None else held, label, features
        )
        part_sizes = (
            self._chunks.groupBy("part").agg(F.sum("size"), F.sum("held")).collect()
        )
        self.row_count = sum(size for _, size, _ in part_sizes)
        self.held_count = sum(count for _, _, count in part_sizes)
        self._longest = max_part_size = max(size for _, size, _ in part_sizes)
        self._parts = parts = self._chunks.rdd.getNumPartitions()
        spark = rows.sparkSession
        cores = spark.sparkContext.defaultParallelism
        self._tasks = n_tasks = min(
            parts, cores * math.ceil(parts / (cores * PARTS_PER_TASK))
        )

        @cache
        def get_row_masks(tree_idx: int) -> RDD:
            masks = draws.sample_row_masks(
                spark, parts, max_part_size, sample_share, seed + tree_idx
            )
            return _distribute_parts(masks, n_tasks).glom()

        @cache
        def get_feature_subsets(tree_idx: int) -> list[list[int]]:
            n_nodes = 2**depth
            return draws.sample_feature_subsets(
                spark, n_nodes, len(features), sample_share, seed + tree_idx
            )

        self._choices = get_row_masks
        self._offered = get_feature_subsets

    def fit(
        self,
        trees: int,
        min_gain: float | None = None,
        label_transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> BoostedTrees:
        """Fit on all rows or, given ``min_gain``, stop early as :func:`fit_boosted_trees` does.

        The trees predict the labels after ``label_transform`` is applied.
        """
        if trees < 1:
            raise ValueError("Boosting needs a tree.")
        validate = min_gain is not None
        depth = self._depth
        edges = self._bin_edges(validate)
        blocks = _packed(self._chunks, self._tasks, edges, validate, label_transform)
        ensemble, best_error = [], math.inf
        prev_blocks = targets = blocks
        try:
            for tree_idx in range(trees + validate):
                if tree_idx % draws.TREES_PER_DRAW == 0:
                    refresh = partial(
                        _refresh_blocks, trees=ensemble[-draws.TREES_PER_DRAW :]
                    )
                    blocks_with_masks = blocks.glom().zip(self._choices(tree_idx))
                    prev_blocks, blocks = blocks, blocks_with_masks.flatMap(
                        refresh
                    ).persist(_KEPT)
                    if tree_idx:
                        blocks.checkpoint()
                recent_trees = ensemble[tree_idx - tree_idx % draws.TREES_PER_DRAW :]
                # The first tree fits the label; later trees fit the negative squared-loss gradient.
                factor, weight = (2.0, self._learning_rate) if tree_idx else (1.0, 1.0)
                targets = blocks.map(
                    partial(_compute_targets, trees=recent_trees, factor=factor)
                )
                build_hist = partial(_sums, targets.persist(_KEPT), self._parts)
                root_hist, (holdout_count, holdout_sse) = build_hist(
                    Tree.unsplit(depth), 0
                )
                prev_blocks.unpersist()
                if tree_idx and holdout_count:
                    error = holdout_sse / holdout_count
                    if best_error - error < min_gain * max(error, LEAST_ERROR):
                        return BoostedTrees(edges, ensemble[:-1])
                    best_error = error
                if tree_idx < trees:
                    tree = _grow_tree(
                        build_hist, root_hist, depth, iter(self._offered(tree_idx))
                    )
                    ensemble.append(replace(tree, value=tree.value * weight))
                targets.unpersist()
            return BoostedTrees(edges, ensemble)
        finally:
            for rdd in (prev_blocks, blocks, targets):
                rdd.unpersist()

    def _bin_edges(self, validate: bool) -> list[np.ndarray]:
        """Compute each feature's bin edges from a sample of the training rows."""
        count = self.row_count - validate * self.held_count
        fraction = min(EDGE_ROWS / count, 1.0)
        spark = self._chunks.sparkSession
        positions = draws.sample_positions(
            spark, self._parts, self._longest, fraction, self._seed
        )

        def sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, is_holdout, _, columns in _decode_chunks(batches):
                train_idx = np.flatnonzero(~(is_holdout & validate))
                idx = positions[chunk["part"]] - (
                    chunk["start"] - validate * chunk["held_before"]
                )
                sampled = columns[
                    :, train_idx[idx[(idx >= 0) & (idx < len(train_idx))]]
                ]
                if sampled.size:
                    yield pa.record_batch({"row": sampled.T.tolist()})

        sample = np.array(
            [row for (row,) in self._chunks.mapInArrow(sample_rows, _SAMPLE).collect()]
        )
        return [
            _compute_bin_edges(column, fraction * count, min(BINS, count))
            for column in sample.T
        ]


def _chunks(
    rows: DataFrame, held: Column, label: Column, features: Sequence[str]
) -> DataFrame:
    """Pack rows into binary chunks, each with ``size`` rows from offset ``start`` of a ``part``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = held_before = 0
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            values = _validate_values(np.array(columns, float))
            counts = {"size": len(batch), "held": int(values[0].sum())}
            chunk = {
                "start": start,
                "held_before": held_before,
                **counts,
                "data": values.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([chunk])
            start = start + counts["size"]
            held_before = held_before + counts["held"]

    input_cols = [held, label, *[col(name).cast("double") for name in features]]
    input_df = rows.select(
        *[column.alias(f"_{n}") for n, column in enumerate(input_cols)]
    )
    return materialize(
        input_df.mapInArrow(pack, _CHUNK).withColumn("part", spark_partition_id())
    )


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Decode :func:`_chunks` into (metadata, holdout mask, labels, feature columns) tuples."""
    for batch in batches:
        for chunk, data in zip(batch.drop_columns("data").to_pylist(), batch["data"]):
            values = np.frombuffer(data.as_buffer()).reshape(-1, chunk["size"])
            yield chunk, values[0] > 0, values[1], values[2:]


def _validate_values(values: np.ndarray) -> np.ndarray:
    if not np.isfinite(values).all():
        raise ValueError("Labels and features must be finite numbers.")
    return values


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Return the midpoints between values that split a sample into roughly equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    # Treat any shortfall from the expected sample size as zeros.
    if (n_zeros := expected_size - counts.sum()) > 100 * _EPSILON * counts.sum():
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    edges = []
    target_count = expected_size / bins
    cum_counts = np.cumsum(counts)
    for edge, current_count, next_count in zip(midpoints, cum_counts, cum_counts[1:]):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(edge)
            target_count += expected_size / bins
    return np.array(edges)


def _assign_bins(
    columns: Iterable[np.ndarray], edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Bin each value by counting the edges below it, which beats binary search for so few edges."""
    masks = (
        column > column_edges[:, None] for column_edges, column in zip(edges, columns)
    )
    return np.array([mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in masks])


def _packed(
    chunks: DataFrame,
    n_tasks: int,
    edges: Sequence[np.ndarray],
    validate: bool,
    label_transform: Callable[[np.ndarray], np.ndarray],
) -> RDD:
    """Bin the rows and pack them into blocks, preserving row order within each part."""
    dtype = np.dtype(
        [("held", bool), ("label", float), ("bins", np.uint8, (len(edges),))]
    )
    block_size = BLOCK_ROWS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, is_holdout, label, columns in _decode_chunks(batches):
            records = np.empty(len(label), dtype)
            records["held"], records["label"] = is_holdout & validate, _validate_values(
                label_transform(label)
            )
            records["bins"] = _assign_bins(columns, edges).T
            packed = {
                "part": chunk["part"],
                "start": chunk["start"],
                "data": records.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([packed])

    def to_blocks(parts: Iterator[tuple[int, bytes]]) -> Iterator[dict]:
        for part, data in parts:
            records = np.frombuffer(data, dtype)
            for start in range(0, len(records), block_size):
                block = records[start : start + block_size]
                yield {
                    "part": part,
                    **{name: block[name].T.copy() for name in dtype.names},
                }

    return _distribute_parts(
        chunks.mapInArrow(pack, draws.PIECE_SCHEMA), n_tasks
    ).mapPartitions(to_blocks)


def _distribute_parts(pieces: DataFrame, n_tasks: int) -> RDD:
    """Assign parts to tasks round-robin and concatenate each part's chunks in order."""

    def concat_chunks(rows: Iterator[Row]) -> Iterator[tuple[int, bytes]]:
        sorted_rows = sorted(rows, key=attrgetter("part", "start"))
        for part, chunks in groupby(sorted_rows, attrgetter("part")):
            yield part, b"".join(chunk.data for chunk in chunks)

    task_id = (col("part") % n_tasks).cast("int")
    return pieces.repartitionById(n_tasks, task_id).rdd.mapPartitions(concat_chunks)


def _refresh_blocks(
    task: tuple[list[dict], list[tuple]], trees: Sequence[Tree]
) -> Iterator[dict]:
    """Update block predictions with ``trees`` and assign new sampling masks to training rows."""
    blocks, part_masks = task
    remaining = {part: np.frombuffer(data, np.uint8) for part, data in part_masks}
    for block in (_Block(**fields) for fields in blocks):
        masks = np.zeros(len(block.held), np.uint8)
        train_idx = np.flatnonzero(~block.held)
        masks[train_idx], remaining[block.part] = np.split(
            remaining[block.part], [len(train_idx)]
        )
        yield vars(replace(block.after(trees), choices=masks))


def _compute_targets(block: dict, trees: Sequence[Tree], factor: float) -> dict:
    return vars(_Block(**block).targets(trees, factor))


def _grow_tree(
    build_hist: Callable,
    root_hist: np.ndarray,
    depth: int,
    feature_subsets: Iterator[list[int]],
) -> Tree:
    """Grow a tree level by level, splitting each node on the best feature in its subset."""
    tree = Tree.unsplit(depth)
    totals = {}
    frontier = [1]
    while frontier:
        level, children = frontier[0].bit_length() - 1, []
        hist = build_hist(tree, level)[0] if level else root_hist
        for node, features in zip(frontier, feature_subsets):
            left = hist[:, node - 2**level].take(features, axis=1).cumsum(axis=2)
            right = left[:, :, -1:] - left
            total = totals.setdefault(node, left[:, 0, 0] + right[:, 0, 0])
            gains = _compute_split_gains(total, left, right)
            idx, cut = np.unravel_index(gains.argmax(), gains.shape)
            if gains[idx, cut] > 0 and level < depth:
                tree.feature[node], tree.cut[node] = features[idx], cut
                tree.gain[node] = gains[idx, cut] * total[0]
                totals[2 * node], totals[2 * node + 1] = (
                    left[:, idx, cut],
                    right[:, idx, cut],
                )
                children += [2 * node, 2 * node + 1]
        impure = [
            child
            for child in reversed(children)
            if abs(_variance(totals[child])) >= _EPSILON
        ]
        frontier = impure if level + 1 < depth else []
    for node in range(1, len(tree.value)):
        count, total, _ = totals.get(node, (0, 0, 0))
        tree.value[node] = total / count if count else tree.value[node // 2]
    return tree


def _compute_split_gains(
    total: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the variance reduction of each split, or 0 if either child is empty."""
    with np.errstate(divide="ignore", invalid="ignore"):
        left_var, right_var = (
            side[0] / total[0] * _variance(side) for side in (left, right)
        )
        return np.where(
            (left[0] > 0) & (right[0] > 0), _variance(total) - left_var - right_var, 0
        )


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


def _sums(targets: RDD, parts: int, tree: Tree, level: int) -> list[np.ndarray]:
    """Return the target histograms for one tree level, and the validation error statistics.

    Histograms hold the count, sum and sum of squares by node, feature and bin. They are merged in
    a deterministic order, because floating-point rounding breaks ties between equally good splits.
    """
    n_nodes, fan_in = 2**level, FAN_IN
    index_dtype = np.min_scalar_type(n_nodes * BIN_ROOM)

    def sum_part(blocks: Iterator[_Targets]) -> list[np.ndarray]:
        counts = moments = None
        error_stats = np.zeros(2)
        for block in blocks:
            if counts is None:
                counts = np.zeros((len(block.bins), n_nodes * BIN_ROOM), np.intp)
                moments = counts.astype(complex)
            offsets = (
                tree.nodes(block.bins, level).astype(index_dtype) - n_nodes
            ) * BIN_ROOM
            # Pack each target and its square into a complex number to accumulate both in one step.
            packed = np.empty(len(offsets), complex)
            hist_idx = np.empty(len(offsets), np.intp)
            packed.real, packed.imag = block.target, np.square(block.target)
            for feature_bins, feature_counts, feature_moments in zip(
                block.bins, counts, moments
            ):
                hist_idx[:] = offsets + feature_bins
                feature_counts += np.bincount(hist_idx, minlength=len(feature_counts))
                np.add.at(feature_moments, hist_idx, packed)
            error_stats += block.errors
        hist = np.array([counts, moments.real, moments.imag]).reshape(
            3, -1, n_nodes, BIN_ROOM
        )
        return [hist.swapaxes(1, 2), error_stats]

    def sum_by_part(
        block_dicts: Iterator[dict],
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        _freeze_imports()
        blocks = (_Targets(**fields) for fields in block_dicts)
        return (
            (part, sum_part(group))
            for part, group in groupby(blocks, attrgetter("part"))
        )

    def merge_in_order(
        results: Iterable[tuple[int, list[np.ndarray]]],
    ) -> list[np.ndarray]:
        return list(
            map(sum, zip(*[sums for _, sums in sorted(results, key=itemgetter(0))]))
        )

    partials = targets.mapPartitions(sum_by_part)
    while parts > fan_in:
        parts = math.ceil(parts / fan_in)
        partials = partials.groupBy(lambda pair: pair[0] // fan_in, parts).mapValues(
            merge_in_order
        )
    return merge_in_order(partials.collect())


@cache
def _freeze_imports() -> None:
    """Exclude loaded modules from the garbage collection that runs after each short task."""
    gc.freeze()
