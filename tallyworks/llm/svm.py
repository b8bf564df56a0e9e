"""One-versus-one linear support vector machines in NumPy."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np

from tallyworks.llm.batches import sizes_to_offsets

# A unit-norm feature vector, stored as the (indices, values) of its non-zero entries.
SparseRow = tuple[np.ndarray, np.ndarray]
# Models with more total weights than this are stored in dual form, with the same predictions.
MAX_WEIGHTS = 1 << 24


def fit_svm(
    positive: Sequence[SparseRow],
    negative: Sequence[SparseRow],
    n_features: int,
    cost: float = 1.0,
    epochs: int = 6,
) -> tuple[np.ndarray, list[float]]:
    """Fit a linear SVM with hinge loss using dual coordinate descent (Hsieh et al. 2008).

    Return the weights and each example's dual coefficient, with positive examples first.
    """
    examples = [(1, *row) for row in positive] + [(-1, *row) for row in negative]
    weights = np.zeros(n_features, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)).tolist():
            sign, indices, values = examples[i]
            step = 1 - sign * float(weights.take(indices) @ values)
            dual = min(max(duals[i] + step, 0.0), cost)
            if dual != duals[i]:
                weights[indices] += sign * (dual - duals[i]) * values
                duals[i] = dual
    return weights, duals


@dataclass(frozen=True)
class OneVersusOne:
    """One SVM per pair of ``classes``, as a ``weights`` row; positive scores favour the first."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[SparseRow]], n_features: int
    ) -> "OneVersusOne":
        classes = tuple(sorted(examples))
        if comb(len(classes), 2) * n_features > MAX_WEIGHTS:
            return DualOneVersusOne.fit(examples, n_features)
        pairs = combinations(classes, 2)
        weights = [fit_svm(examples[a], examples[b], n_features)[0] for a, b in pairs]
        return cls(classes, np.array(weights, np.float32).reshape(-1, n_features))

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the largest minimum pairwise margin, and that margin, per vector.

        This is the class that wins every pairwise comparison, if there is one. Ties go to the
        first class, and a single-class model has an infinite margin.
        """
        margins = self._narrowest_margins(vectors)
        return np.array(self.classes, object)[margins.argmax(axis=1)], margins.max(
            axis=1
        )

    def _narrowest_margins(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.triu_indices(len(self.classes), 1)
        pairwise_margins = np.full(
            (len(vectors), len(self.classes), len(self.classes)), np.inf
        )
        pairwise_margins[:, first, second] = np.einsum(
            "vf,pf->vp", vectors, self.weights
        )
        pairwise_margins[:, second, first] = -pairwise_margins[:, first, second]
        return pairwise_margins.min(axis=2)


@dataclass(frozen=True)
class DualOneVersusOne(OneVersusOne):
    """One-versus-one SVMs in dual form, which avoids a dense weight row for every class pair.

    ``offsets`` mark the class boundaries in ``examples``. Each row of ``weights`` holds one
    example's dual coefficients, one for the SVM against each class.
    """

    examples: Sequence[SparseRow]
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[SparseRow]], n_features: int
    ) -> "DualOneVersusOne":
        classes = tuple(sorted(examples))
        rows = [examples[name] for name in classes]
        duals = [
            np.zeros((len(class_rows), len(classes)), np.float32) for class_rows in rows
        ]
        for a, b in combinations(range(len(classes)), 2):
            _, pair_duals = fit_svm(rows[a], rows[b], n_features)
            duals[a][:, b], duals[b][:, a] = (
                pair_duals[: len(rows[a])],
                pair_duals[len(rows[a]) :],
            )
        flat_rows = [row for class_rows in rows for row in class_rows]
        return cls(
            classes, np.vstack(duals), flat_rows, sizes_to_offsets([*map(len, rows)])
        )

    def _narrowest_margins(self, vectors: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(vectors.T)
        products = np.array(
            [values @ columns[indices] for indices, values in self.examples]
        )
        min_margins = np.empty((len(vectors), len(self.classes)))
        for i, (start, stop) in enumerate(pairwise(self.offsets)):
            negative_scores = np.add.reduceat(
                self.weights[:, [i]] * products, self.offsets[:-1]
            )
            pairwise_margins = (
                self.weights[start:stop].T @ products[start:stop] - negative_scores
            )
            pairwise_margins[i] = np.inf
            min_margins[:, i] = pairwise_margins.min(axis=0)
        return min_margins
