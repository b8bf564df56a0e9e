"""Weighted Jaccard similarity, exact or estimated with improved consistent weighted sampling."""

import numpy as np

from tallyworks.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_key_runs,
    run_start_mask,
)
from tallyworks.llm.shingles import Shingles
from tallyworks.llm.texts import GOLDEN_GAMMA, mix

# Maximum number of text-by-shingle matrix cells held in memory at once.
MATRIX_CELLS = 1 << 20


def weighted_minhashes(
    shingles: Shingles, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of ``num_samples`` hashes for each text.

    Two texts match on each hash with probability equal to their weighted Jaccard similarity.

    This implements improved consistent weighted sampling (Ioffe 2010). For each sample, a shingle
    has deterministic draws r and c from Gamma(2, 1) and a uniform beta. Its weight w gives the
    level t = floor(ln w / r + beta), and the sample is the (shingle, level) pair that minimises
    a = c / exp(r (t - beta + 1)).

    The draws are derived from three exponential variates such that, at weight 1, a equals the
    first variate and increases with the shingle's permuted hash. Most shingles have unit weight,
    and among those only the one with the minimum hash needs the logarithms computed. A text
    without shingles gets an all-zero signature.
    """
    text_indices = offsets_to_parent_indices(shingles.offsets)
    is_unit_weight = weights == 1
    unit_hashes = shingles.hashes[is_unit_weight]
    unit_starts = np.flatnonzero(run_start_mask(text_indices[is_unit_weight]))
    is_candidate = ~is_unit_weight
    is_candidate[np.flatnonzero(is_unit_weight)[unit_starts]] = True
    hashes = shingles.hashes[is_candidate]
    text_indices = text_indices[is_candidate]
    log_weights = np.log(weights[is_candidate])
    unit_indices = np.flatnonzero(is_unit_weight[is_candidate])
    starts = np.flatnonzero(run_start_mask(text_indices))
    sizes = np.diff(starts, append=len(text_indices))

    signatures = np.zeros((len(shingles.offsets) - 1, num_samples), np.uint64)
    seeds = mix(
        np.arange(1, num_samples + 1, dtype=np.uint64) * np.uint64(GOLDEN_GAMMA)
    )
    for sample, multiplier in enumerate(seeds | np.uint64(1)):
        permuted_hashes = hashes * multiplier
        permuted_hashes[unit_indices] = np.minimum.reduceat(
            unit_hashes * multiplier, unit_starts
        )
        r, log_c, beta = _draw_sampling_parameters(permuted_hashes)
        levels = np.floor(log_weights / r + beta).astype(np.int64)
        log_a = log_c - r * (levels - beta + 1)
        argmins = np.flatnonzero(
            log_a == np.repeat(np.minimum.reduceat(log_a, starts), sizes)
        )
        signatures[text_indices[argmins], sample] = permuted_hashes[argmins] + levels[
            argmins
        ].view(np.uint64)
    return signatures


def _draw_sampling_parameters(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive r, ln c and beta from each hash. ``first / c`` is uniform and independent of c."""
    first = -np.log1p(((hashes >> np.uint64(12)).view(np.int64) + 0.5) * -(2.0**-52))
    second, third = (
        -np.log((mix(hashes).view(np.uint32) + 0.5) * 2.0**-32).reshape(-1, 2).T
    )
    log_c = np.log(first + second)
    r = third + log_c - np.log(first)
    return r, log_c, third / r


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each to a 64-bit key."""
    return (
        mix(signatures)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def weighted_jaccard(shingles: Shingles, idf: np.ndarray) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity for a bounded block of texts.

    The similarity is sum(min weights) / sum(max weights). Each weight is decomposed into one
    increment per occurrence of the shingle. Two texts share occurrences up to the smaller count,
    so the sums of minimum weights can be computed as a matrix product.
    """
    num_texts = len(shingles.offsets) - 1
    text_indices = offsets_to_parent_indices(shingles.offsets)
    totals = np.bincount(text_indices, shingles.weights(idf), num_texts)
    occurrence_offsets = sizes_to_offsets(shingles.counts)
    shingle_indices = offsets_to_parent_indices(occurrence_offsets)
    ordinals = np.arange(len(shingle_indices)) - occurrence_offsets[shingle_indices]
    increments = idf[shingle_indices] * np.where(
        ordinals, np.log1p(1 / np.maximum(ordinals, 1)), 1
    )

    occurrence_keys = shingles.hashes[shingle_indices] + ordinals.view(np.uint64)
    order = np.argsort(occurrence_keys)
    is_first = run_start_mask(occurrence_keys[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    order = order[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    rows = text_indices[shingle_indices[order]]
    values = np.sqrt(increments[order])

    overlap = np.zeros((num_texts, num_texts))
    for chunk in iter_key_runs(columns // max(MATRIX_CELLS // max(num_texts, 1), 1)):
        chunk_columns = columns[chunk] - columns[chunk.start]
        matrix = np.zeros((num_texts, chunk_columns[-1] + 1))
        matrix[rows[chunk], chunk_columns] = values[chunk]
        overlap += matrix @ matrix.T
    np.fill_diagonal(overlap, totals)
    return overlap / np.maximum(
        totals[:, None] + totals - overlap, np.finfo(float).tiny
    )
