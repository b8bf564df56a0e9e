"""A convolutional text classifier in NumPy (Kim 2014), on hashed word embeddings.

A word's embedding is the sum of one vector for the word and one for each of its stems, so what is
learned about one inflected form generalizes to the others (after Bojanowski et al. 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.batches import find_indices, iter_slices
from tallyworks.llm.texts import Characters, Words, mix

# A long text is convolved this many windows at a time.
WINDOW_BATCH_SIZE = 16_384
# ID for padding, missing stems and out-of-vocabulary features. Its embedding stays zero.
PADDING_ID = 0
# A word gets initial evidence only if its z-score for the positive class exceeds this threshold.
MIN_CLASS_ASSOCIATION = 2.0
EVIDENCE_STEPS = 30


@dataclass(frozen=True)
class ConvNetSettings:
    """Architecture and training hyperparameters.

    The stems of a word are its prefixes, one for each of ``stem_lengths`` up to the word's length.
    """

    hash_bits: int = 31
    stem_lengths: tuple[int, ...] = (3, 4, 5, 6, 7)
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.1
    word_dropout: float = 0.2
    seed: int = 0


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def hash_words(
    texts: pa.Array, settings: ConvNetSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text as word IDs, and the hash buckets of the word and its stems for each ID.

    Words are lower-cased runs of letters. Their IDs start after ``PADDING_ID``.
    """
    words = Words.of(Characters.of(pc.utf8_lower(texts)).letters_only())
    letters = Characters.of(words.vocabulary)
    starts = letters.offsets[:-1]
    lengths = np.diff(letters.offsets)
    hashes = np.zeros((len(starts) + 1, len(settings.stem_lengths) + 1), np.uint64)
    hashes[words.codes + 1, 0] = words.hashes
    stem_hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, max(settings.stem_lengths, default=0) + 1):
        stem_hashes = mix(
            stem_hashes + letters.points.take(starts + length - 1, mode="clip")
        )
        if length in settings.stem_lengths:
            hashes[1:, settings.stem_lengths.index(length) + 1] = stem_hashes * (
                lengths >= length
            )
    buckets = (hashes >> np.uint64(64 - settings.hash_bits)).astype(np.int32)
    return np.split(words.codes + 1, words.offsets[1:-1]), buckets


@dataclass
class ConvNet:
    """Embeddings, filters of several widths, global max pooling, and a logistic output unit.

    Row ``i + 1`` of ``embeddings`` belongs to the hash bucket ``buckets[i]``. ``filters`` has the
    shape (filter, word in window, dimension), with zeros beyond each filter's width.
    """

    settings: ConvNetSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each text."""
        encoded_texts, buckets = hash_words(texts, self.settings)
        _, pooled = self.pool(encoded_texts, self.embed(self.rows_of(buckets)))
        return sigmoid(
            (pooled.astype(np.float64) * self.weights).sum(axis=1) + self.bias
        )

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Look up the row of ``embeddings`` for each hash bucket."""
        distinct, inverse = np.unique(buckets, return_inverse=True)
        indices = np.searchsorted(self.buckets, distinct)
        is_known = np.append(self.buckets, -1)[indices] == distinct
        return np.where(is_known, indices + 1, PADDING_ID).astype(np.int32)[
            inverse.reshape(buckets.shape)
        ]

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Compute each word's vector by summing the embedding rows of the word and its stems."""
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def pool(
        self, texts: Sequence[np.ndarray], vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the argmax window and max-pooled activation for each text and filter.

        Each text is an array of indices into ``vectors``.
        """
        num_filters, window_size, _ = self.filters.shape
        flat_filters = self.filters.reshape(num_filters, -1)
        best_windows = np.zeros((len(texts), num_filters, window_size), np.int32)
        max_responses = np.full((len(texts), num_filters), -np.inf, np.float32)
        for text_idx, words in enumerate(texts):
            for windows in _iter_window_batches(words, window_size):
                responses = (
                    flat_filters
                    @ vectors.take(windows, axis=0).reshape(len(windows), -1).T
                )
                best_idx = responses.argmax(axis=1)
                batch_max = responses[np.arange(num_filters), best_idx]
                is_higher = batch_max > max_responses[text_idx]
                max_responses[text_idx, is_higher] = batch_max[is_higher]
                best_windows[text_idx, is_higher] = windows[best_idx[is_higher]]
        return best_windows, np.maximum(max_responses + self.filter_bias, 0)


def _iter_window_batches(words: np.ndarray, window_size: int) -> Iterator[np.ndarray]:
    """Yield bounded batches of sliding windows: one per word, plus an all-padding window."""
    padded = np.concatenate([words, np.full(window_size, PADDING_ID, np.int32)])
    num_windows = len(words) + 1
    for batch_start in range(0, num_windows, WINDOW_BATCH_SIZE):
        starts = np.arange(
            batch_start, min(batch_start + WINDOW_BATCH_SIZE, num_windows)
        )
        yield padded[starts[:, None] + np.arange(window_size)]


def train_convnet(
    positive: pa.Array, negative: pa.Array, settings: ConvNetSettings
) -> ConvNet:
    """Train all layers with AdaGrad on the logistic loss. Training is deterministic."""
    rng = np.random.default_rng(settings.seed)
    texts, buckets = _hash_words_in_slices([positive, negative], settings)
    labels = np.arange(len(texts)) < len(positive)
    shared_buckets, doc_freq = _find_shared_buckets(texts, buckets)
    net = _init_convnet(shared_buckets, settings, rng)
    word_rows = np.column_stack([net.rows_of(column) for column in buckets.T])
    net.embeddings[1:, 0] = _estimate_word_evidence(
        texts[: len(positive)], word_rows, doc_freq, labels.mean()
    )
    evidence = net.embeddings[word_rows, 0].sum(axis=1)

    dense_params = (net.filters, net.filter_bias, net.weights, net.bias)
    dense_accumulators = [np.full_like(param, 1e-3) for param in dense_params]
    embedding_accumulator = np.full_like(net.embeddings, 1e-1)
    filter_mask = net.filters != 0
    for batch in _iter_minibatches(len(texts), settings, rng):
        masked_texts = [
            _apply_word_dropout(texts[i], evidence, settings.word_dropout, rng)
            for i in batch
        ]
        rows, grad_embeddings, *dense_grads = _compute_gradients(
            net, word_rows, masked_texts, labels[batch]
        )
        dense_grads[0] *= filter_mask
        for param, accumulator, grad in zip(
            dense_params, dense_accumulators, dense_grads
        ):
            accumulator += grad**2
            param -= settings.learning_rate * grad / np.sqrt(accumulator)
        embedding_accumulator[rows] += grad_embeddings**2
        step = (
            settings.learning_rate
            * grad_embeddings
            / np.sqrt(embedding_accumulator[rows])
        )
        net.embeddings[rows] -= step
        net.embeddings[PADDING_ID] = 0
    return net


def _hash_words_in_slices(
    text_arrays: Sequence[pa.Array], settings: ConvNetSettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Apply ``hash_words`` to large inputs one slice at a time, merging the vocabularies."""
    texts = []
    vocab_buckets = np.zeros((1, len(settings.stem_lengths) + 1), np.int32)
    for text_array in text_arrays:
        for row_slice in iter_slices(text_array):
            encoded_texts, buckets = hash_words(text_array[row_slice], settings)
            word_ids = find_indices(vocab_buckets[:, 0], buckets[:, 0]).copy()
            is_new = word_ids < 0
            word_ids[is_new] = len(vocab_buckets) + np.arange(is_new.sum())
            vocab_buckets = np.concatenate([vocab_buckets, buckets[is_new]])
            texts += [word_ids[text] for text in encoded_texts]
    return texts, vocab_buckets


def _find_shared_buckets(
    texts: Sequence[np.ndarray], buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash buckets used by multiple texts, and their document frequencies."""
    column_results = []
    for column in buckets.T:
        used_buckets = np.concatenate(
            [_unique_non_padding(column[text]) for text in texts]
        )
        distinct, doc_freq = np.unique(used_buckets, return_counts=True)
        column_results.append((distinct[doc_freq > 1], doc_freq[doc_freq > 1]))
    shared_buckets, doc_freq = map(np.concatenate, zip(*column_results))
    distinct, inverse = np.unique(shared_buckets, return_inverse=True)
    return distinct, np.bincount(inverse, doc_freq)


def _unique_non_padding(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values, excluding ``PADDING_ID``."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[np.diff(sorted_values, prepend=PADDING_ID) > 0]


def _init_convnet(
    buckets: np.ndarray, settings: ConvNetSettings, rng: np.random.Generator
) -> ConvNet:
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filter_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    embeddings = rng.normal(0, 0.02, (len(buckets) + 1, settings.dimensions))
    embeddings[PADDING_ID] = 0
    filters = rng.normal(0, 0.3, (len(widths), widths.max(), settings.dimensions))
    filters[:, :, 0] = 1 / np.sqrt(widths)[:, None]
    params = (
        embeddings,
        filters * filter_mask,
        np.zeros(len(widths)),
        np.full(len(widths), 0.3),
        [-2],
    )
    return ConvNet(
        settings, buckets, *(np.asarray(param, np.float32) for param in params)
    )


def _estimate_word_evidence(
    positives: Sequence[np.ndarray],
    word_rows: np.ndarray,
    doc_freq: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Estimate the probability that each word or stem makes a text positive.

    The result initializes one embedding dimension. Max pooling passes a gradient to one window per
    filter, so random initialization rarely finds the few discriminative words of a long text. A few
    EM steps on a noisy-or model identify them, starting from the features overrepresented in
    positive texts. ``prior`` is the fraction of all texts that are positive.
    """
    rows_per_text = [_unique_non_padding(word_rows[text]) - 1 for text in positives]
    positive_freq = np.zeros(len(doc_freq))
    for text_rows in rows_per_text:
        positive_freq[text_rows] += 1
    z_scores = (positive_freq - prior * doc_freq) / np.sqrt(
        doc_freq * prior * (1 - prior)
    )
    rows_per_text = [
        text_rows[z_scores[text_rows] > MIN_CLASS_ASSOCIATION]
        for text_rows in rows_per_text
    ]
    rows = np.concatenate(rows_per_text)
    text_indices = np.repeat(np.arange(len(rows_per_text)), [*map(len, rows_per_text)])
    evidence = np.full(len(doc_freq), 1e-3)
    for _ in range(EVIDENCE_STEPS):
        log_prob_negative = np.bincount(
            text_indices, np.log1p(-evidence[rows]), len(rows_per_text)
        )
        responsibilities = (
            evidence[rows] / (1 - 0.99 * np.exp(log_prob_negative))[text_indices]
        )
        evidence = np.bincount(rows, responsibilities, len(doc_freq)) / (doc_freq + 2)
    return evidence


def _apply_word_dropout(
    words: np.ndarray,
    evidence: np.ndarray,
    dropout_rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Randomly replace words with padding, always keeping one with positive ``evidence``, if any.

    A positive text that lost all such words would train the network to treat its neutral words as
    positive signals.
    """
    draws = rng.random(len(words))
    scores = evidence[words] * draws
    is_protected = (scores > 0) & (scores == scores.max(initial=0))
    return np.where((draws >= dropout_rate) | is_protected, words, PADDING_ID)


def _iter_minibatches(
    num_examples: int, settings: ConvNetSettings, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    steps_per_epoch = -(-num_examples // settings.batch_size)
    for _ in range(max(settings.epochs, -(-settings.min_steps // steps_per_epoch))):
        yield from np.array_split(rng.permutation(num_examples), steps_per_epoch)


def _compute_gradients(
    net: ConvNet, word_rows: np.ndarray, texts: Sequence[np.ndarray], labels: np.ndarray
) -> list[np.ndarray]:
    """Return the active embedding rows and the mean loss gradients for them and later layers."""
    words, word_indices = np.unique(
        np.concatenate([[PADDING_ID], *texts]), return_inverse=True
    )
    vectors = net.embed(word_rows[words])
    windows, pooled = net.pool(
        np.split(word_indices[1:], np.cumsum([*map(len, texts)])[:-1]), vectors
    )
    error = (sigmoid(pooled @ net.weights + net.bias) - labels) / len(texts)
    grad_responses = error[:, None] * net.weights * (pooled > 0)
    grad_words = grad_responses[:, :, None, None] * net.filters
    rows, inverse = np.unique(word_rows[words[windows]], return_inverse=True)
    grad_embeddings = np.zeros((len(rows), vectors.shape[1]), np.float32)
    np.add.at(
        grad_embeddings, inverse.reshape(*windows.shape, -1), grad_words[:, :, :, None]
    )
    grad_filters = np.einsum("tf,tfwd->fwd", grad_responses, vectors[windows])
    return [
        rows,
        grad_embeddings,
        grad_filters,
        grad_responses.sum(axis=0),
        error @ pooled,
        error.sum(),
    ]
