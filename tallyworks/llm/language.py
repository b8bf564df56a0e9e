"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-versus-one linear SVMs on hashed character n-grams. Each second-stage classifier
is trained on only two related languages, so it learns just the features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, struct

from tallyworks.llm.batches import (
    offsets_to_parent_indices,
    iter_slices,
    with_computed_columns,
)
from tallyworks.llm.convnet import sigmoid
from tallyworks.llm.sampling import SampleLimits
from tallyworks.llm.svm import OneVersusOne, SparseRow
from tallyworks.llm.texts import SPACE, code_points

UNDETERMINED = "und"
TRAINING_SAMPLE_LIMITS = SampleLimits(rows=4_000, text_bytes=12 << 20)

# ISO 639-1 codes by language family. Any other code is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms su tl",
}

LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 14
# Knuth's multiplier for hashing 32-bit values.
NGRAM_HASH_MULTIPLIER = np.uint32(2654435761)
# Feature vectors are dense, so limit the rows per slice to bound memory use.
SLICE_ROWS = 128
# Maps a margin of 1, the training target for every example, to a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0
# Word counts of the excerpts sampled from each training text to improve accuracy on short texts.
EXCERPT_WORDS = (2, 4, 12)


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus a language classifier for each family."""

    families: OneVersusOne
    languages: Mapping[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, confidence and language family of each text."""
        vectors = vectorize_ngrams(texts)
        language = np.full(len(texts), UNDETERMINED, object)
        family = language.copy()
        confidence = np.zeros(len(texts))
        if self.languages:
            has_letter = vectors.any(axis=1)
            family[has_letter], margins = self.families.decide(vectors[has_letter])
            confidence[has_letter] = sigmoid(CONFIDENCE_SLOPE * margins)
        for family_name, classifier in self.languages.items():
            in_family = (family == family_name) & has_letter
            language[in_family], margins = classifier.decide(vectors[in_family])
            confidence[in_family] *= sigmoid(CONFIDENCE_SLOPE * margins)
        return language, confidence, family


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE_LIMITS,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Train on a sample of full labelled texts, balanced by ``language`` and capped by ``limits``.

    Texts are deduplicated, and those without letters are skipped. A code like ``pt-BR`` belongs to
    the family of ``pt``. Any number of languages is supported. If a language's sample quota is too
    small to include a text with a letter, its shortest such text is used instead.
    """
    labelled_df = docs.select(key, language, make_valid_utf8(text)).toDF(
        "id", "label", "text"
    )
    label_counts = limits.count_labels(labelled_df)
    samples = limits.collect_texts(
        limits.shortlist(labelled_df, label_counts), len(label_counts)
    )
    samples = {code: texts for code, texts in samples.items() if _has_letter(texts)}
    if missing := label_counts.keys() - samples.keys():
        samples |= _get_shortest_texts(labelled_df, missing)
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    examples = defaultdict(dict)
    for code, texts in samples.items():
        if rows := _to_sparse_rows(texts) + _to_sparse_rows(
            _sample_excerpts(texts, limits.seed)
        ):
            examples[family_by_code.get(code.lower().partition("-")[0], code)][
                code
            ] = rows
    rows_by_family = {
        family: sum(rows_by_code.values(), [])
        for family, rows_by_code in examples.items()
    }
    num_features = 1 << FEATURE_BITS
    return LanguageModel(
        OneVersusOne.fit(rows_by_family, num_features),
        {
            family: OneVersusOne.fit(rows_by_code, num_features)
            for family, rows_by_code in examples.items()
        },
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1 and ``family``, using the full text.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the
    model had no training data. Ties resolve to the first label in sort order. Rows are classified
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    pass through, unless an output column of the same name replaces them.
    """
    schema = "lang_pred string, score double, family string"
    return with_computed_columns(
        docs, make_valid_utf8(text), schema, model.predict, SLICE_ROWS
    )


def vectorize_ngrams(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of each text's hashed n-gram counts.

    N-grams come from lower-cased runs of letters, padded with a space at either end. A text without
    letters gets a zero vector.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    chars, offsets = code_points(padded)
    is_letter = np.strings.isalpha(chars.view("U1"))
    chars = np.where(is_letter, chars, np.uint32(SPACE))
    row_offsets = offsets_to_parent_indices(offsets).astype(np.uint32) << np.uint32(
        FEATURE_BITS
    )
    flat_indices = []
    hashes = chars * NGRAM_HASH_MULTIPLIER
    is_ngram = is_letter
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        features = hashes >> np.uint32(32 - FEATURE_BITS)
        flat_indices.append((row_offsets[: len(features)] | features)[is_ngram])
        hashes = (hashes[:-1] ^ chars[length:]) * NGRAM_HASH_MULTIPLIER
        if length == 1:
            is_ngram = is_letter[:-1] | is_letter[1:]
        else:
            is_ngram = is_ngram[:-1] & is_letter[length - 1 : -1]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) << FEATURE_BITS
    )
    frequencies = counts.astype(np.float32).reshape(len(texts), -1)
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    return np.sqrt(frequencies, out=frequencies)


def _has_letter(texts: pa.Array) -> bool:
    return pc.any(pc.match_substring_regex(texts, LETTER_PATTERN)).as_py()


def _get_shortest_texts(
    labelled_df: DataFrame, labels: Collection[str]
) -> dict[str, pa.Array]:
    valid_df = labelled_df.filter(
        col("label").isin(*labels) & col("text").rlike(LETTER_PATTERN)
    )
    shortest_df = valid_df.groupBy("label").agg(
        F.min(struct(octet_length("text"), "text"))["text"]
    )
    return {label: pa.array([text]) for label, text in sorted(shortest_df.collect())}


def _to_sparse_rows(texts: pa.Array) -> list[SparseRow]:
    return [
        (indices.astype(np.int32), vector[indices])
        for row_slice in iter_slices(texts, rows=SLICE_ROWS)
        for vector in vectorize_ngrams(texts[row_slice])
        if len(indices := np.flatnonzero(vector > 0))
    ]


def _sample_excerpts(texts: pa.Array, seed: int) -> pa.Array:
    rng = np.random.default_rng(seed)
    excerpts = []
    for text in texts.to_pylist():
        words = text.split()
        for length in EXCERPT_WORDS:
            start = rng.integers(max(len(words) - length, 0) + 1)
            excerpts.append(" ".join(words[start : start + length]))
    return pa.array(excerpts, pa.string())
