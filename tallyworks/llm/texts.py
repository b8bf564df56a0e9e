"""Flat character and word arrays for a batch of texts, and rolling hashes of word windows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyworks.llm.batches import to_list_array, sizes_to_offsets

SPACE = ord(" ")

# Odd 64-bit constants from SplitMix64: the increment and the two finaliser multipliers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(MIX_MULTIPLIER_1)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(MIX_MULTIPLIER_2)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``strings`` and the offsets of their boundaries."""
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return points, sizes_to_offsets(np.fromiter(map(len, strings), np.int64))


@dataclass(frozen=True)
class Characters:
    """Concatenated texts as code points and UTF-8 bytes; nulls are treated as empty.

    Text ``i`` is ``points[offsets[i]:offsets[i + 1]]``, and code point ``j`` is
    ``utf8[byte_offsets[j]:byte_offsets[j + 1]]``.
    """

    points: np.ndarray
    offsets: np.ndarray
    utf8: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        strings = texts.fill_null("").to_pylist()
        utf8 = np.frombuffer("".join(strings).encode(), np.uint8)
        is_lead_byte = np.append(utf8 & 0xC0 != 0x80, True)
        return cls(
            *code_points(strings), utf8, np.flatnonzero(is_lead_byte).astype(np.int32)
        )

    def is_letter(self) -> np.ndarray:
        """Return a mask of the code points that are letters in any script."""
        return np.strings.isalpha(self.points.view("U1"))

    def cut(self, boundaries: np.ndarray) -> pa.Array:
        """Return the substrings between consecutive ``boundaries``, given as code point offsets."""
        return _to_string_array(self.byte_offsets[boundaries], self.utf8)

    def letters_only(self) -> pa.Array:
        """Return the texts with all non-letter characters replaced by spaces."""
        letter_mask = np.repeat(self.is_letter(), np.diff(self.byte_offsets))
        return _to_string_array(
            self.byte_offsets[self.offsets], np.where(letter_mask, self.utf8, SPACE)
        )


def _to_string_array(byte_offsets: np.ndarray, utf8: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(byte_offsets), pa.py_buffer(utf8)
    return pa.StringArray.from_buffers(len(byte_offsets) - 1, *buffers)


@dataclass(frozen=True)
class Words:
    """Flat, dictionary-encoded words of texts split on ASCII whitespace; nulls have no words.

    ``codes[offsets[i]:offsets[i + 1]]`` are the ``vocabulary`` indices of the words in text
    ``i``. Python-level processing runs once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_non_empty).dictionary_encode()
        vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        codes = encoded.indices.to_numpy()
        offsets = sizes_to_offsets(is_non_empty)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, codes, offsets, hashes[codes])

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.codes)) - np.repeat(self.offsets[:-1], self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))

    def window_hashes(
        self, starts: np.ndarray, widths: int | np.ndarray, base: int = GOLDEN_GAMMA
    ) -> np.ndarray:
        """Compute a 64-bit rolling hash of the ``widths`` words at each offset in ``starts``.

        A different odd ``base`` gives an independent hash.
        """
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, base, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(n_words, pow(base, -1, 2**64), np.uint64))
        return mix(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, joined by single spaces."""
        word_lists = to_list_array(
            sizes_to_offsets(mask)[self.offsets], self.vocabulary.take(self.codes[mask])
        )
        return pc.binary_join(word_lists, " ")
