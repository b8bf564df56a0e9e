"""SentencePiece encoding and decoding of whole texts."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tallyworks.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    with_computed_columns,
)
from tallyworks.llm.piece_model import BYTE, CONTROL, NORMAL, PieceModel
from tallyworks.llm.texts import Characters
from tallyworks.llm.transducer import SPACE_MARK, PieceTransducer

# The text that SentencePiece outputs when decoding the unknown piece.
UNKNOWN_TEXT = " ⁇ "
# Limits for the per-task cache of encoded segments: number of entries and characters per segment.
SEGMENT_CACHE_SIZE = 300_000
MAX_CACHED_SEGMENT_LENGTH = 32


def encode_texts(
    docs: DataFrame, model: PieceModel, verify: bool = False, text: str = "text"
) -> DataFrame:
    """Tokenise each full text by shortest-path search, adding ``token_ids`` and ``n_tokens``.

    The ids match SentencePiece's own output, without BOS and EOS tokens; ties between unigram
    segmentations are broken deterministically. With ``verify``, a ``round_trip`` column indicates
    whether the ids decode back to the original text. It is false if the model's normaliser changes
    the text, if a character is unknown to a model without byte fallback, or if the text contains
    the SentencePiece whitespace marker.

    A text that is null, empty, or empty after applying the character map has no tokens. Rows are
    encoded independently, so duplicates are preserved and empty input produces empty output.
    Other columns pass through, except that those named like an output column are overwritten.
    No shuffle is required.
    """
    encoder = _Encoder(PieceTransducer(model))
    decoder = _Decoder(model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts)
        checks = [pc.equal(decoder.decode(ids), texts.fill_null(""))] if verify else []
        return [ids, ids.value_lengths(), *checks]

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(docs, make_valid_utf8(text), schema, encode_batch)


def decode_ids(
    df: DataFrame, model: PieceModel, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Decode the token ids into the ``text`` column, replacing it if it exists.

    A null array decodes to null. Control pieces produce no output, null or out-of-vocabulary ids
    are decoded as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    decoder = _Decoder(model)
    return with_computed_columns(
        df, col(ids), f"`{text}` string", lambda batch: [decoder.decode(batch)]
    )


class _Encoder:
    """Splits texts at guaranteed token boundaries and encodes each distinct segment once."""

    def __init__(self, transducer: PieceTransducer) -> None:
        self.machine = transducer
        self.paths: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        transducer = self.machine
        ids = self._search(
            transducer.character_map.rewrite(texts)
            if transducer.character_map
            else texts
        )
        return (
            ids if transducer.byte_ids else _collapse_runs(ids, transducer.unknown_id)
        )

    def _search(self, texts: pa.Array) -> pa.ListArray:
        characters = Characters.of(texts)
        is_boundary = np.ones(len(characters.points) + 1, bool)
        is_boundary[1:-1] = self.machine.may_cut(characters.points)
        is_boundary[characters.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = characters.cut(boundaries)
        segment_offsets = np.searchsorted(boundaries, characters.offsets)
        leading_indices = segment_offsets[:-1][np.diff(segment_offsets) > 0]

        dict_encoded = segments.dictionary_encode()
        distinct_segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        paths = [
            self.paths.get(segment) or self._path(segment, False)
            for segment in distinct_segments
        ]
        paths += [
            self._path(segment, True)
            for segment in segments.take(leading_indices).to_pylist()
        ]
        path_indices = dict_encoded.indices.to_numpy().copy()
        path_indices[leading_indices] = len(distinct_segments) + np.arange(
            len(leading_indices)
        )
        ids = np.frombuffer(b"".join(paths), np.int32)
        sizes = np.fromiter(map(len, paths), np.int64) // ids.itemsize
        segment_tokens = to_list_array(sizes_to_offsets(sizes), ids).take(path_indices)
        return to_list_array(
            segment_tokens.offsets.to_numpy()[segment_offsets], segment_tokens.values
        )

    def _path(self, segment: str, starts_text: bool) -> bytes:
        path = array("i", self.machine.shortest_path(segment, starts_text)).tobytes()
        fits_in_cache = (
            len(self.paths) < SEGMENT_CACHE_SIZE
            and len(segment) <= MAX_CACHED_SEGMENT_LENGTH
        )
        if fits_in_cache and not starts_text:
            self.paths[segment] = path
        return path


def _collapse_runs(id_lists: pa.ListArray, repeated_id: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``repeated_id`` into one within each list."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = run_start_mask(offsets_to_parent_indices(offsets), ids) | (
        ids != repeated_id
    )
    return to_list_array(sizes_to_offsets(keep_mask)[offsets], ids[keep_mask])


class _Decoder:
    """Decodes token ids using a lookup table from each id to its bytes."""

    def __init__(self, model: PieceModel) -> None:
        def piece_to_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece[3:5])
            text_by_type = {NORMAL: piece.replace(SPACE_MARK, " "), CONTROL: ""}
            return text_by_type.get(piece_type, UNKNOWN_TEXT).encode()

        piece_bytes = [
            *map(piece_to_bytes, model.pieces, model.types),
            UNKNOWN_TEXT.encode(),
        ]
        drops_prefix = model.add_dummy_prefix or model.remove_extra_whitespaces
        leading_piece_bytes = [
            value[1:] if drops_prefix and piece.startswith(SPACE_MARK) else value
            for value, piece in zip(piece_bytes, [*model.pieces, ""])
        ]
        self.outside = len(model.pieces)
        self.spellings = pa.array(piece_bytes + leading_piece_bytes, pa.binary())
        self.writes = np.array([len(value) > 0 for value in piece_bytes])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_indices = np.where((ids >= 0) & (ids < self.outside), ids, self.outside)
        has_output = self.writes[lookup_indices]
        offsets = sizes_to_offsets(has_output)[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        lookup_indices = lookup_indices[has_output]
        lookup_indices[offsets[:-1][np.diff(offsets) > 0]] += self.outside + 1
        utf8 = pc.binary_join(
            to_list_array(offsets, self.spellings.take(lookup_indices)), b""
        ).to_pylist()
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [value.decode(errors="replace") for value in utf8],
            pa.string(),
            mask=is_null,
        )
