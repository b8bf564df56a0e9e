"""Tests for the transducer-based tokenizer: SentencePiece parity and encode/decode round trips."""

import os
import random
import re
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyworks.errors import InputError
from tallyworks.llm import queries
from tallyworks.llm.piece_model import DEFAULT_MODEL_FILE, read_piece_model
from tallyworks.llm.pieces import decode_ids, encode_texts
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, sort_nulls_first
from tests.support import rows

# Protobuf-encoded settings in the model file, with enough surrounding bytes to locate them.
UNIGRAM_TYPE, BPE_TYPE, WORD_TYPE = (
    b"\x18%c\x20\x80\xfa" % type_id for type_id in (1, 2, 3)
)
KEEPS_SPACES = b"\x18\x01\x20\x00"
DROPS_SPACES = b"\x18\x01\x20\x01"
BYTE_PIECE_PATTERN = re.compile(rb"\n\x0f\n\x06<0x[0-9A-F]{2}>\x15\0{4}\x18\x06")
NO_BYTE_FALLBACK = b"\x12\x03\x98\x02\x00"


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def hard_docs(library) -> list[tuple]:
    """Generate documents from random pieces, whitespace runs and out-of-vocabulary characters."""
    rng = random.Random(0)
    fragments = [
        library.id_to_piece(token_id).replace("▁", " ")
        for token_id in range(0, 32_000, 3)
    ]
    fragments += [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\r\n",
        "\t",
        "\U0001f9ea",
        "aaa",
        "===",
        "<s>",
    ] * 300
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [" " * length + "x" for length in range(40)] + [
        "ab" * 20_000,
        "= " * 20_000,
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def variant(model_file: Path, output_dir: Path, old: bytes, new: bytes) -> str:
    """Write a copy of the model with one setting replaced and return its path."""
    head, match, tail = model_file.read_bytes().rpartition(old)
    assert match
    (output_dir / "variant.model").write_bytes(head + new + tail)
    return str(output_dir / "variant.model")


def test_token_ids_match_sentencepiece_and_round_trip(table, library, hard_docs):
    model = read_piece_model()
    encoded_df = encode_texts(table(hard_docs, DOCS_SCHEMA), model)
    decoded_df = decode_ids(encoded_df.drop("text"), model)
    assert rows(decoded_df, "doc_id", "token_ids", "text") == sort_nulls_first(
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in hard_docs
    )


def test_supports_normaliser_that_removes_extra_whitespace(
    table, model_file, tmp_path, hard_docs
):
    path = variant(model_file, tmp_path, KEEPS_SPACES, DROPS_SPACES)
    processor = SentencePieceProcessor(model_file=path)
    model = read_piece_model(path)
    assert model.remove_extra_whitespaces
    assert rows(
        encode_texts(table(hard_docs, DOCS_SCHEMA), model), "doc_id", "token_ids"
    ) == sort_nulls_first(
        (doc_id, processor.encode(text or "")) for doc_id, text in hard_docs
    )


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_supports_normaliser_with_character_map(
    table, model_file, tmp_path, hard_docs, rules
):
    path = Path(variant(model_file, tmp_path, KEEPS_SPACES, DROPS_SPACES))
    normaliser = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path.write_bytes(path.read_bytes() + normaliser.serialized_model_proto())
    processor = SentencePieceProcessor(model_file=str(path))
    model = read_piece_model(str(path))
    rng = random.Random(1)
    alphabet = "aeA <ﬁ½Ｗ㍿ｶﾞß´̸̣́가　\t\x01"
    texts = ["".join(rng.choices(alphabet, k=i % 20)) for i in range(900)]
    docs = [*hard_docs, *enumerate(texts, 2000)]
    assert model.character_map
    assert rows(
        encode_texts(table(docs, DOCS_SCHEMA), model), "doc_id", "token_ids"
    ) == sort_nulls_first(
        (doc_id, processor.encode(text or "")) for doc_id, text in docs
    )


def test_supports_model_without_byte_fallback(table, model_file, tmp_path, hard_docs):
    path = tmp_path / "variant.model"
    path.write_bytes(
        BYTE_PIECE_PATTERN.sub(b"", model_file.read_bytes()) + NO_BYTE_FALLBACK
    )
    processor = SentencePieceProcessor(model_file=str(path))
    model = read_piece_model(str(path))
    assert processor.encode("a\U0001f9ea\n\U0001f9eab").count(processor.unk_id()) == 1
    assert rows(
        encode_texts(table(hard_docs, DOCS_SCHEMA), model), "doc_id", "token_ids"
    ) == sort_nulls_first(
        (doc_id, processor.encode(text or "")) for doc_id, text in hard_docs
    )


def test_unigram_selects_highest_scoring_segmentation(
    table, model_file, tmp_path, hard_docs
):
    model = read_piece_model(variant(model_file, tmp_path, BPE_TYPE, UNIGRAM_TYPE))
    scores = dict(zip(model.pieces, model.scores))

    @cache
    def get_best_score(suffix: str) -> float:
        prefixes = [
            suffix[:end] for end in range(1, len(suffix) + 1) if suffix[:end] in scores
        ]
        return max(
            (
                scores[prefix] + get_best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = [
        (doc_id, "a" + re.sub("[^a-z]", "", text)) for doc_id, text in hard_docs[:500]
    ]
    for row in encode_texts(table(words, DOCS_SCHEMA), model, verify=True).collect():
        assert row.round_trip
        assert sum(
            model.scores[token_id] for token_id in row.token_ids
        ) == get_best_score(f"▁{row.text}")


def test_decodes_special_and_invalid_token_ids(table, library):
    hello_ids = library.encode("hello world")
    valid_sequences = [
        [],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [3 + 0xFF, *hello_ids],
        [3 + 0x20, *hello_ids],
    ]
    cases = [*enumerate(valid_sequences), (7, None), (8, [None]), (9, [32_000])]
    decoded_df = decode_ids(
        table(cases, "doc_id long, token_ids array<int>"), read_piece_model()
    )
    assert rows(decoded_df, "doc_id", "text") == [
        *enumerate(map(library.decode, valid_sequences)),
        (7, None),
        (8, " ⁇ "),
        (9, " ⁇ "),
    ]


def test_handles_whitespace_marker_column_collisions_and_empty_input(table):
    model = read_piece_model()
    docs_df = table([(1, "a▁b"), (2, None)], DOCS_SCHEMA).withColumn(
        "n_tokens", lit("old")
    )
    encoded_df = encode_texts(docs_df, model, verify=True)
    assert rows(encoded_df, "doc_id", "n_tokens", "round_trip") == [
        (1, 2, False),
        (2, 0, True),
    ]
    assert encode_texts(table([], DOCS_SCHEMA), model).collect() == []


def test_rejects_unsupported_model_type(model_file, tmp_path):
    with pytest.raises(InputError, match="not supported"):
        read_piece_model(variant(model_file, tmp_path, BPE_TYPE, WORD_TYPE))


def test_query_matches_sentencepiece(spark, small_dir, library):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    expected_ids = library.encode(docs["text"].to_pylist())
    assert rows(queries.piece_encoding(spark, small_dir)) == [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in zip(docs["doc_id"].to_pylist(), expected_ids)
    ]
