"""Test substring deduplication against a brute-force reference that counts every n-gram."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import queries, sql
from tallyworks.llm.expressions import WORD_PATTERN
from tallyworks.llm.substrings import remove_repeated_passages
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    sort_nulls_first,
)
from tests.support import get_physical_plan, rows


def reference_substring_dedup(docs: list[tuple], window: int) -> list[tuple]:
    words_per_doc = [re.findall(WORD_PATTERN, text or "") for _, text in docs]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_per_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(docs, words_per_doc, ngrams_per_doc):
        repeated_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in repeated_positions
        )
        results.append((doc_id, len(words), len(repeated_positions), deduplicated_text))
    return sort_nulls_first(results)


@pytest.mark.parametrize(
    ("window", "slab_bytes"), [(1, 10**6), (4, 500), (11, 500), (12, 10**6)]
)
def test_dense_repeats_match_reference(table, window, slab_bytes):
    docs = [
        (seed, generate_text(seed, 2 * seed, vocabulary=2)) for seed in range(40)
    ] + EDGE_CASE_ROWS
    result_df = remove_repeated_passages(
        table(docs, DOCS_SCHEMA), window, slab_bytes=slab_bytes
    )
    assert rows(result_df.drop("repeats")) == reference_substring_dedup(docs, window)


def test_detects_only_full_window_repeats_at_any_offset(table):
    docs, expected = [], []
    for offset in range(40):
        for length in (34, 35):
            passage = generate_text(1000 * length + offset, length)
            for prefix_len in (offset, 3 * offset + 1):
                doc_id = len(docs)
                docs.append(
                    (
                        doc_id,
                        f"{generate_text(doc_id, prefix_len)}\n{passage}\tend{doc_id}",
                    )
                )
                expected.append(
                    (doc_id, [(prefix_len, prefix_len + 35)] if length == 35 else [])
                )
    result_df = remove_repeated_passages(table(docs, DOCS_SCHEMA), slab_bytes=4000)
    assert rows(result_df, "doc_id", "repeats") == expected


def test_handles_long_texts_skew_and_intra_document_repeats(table):
    passage = generate_text(1, 60)
    docs = [(doc_id, f"start{doc_id} {passage}") for doc_id in range(300)]
    docs += [
        (300, f"{generate_text(2, 60_000)} {passage}"),
        (301, "la " * 36),
        (302, "lo " * 35),
    ]
    result_df = remove_repeated_passages(table(docs, DOCS_SCHEMA), slab_bytes=50_000)
    assert rows(result_df.drop("repeats")) == reference_substring_dedup(docs, 35)


def test_handles_column_collisions_null_text_and_empty_input(table):
    docs_df = table([(1, None)], DOCS_SCHEMA).withColumns(
        {"slab": lit(1), "n_words": lit("own")}
    )
    assert rows(remove_repeated_passages(docs_df)) == [(1, 0, 0, [], "")]
    assert remove_repeated_passages(table([], DOCS_SCHEMA)).collect() == []


def test_query_matches_sql_and_shuffles_texts_once(spark, small_dir):
    result_df = queries.repeated_passages(spark, small_dir)
    assert_same_table(result_df, run_sql(sql.REPEATED_PASSAGES, small_dir))
    result_df.collect()
    assert get_physical_plan(result_df).count("ReusedExchange") == 2
