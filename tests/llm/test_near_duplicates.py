"""Tests for near-duplicate detection against a brute-force pairwise reference in plain Python."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, repeat

from tallyworks.llm import near_duplicates, queries
from tallyworks.llm.components import connected_components
from tallyworks.llm.expressions import WORD_PATTERN
from tallyworks.llm.frequencies import with_shingle_frequencies
from tallyworks.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyworks.llm.shingles import Shingles, TfIdf, compute_private_shares
from tallyworks.llm.weighted_minhash import weighted_jaccard, weighted_minhashes
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    generate_words,
    sort_nulls_first,
)
from tests.support import rows


def reference_tfidf_weights(texts: list[str], apply_floor: bool) -> list[dict]:
    shingle_counts = []
    for text in texts:
        words = re.findall(WORD_PATTERN, text.lower())
        shingle_counts.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
    doc_frequencies = Counter(
        shingle for counts in shingle_counts for shingle in counts
    )
    min_frequency = max(10, 0.01 * len(texts)) if apply_floor else 1
    idf = {
        shingle: 1 + math.log(len(texts) / max(n, min_frequency))
        for shingle, n in doc_frequencies.items()
    }
    return [
        {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()}
        for counts in shingle_counts
    ]


def reference_weighted_jaccard(a: dict, b: dict) -> float:
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (sum(a.values()) + sum(b.values()) - intersection)


def reference_duplicate_classes(texts: list[str]) -> list[tuple[int, int]]:
    weightings = [
        reference_tfidf_weights(texts, apply_floor) for apply_floor in (False, True)
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        similarities = (
            reference_weighted_jaccard(weights[a], weights[b]) for weights in weightings
        )
        if labels[a] != labels[b] and max(similarities) >= 0.8 - 1e-9:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [*enumerate(labels)]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.random()}"
    return edited_words


def compute_frequencies(texts_df, shingle_size: int, slabs: int):
    return with_shingle_frequencies(
        texts_df,
        shingle_size,
        slabs,
        lambda shingles, _: np.diff(shingles.offsets) >= 0,
    )


def test_weights_and_similarities_match_reference(table):
    texts = [
        f"{generate_text(seed, 60, vocabulary=3)} All rights reserved by us"
        for seed in range(40)
    ]
    frequencies_df = compute_frequencies(
        table([*enumerate(texts)], "id long, text string").repartition(3), 5, 3
    )
    frequencies = np.concatenate(
        [row["frequencies"] for row in sorted(frequencies_df.collect())]
    )
    shingles = Shingles.of(pa.array(texts), 5)
    idfs = TfIdf.of(5, 40, 0.01).idfs(frequencies)
    for idf, apply_floor in zip(idfs, (False, True), strict=True):
        weights = reference_tfidf_weights(texts, apply_floor)
        expected = [
            [reference_weighted_jaccard(a, b) for b in weights] for a in weights
        ]
        assert len(np.unique(shingles.hashes[idf < 1])) > 1
        np.testing.assert_allclose(weighted_jaccard(shingles, idf), expected)


@pytest.mark.parametrize("slabs", [1, 50])
def test_document_frequencies_count_each_row_once(table, slabs):
    records = [
        (1, "a a b"),
        (1, "a a b"),
        (None, "a c"),
        (2, "A c d"),
        (3, None),
        (4, " "),
    ]
    actual = compute_frequencies(
        table(records, "id long, text string"), 1, slabs
    ).collect()
    assert {row["id"]: (row["rows"], sorted(row["frequencies"])) for row in actual} == {
        1: (2, [2, 4]),
        None: (1, [2, 4]),
        2: (1, [1, 2, 4]),
        3: (1, []),
        4: (1, []),
    }


def test_downweights_boilerplate_in_under_one_percent_of_documents(table):
    article = generate_text(0, 400)
    footers = [generate_text(seed, 60) for seed in (1, 2)]
    texts = [f"{article} {footer}" for footer in footers]
    texts += [f"{generate_text(seed, 40)} {footers[seed % 2]}" for seed in range(3, 49)]
    texts += [generate_text(seed, 6) for seed in range(49, 3000)]
    clusters_df = cluster_near_duplicates(table([*enumerate(texts)], DOCS_SCHEMA))
    assert rows(clusters_df.filter("doc_id != class_id")) == [(1, 0)]


def test_matches_do_not_depend_on_size_of_unrelated_documents(spark, table):
    template = generate_text(0, 120)
    pages_df = table(
        [
            (doc_id, f"{template} {generate_text(doc_id, 14)}")
            for doc_id in range(1, 13)
        ],
        DOCS_SCHEMA,
    )
    large_docs_df = spark.range(100, 150).select(
        "id", repeat(col("id").cast("string"), 350_000)
    )
    assert (
        rows(
            cluster_near_duplicates(pages_df.union(large_docs_df)).filter(
                "doc_id != class_id"
            )
        )
        == []
    )


def test_clustering_preserves_duplicate_rows(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REPEAT_RUN", 3)
    records = [(1, "a b")] * 7 + [(2, "a b")] * 3 + [(3, None)] * 2
    clusters_df = cluster_near_duplicates(table(records, DOCS_SCHEMA))
    assert rows(clusters_df) == [(1, 1)] * 7 + [(2, 1)] * 3 + [(3, 3)] * 2


def test_minhash_collision_rate_approximates_weighted_jaccard():
    shingles = Shingles.of(pa.array([generate_text(1, 44)] * 6), 5)
    weights = np.random.default_rng(0).choice([1, 1, 1, 0.01, 0.6, 2, 9], size=(6, 40))
    weights[0], weights[1] = 1, 1.25
    signatures = weighted_minhashes(shingles, weights.ravel(), 4000)
    for a, b in combinations(range(6), 2):
        expected = (
            np.minimum(weights[a], weights[b]).sum()
            / np.maximum(weights[a], weights[b]).sum()
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )


def test_finds_all_matches_when_buckets_exceed_block_size(table, any_size):
    rng = random.Random(0)
    base_words = generate_words(0, 150)
    variants = [
        apply_random_edits(base_words, rng.randint(0, 4), rng) for _ in range(60)
    ]
    variants += [[*words, "more"] for words in variants[::2]]
    edit_chain = [generate_words(1, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    texts = [" ".join(words) for words in variants + edit_chain] + [
        generate_text(seed, 50) for seed in range(5, 200)
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        table([*enumerate(texts)], DOCS_SCHEMA), SimilaritySettings(block_rows=6)
    )
    assert rows(clusters_df) == reference_duplicate_classes(texts)


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Spy on candidate verification and record the number of texts in each tile."""
    tile_sizes = []
    original_verify = near_duplicates._verified_links

    def verify_spy(candidates, assignments_df, *args):
        tile_sizes.extend(
            row["count"] for row in assignments_df.groupBy("tile").count().collect()
        )
        return original_verify(candidates, assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    return tile_sizes


def test_large_duplicate_groups_scale_linearly(table, tiles):
    base_text = generate_text(0, 120)
    texts = [f"{base_text} copy{i}" for i in range(1500)] + [
        generate_text(1, 30)
    ] * 1500
    clusters_df = cluster_near_duplicates(
        table([*enumerate(texts)], DOCS_SCHEMA), SimilaritySettings(block_rows=50)
    )
    assert rows(clusters_df.groupBy("class_id").count()) == [(0, 1500), (1500, 1500)]
    assert sum(tiles) <= 3000 and max(tiles) < 150


def test_templated_pages_scale_linearly_without_losing_matches(table, tiles):
    template = generate_text(0, 120)
    texts = [
        f"{template} {generate_text(seed, 4 + seed % 6, 10**12)}"
        for seed in range(1, 401)
    ]
    texts += [f"{text} again" for text in texts[:12]]
    clusters_df = cluster_near_duplicates(
        table([*enumerate(texts)], DOCS_SCHEMA), SimilaritySettings(block_rows=10)
    )
    expected = reference_duplicate_classes(texts)
    assert (
        rows(clusters_df) == expected and len({label for _, label in expected}) == 400
    )
    assert sum(tiles) < 12 * len(texts)


def test_private_shares_count_shingles_unique_to_a_cluster(table):
    records = [
        (1, 1, "a b c d"),
        (2, 1, "a b e f"),
        (3, 3, "d g"),
        (3, 3, "h i"),
        (4, 4, "f"),
        (5, 5, ""),
    ]
    texts_df = table(records, "id long, label long, text string")
    texts_df = compute_frequencies(texts_df.drop("label"), 1, 2).join(
        texts_df, ["id", "text"]
    )
    shares_df = compute_private_shares(
        texts_df, TfIdf.of(1, len(records), rare_share=0.01)
    )
    assert rows(shares_df) == [(1, 0.75), (2, 0.75), (3, 0.5), (4, 0.0), (5, 0.0)]


def test_handles_edge_cases_column_collisions_and_empty_input(table):
    docs = [
        *EDGE_CASE_ROWS,
        (9007, "The  very same\nROW"),
        (9008, ""),
        (9009, "a row without a key"),
    ]
    docs_df = table(docs, DOCS_SCHEMA).withColumns(
        {"id": lit("own"), "class_id": lit(0)}
    )
    expected = sort_nulls_first({(*doc, "own", 0) for doc in docs if doc[0] != 9007})
    assert rows(drop_near_duplicates(docs_df)) == expected
    assert cluster_near_duplicates(table([], DOCS_SCHEMA)).collect() == []


def test_long_texts_are_not_truncated(table):
    prefix = generate_text(1, 40_000)
    suffix = generate_text(2, 40_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {generate_text(3, 40_000)}",
        f"new {prefix[999:]} {suffix}",
    ]
    clusters_df = cluster_near_duplicates(table([*enumerate(texts)], DOCS_SCHEMA))
    assert rows(clusters_df) == [(0, 0), (1, 1), (2, 0)]


def test_connected_components_maps_shuffled_chain_to_single_root(table):
    ids = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:])] + [(101, 100)]
    components_df = connected_components(table(edges, "child long, parent long"))
    assert rows(components_df) == [(child, 0) for child in range(1, 60)] + [(101, 100)]


def test_query_matches_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert rows(
        queries.near_duplicates(spark, small_dir)
    ) == reference_duplicate_classes(texts)
