"""Tests for raking to target marginals and the resulting document sample."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyworks.llm import queries
from tallyworks.llm.mixing import (
    BALANCED_MIX,
    TOKEN_SHARE,
    Marginal,
    sample_to_target_mix,
    build_sampling_plan,
)
from tallyworks.llm.topics import with_topics
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import rows

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


def sum_tokens_by(df, group_col: str, tokens_expr: str) -> dict:
    return dict(df.groupBy(group_col).agg(F.sum(expr(tokens_expr))).collect())


def test_sample_matches_all_three_marginals(table, any_size):
    rng, records = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice(["web", "web", "web", "books", None])
        lang = rng.choice(["en", "en", "en", "de"] if source == "web" else ["en", "de"])
        records.append((doc_id, source, lang, rng.choice("aab"), rng.randint(1, 100)))
    target_shares = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"a": 0.55, "b": 0.45},
    }
    docs_df = table(records, SCHEMA)
    marginals = [Marginal(*item) for item in target_shares.items()]
    mixed_df = sample_to_target_mix(docs_df, marginals, token_share=0.4)
    token_budget = 0.4 * sum(record[-1] for record in records)
    for column, shares in target_shares.items():
        target_tokens = {value: share * token_budget for value, share in shares.items()}
        assert sum_tokens_by(
            mixed_df, column, "n_tokens * probability"
        ) == pytest.approx(target_tokens, rel=1e-4)
        assert sum_tokens_by(
            mixed_df, column, "n_tokens * int(sampled)"
        ) == pytest.approx(target_tokens, rel=0.06)
    assert rows(sample_to_target_mix(docs_df.repartition(7), marginals, 0.4)) == rows(
        mixed_df
    )


def test_fully_samples_undersized_source_and_excludes_unlisted_source(table):
    token_counts = {"big": 700, "medium": 200, "tiny": 10, "unlisted": 90}
    docs_df = table(
        [(0, source, "en", "a", n_tokens) for source, n_tokens in token_counts.items()],
        SCHEMA,
    )
    marginals = [
        Marginal("lang"),
        Marginal("source", {"big": 1, "medium": 1, "tiny": 1, "absent": 5}),
    ]
    plan_df = build_sampling_plan(
        docs_df, marginals, token_share=0.29, tokens="n_tokens"
    )
    assert dict(rows(plan_df, "source", "probability")) == pytest.approx(
        {"big": 0.2, "medium": 0.7, "tiny": 1, "unlisted": 0}, abs=1e-4
    )


def test_last_marginal_takes_precedence_on_conflict(table, caplog):
    docs_df = table([(1, "web", "en", "a", 100), (2, "books", "de", "a", 100)], SCHEMA)
    marginals = [
        Marginal("lang", {"en": 3, "de": 1}),
        Marginal("source", {"web": 1, "books": 3}),
    ]
    plan_df = build_sampling_plan(
        docs_df, marginals, token_share=0.4, tokens="n_tokens"
    )
    assert dict(rows(plan_df, "source", "probability")) == pytest.approx(
        {"web": 0.2, "books": 0.6}
    )
    assert "cannot all be met" in caplog.text


def test_handles_edge_cases_column_collisions_and_empty_input(table, any_size):
    records = [
        (None, None, None, None, None),
        (1, "web", "en", "a", -5),
        *[(2, "web", "en", "a", 9)] * 2,
    ]
    colliding_cols = ("probability", "Sampled", "_route", "_other_lang")
    docs_df = table(records, SCHEMA).withColumns(
        dict.fromkeys(colliding_cols, lit("old"))
    )
    assert rows(
        sample_to_target_mix(docs_df, BALANCED_MIX, 1),
        "doc_id",
        "probability",
        "sampled",
    ) == [(None, 0, False), (1, 1, True), (2, 1, True), (2, 1, True)]
    assert sample_to_target_mix(table([], SCHEMA), BALANCED_MIX, 0.5).collect() == []


def test_assigns_topic_with_most_distinct_keyword_matches(table):
    texts = [
        None,
        "",
        "Bank bank bank server token",
        "league court",
        "la " * 100_000 + "Arzt",
    ]
    assert rows(
        with_topics(table([*enumerate(texts)], DOCS_SCHEMA)),
        "doc_id",
        "n_words",
        "topic",
    ) == [
        (0, 0, "general"),
        (1, 0, "general"),
        (2, 5, "software"),
        (3, 2, "legal"),
        (4, 100_001, "health"),
    ]


def test_query_applies_temperature_sampling_to_every_marginal(spark, small_dir):
    mixed_df = queries.source_mix(spark, small_dir)
    for marginal in BALANCED_MIX:
        token_counts = sum_tokens_by(mixed_df, marginal.column, "n_words")
        scale = (
            TOKEN_SHARE
            * sum(token_counts.values())
            / sum(n**marginal.exponent for n in token_counts.values())
        )
        assert sum_tokens_by(
            mixed_df, marginal.column, "n_words * probability"
        ) == pytest.approx(
            {value: scale * n**marginal.exponent for value, n in token_counts.items()},
            rel=1e-3,
        )
