"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyworks.llm import tables
from tallyworks.llm.language import fit_language_model, identify_languages
from tallyworks.llm.mixing import BALANCED_MIX, TOKEN_SHARE, sample_to_target_mix
from tallyworks.llm.near_duplicates import cluster_near_duplicates
from tallyworks.llm.neighbours import build_index, search
from tallyworks.llm.piece_model import read_piece_model
from tallyworks.llm.pieces import encode_texts
from tallyworks.llm.pii import detect_pii
from tallyworks.llm.quality import apply_quality_rules
from tallyworks.llm.substrings import remove_repeated_passages
from tallyworks.llm.topics import with_topics
from tallyworks.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from tallyworks.llm.urls import RULE_SCHEMA, apply_url_rules
from tallyworks.sources.tables import literal_table
from tallyworks.storage import materialize

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# PII types that are counted and hashed separately from the rest.
BASE_KINDS = ("email", "ip", "card", "phone")


def is_held_out() -> Column:
    """Return whether a document is in the 25% test split, which is never used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and apply both the global and per-language thresholds."""
    docs = tables.documents(spark, data_dir)
    train_labels = tables.read_toxicity_labels(spark, data_dir).filter(~is_held_out())
    scored_docs = score_toxicity(docs, fit_toxicity(docs, train_labels))
    scores = materialize(scored_docs.select("doc_id", "lang", "score"))
    return flag_toxic(scores, calibrate_thresholds(scores, train_labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, confidence score and language family."""
    docs = tables.documents(spark, data_dir)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    ).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "family")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page URL is allowed or blocked, along with the matching rule."""
    rules = literal_table(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(tables.read_page_urls(spark, data_dir), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, whether they alone reject it, and the overall result."""
    n_words = col("n_words")
    base_failed = (n_words < 10) | (100 * col("n_repeat_words") > 20 * n_words)
    return apply_quality_rules(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return detect_pii(tables.documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = tables.embeddings(spark, data_dir)
    return search(build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its first member."""
    return cluster_near_duplicates(tables.documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in a mix balanced by word count."""
    docs_with_topics = with_topics(tables.documents(spark, data_dir))
    docs = materialize(
        docs_with_topics.select("doc_id", "source", "lang", "topic", "n_words")
    )
    return sample_to_target_mix(docs, BALANCED_MIX, TOKEN_SHARE, tokens="n_words")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode back to its text."""
    encoded = encode_texts(
        tables.documents(spark, data_dir), read_piece_model(), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a digest of each cleaned text."""
    return remove_repeated_passages(
        tables.documents(spark, data_dir), window=35
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )
