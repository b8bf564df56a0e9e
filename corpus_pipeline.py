"""Build a cleaned, balanced and tokenized training corpus from raw documents.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyworks.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tallyworks.llm.mixing import BALANCED_MIX, TOKEN_SHARE, sample_to_target_mix
from tallyworks.llm.near_duplicates import drop_near_duplicates
from tallyworks.llm.piece_model import read_piece_model
from tallyworks.llm.pieces import encode_texts
from tallyworks.llm.pii import redact_pii
from tallyworks.llm.tables import DOCUMENT_COLUMNS, documents
from tallyworks.llm.topics import with_topics
from tallyworks.session import build_session
from tallyworks.storage import new_scratch_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping documents with no letters or a low score."""
    predictions_df = identify_languages(docs, fit_language_model(docs))
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    relabeled_df = predictions_df.filter(is_confident).withColumn(
        "lang", col("lang_pred")
    )
    return relabeled_df.select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``."""
    redacted_df = redact_pii(docs.select(*DOCUMENT_COLUMNS))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance the corpus by source, language and topic."""
    mixed_df = sample_to_target_mix(
        with_topics(docs), BALANCED_MIX, TOKEN_SHARE, tokens="n_words"
    )
    return mixed_df.filter("sampled").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and flag whether the encoding round-trips."""
    encoded_df = encode_texts(docs, read_piece_model(), verify=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("pii", redact),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` in order on the ``documents`` table in ``sf_dir``.

    Each stage is checkpointed as Parquet in a new directory under ``spark.checkpoint.dir`` and
    read back by the next, so losing an executor only reruns that executor's tasks. Every stage
    inherits its operator's handling of nulls, empty and long texts, ties and duplicate rows,
    returns an empty DataFrame for empty input, and drops any extra columns.
    """
    docs = documents(spark, sf_dir)
    checkpoint_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
