"""Test the toxicity classifier and threshold calibration. All insults are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyworks.llm import convnet, queries
from tallyworks.llm.sampling import SampleLimits
from tallyworks.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text, generate_words
from tests.support import rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Grumblefoot", "snotwig!", "MUDLARK", "dimwägel,"]


def labelled_text(key: int) -> tuple[int, str, int]:
    rng = random.Random(key)
    words = generate_words(key, 20 + key % 200, vocabulary=3000)
    for insult in rng.choices(INSULTS, k=2 * (key % 5 == 0)):
        words.insert(rng.randrange(len(words)), insult)
    return key, " ".join(words), int(key % 5 == 0)


@pytest.fixture(scope="module")
def model(table):
    train_df = table([*map(labelled_text, range(400))], f"{DOCS_SCHEMA}, toxic int")
    edge_case_labels_df = table(
        [(0, 1), (1, None), (2, 7), (None, 1), (9001, 1), (9002, 0)], LABELS_SCHEMA
    )
    docs_df = train_df.drop("toxic").union(table(EDGE_CASE_ROWS, DOCS_SCHEMA))
    return fit_toxicity(docs_df, train_df.drop("text").union(edge_case_labels_df))


def test_classifies_held_out_texts(table, model):
    held_out_df = table(
        [*map(labelled_text, range(400, 800))], f"{DOCS_SCHEMA}, toxic int"
    )
    scored_df = score_toxicity(held_out_df, model)
    assert scored_df.filter((col("score") >= 0.3) != (col("toxic") == 1)).count() <= 2


def test_detects_insults_anywhere_in_long_text(model):
    words = generate_words(1, 50_000, vocabulary=30)
    positions = (0, convnet.WINDOW_BATCH_SIZE - 1, len(words))
    texts = [" ".join([*words[:pos], *INSULTS[:2], *words[pos:]]) for pos in positions]
    *toxic_scores, clean_score = model.scores(pa.array([*texts, " ".join(words)]))
    assert min(toxic_scores) > 0.9 and clean_score < 0.3


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    def make_texts(phrase: str, seeds: range) -> pa.Array:
        return pa.array(
            [
                f"{generate_text(s, 6, 40)} {phrase} {generate_text(-s, 6, 41)}"
                for s in seeds
            ]
        )

    settings = convnet.ConvNetSettings(min_steps=1000)
    net = convnet.train_convnet(
        make_texts("get lost", range(200)), make_texts("lost get", range(200)), settings
    )
    assert net.probabilities(make_texts("get lost", range(200, 250))).min() > 0.7
    assert net.probabilities(make_texts("lost get", range(200, 250))).max() < 0.3


def test_detects_unseen_insult_variants_by_stem():
    def make_texts(stem: str, seeds: range) -> pa.Array:
        return pa.array(
            [f"{generate_text(s, 30, 300)} {stem}{generate_text(s, 1)}" for s in seeds]
        )

    texts_per_class = make_texts("grumble", range(60)), make_texts(
        "garden", range(60, 200)
    )
    net = convnet.train_convnet(*texts_per_class, convnet.ConvNetSettings())
    assert net.probabilities(make_texts("Grumble", range(200, 250))).min() > 0.7
    assert net.probabilities(make_texts("garden", range(200, 250))).max() < 0.3


def test_training_on_non_alphabetic_texts_yields_constant_score():
    net = convnet.train_convnet(
        pa.array(["12 !"]), pa.array(["34"]), convnet.ConvNetSettings()
    )
    assert net.probabilities(pa.array(["any words", None])) == pytest.approx(
        0.5, abs=0.05
    )


def test_handles_edge_cases_column_collisions_and_empty_input(table, model):
    scored_df = score_toxicity(
        table(EDGE_CASE_ROWS, DOCS_SCHEMA).withColumn("score", lit("old")), model
    )
    scores = rows(scored_df, "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.3 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002]
    assert score_toxicity(table([], DOCS_SCHEMA), model).collect() == []


def test_falls_back_to_base_rate_when_a_class_is_missing(table):
    docs_df = table([(1, "some text")], DOCS_SCHEMA)
    for labels, base_rate in (([], 0.0), ([(1, 1), (2, 0)], 0.5)):
        model = fit_toxicity(docs_df, table(labels, LABELS_SCHEMA))
        assert rows(score_toxicity(docs_df, model), "score") == [(base_rate,)]


def test_calibrates_threshold_per_language(table):
    class_scores_by_lang = {
        "en": (0.1, 0.9),
        "de": (0.555, 0.9),
        None: (0.01, 0.125),
        "xx": (0.7, 0.9),
    }
    records = [
        (lang, scores[toxic], toxic)
        for lang, scores in class_scores_by_lang.items()
        for toxic in (0, 1) * (1 if lang == "xx" else 3)
    ]
    schema = "doc_id long, lang string, score double, toxic int"
    scored_df = table(
        [(doc_id, *record) for doc_id, record in enumerate(records)], schema
    )
    thresholds_df = calibrate_thresholds(scored_df, scored_df, min_examples=2)
    assert rows(thresholds_df) == [(None, 0.12), ("de", 0.56), ("en", 0.3)]
    misclassified_df = flag_toxic(scored_df, thresholds_df).filter(
        "flagged != (toxic = 1)"
    )
    assert rows(misclassified_df, "lang", "threshold") == [("xx", 0.3)]


def test_sample_respects_limits_and_is_independent_of_partitioning(table):
    records = [(key, key % 10 == 0, f"{key:05}") for key in range(2000)] + [
        (7, True, "x" * 999)
    ]
    labelled_df = table(records, "id long, label boolean, text string")

    def collect_sample(limits: SampleLimits, num_partitions: int) -> dict:
        repartitioned_df = labelled_df.repartition(num_partitions)
        texts_by_label = limits.collect_texts(
            limits.shortlist(repartitioned_df, limits.count_labels(repartitioned_df)), 2
        )
        return {label: texts.to_pylist() for label, texts in texts_by_label.items()}

    base_limits = SampleLimits(rows=100, text_bytes=1500)
    assert all(
        30 < len(texts) <= 50 for texts in collect_sample(base_limits, 1).values()
    )
    byte_limited_sample = collect_sample(replace(base_limits, text_bytes=100), 1)
    assert [*map(len, byte_limited_sample.values())] == [10, 10]
    assert byte_limited_sample == collect_sample(
        replace(base_limits, text_bytes=100), 5
    )


def test_query_does_not_leak_held_out_labels(spark, tmp_path):
    doc_ids, texts, true_labels = zip(*map(labelled_text, range(300)))
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), tmp_path / "documents.parquet"
    )

    def score_with_labels(labels) -> list[tuple]:
        labels_table = pa.table(
            {"doc_id": doc_ids, "toxic": pa.array(labels, pa.int32())}
        )
        pq.write_table(labels_table, tmp_path / "labels.parquet")
        return rows(queries.toxicity_scores(spark, str(tmp_path)))

    baseline = score_with_labels(true_labels)
    assert (
        np.mean(
            [row[3] == label for row, label in zip(baseline, true_labels) if row[1]]
        )
        > 0.97
    )
    assert (
        score_with_labels([label ^ row[1] for row, label in zip(baseline, true_labels)])
        == baseline
    )
