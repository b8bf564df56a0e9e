"""Tests for language identification, using synthetic languages of a few syllables each."""

import random

import pytest
from pyspark.sql.functions import avg, expr, lit

from tallyworks.errors import InputError
from tallyworks.llm import queries, svm, tables
from tallyworks.llm.language import fit_language_model, identify_languages
from tallyworks.llm.sampling import SampleLimits
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS
from tests.support import rows

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"
# Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk en ik ge høj",
    "nb": "sk en ik ge høy",
    "es": "la do ra me ción",
    "pt-BR": "la do ra me ção",
    "zz": "中 文 字",
}


def generate_language_text(language: str, seed: int, n_words: int = 15) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def corpus(doc_ids: range) -> list[tuple]:
    languages = [*SYLLABLES]
    return [
        (
            doc_id,
            generate_language_text(languages[doc_id % 5], doc_id),
            languages[doc_id % 5],
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def model(table):
    invalid_rows = [(900, None, "da"), (901, "123", "xx"), (902, "no label", None)]
    return fit_language_model(table(corpus(range(200)) + invalid_rows, LABELLED_SCHEMA))


def test_distinguishes_languages_within_a_family(table, model):
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {"germanic": ("da", "nb"), "romance": ("es", "pt-BR"), "zz": ("zz",)}
    predictions_df = identify_languages(
        table(corpus(range(200, 500)), LABELLED_SCHEMA), model
    )
    assert predictions_df.filter(
        "lang_pred != lang OR score < 0.5 OR score > 1"
    ).isEmpty()


def test_long_text_is_not_truncated(table, model):
    text = f"{generate_language_text('da', 1, 5_000)} {generate_language_text('es', 2, 100_000).upper()}"
    assert rows(
        identify_languages(table([(1, text)], DOCS_SCHEMA), model), "lang_pred"
    ) == [("es",)]


def test_handles_edge_cases_column_collisions_and_empty_input(table, model):
    docs_df = table(EDGE_CASE_ROWS, DOCS_SCHEMA).withColumns(
        {"score": lit("old"), "family": lit(1)}
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.count() == len(EDGE_CASE_ROWS)
    assert rows(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (doc_id, 0.0) for doc_id in (9001, 9002, 9003, 9004)
    ]
    assert rows(
        identify_languages(table([(1, None)], DOCS_SCHEMA), model), "lang_pred"
    ) == [("und",)]
    assert identify_languages(table([], DOCS_SCHEMA), model).collect() == []


def test_fit_accepts_zero_or_one_language_and_enforces_label_limit(table):
    docs_df = table([(1, "hello", "en")], LABELLED_SCHEMA)
    for train_df, expected in (
        (docs_df.limit(0), ("und", 0.0)),
        (docs_df, ("en", 1.0)),
    ):
        predictions_df = identify_languages(docs_df, fit_language_model(train_df))
        assert rows(predictions_df, "lang_pred", "score") == [expected]
    with pytest.raises(InputError, match="more than 4"):
        fit_language_model(
            table(corpus(range(5)), LABELLED_SCHEMA), SampleLimits(10, 1000, labels=4)
        )


def test_model_stays_small_and_accurate_with_many_languages(table):
    # Each synthetic language has its own three-character alphabet.
    alphabets = [
        [chr(0x4E00 + 3 * lang_index + offset) for offset in range(3)]
        for lang_index in range(140)
    ]
    rng = random.Random(0)
    records = [
        (
            doc_id,
            "".join(rng.choices(alphabets[doc_id % 140], k=60)),
            f"x{doc_id % 140}",
        )
        for doc_id in range(280)
    ]
    language_model = fit_language_model(table(records[:140], LABELLED_SCHEMA))
    predictions_df = identify_languages(
        table(records[140:], LABELLED_SCHEMA), language_model
    )
    assert predictions_df.filter("lang_pred = lang AND score >= 0.5").count() == 140
    assert language_model.families.weights.nbytes < 1 << 20


def test_learns_every_language_despite_small_sample_limits(table):
    docs_df = table(corpus(range(20)) + [(900, "1", "da")], LABELLED_SCHEMA)
    language_model = fit_language_model(docs_df, SampleLimits(rows=3, text_bytes=50))
    assert {
        code
        for classifier in language_model.languages.values()
        for code in classifier.classes
    } == {*SYLLABLES}


def test_dual_svm_matches_primal_predictions(table, model, monkeypatch):
    monkeypatch.setattr(svm, "MAX_WEIGHTS", 0)
    dual_model = fit_language_model(table(corpus(range(200)), LABELLED_SCHEMA))
    docs_df = table(corpus(range(200, 250)) + [(900, None, "da")], LABELLED_SCHEMA)
    expected, actual = (
        identify_languages(docs_df, fitted_model).collect()
        for fitted_model in (model, dual_model)
    )
    assert isinstance(dual_model.families, svm.DualOneVersusOne)
    assert [row["lang_pred"] for row in actual] == [
        row["lang_pred"] for row in expected
    ]
    expected_scores = [row["score"] for row in expected]
    assert [row["score"] for row in actual] == pytest.approx(expected_scores, abs=1e-5)


def test_query_meets_accuracy_target_on_held_out_documents(spark, small_dir):
    predictions_df = queries.language_predictions(spark, small_dir).filter("held_out")
    labelled_df = predictions_df.join(tables.documents(spark, small_dir), "doc_id")
    assert labelled_df.agg(avg(expr("int(lang_pred = lang)"))).first()[0] >= 0.97
