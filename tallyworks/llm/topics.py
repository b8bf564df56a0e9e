"""Coarse keyword-based topic classification for corpora without a topic column."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_intersect, array_max, lit, size, split

from tallyworks.functions.columns import build_struct
from tallyworks.llm.expressions import let, with_struct_fields, split_words

DEFAULT_TOPIC = "general"

# Distinctive keywords for each topic in English, German, French and Spanish.
TOPIC_KEYWORDS = {
    "legal": "license licensed copyright rights court lizenz gericht licence tribunal licencia",
    "software": "software server token api password quellcode passwort logiciel servidor",
    "finance": "bank invoice profit shares rechnung aktien banque facture banco factura",
    "health": "patient disease therapy krankheit arzt maladie médecin enfermedad paciente",
    "science": "experiment theory research forschung theorie recherche théorie investigación",
    "sport": "football league championship fußball meisterschaft championnat fútbol campeonato",
}


def with_topics(
    docs: DataFrame, keywords: Mapping[str, str] = TOPIC_KEYWORDS, text: str = "text"
) -> DataFrame:
    """Add or replace ``n_words`` and ``topic``, the topic with the most distinct keyword matches.

    Keywords match in lowercase or capitalised form, and ties go to the topic listed first. Null
    texts and texts with no matches default to ``general``.
    """
    case_variants = {
        topic: [form for word in words.split() for form in (word, word.capitalize())]
        for topic, words in keywords.items()
    }

    def match_keywords(words: Column, forms: list[str]) -> Column:
        return array_intersect(words, split(lit(" ".join(forms)), " "))

    def select_topic(matches: Column) -> Column:
        topic_scores = [
            build_struct(
                hits=size(match_keywords(matches, forms)),
                priority=lit(-i),
                topic=lit(topic),
            )
            for i, (topic, forms) in enumerate(
                {DEFAULT_TOPIC: [], **case_variants}.items()
            )
        ]
        return array_max(array(*topic_scores))["topic"]

    def build_topic_fields(words: Column) -> Column:
        matches = match_keywords(words, sum(case_variants.values(), []))
        return build_struct(
            n_words=size(words).cast("long"), topic=let(matches, select_topic)
        )

    return with_struct_fields(
        docs, let(split_words(text), build_topic_fields), ["n_words", "topic"]
    )
