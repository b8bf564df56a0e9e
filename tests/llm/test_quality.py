"""Test quality rules against reference counts computed in pure Python."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import queries, sql
from tallyworks.llm.expressions import WORD_PATTERN
from tallyworks.llm.quality import Rule, apply_quality_rules
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    generate_words,
    sort_nulls_first,
)
from tests.support import get_physical_plan, rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PROSE = " ".join(f"the {word}" for word in generate_words(1, 40))


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(table):
    texts = [generate_text(seed, 5 * seed, vocabulary=3) for seed in range(20)]
    texts += [
        "a a a a a",
        "a a a a a a",
        "x\n\nx\n x\nx\r\n \n \nx",
        generate_text(0, 200_000, 12),
    ]
    docs = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = sort_nulls_first(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in docs
    )
    assert (
        rows(apply_quality_rules(table(docs, DOCS_SCHEMA)), "doc_id", *BASE_METRICS)
        == expected
    )


def test_each_default_rule_rejects_violating_text(table):
    lines = [f"of {generate_text(seed, 5)}" for seed in range(12)]
    cases = {
        "": PROSE,
        "too_short": "the end of it",
        "odd_word_length": " ".join(
            f"the {word * 9}" for word in generate_words(1, 40)
        ),
        "many_symbols": PROSE.replace("w", "#w"),
        "shouting": PROSE.upper().replace("THE", "the"),
        "few_stop_words": generate_text(2, 80),
        "repeated_phrases": f"{PROSE} {PROSE}",
        "repeated_lines": "\nmenu\n".join(lines),
        "mostly_bullets": "\n".join(f"• {line}" for line in lines),
        "trailing_off": "...\n".join(lines),
    }
    result_df = apply_quality_rules(
        table(list(cases.items()), "rule string, text string")
    )
    assert rows(result_df, "rule", "failed_rules", "kept") == [
        (rule, [rule] if rule else [], not rule) for rule in sorted(cases)
    ]


def test_boundary_values_and_null_ratios_pass(table):
    docs_df = table([(1, "a# b c d"), (2, "a# b# c d"), (3, None)], DOCS_SCHEMA)
    result_df = apply_quality_rules(
        docs_df, [Rule("symbols", "symbol_ratio", high=0.25)]
    )
    assert rows(result_df, "doc_id", "symbol_ratio", "kept") == [
        (1, 0.25, True),
        (2, 0.5, False),
        (3, None, True),
    ]
    assert rows(apply_quality_rules(docs_df, []), "kept") == [(True,)] * 3
    with pytest.raises(ValueError, match="unknown measure"):
        Rule("typo", "symbols")


def test_handles_column_collisions_and_empty_input(table):
    docs_df = table([(1, PROSE)], DOCS_SCHEMA).withColumns(
        {"kept": lit("old"), "words": lit(7)}
    )
    assert rows(apply_quality_rules(docs_df), "kept", "words") == [(True, 7)]
    assert apply_quality_rules(table([], DOCS_SCHEMA)).collect() == []


def test_query_matches_sql_in_single_pass_without_udfs(spark, small_dir):
    verdicts_df = queries.quality_verdicts(spark, small_dir)
    plan = get_physical_plan(verdicts_df)
    assert (
        not re.search("Exchange|Python|Arrow", plan) and plan.count("sort_array") == 2
    )
    expected = run_sql(sql.QUALITY_BASE_COUNTS, small_dir)
    assert_same_table(verdicts_df.select(*expected.column_names), expected)
    assert verdicts_df.filter("kept and base_failed").isEmpty()
