"""Test PII detection against a regex reference. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from tallyworks.llm import queries
from tallyworks.llm.pii import detect_pii, redact_pii
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, sort_nulls_first
from tests.support import get_physical_plan, rows


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_basic_pii_spans_match_reference(table):
    fragments = [
        "a@b.c",
        "_x@y.z-",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+1 (555) 555-0100",
        "10.0.0.255",
        "256",
        "0000001",
        "4111111111111111",
        "4111-1111 1111-1111",
        "é",
        "\U0001f600",
        "\n",
        " version ",
        " order ",
    ]
    rng = random.Random(1)
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(600)
    ] + EDGE_CASE_ROWS
    results = detect_pii(table(docs, DOCS_SCHEMA)).collect()
    assert len(results) == len(docs)
    for row in results:
        basic_spans = [
            tuple(span)[:3] for span in row.spans if span.kind in REFERENCE_PII_RULES
        ]
        assert basic_spans == reference_pii_spans(row.text), row.text


def test_redaction_depends_on_checksums_and_context(table):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay GB83 WEST 1234 5698 7654 32 now": None,
        "é 4111111111111111 \U0001f600 a@b.org.": "é [CARD] \U0001f600 [EMAIL].",
        "4111111111111112": None,
        "4111111111111111 12/29": "[ADJOINED_CARD] 12/29",
        "Call 030 5550 1234": "Call [LOCAL_PHONE]",
        "we sold 030 5550 1234": None,
        "ask (555) 555-0100": "ask [AREA_CODE_PHONE]",
        "hers is 078-05-1120": "hers is [SSN]",
        "part 078-05-1120": None,
        "ssn 666-05-1120": None,
        'token = "0123abcd0123abcd0123abcd"': 'token = "[SECRET]"',
        "see 0123abcd0123abcd0123abcd": None,
        "at x@10.0.0.1 or 10.0.0.2": "at [EMAIL] or [IP]",
    }
    docs_df = table([(text, text) for text in cases], "original string, text string")
    assert rows(redact_pii(docs_df)) == sorted(
        (text, redacted or text) for text, redacted in cases.items()
    )


def test_context_words_adjust_score(table):
    docs_df = table(
        [(1, "1.2.3.4"), (2, "Server 1.2.3.4"), (3, "1.2.3.4 release")], DOCS_SCHEMA
    )
    scores_df = detect_pii(docs_df).select("doc_id", col("spans.score"))
    assert rows(scores_df) == [(1, [0.7]), (2, [1.0]), (3, [0.5])]
    strict_df = detect_pii(docs_df, min_score=0.6)
    assert rows(strict_df.filter("size(spans) = 0"), "doc_id") == [(3,)]


def test_handles_long_character_runs_and_many_spans(table):
    runs = ["1" * 300_000, "1 " * 200_000, "a" * 300_000 + "@", "1." * 3 + "9" * 5000]
    docs_df = table(
        [*enumerate(runs), (7, "a@" + "b." * 100_000), (8, "é a@b.co " * 30_000)],
        DOCS_SCHEMA,
    )
    assert rows(redact_pii(docs_df)) == [
        *enumerate(runs),
        (7, "[EMAIL]."),
        (8, "é [EMAIL] " * 30_000),
    ]


def test_handles_edge_cases_column_collisions_and_empty_input(table):
    assert rows(redact_pii(table(EDGE_CASE_ROWS, DOCS_SCHEMA))) == sort_nulls_first(
        EDGE_CASE_ROWS
    )
    colliding_df = table([(1, None)], DOCS_SCHEMA).withColumns(
        {"spans": lit(1), "kind": lit("own")}
    )
    assert rows(detect_pii(colliding_df), "spans", "kind") == [([], "own")]
    assert detect_pii(table([], DOCS_SCHEMA)).collect() == []


def test_query_hashes_basic_spans_without_shuffles_or_udfs(spark, small_dir):
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        spans = reference_pii_spans(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result_df = queries.personal_data_spans(spark, small_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    assert rows(result_df.drop("spans")) == sorted(expected)
