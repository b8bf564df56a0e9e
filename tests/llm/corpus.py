"""Small synthetic corpora for tests."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic rows that every operator must handle: nulls, blanks, special characters and duplicates.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "12 345 !!!"),
    (9005, "naïve\u00a0\U0001f600 \x00 中文\u2028end\x1c"),
    (None, "a row without a key"),
    (9006, "the very same row"),
    (9006, "the very same row"),
]


def generate_words(seed: int, n_words: int, vocabulary: int = 50_000) -> list[str]:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubkmrt")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    return " ".join(generate_words(seed, n_words, vocabulary))


def sort_nulls_first(records) -> list[tuple]:
    """Sort records with nulls first, matching the order of ``tests.support.rows``."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
