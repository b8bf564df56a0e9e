"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

from tallyworks.functions.columns import build_struct
from tallyworks.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*+[-*•‣◦▪]\s"
ELLIPSIS_LINE_END_PATTERN = r"(?:\.\.\.|…)[\x20\t\r]*+(?:\n|\z)"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du elle en est et il la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
# Maps each ratio column to its (numerator, denominator) count columns.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count or ratio, applied to texts of at least ``from_words`` words."""

    name: str
    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in (*COUNT_COLUMNS, *RATIO_COLUMNS):
            raise ValueError(
                f"Rule {self.name} names the unknown measure {self.measure}."
            )


DEFAULT_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("odd_word_length", "mean_word_length", low=2, high=12),
    Rule("many_symbols", "symbol_ratio", high=0.1),
    Rule("shouting", "capital_ratio", high=0.4),
    Rule("few_stop_words", "stop_word_ratio", low=0.03, from_words=50),
    Rule("repeated_phrases", "repeat_word_ratio", high=0.2),
    Rule("repeated_lines", "dup_line_ratio", high=0.3, from_words=50),
    Rule("mostly_bullets", "bullet_line_ratio", high=0.9),
    Rule("trailing_off", "ellipsis_line_ratio", high=0.3, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``RATIO_COLUMNS``, ``failed_rules`` and ``kept`` for each full text.

    Lines are split on line feeds, and blank lines are ignored. ``n_dup_lines`` counts duplicates of
    an earlier line. ``n_repeat_words`` counts words covered by a five-word window that occurs more
    than once in the text. Stop words match in lowercase or capitalised form. Bounds are inclusive.

    Null text is treated as empty: its counts are 0, and its ratios are null and fail no rule. Rows
    are evaluated independently, so duplicates are preserved and empty input yields empty output.
    Other columns pass through unless an output column of the same name overwrites them. Requires
    no shuffle and runs in O(n log n) for a text of n words.
    """

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNT_COLUMNS} | {
            name: try_divide(counts[numerator], counts[denominator])
            for name, (numerator, denominator) in RATIO_COLUMNS.items()
        }
        failures = [
            when(
                (counts["n_words"] >= rule.from_words)
                & ~metrics[rule.measure].between(rule.low, rule.high),
                rule.name,
            )
            for rule in rules
        ]
        failed_rules = array_compact(array(*failures).cast("array<string>"))
        return build_struct(
            **metrics, failed_rules=failed_rules, kept=size(failed_rules) == 0
        )

    result = let(_compute_text_counts(text_or_empty(text), stop_words), evaluate_rules)
    return with_struct_fields(
        docs, result, [*COUNT_COLUMNS, *RATIO_COLUMNS, "failed_rules", "kept"]
    )


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    case_variants = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_repeat_words": let(_word_ngrams(words), _count_repeated_words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": regexp_count(text, lit(ELLIPSIS_LINE_END_PATTERN)),
        }
        return build_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(build_struct(words=split_words(text), lines=lines), build_counts)


def _word_ngrams(words: Column) -> Column:
    """Return every n-gram of ``REPEAT_WINDOW`` words as a space-separated string."""
    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return transform(
        start_words, lambda _, i: concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = get(sorted_windows, i - 1)
            after = get(sorted_windows, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(windows, lambda window, i: build_struct(window=window, start=i))
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
