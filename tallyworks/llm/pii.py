"""PII detection and redaction using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby
context words raise or lower their score.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from tallyworks.functions.columns import build_struct
from tallyworks.llm.expressions import let, prefix_scan, text_or_empty

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Leftmost, non-overlapping matches of ``pattern`` that pass ``confirm`` get ``score``, which is
    raised near a ``supporting`` word and lowered near an ``opposing`` one. Every such match must
    contain ``clue``, a cheap prefilter pattern used to skip most texts. A ``supplementary`` match
    is not reported if it lies inside another span.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: str = ""
    opposing: str = ""
    clue: str = "[0-9]"
    supplementary: bool = False


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def is_card_number(match: Column) -> Column:
    """Check whether the match has 12 to 19 digits that pass the Luhn check."""

    def luhn_term(character: Column, index: Column) -> Column:
        value = (F.ascii(character) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    digits = _extract_digits(match)
    terms = transform(split(reverse(digits), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return length(digits).between(12, 19) & (checksum % 10 == 0)


def is_iban(match: Column) -> Column:
    """Check whether the match, without spaces, has 15 to 34 characters and passes the mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(compact).between(15, 34) & (remainder == 1)


def is_ip_address(match: Column) -> Column:
    """Check whether every octet is at most 255."""
    return forall(split(match, r"\."), lambda octet: octet.try_cast("double") <= 255)


def is_phone_number(match: Column) -> Column:
    """Check whether the match has the 9 to 15 digits of a full phone number."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check whether the area, group and serial numbers are in valid SSN ranges."""
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


def mixes_letters_and_digits(match: Column) -> Column:
    """Check whether the match contains both letters and digits, as is typical of generated keys."""
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


_CARD_WORDS = "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
_PHONE_WORDS = "phone tel call mobile fax telefon téléphone teléfono"
_SERIAL_WORDS = "order invoice serial isbn tracking part"

# Possessive quantifiers and look-behinds keep matching linear and free of recursion, however long
# a run of digits or letters is. Recognizers that score below MIN_SCORE need a supporting word.
DEFAULT_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting="email mail contact courriel correo",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        is_ip_address,
        "ip address host server client",
        "version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        is_card_number,
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        is_phone_number,
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        0.9,
        is_iban,
        "iban account bank konto compte cuenta",
    ),
    # A card or phone number directly followed by another number, such as an expiry date.
    Recognizer(
        "adjoined_card",
        r"\b[3-6][0-9]{3}(?:[\x20-]?[0-9]{4}){3}\b",
        0.6,
        is_card_number,
        _CARD_WORDS,
        _SERIAL_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "area_code_phone",
        r"(?:\+1\x20?)?\([0-9]{3}\)\x20?[0-9]{3}[.-][0-9]{4}\b",
        0.6,
        None,
        _PHONE_WORDS,
        _SERIAL_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "local_phone",
        r"\b[0-9]{2,5}(?:[\x20./-][0-9]{2,8}){1,4}\b",
        0.3,
        is_phone_number,
        _PHONE_WORDS,
        _SERIAL_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.5,
        is_social_security_number,
        "ssn social security",
        _SERIAL_WORDS,
        supplementary=True,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        0.3,
        mixes_letters_and_digits,
        "token key secret password bearer",
        "commit checksum",
        supplementary=True,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Offsets are 0-based code point positions, and ``end`` is exclusive. Spans are sorted by start,
    with ties in the order of ``recognizers``. Spans of different kinds may overlap.

    A null or empty text has no spans. Texts of any length are scanned in full, in near-linear time.
    Rows are processed independently, so duplicates are preserved and empty input produces empty
    output. Other columns pass through; an existing ``spans`` is overwritten. No shuffle is required.
    """
    return docs.withColumn(
        "spans", _find_spans(text_or_empty(text), recognizers, min_score, length)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = DEFAULT_RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including
    nulls, are unchanged, as are all other columns and the row count.
    """
    # Use byte offsets: Spark slices binary directly, but must scan a string to reach an offset.
    text_with_spans = build_struct(
        utf8=col(text).cast("binary"),
        spans=_find_spans(text_or_empty(text), recognizers, min_score, octet_length),
    )
    return docs.withColumn(
        text, let(text_with_spans, lambda row: _redact_spans(row["utf8"], row["spans"]))
    )


def _find_spans(
    text: Column,
    recognizers: Sequence[Recognizer],
    min_score: float,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return the spans from all recognizers, with offsets in the unit measured by ``length_fn``."""

    def finalize_spans(spans: Column) -> Column:
        def drop_redundant_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: ~span["supplementary"]
                | (span["end"] > _max_end_before(max_ends, index)),
            )

        return transform(
            let(prefix_scan(spans["end"], greatest), drop_redundant_spans),
            lambda span: build_struct(
                **{name: span[name] for name in ("kind", "start", "end", "score")}
            ),
        )

    scored_spans = concat(
        *[
            _validate_matches(text, recognizer, rank, length_fn)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    accepted_spans = sort_array(
        F.filter(scored_spans, lambda span: span["score"] >= min_score)
    )
    prefilter = "|".join(sorted({recognizer.clue for recognizer in recognizers}))
    return when(text.rlike(prefilter), let(accepted_spans, finalize_spans)).otherwise(
        array().cast(SPANS_TYPE)
    )


def _validate_matches(
    text: Column,
    recognizer: Recognizer,
    rank: int,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return one element per regex match: its scored span, or null if it fails validation.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, index: Column, end: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[index], lit(CONTEXT_CHARS)),
                left(gaps[index + 1], lit(CONTEXT_CHARS)),
            )
            span = build_struct(
                start=end - length_fn(match),
                rank=lit(rank),
                end=end,
                kind=lit(recognizer.kind),
                score=_score(recognizer, context),
                supplementary=lit(recognizer.supplementary),
            )
            return when(recognizer.confirm(match), span) if recognizer.confirm else span

        offset_deltas = transform(
            matches, lambda match, index: length_fn(gaps[index]) + length_fn(match)
        )
        return let(
            prefix_scan(offset_deltas, lambda acc, x: acc + x),
            lambda ends: transform(
                matches, lambda match, index: build_span(match, index, ends[index])
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, recognizer.pattern))
        return let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _score(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    adjustments = (recognizer.supporting, CONTEXT_BONUS), (
        recognizer.opposing,
        -CONTEXT_PENALTY,
    )
    for keywords, adjustment in adjustments:
        if keywords:
            keyword_pattern = "|".join(map(re.escape, keywords.split()))
            has_keyword = context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{keyword_pattern})(?!\p{{L}})"
            )
            score += has_keyword.cast("int") * adjustment
    return least(F.round(score, 6), lit(1.0))


def _max_end_before(max_ends: Column, index: Column) -> Column:
    """Return the maximum end offset of the spans before ``index``, or 0 if there are none."""
    return coalesce(get(max_ends, index - 1), lit(0))


def _redact_spans(utf8: Column, spans: Column) -> Column:
    def build_redacted_text(max_ends: Column) -> Column:
        def format_gap_and_placeholder(span: Column, index: Column) -> Column:
            previous_end = _max_end_before(max_ends, index)
            gap = substr(utf8, previous_end + 1, span["start"] - previous_end).cast(
                "string"
            )
            return when(
                span["start"] >= previous_end,
                format_string("%s[%S]", gap, span["kind"]),
            )

        suffix = substr(utf8, _max_end_before(max_ends, size(max_ends)) + 1).cast(
            "string"
        )
        return concat(
            concat_ws("", transform(spans, format_gap_and_placeholder)), suffix
        )

    return let(prefix_scan(spans["end"], greatest), build_redacted_text)
