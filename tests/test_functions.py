"""Test column expressions on synthetic values, many of them deliberately malformed."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql.functions import explode, lit
from pytest import approx

from tallyworks.functions import (
    dates,
    distributions,
    json_values,
    labels,
    numbers,
    text,
)
from tallyworks.functions.bands import Bands, classify_sign
from tests import brute


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression on column ``x`` and maps inputs to results."""

    def evaluate(expression, data_type, values):
        results = (
            table([(value,) for value in values], f"x {data_type}")
            .select(expression)
            .collect()
        )
        return dict(zip(values, [row[0] for row in results]))

    return evaluate


def test_normalize_text_trims_unicode_whitespace(apply):
    cases = {
        "\tiOS\xa0": "ios",
        "　É ": "é",
        "a b": "a b",
        "~x": "~x",
        " \n": None,
        None: None,
    }
    assert apply(text.normalize_text("x", "lower"), "string", cases) == cases


def test_unmapped_values_become_null_or_are_preserved(apply):
    assert apply(text.map_values("x", {1: "one"}), "int", [1, 2]) == {1: "one", 2: None}
    passthrough = text.map_values("x", {"a": "b"}, keep_unmapped=True)
    assert apply(passthrough, "string", ["a", "c", None]) == {
        "a": "b",
        "c": "c",
        None: None,
    }


def test_band_labels_sort_by_leading_integer(table):
    bands = table([("100% - 200%",), ("other",), ("20% - 30%",)], "band string")
    sorted_df = bands.orderBy(text.leading_integer("band").asc_nulls_last())
    assert [row.band for row in sorted_df.collect()] == [
        "20% - 30%",
        "100% - 200%",
        "other",
    ]


def test_parse_number_accepts_only_finite_decimal_strings(apply):
    cases = {"\t9.99\xa0": 9.99, "-.5": -0.5, "+3.": 3.0, "1e3": 1000.0}
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1d", "0x10", "1,5", "$1", "٣", "", None]
    )
    assert apply(numbers.parse_number("x"), "string", cases) == cases


def test_parses_money_and_percentages(apply):
    money = {
        "-$22,50": -22.5,
        "$0": 0.0,
        " $14,00\xa0": 14.0,
        "$1.204,00": None,
        "$": None,
    }
    assert apply(numbers.parse_money("x"), "string", money) == money
    percents = {"64%": 0.64, "\t5% ": 0.05, "50": 0.5, "<1%": None, "%": None}
    assert apply(numbers.parse_percent("x"), "string", percents) == percents
    assert apply(numbers.parse_percent("x"), "double", [0.64, None]) == {
        0.64: 0.64,
        None: None,
    }


def test_round_ratio_rounds_exact_quotient_half_to_even(table):
    pairs = [
        ("3355.95", 10),
        ("4880.22", 12),
        ("-0.125", 1),
        ("0.135", -1),
        ("2064.81", 18),
    ]
    # This quotient differs from a rounding tie by less than the precision of decimal division.
    pairs.append(("25000000000000.00000001", 10**15))
    pairs += [("1e18", 1), ("-5e21", 4)]
    df = table(
        [(Decimal(num), denom) for num, denom in pairs],
        "top decimal(30,8), bottom long",
    )
    actual = [
        row[0] for row in df.select(numbers.round_ratio("top", "bottom", 2)).collect()
    ]
    assert actual == [float(round(Fraction(num) / denom, 2)) for num, denom in pairs]


def test_exact_sum_preserves_precision_and_accepts_any_finite_amount(table):
    amounts = {
        "cents": [0.1] * 10,
        "huge": [1e300, 2e300, 5.0],
        "none": [None],
        "refund": [1e22, 0.07, -1e22],
    }
    df = table(
        [(k, v) for k, values in amounts.items() for v in values], "k string, v double"
    )
    actual = dict(df.groupBy("k").agg(numbers.exact_sum("v")).collect())
    assert actual == {"cents": 1.0, "huge": 1e300 + 2e300, "none": None, "refund": 0.07}


def test_division_by_zero_is_null(apply):
    assert apply(numbers.safe_divide(lit(1), "x"), "int", [0, 4]) == {0: None, 4: 0.25}
    assert apply(numbers.round_ratio(lit(1), "x", 2), "int", [0, None]) == {
        0: None,
        None: None,
    }


def test_floor_divide_round_half_even_and_clamp(apply):
    longs = [-7, -6, 0, 7, 2**63 - 1, -(2**63)]
    assert apply(numbers.floor_divide("x", 3), "long", longs) == {
        n: n // 3 for n in longs
    }
    assert apply(numbers.round_half_even("x"), "double", [0.5, 1.5]) == {0.5: 0, 1.5: 2}
    clamped = {-1: 0, 3: 3, 9: 5, None: None}
    assert apply(numbers.clamp("x", 0, 5), "int", clamped) == clamped


def test_parse_timestamp_requires_exact_format(apply):
    # The first timestamp falls in a DST gap in the session time zone and must still parse.
    cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        " 2025-01-02\xa0": datetime(2025, 1, 2),
    }
    cases |= dict.fromkeys(
        ["2025-02-30", "2025-1-2", "2025-01-02T10:00:00", "2025-01-02 24:00:00"]
    )
    assert apply(dates.parse_timestamp("x", padded=True), "string", cases) == cases


def test_parse_date_uses_first_matching_format(apply):
    cases = {
        "1.08.2019": date(2019, 8, 1),
        "2019-08-02": date(2019, 8, 2),
        "31.02.2019": None,
    }
    assert (
        apply(dates.parse_date("x", ["d.MM.yyyy", "yyyy-MM-dd"]), "string", cases)
        == cases
    )


def test_epoch_conversions_are_in_utc(apply):
    timestamp = datetime(2025, 3, 9, 2, 30)
    assert apply(dates.epoch_seconds("x"), "timestamp_ntz", [timestamp]) == {
        timestamp: 1741487400
    }
    seconds = {1741487400: timestamp, 10**18: None}
    assert apply(dates.from_epoch_seconds("x"), "long", seconds) == seconds
    nanos = {
        1999: datetime(1970, 1, 1, 0, 0, 0, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999999),
    }
    assert apply(dates.from_epoch_nanos("x"), "long", nanos) == nanos


def test_calendar_helpers_handle_new_year_in_iso_week_53(table):
    df = table([(datetime(2021, 1, 1, 5),)], "x timestamp_ntz")
    actual = tuple(df.select(*dates.calendar_parts("x").values()).first())
    assert actual == (5, 4, 1, 1, 2021, 1, 53)
    periods = df.select(
        dates.period_start("x", "week"),
        dates.period_end("x", "week"),
        dates.period_end("x", "quarter"),
        dates.calendar_months_between(lit(date(2020, 12, 31)), "x"),
    )
    assert tuple(periods.first()) == (
        date(2020, 12, 28),
        date(2021, 1, 3),
        date(2021, 3, 31),
        1,
    )
    with pytest.raises(ValueError):
        dates.period_start("x", "fortnight")


def test_band_boundaries_follow_closed_side(apply):
    left_closed = {-1: None, 0: "a", 10: "b", 20: None, None: None}
    assert (
        apply(Bands((0, 10, 20), ("a", "b")).label("x"), "int", left_closed)
        == left_closed
    )
    right_closed = {0: "a", 10: "a", 20: "b", 21: None}
    assert (
        apply(Bands((0, 10, 20), ("a", "b"), "right").label("x"), "int", right_closed)
        == right_closed
    )
    signs = {-2.0: "negative", 0.0: "zero", 3.0: "positive", math.nan: None, None: None}
    assert apply(classify_sign("x"), "double", signs) == signs
    with pytest.raises(ValueError):
        Bands((1, 0), ("a",))


def test_formats_currency_share_and_id_labels(apply):
    dollars = {
        1_245_000.0: "$1.24M",
        -40.0: "$-40",
        2.5: "$2",
        1e3: "$1.00K",
        -3e9: "$-3.00B",
        None: "-",
    }
    assert apply(labels.format_compact_currency("x"), "double", dollars) == dollars
    actual = apply(labels.format_share("x", lit(2000)), "long", [1250])
    assert actual[1250] == "1,250 of 2,000 (62.5%)"
    ids = {7: "U007", 12345: "U12345"}
    assert apply(labels.format_padded_id("x", "U", 3), "int", ids) == ids


def test_json_values_of_the_wrong_type_are_null(table):
    valid = [
        '{"a": 1.5}',
        '{"a": 2.0}',
        '{"a": "3"}',
        '{"a": true}',
        '{"a": [1]}',
        " {} ",
    ]
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "null",
        "",
        None,
    ]
    documents = table([(payload,) for payload in valid + invalid], "x string").select(
        explode(json_values.parse_json_documents("x")).alias("v")
    )
    readers = (json_values.json_number, json_values.json_integer, json_values.json_text)
    actual = [
        tuple(row)
        for row in documents.select(*[read("v", "$.a") for read in readers]).collect()
    ]
    assert actual == [
        (1.5, None, None),
        (2.0, 2, None),
        (None, None, "3"),
        *[(None, None, None)] * 3,
    ]


def test_normal_tail_preserves_precision(apply):
    z_scores = [
        -math.inf,
        -3.0,
        0.0,
        1e-9,
        0.028,
        0.029,
        1.96,
        8.8,
        9.0,
        30.0,
        50.0,
        math.inf,
    ]
    expected = {
        z: approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-12, abs=0) for z in z_scores
    }
    actual = apply(distributions.normal_tail("x"), "double", [*z_scores, None])
    assert actual == expected | {None: None}


def test_normal_quantile_matches_reference(apply):
    probabilities = [1e-300, 1e-12, 0.01, 0.3, 0.5, 0.93, 0.999999]
    expected = {p: approx(NormalDist().inv_cdf(p), rel=1e-14) for p in probabilities}
    undefined = dict.fromkeys([0.0, 1.0, None])
    actual = apply(
        distributions.normal_quantile("x"), "double", [*probabilities, *undefined]
    )
    assert actual == expected | undefined


def test_student_t_p_value_matches_reference(table):
    cases = [
        (t, dof)
        for t in (0.0, -0.3, 1.7, 1.8, 4.0, 25.0)
        for dof in (1.0, 2.0, 7.5, 300.0, 1e5)
    ]
    undefined = [(None, 3.0), (1.0, None), (1.0, 0.0)]
    df = table(
        [*cases, (math.inf, 5.0), (2.0, 1e10), *undefined], "t double, dof double"
    )
    actual = [
        row[0]
        for row in df.select(distributions.student_t_p_value("t", "dof")).collect()
    ]
    expected = [
        approx(brute.student_two_sided_p_value(*case), rel=1e-7, abs=0)
        for case in cases
    ]
    assert actual == [
        *expected,
        0,
        approx(math.erfc(2**0.5), rel=1e-5),
        None,
        None,
        None,
    ]
