"""DuckDB SQL fragments shared by the domain-specific ``sql`` modules."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_to_null(text: str) -> str:
    """Build SQL that trims Unicode whitespace and returns null if the result is empty."""
    return f"nullif(regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"


def finite(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def number(text: str) -> str:
    """Build SQL that trims text and parses it as a finite double, returning null if invalid."""
    trimmed = trim_to_null(text)
    numeric_text = f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') THEN {trimmed} END"
    return finite(f"try_cast({numeric_text} AS DOUBLE)")


def cast_money(value: str) -> str:
    """Build SQL that casts a monetary amount to a decimal."""
    return f"CAST({value} AS DECIMAL(38, 6))"


def divide_half_even(numerator: str, denominator: str = "1", places: int = 2) -> str:
    """Build SQL that divides and rounds half to even in integer arithmetic, returning a double."""
    dividend = f"(CAST({cast_money(numerator)} * 1000000 AS HUGEINT) * {10**places})"
    divisor = f"nullif(CAST({cast_money(denominator)} * 1000000 AS HUGEINT), 0)"
    quotient = f"(abs({dividend}) // abs({divisor}))"
    rounds_up = (
        f"2 * (abs({dividend}) % abs({divisor})) + {quotient} % 2 > abs({divisor})"
    )
    signed_quotient = (
        f"({quotient} + CAST({rounds_up} AS INT)) * sign({dividend}) * sign({divisor})"
    )
    return f"(CAST({signed_quotient} AS DOUBLE) / {10**places})"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL that divides in double precision, returning null for a zero denominator."""
    return f"(CAST({numerator} AS DOUBLE) / nullif(CAST({denominator} AS DOUBLE), 0))"


def union_template(template: str, names) -> str:
    """Substitute each name for ``@`` in ``template`` and combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(template.replace("@", str(name)) for name in names)


def box_stats_sql(source_query: str, group_by: str, aggregates: str) -> str:
    """Build a query for ``aggregates`` followed by box plot statistics of ``value`` per group."""
    return f"""
SELECT {group_by}, {aggregates}, q1, median, q3, min(value) FILTER (inside)::DOUBLE AS whisker_low,
       max(value) FILTER (inside)::DOUBLE AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, median(value) OVER box AS median,
           quantile_cont(value, 0.75) OVER box AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM ({source_query}) WHERE value IS NOT NULL WINDOW box AS (PARTITION BY {group_by})
) GROUP BY ALL"""


def histogram_sql(source_query: str, group_by: str, bins: int, aggregates: str) -> str:
    """Build a query for equal-width bins of ``value`` per group; ``aggregates`` must filter on ``in_bin``."""
    return f"""
SELECT {group_by}, bin::INT AS bin, lo + (hi - lo) / {bins} * bin AS bin_low,
       lo + (hi - lo) / {bins} * (bin + 1) AS bin_high, {aggregates}
FROM (
    SELECT *, hi = lo OR bin = least(floor({bins} * (value - lo) / (hi - lo)), {bins - 1}) AS in_bin
    FROM (
        SELECT *, min(value) OVER whole AS lo, max(value) OVER whole AS hi
        FROM ({source_query}) WHERE value IS NOT NULL WINDOW whole AS (PARTITION BY {group_by})
    ), range({bins}) AS numbers(bin)
    WHERE bin = 0 OR hi > lo
) GROUP BY ALL"""


def normal_two_sided_p_value(z: str) -> str:
    """Build SQL for the two-sided p-value of a z-score.

    Uses Simpson's rule to integrate the normal density over ten standard deviations from ``abs(z)``.
    """
    density = f"exp(-pow(abs({z}) + i / 200, 2) / 2)"
    weight = "CASE WHEN i IN (0, 2000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    return f"(list_sum([{weight} * {density} FOR i IN range(2001)]) / 300 / sqrt(2 * pi()))"
