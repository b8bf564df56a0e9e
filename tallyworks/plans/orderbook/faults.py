"""Data quality checks for market data messages, with row-level and aggregate fault reports.

A comparison against a missing value is not a fault. Duplicate messages are counted individually.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyworks.functions.columns import alias_columns, build_struct
from tallyworks.functions.dates import from_epoch_nanos, from_epoch_seconds
from tallyworks.functions.numbers import (
    finite_or_null,
    floor_divide,
    parse_number,
    percent,
    sum_or_zero,
)
from tallyworks.operators.joins import with_group_aggregates
from tallyworks.operators.ordering import label_of_largest
from tallyworks.operators.profiling import (
    numeric_profile,
    row_fingerprint,
    find_sequence_breaks,
)
from tallyworks.operators.quantiles import describe
from tallyworks.operators.reshape import labelled_rows
from tallyworks.storage import materialize

LEVELS = 10
SIDES = ("buy", "sell")
MESSAGE_KEY = ("feed_id", "msg_seq_num", "adapter_time")
MAX_CLOCK_SKEW_NANOS = 1_000_000_000

# The capture program stores only this price column as a string.
STRING_PRICE_COLUMNS = ("px_sell_7",)
BOOK_COLUMNS = [
    f"{kind}_{side}_{level}"
    for side in SIDES
    for level in range(1, LEVELS + 1)
    for kind in ("px", "amt")
]
MESSAGE_SCHEMA = ", ".join(
    [
        "feed_id bigint, msg_seq_num bigint, msg_type int, exch_host_time bigint, adapter_time bigint",
        *[
            f"{name} {'string' if name in STRING_PRICE_COLUMNS else 'double'}"
            for name in BOOK_COLUMNS
        ],
        "trade_px double, trade_amt double, trade_cnt double, more_trades_in_batch double",
    ]
)
MINUTE_COUNTS_SCHEMA = """feed_id bigint, minute_start timestamp_ntz, messages bigint, crossed bigint,
    bad_trades bigint, skewed bigint"""

TRADE_FAULTS = (
    "negative_trade_count",
    "negative_trade_amount",
    "amount_without_trades",
)


def _string_columns(messages: DataFrame) -> list[str]:
    return [name for name, dtype in messages.dtypes if dtype == "string"]


def _cast_to_numeric(messages: DataFrame) -> DataFrame:
    """Parse string columns as numbers, keeping the raw values in ``written_<column>``."""
    string_cols = _string_columns(messages)
    with_raw_values = messages.withColumns(
        {f"written_{name}": col(name) for name in string_cols}
    )
    return with_raw_values.withColumns(
        {name: parse_number(name) for name in string_cols}
    )


def _delay_nanos() -> Column:
    # Subtract as longs to keep nanosecond precision; fall back to doubles only on overflow.
    return expr("""coalesce(double(try_subtract(adapter_time, exch_host_time)),
                              double(adapter_time) - exch_host_time)""")


def fault_measures() -> dict[str, Column]:
    """Map each message-level fault to its offending value, or null if the check passes."""
    count = finite_or_null("trade_cnt")
    amount = finite_or_null("trade_amt")
    overlap = finite_or_null("px_buy_1") - finite_or_null("px_sell_1")
    delay = _delay_nanos()
    return {
        "negative_trade_count": when(count < 0, count),
        "negative_trade_amount": when(amount < 0, amount),
        "amount_without_trades": when((amount > 0) & (count == 0), amount),
        "crossed_book": when(overlap > 0, overlap),
        "clock_skew": when(F.abs(delay) > MAX_CLOCK_SKEW_NANOS, delay / 1e6),
    }


def _ladder_violation_flags(side: str) -> dict[int, Column]:
    """For each level except the last, flag whether the next level has a strictly better price."""
    flags = {}
    for level in range(1, LEVELS):
        price_diff = f"px_{side}_{level + 1} - px_{side}_{level}"
        improvement = price_diff if side == "buy" else f"-({price_diff})"
        flags[level] = expr(f"{improvement} > 0 AND {improvement} < double('inf')")
    return flags


def faulty_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message and fault detected by :func:`fault_measures`."""
    measures = fault_measures()
    fault_rows = {fault: {"measure": measure} for fault, measure in measures.items()}
    received_at = from_epoch_nanos("adapter_time").alias("received_at")
    return (
        messages.filter(coalesce(*measures.values()).isNotNull())
        .select(
            "feed_id", "msg_seq_num", received_at, labelled_rows("fault", fault_rows)
        )
        .dropna(subset="measure")
    )


def ladder_violations(messages: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent levels where bids increase or asks decrease."""
    flags = {
        (side, level): flag
        for side in SIDES
        for level, flag in _ladder_violation_flags(side).items()
    }

    def build_violation(side: str, level: int) -> Column:
        return build_struct(
            side=lit(side),
            level_no=lit(level),
            price=col(f"px_{side}_{level}"),
            next_price=col(f"px_{side}_{level + 1}"),
        )

    violations = array(
        *[when(flag, build_violation(*key)) for key, flag in flags.items()]
    )
    return (
        _cast_to_numeric(messages)
        .select(*MESSAGE_KEY, inline(violations))
        .dropna(subset="side")
    )


def latency_summary(messages: DataFrame) -> DataFrame:
    """Summarize latency per feed in milliseconds. Clock skew can produce negative values."""
    latencies = messages.select("feed_id", (_delay_nanos() / 1e6).alias("ms"))
    return describe(
        latencies, "ms", ["feed_id"], {"median_ms": 0.5, "p99_ms": 0.99}
    ).selectExpr(
        "feed_id",
        "n AS messages",
        "min_value AS min_ms",
        "median_ms",
        "p99_ms",
        "max_value AS max_ms",
    )


def column_profile(messages: DataFrame) -> DataFrame:
    """Compute each column's numeric profile and flag the first with the most missing values."""
    profile = materialize(numeric_profile(messages))
    most_missing_position = label_of_largest("position", "missing_count")
    return with_group_aggregates(profile, [], worst=most_missing_position).select(
        "column_name",
        "stored_as_text",
        "row_count",
        "missing_count",
        "unreadable_count",
        "zero_count",
        "negative_count",
        "missing_pct",
        "zero_pct",
        "min_value",
        "max_value",
        expr("position = worst AS most_missing"),
    )


def audit_messages(messages: DataFrame) -> DataFrame:
    """Return the count and percentage of rows affected by each of the eleven fault types.

    The wide input is scanned once and projected to fault flags and a row fingerprint. Duplicates
    and sequence breaks are then detected on this narrow projection.
    """
    string_cols = _string_columns(messages)
    raw_cols = [
        f"written_{name}" if name in string_cols else name for name in messages.columns
    ]
    parse_failures = [
        isnotnull(f"written_{name}") & isnull(name) for name in string_cols
    ]
    flags = {
        "unreadable_number": reduce(or_, parse_failures, lit(False)),
        "missing_value": exists(
            array(*messages.columns), lambda x: finite_or_null(x).isNull()
        ),
        **{fault: measure.isNotNull() for fault, measure in fault_measures().items()},
        "bid_ladder": reduce(or_, _ladder_violation_flags("buy").values()),
        "ask_ladder": reduce(or_, _ladder_violation_flags("sell").values()),
    }
    flagged = _cast_to_numeric(messages).select(
        "feed_id", "msg_seq_num", *row_fingerprint(raw_cols), *alias_columns(flags)
    )
    deduplicated = materialize(
        flagged.groupBy(*flagged.columns).agg(F.count("*").alias("copies"))
    )

    breaks = find_sequence_breaks(
        deduplicated, "msg_seq_num", ["feed_id"], weight="copies"
    )
    break_count = sum_or_zero(when(col("kind") == "gap", 1).otherwise(col("count")))
    fault_counts = {
        **{fault: sum_or_zero(when(col(fault), col("copies"))) for fault in flags},
        "duplicate_row": sum_or_zero(col("copies") - 1),
        "sequence_break": breaks.agg(break_count).scalar(),
    }
    totals = deduplicated.agg(
        F.sum("copies").alias("rows"), *alias_columns(fault_counts)
    )
    return totals.unpivot("rows", list(fault_counts), "fault", "affected_rows").select(
        "fault", "affected_rows", percent("affected_rows", "rows").alias("affected_pct")
    )


def faults_per_minute(messages: DataFrame) -> DataFrame:
    """Count messages, crossed books, invalid trades and clock skew per feed and minute received."""
    measures = fault_measures()
    minute = from_epoch_seconds(floor_divide("adapter_time", 60 * 10**9) * 60)
    return messages.groupBy("feed_id", minute.alias("minute_start")).agg(
        F.count("*").alias("messages"),
        F.count(measures["crossed_book"]).alias("crossed"),
        F.count(coalesce(*[measures[fault] for fault in TRADE_FAULTS])).alias(
            "bad_trades"
        ),
        F.count(measures["clock_skew"]).alias("skewed"),
    )
