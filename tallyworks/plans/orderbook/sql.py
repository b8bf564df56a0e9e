"""The order book queries in DuckDB SQL."""

from tallyworks.plans.sql_fragments import finite, number, union_template

_INTEGER_COLUMNS = (
    "feed_id",
    "msg_seq_num",
    "msg_type",
    "exch_host_time",
    "adapter_time",
)
_MEASURE_COLUMNS = (
    *[
        f"{kind}_{side}_{level}"
        for side in ("buy", "sell")
        for level in range(1, 11)
        for kind in ("px", "amt")
    ],
    "trade_px",
    "trade_amt",
    "trade_cnt",
    "more_trades_in_batch",
)
_COLUMNS = (*_INTEGER_COLUMNS, *_MEASURE_COLUMNS)
_PARSED_MEASURES = ", ".join(
    f"{(number if c == 'px_sell_7' else finite)(c)} AS {c}" for c in _MEASURE_COLUMNS
)

_MESSAGES_CTE = f"""
WITH messages AS MATERIALIZED (
    SELECT * REPLACE ({_PARSED_MEASURES}), px_sell_7 AS written,
           adapter_time::HUGEINT - exch_host_time AS delay,
           make_timestamp((adapter_time - (adapter_time % 1000 + 1000) % 1000) // 1000)
               AS received_at
    FROM book_messages
)"""

# Maps each message-level fault to its (condition, measure) SQL expressions.
_FAULTS = {
    "negative_trade_count": ("trade_cnt < 0", "trade_cnt"),
    "negative_trade_amount": ("trade_amt < 0", "trade_amt"),
    "amount_without_trades": ("trade_amt > 0 AND trade_cnt = 0", "trade_amt"),
    "crossed_book": ("px_buy_1 > px_sell_1", "px_buy_1 - px_sell_1"),
    "clock_skew": ("abs(delay) > 1000000000", "delay / 1e6"),
}

BOOK_FAULTY_MESSAGES = _MESSAGES_CTE + " UNION ALL ".join(
    f"""SELECT feed_id, msg_seq_num, received_at, '{fault}' AS fault, {measure} AS measure
        FROM messages WHERE {condition}"""
    for fault, (condition, measure) in _FAULTS.items()
)

_LADDER = """
SELECT feed_id, msg_seq_num, adapter_time, '{side}' AS side, {level} AS level_no,
       px_{side}_{level} AS price, px_{side}_{following} AS next_price
FROM messages WHERE if(side = 'buy', price < next_price, price > next_price)"""

BOOK_LADDER_VIOLATIONS = _MESSAGES_CTE + " UNION ALL ".join(
    _LADDER.format(side=side, level=level, following=level + 1)
    for side in ("buy", "sell")
    for level in range(1, 10)
)

BOOK_DUPLICATE_MESSAGES = """
SELECT feed_id, msg_seq_num, adapter_time, copies, copies - 1 AS surplus
FROM (SELECT *, count(*) AS copies FROM book_messages GROUP BY ALL) WHERE copies > 1"""

BOOK_SEQUENCE_BREAKS = """
WITH numbers AS (
    SELECT feed_id, msg_seq_num, count(*) AS found,
           lag(msg_seq_num) OVER (PARTITION BY feed_id ORDER BY msg_seq_num) AS lower_number
    FROM book_messages WHERE msg_seq_num IS NOT NULL GROUP BY feed_id, msg_seq_num
)
SELECT feed_id, msg_seq_num, 'gap' AS kind, lower_number AS previous_seq_num,
       msg_seq_num - lower_number - 1 AS message_count
FROM numbers WHERE message_count > 0
UNION ALL
SELECT feed_id, msg_seq_num, 'repeat', msg_seq_num, found - 1 FROM numbers WHERE found > 1"""

_PROFILE = """
SELECT '@' AS column_name, '@' = 'px_sell_7' AS stored_as_text, count(*) AS row_count,
       count(*) - count(@) AS missing_count,
       if(stored_as_text, count(written) - count(@), 0) AS unreadable_count,
       count(*) FILTER (@ = 0) AS zero_count, count(*) FILTER (@ < 0) AS negative_count,
       100 * missing_count / nullif(row_count, 0) AS missing_pct,
       100 * zero_count / nullif(row_count, 0) AS zero_pct,
       min(@)::DOUBLE AS min_value, max(@)::DOUBLE AS max_value
FROM messages"""

BOOK_COLUMN_PROFILE = f"""{_MESSAGES_CTE}
SELECT *, 1 = row_number() OVER (
    ORDER BY missing_count DESC, list_position({list(_COLUMNS)}, column_name)) AS most_missing
FROM ({union_template(_PROFILE, _COLUMNS)})"""

_ROW_FAULTS = {
    "unreadable_number": "written IS NOT NULL AND px_sell_7 IS NULL",
    "missing_value": " OR ".join(f"{name} IS NULL" for name in _COLUMNS),
    "bid_ladder": " OR ".join(
        f"px_buy_{level} < px_buy_{level + 1}" for level in range(1, 10)
    ),
    "ask_ladder": " OR ".join(
        f"px_sell_{level} > px_sell_{level + 1}" for level in range(1, 10)
    ),
    **{fault: condition for fault, (condition, _) in _FAULTS.items()},
}
_ROW_FAULT_COUNTS = " UNION ALL ".join(
    f"SELECT '{fault}', count(*) FROM messages WHERE {condition}"
    for fault, condition in _ROW_FAULTS.items()
)

BOOK_FAULT_SUMMARY = f"""{_MESSAGES_CTE}, counts (fault, affected_rows) AS (
    {_ROW_FAULT_COUNTS}
    UNION ALL
    SELECT 'duplicate_row', coalesce(sum(surplus), 0)::BIGINT FROM ({BOOK_DUPLICATE_MESSAGES})
    UNION ALL
    SELECT 'sequence_break', count(*) FILTER (step <> 1)
    FROM (SELECT msg_seq_num - lag(msg_seq_num) OVER (PARTITION BY feed_id ORDER BY msg_seq_num)
                     AS step
          FROM messages WHERE msg_seq_num IS NOT NULL)
)
SELECT *, 100 * affected_rows / (SELECT nullif(count(*), 0) FROM messages) AS affected_pct
FROM counts"""

BOOK_FAULTS_PER_MINUTE = f"""{_MESSAGES_CTE}
SELECT feed_id, date_trunc('minute', received_at) AS minute_start, count(*) AS messages,
       count(*) FILTER (px_buy_1 > px_sell_1) AS crossed,
       count(*) FILTER (trade_cnt < 0 OR trade_amt < 0 OR trade_amt > 0 AND trade_cnt = 0)
           AS bad_trades,
       count(*) FILTER (abs(delay) > 1000000000) AS skewed
FROM messages GROUP BY ALL"""

BOOK_LATENCY_SUMMARY = f"""{_MESSAGES_CTE}
SELECT feed_id, count(*) AS messages, min(ms) AS min_ms, median(ms) AS median_ms,
       quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM (SELECT feed_id, delay / 1e6 AS ms FROM messages) WHERE ms IS NOT NULL GROUP BY feed_id"""
