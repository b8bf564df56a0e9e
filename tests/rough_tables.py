"""Generate copies of the test tables with synthetic data quality issues."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Per table: non-nullable columns, whether duplicate rows are allowed, and the key to skew.
TABLES = {
    "purchases": (["row_id"], False, "user_id"),
    "ad_exports": (
        ["line_id", "folder", "file_name", "header_text", "line_text"],
        False,
        None,
    ),
    "invoices": ([], True, "user_id"),
    "telecom_accounts": (["customer_id"], False, "monthly_charges"),
    "claims": ([], True, "paid_amount"),
    "book_messages": (["feed_id", "adapter_time"], True, "feed_id"),
    "step_days": (["row_id"], False, "user_id"),
    "experiment_days": (["experiment_id", "arm", "day_text"], True, None),
    "experiment_orders": (["transaction_id", "experiment_id"], True, "visitor_id"),
    "rental_days": (["scheme_id", "rental_date"], True, None),
    "load_hours": (["row_id", "zone_id"], False, None),
    "weather_responses": (
        ["response_id", "city_id", "feed", "fetched_at"],
        True,
        "city_id",
    ),
}

_HOURS = (
    '"2025-12-01T00:00", "2025-12-01T01:00", 7, "2025-13-01T00:00", "2025-12-01T02:00"'
)

# Edge-case values. Each entry overrides columns in one of the table's first rows.
EDGE_CASE_VALUES = {
    "purchases": [
        {"user_id": "\u3000", "campaign": ""},
        {"campaign": 'two\nlines, "quoted"', "campaign_id": "\U0001f600"},
        {"campaign_id": "\uffee", "purchase_amount": "1e2"},
        {"purchase_date": "2025-02-29", "purchase_amount": "0.125"},
    ],
    "ad_exports": [
        {
            "file_name": "odd_ads.csv",
            "header_text": '" Cost ",GEO,os',
            "line_text": line,
        }
        for line in ("1", '2,"",,surplus', '" 3 ","u,s",ios', ",,")
    ],
    "invoices": [
        {"fees_charged": "-$0,00"},
        {"plan_duration": ""},
        {"amount_paid": "$ 1,005 $"},
    ],
    "telecom_accounts": [
        {"tenure": -1},
        {"churn": "yes"},
        {"gender": ""},
        {"total_charges": "-0"},
    ],
    "claims": [
        {"claim_month": 20251},
        {"claim_month": -202501},
        {"payer": "", "claim_month": 202513},
    ],
    "book_messages": [
        {"exch_host_time": -(2**63)},
        {"adapter_time": -1, "px_sell_7": "1e999"},
        {"msg_seq_num": -5, "px_buy_2": -math.inf, "trade_cnt": -math.inf},
    ],
    "load_hours": [
        {"zone_id": 90},
        *[{"zone_id": 91, "load_mw": 0.1}] * 30,
        {"zone_id": 92, "load_mw": math.nan},
        {"zone_id": 93, "reading_time": datetime(2025, 1, 1, 0, 0, 0, 1)},
    ],
    "weather_responses": [
        {
            "feed": "live",
            "payload": '{"dt": 1766000000.5, "main": {"temp": 1}, "city": {"name": 5}}',
        },
        {
            "feed": "live",
            "payload": '{"dt": 1766000000, "main": {"temp": 6e1, "humidity": "NaN"}}',
        },
        {"feed": "live", "payload": '{"dt": 1766000000, "main": [1]} trailing'},
        {"feed": "Live", "city_id": -3},
        {
            "feed": "backfill",
            "payload": f'{{"hourly": {{"time": [{_HOURS}], "temperature": [-60, "2", 3, 4]}}}}',
        },
    ],
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, injecting edge cases, missing values, key skew and duplicate rows.

    About a fifth of the rows get a null or non-finite value. In tables with a skew key, about
    a third share one key value. Random changes are seeded by row content, so duplicate rows
    remain identical.
    """
    for name, (non_null_columns, allow_duplicates, skew_key) in TABLES.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = source_table.to_pylist()
        for record, overrides in zip(records, EDGE_CASE_VALUES.get(name, ())):
            record.update(overrides)
        nullable_fields = [
            field for field in source_table.schema if field.name not in non_null_columns
        ]
        for record in records:
            rng = random.Random(repr(record))
            if skew_key and rng.random() < 1 / 3:
                record[skew_key] = source_table[skew_key].drop_null()[0].as_py()
            if nullable_fields and rng.random() < 0.2:
                field = rng.choice(nullable_fields)
                missing_values = (
                    [None, math.nan, math.inf] if field.type == pa.float64() else [None]
                )
                record[field.name] = rng.choice(missing_values)
        if allow_duplicates:
            records += records[::10]
        random.Random(name).shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, source_table.schema),
            target_dir / f"{name}.parquet",
        )


# Per table: the monetary columns and a function that formats a huge amount for them.
MONEY_COLUMNS_BY_TABLE = {
    "purchases": (["purchase_amount"], str),
    "ad_exports": (["line_text"], "{},us,ios,2025-03-01".format),
    "invoices": (
        ["subscription_price", "discount_applied", "fees_charged", "amount_paid"],
        "${}".format,
    ),
    "telecom_accounts": (["monthly_charges", "total_charges"], str),
    "claims": (["paid_amount"], str),
    "experiment_orders": (["revenue"], str),
    "experiment_days": (["engaged_rate"], lambda amount: "1000000000%"),
}
HUGE_AMOUNTS = ("4111111111111111111", "1e22")


def write_copy_with_huge_amounts(source_dir: str, target_dir: Path) -> None:
    """Copy the tables with huge monetary amounts in about 1% of rows, seeded by row content."""
    for name, (columns, format_amount) in MONEY_COLUMNS_BY_TABLE.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = source_table.to_pylist()
        for record in records:
            rng = random.Random(repr(record))
            if rng.random() < 0.01:
                for column in columns:
                    text = format_amount(rng.choice(HUGE_AMOUNTS))
                    record[column] = (
                        float(text)
                        if source_table[column].type == pa.float64()
                        else text
                    )
                if name == "ad_exports":
                    record.update(
                        file_name="google_ads.csv", header_text="cost,geo,os,date_day"
                    )
        pq.write_table(
            pa.Table.from_pylist(records, source_table.schema),
            target_dir / f"{name}.parquet",
        )
