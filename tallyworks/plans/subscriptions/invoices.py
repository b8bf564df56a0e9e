"""Schema, cleaning and data quality checks for the invoice export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tallyworks.functions.numbers import parse_money
from tallyworks.operators.cleaning import (
    any_null,
    drop_null_rows,
    with_pushdown_barrier,
)
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.reshape import stack_columns
from tallyworks.operators.validation import first_failed_rule
from tallyworks.sources.delimited import CsvExport
from tallyworks.storage import materialize

INVOICES = CsvExport(
    """invoice_id string, user_id string, plan_id string, plan_duration string,
    transaction_date date, subscription_price string, discount_applied string,
    fees_charged string, amount_paid string""",
    separator=";",
)
MONEY_COLUMNS = (
    "subscription_price",
    "discount_applied",
    "fees_charged",
    "amount_paid",
)
MONTHLY, ANNUAL = "Monthly", "Annual"


def clean_invoices(raw: DataFrame) -> DataFrame:
    """Deduplicate rows, parse the money columns, and add a ``copies`` count and a ``status``.

    The status is the first that applies: ``incomplete`` for a missing or unparseable value,
    ``negative_fee``, or ``accepted``.
    """
    deduplicated = raw.groupBy(*raw.columns).agg(count("*").alias("copies"))
    parsed = with_pushdown_barrier(
        deduplicated.withColumns({name: parse_money(name) for name in MONEY_COLUMNS})
    )
    reject_reason = first_failed_rule(
        {"incomplete": any_null(raw.columns), "negative_fee": col("fees_charged") < 0}
    )
    return parsed.withColumn("status", coalesce(reject_reason, lit("accepted")))


def accepted(cleaned: DataFrame) -> DataFrame:
    """Return the deduplicated invoices that passed validation."""
    return cleaned.filter(col("status") == "accepted").drop("copies", "status")


def find_negative_amounts(cleaned: DataFrame) -> DataFrame:
    """Return one row per distinct invoice and money column with a negative amount."""
    amounts = stack_columns(
        cleaned, MONEY_COLUMNS, ["invoice_id", "user_id"], ("column_name", "amount")
    )
    return amounts.filter("amount < 0")


def find_plan_conflicts(raw: DataFrame) -> DataFrame:
    """Return row counts by plan and duration for plans billed under more than one duration."""
    group_keys = ["plan_id", "plan_duration"]
    counts = materialize(
        drop_null_rows(raw, group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("row_count"))
    )
    conflicting_plans = counts.groupBy("plan_id").count().filter("count > 1")
    return join_lookup(counts, conflicting_plans, ["plan_id"], "semi")
