"""Schema and cleaning for the customer accounts export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyworks.functions.numbers import finite_or_null, parse_number
from tallyworks.operators.cleaning import drop_null_rows
from tallyworks.sources.delimited import CsvExport

ACCOUNTS = CsvExport(
    """customer_id string, gender string, senior_citizen int, partner string, dependents string,
    tenure int, phone_service string, multiple_lines string, internet_service string,
    online_security string, online_backup string, device_protection string, tech_support string,
    streaming_tv string, streaming_movies string, contract string, paperless_billing string,
    payment_method string, monthly_charges double, total_charges string, churn string"""
)
MEASURES = ("tenure", "monthly_charges", "total_charges")
YES, NO = "Yes", "No"


def cast_accounts(raw: DataFrame) -> DataFrame:
    """Convert monthly and total charges to finite numbers, or null if invalid."""
    return raw.withColumns(
        {
            "monthly_charges": finite_or_null("monthly_charges"),
            "total_charges": parse_number("total_charges"),
        }
    )


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Prepare accounts for analysis by casting the charges and dropping rows with any null."""
    return drop_null_rows(cast_accounts(raw))


def has_churned() -> Column:
    """Return whether the customer has churned."""
    return col("churn") == YES
