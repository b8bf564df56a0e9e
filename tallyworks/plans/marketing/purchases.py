"""Read and conform the shop's purchase export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_if, isnull, lit

from tallyworks.functions.dates import parse_timestamp
from tallyworks.functions.numbers import parse_number
from tallyworks.functions.text import normalize_text
from tallyworks.plans.marketing.channels import normalized_channel
from tallyworks.sources.delimited import CsvExport, CsvOptions, file_order
from tallyworks.storage import measure

PURCHASES = CsvExport(
    """row_id bigint, user_id string, purchase_date string, platform string, ad_source string,
    purchase_amount string, country string, affiliate_id string, affiliate_name string,
    campaign string, campaign_id string""",
    optional=("row_id", "affiliate_id", "affiliate_name", "campaign", "campaign_id"),
)


def read_purchases(
    spark: SparkSession, path: str, options: CsvOptions | None = None
) -> DataFrame:
    """Read and conform a CSV export, deriving ``row_id`` from file order if the column is missing."""
    raw = PURCHASES.read(spark, path, options)
    if "row_id" not in raw.columns:
        raw = raw.select(file_order().alias("row_id"), "*")
    return conform_purchases(raw)


def conform_purchases(raw: DataFrame) -> DataFrame:
    """Parse and normalize the export's string columns without dropping rows.

    Unparseable dates become null and unparseable amounts become 0. The affiliate and campaign
    columns, if present, are left unchanged.
    """
    return raw.withColumns(
        {
            "user_id": normalize_text("user_id"),
            "purchase_date": parse_timestamp("purchase_date", padded=True),
            "purchase_amount": coalesce(parse_number("purchase_amount"), lit(0.0)),
            **normalized_channel(),
        }
    )


def count_unreadable_dates(purchases: DataFrame) -> int:
    """Count conformed purchases with a null ``purchase_date``."""
    return measure(purchases, undated=count_if(isnull("purchase_date")))["undated"]
