"""Load ad network and affiliate spend files with varying headers into a common schema.

Each distinct header is parsed once in Spark and joined to the data lines, so the processing cost
does not depend on the number of files or layouts.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

from tallyworks.errors import InputError
from tallyworks.functions.dates import parse_timestamp
from tallyworks.functions.numbers import parse_number
from tallyworks.functions.text import map_values, normalize_text, strip
from tallyworks.operators.cleaning import repartition_small_scan, with_pushdown_barrier
from tallyworks.operators.joins import join_lookup
from tallyworks.plans.marketing.channels import AFFILIATE, normalized_channel
from tallyworks.sources.delimited import read_headers, read_records, split_fields
from tallyworks.storage import materialize_and_measure

log = logging.getLogger(__name__)

AD_LINES = "line_id bigint, folder string, file_name string, header_text string, line_text string"
AD_COLUMNS = (
    "ad_source",
    "platform",
    "country",
    "campaign",
    "campaign_id",
    "campaign_start_date",
    "affiliate_name",
    "affiliate_id",
    "spend_usd",
    "conversions",
)
AFFILIATE_HEADERS = ["affiliate_name", "affiliate_id"]

# Header aliases: COMMON_ALIASES applies to all files, NETWORK_ALIASES to ad network files only.
COMMON_ALIASES = {
    "spend": "spend_usd",
    "cost": "spend_usd",
    "amount_spent": "spend_usd",
    "ad_spend": "spend_usd",
    "campaign_name": "campaign",
    "flatform": "platform",
}
NETWORK_ALIASES = {
    "source": "ad_source",
    "channel": "ad_source",
    "adsource": "ad_source",
    "campaignid": "campaign_id",
    "device": "platform",
    "os": "platform",
    "geo": "country",
    "country_code": "country",
}

_LAYOUT_KEY = ("file_name", "header_text")


def read_ad_folder(
    spark: SparkSession, folder: str, multi_line: bool = True
) -> DataFrame:
    """Recursively read the ad files in a folder and conform them as in :func:`conform_ads`.

    Headers are validated first, including those of files with no data rows. ``multi_line`` is
    passed to :func:`~tallyworks.sources.delimited.read_records`.
    """
    headers = read_headers(spark, folder).filter(_is_ad_file())
    layouts, stats = _validate_layouts(
        headers, ["path"], files=count("*"), width=F.max(size("titles"))
    )
    log.info("Loading %d ad files.", stats["files"])
    records = read_records(spark, folder, stats["width"], multi_line=multi_line)
    return _conform_records(join_lookup(records, layouts, ["path"]))


def conform_ads(lines: DataFrame) -> DataFrame:
    """Parse each ad file data line into typed ``AD_COLUMNS``, preceded by ``line_id`` if present.

    Ad file names end in ``.csv`` and do not contain "purchase". Files with an affiliate column are
    affiliate files, and their missing columns stay null. For network files, a missing source is
    derived from the file name and other missing dimensions default to ``unknown``. Unparseable
    numbers default to 0. Raises ``InputError`` if there are no ad files or if a network file has
    no spend column.
    """
    ad_lines = lines.filter(_is_ad_file())
    headers = ad_lines.groupBy(*_LAYOUT_KEY).agg(
        count_distinct("folder").alias("files"),
        count("*").alias("rows"),
        F.min("folder").alias("folder"),
    )
    layouts, stats = _validate_layouts(
        headers, _LAYOUT_KEY, files=F.sum("files"), rows=F.sum("rows")
    )
    log.info("Loading %d ad rows from %d files.", stats["rows"], stats["files"])
    records = join_lookup(repartition_small_scan(ad_lines), layouts, _LAYOUT_KEY)
    return _conform_records(records.withColumn("fields", split_fields("line_text")))


def _is_ad_file() -> Column:
    file_name = col("file_name")
    return file_name.endswith(".csv") & ~file_name.rlike("(?i)purchase")


def _conform_records(records: DataFrame) -> DataFrame:
    """Extract typed ``AD_COLUMNS`` from the ``fields`` of records joined to their file layout."""
    id_cols = [column for column in records.columns if column == "line_id"]
    with_defaults = records.withColumn("fields", concat("stand_ins", "fields"))
    field_exprs = [
        f"get(fields, positions[{i}]) AS {column}"
        for i, column in enumerate(AD_COLUMNS)
    ]
    raw_df = with_pushdown_barrier(
        with_defaults.selectExpr(*id_cols, "is_affiliate", *field_exprs)
    )

    is_network = ~col("is_affiliate")
    return raw_df.withColumns(
        {
            **normalized_channel(),
            "campaign": normalize_text("campaign", "lower"),
            "campaign_id": normalize_text("campaign_id"),
            "campaign_start_date": parse_timestamp("campaign_start_date", padded=True),
            "affiliate_name": when(is_network, "").otherwise(
                normalize_text("affiliate_name")
            ),
            "affiliate_id": when(is_network, "").otherwise(
                normalize_text("affiliate_id")
            ),
            "spend_usd": coalesce(parse_number("spend_usd"), lit(0.0)),
            "conversions": coalesce(parse_number("conversions"), lit(0.0)),
        }
    ).drop("is_affiliate")


def _validate_layouts(
    headers: DataFrame, key: Sequence[str], **metrics: Column
) -> tuple[DataFrame, dict]:
    """Validate the headers and return their layouts by ``key``, plus the computed ``metrics``."""
    layouts, stats = materialize_and_measure(
        _with_layout(headers),
        headers=count("*"),
        unusable=F.min(when(col("lacks_spend"), concat_ws("/", "folder", "file_name"))),
        **metrics,
    )
    if not stats["headers"]:
        raise InputError("There is no ad file.")
    if stats["unusable"]:
        raise InputError(f"The ad file {stats['unusable']} has no spend column.")
    return layouts.select(*key, "is_affiliate", "stand_ins", "positions"), stats


def _with_layout(headers: DataFrame) -> DataFrame:
    """Add each ``AD_COLUMNS`` column's position and the default to use when it is missing.

    Positions are zero-based indexes into the defaults (``stand_ins``) followed by a line's fields.
    """
    is_affiliate = col("is_affiliate")
    is_network = ~is_affiliate

    def normalize_name(name: Column) -> Column:
        return translate(lower(strip(name)), " ", "_")

    def resolve_alias(name: Column) -> Column:
        is_start_date = (name == "date_day") & ~array_contains(
            "titles", "campaign_start_date"
        )
        network_alias = when(is_start_date, "campaign_start_date").otherwise(
            map_values(name, NETWORK_ALIASES)
        )
        return coalesce(
            when(is_network, network_alias), map_values(name, COMMON_ALIASES), name
        )

    def resolve_position(column: Column, default_index: Column) -> Column:
        pos = array_position("titles", column)
        use_field = (pos > 0) & (is_network | (column != "ad_source"))
        return (
            when(use_field, pos + (len(AD_COLUMNS) - 1))
            .otherwise(default_index)
            .cast("int")
        )

    source_from_file_name = regexp_replace(
        lower("file_name"), r"\.csv\z|_ads_2025|_ads", ""
    )
    dimension_default = when(is_network, "unknown")
    defaults = {
        **dict.fromkeys(AD_COLUMNS, lit(None)),
        **dict.fromkeys(
            ("platform", "country", "campaign", "campaign_id"), dimension_default
        ),
        "ad_source": when(is_affiliate, AFFILIATE).otherwise(source_from_file_name),
    }
    return (
        headers.withColumn(
            "titles", transform(split_fields("header_text"), normalize_name)
        )
        .withColumn("is_affiliate", arrays_overlap("titles", lit(AFFILIATE_HEADERS)))
        .withColumn("titles", transform("titles", resolve_alias))
        .withColumns(
            {
                "lacks_spend": is_network & ~array_contains("titles", "spend_usd"),
                "stand_ins": array(*defaults.values()),
                "positions": transform(lit(list(AD_COLUMNS)), resolve_position),
            }
        )
    )
