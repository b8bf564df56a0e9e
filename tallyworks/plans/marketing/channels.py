"""The three channel dimensions that form the join key between spend and purchases."""

from pyspark.sql import Column

from tallyworks.functions.columns import ColumnOrName
from tallyworks.functions.text import map_values, normalize_text

CHANNEL = ("ad_source", "platform", "country")
AFFILIATE = "affiliate"

# Map the lowercased ad source spellings found in exports to their canonical names.
NETWORKS = ("google", "facebook", "instagram", "tiktok", "twitter")
SOURCE_SPELLINGS = {
    **{
        f"{name}{suffix}": name
        for name in NETWORKS
        for suffix in ("", "_ads", " source_data")
    },
    "googleads": "google",
    "affiliate": AFFILIATE,
    "affiliate_ads": AFFILIATE,
    "affiliate_ads_2025": AFFILIATE,
}


def normalize_source(column: ColumnOrName) -> Column:
    """Map an ad source to its canonical name. Unmapped sources are kept in lowercase."""
    return map_values(
        normalize_text(column, "lower"), SOURCE_SPELLINGS, keep_unmapped=True
    )


def normalized_channel() -> dict[str, Column]:
    """Return expressions that normalize the channel columns consistently across tables."""
    return {
        "ad_source": normalize_source("ad_source"),
        "platform": normalize_text("platform", "lower"),
        "country": normalize_text("country", "upper"),
    }
