"""Quality reports over raw or clean feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfline.functions.numbers import price_from_text
from shelfline.functions.text import blank_to_default, is_missing, trim_spaces

PREVIEW_COLUMNS = ("title", "vendor", "product_type", "price")


def missing_rows(df: DataFrame) -> DataFrame:
    """Rows whose title or vendor is null or empty, flagging which test failed."""
    flagged = df.select(
        "delivery_id", "line_no", "title", "vendor",
        is_missing("title").alias("missing_title"), is_missing("vendor").alias("missing_vendor"),
    )
    return flagged.where(F.col("missing_title") | F.col("missing_vendor"))


def quality_report(df: DataFrame) -> DataFrame:
    """One row: rows, missing titles, missing vendors and a warning flag; zeros on no rows."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(is_missing("title")).alias("missing_titles"),
        F.count_if(is_missing("vendor")).alias("missing_vendors"),
    )
    return counts.withColumn(
        "has_warning", (F.col("missing_titles") > 0) | (F.col("missing_vendors") > 0))


def quality_by_delivery(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery: rows, missing titles and vendors, zero prices and in-file duplicates.

    Two grouped aggregates, both combined map-side: first per (delivery, title,
    sku) pair, then per delivery, which also yields the number of distinct pairs
    without a distinct-aggregate expansion.
    """
    per_pair = feed.groupBy("delivery_id", "title", "sku").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_missing("vendor")).alias("mv"),
        F.count_if(price_from_text("price") == F.lit(0.0)).alias("zp"),
    )
    per_delivery = per_pair.groupBy("delivery_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(is_missing("title"), F.col("n")).otherwise(F.lit(0))).alias("missing_titles"),
        F.sum("mv").alias("missing_vendors"),
        F.sum("zp").alias("zero_prices"),
        (F.sum("n") - F.count(F.lit(1))).alias("duplicate_rows"),
    )
    log = deliveries.select("delivery_id", "feed_file", "arrived_at")
    joined = per_delivery.join(log, ["delivery_id"], "right")
    counts = ["rows", "missing_titles", "missing_vendors", "zero_prices", "duplicate_rows"]
    return joined.select(
        "delivery_id", "feed_file", "arrived_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def preview(df: DataFrame, columns=PREVIEW_COLUMNS, n: int = 5, order_by=None) -> DataFrame:
    """A few rows with the key fields, as printed after cleaning.

    Which rows appear is not fixed unless ``order_by`` names the columns to
    take the first ``n`` rows by (planned as a per-partition top-n).
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.select(*columns).limit(n)


def observe_quality(df: DataFrame, name: str = "quality") -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while collecting its quality counts.

    The counts are gathered by whatever action runs next on the returned
    DataFrame (a write, typically) and read from the observation afterwards,
    so they cost no extra pass over the data.
    """
    obs = Observation(name)
    observed = df.observe(
        obs, F.count(F.lit(1)).alias("total_products"),
        F.count_if(is_missing("title")).alias("missing_titles"),
        F.count_if(is_missing("vendor")).alias("missing_vendors"),
    )
    return observed, obs


def vendor_feed_quality(flagged: DataFrame) -> DataFrame:
    """Per vendor (trimmed, blank as the default vendor): rows, quarantined rows and their rate,
    zero prices and missing titles, to find vendors whose feeds break the contract.

    ``flagged`` is the feed with the ``accepted`` flag of the contract check.
    """
    vendor = blank_to_default(trim_spaces("vendor"), "Unknown Vendor")
    out = flagged.groupBy(vendor.alias("vendor")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("accepted")).alias("quarantined"),
        F.count_if(price_from_text("price") == F.lit(0.0)).alias("zero_prices"),
        F.count_if(is_missing("title")).alias("missing_titles"),
    )
    return out.withColumn("quarantine_rate", F.col("quarantined") / F.col("rows"))
