"""Feed-cleaning queries over the catalog tables.

Every function takes a ``SparkSession`` and the folder holding the tables and
returns a lazy ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.numbers import price_from_text
from shelfline.functions.text import trim_spaces, unicode_length
from shelfline.operators import clean
from shelfline.sources.tables import (
    FEED_COLUMNS, read_deliveries, read_feed_rows, with_arrival,
)


def feed_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its delivery's arrival time (null for deliveries missing from the log)."""
    return with_arrival(read_feed_rows(spark, tables_dir), read_deliveries(spark, tables_dir))


def clean_catalog(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean catalog: first row per (title, sku) in arrival order, normalised.

    ``columns`` limits the result (and the shuffle behind it) to the clean
    columns a caller needs; delivery_id, line_no, title and sku are always kept.
    """
    return clean.clean_catalog(feed_with_arrival(spark, tables_dir), columns=columns)


def dedupe_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feed row per exact (title, sku) pair: the first to arrive, all columns unchanged."""
    kept = clean.dedupe_first_arrival(feed_with_arrival(spark, tables_dir))
    return kept.select(*FEED_COLUMNS)


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with title, vendor, product_type and tags trimmed of spaces."""
    feed = read_feed_rows(spark, tables_dir)
    return feed.select("delivery_id", "line_no", "title", "sku", "vendor", "product_type", "tags") \
        .transform(clean.trim_text)


def fill_blank_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed vendor and product type with defaults for blanks, flagging each default."""
    feed = read_feed_rows(spark, tables_dir)
    v, t = trim_spaces("vendor"), trim_spaces("product_type")
    return feed.select(
        "delivery_id", "line_no",
        F.coalesce(F.nullif(v, F.lit("")), F.lit(clean.DEFAULT_VENDOR)).alias("vendor"),
        F.coalesce(F.nullif(t, F.lit("")), F.lit(clean.DEFAULT_PRODUCT_TYPE)).alias("product_type"),
        F.coalesce(v == F.lit(""), F.lit(True)).alias("vendor_defaulted"),
        F.coalesce(t == F.lit(""), F.lit(True)).alias("type_defaulted"),
    )


def floor_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price text next to the number read from it, zero for anything missing or invalid."""
    feed = read_feed_rows(spark, tables_dir)
    price = price_from_text("price")
    return feed.select(
        "delivery_id", "line_no", F.col("price").alias("price_text"),
        price.alias("price"), (price == F.lit(0.0)).alias("price_zeroed"),
    )


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features text from the description, flagged when over the 1,000-character limit."""
    feed = read_feed_rows(spark, tables_dir).select("delivery_id", "line_no", "description")
    out = feed.transform(clean.derive_features)
    return out.select(
        "delivery_id", "line_no", "features",
        (unicode_length("features") > F.lit(1000)).alias("features_over_limit"),
    )


def clean_catalog_with(spark: SparkSession, tables_dir: str, *keep: str,
                       columns: list[str] | None = None) -> DataFrame:
    return clean.clean_catalog(feed_with_arrival(spark, tables_dir), keep=keep, columns=columns)
