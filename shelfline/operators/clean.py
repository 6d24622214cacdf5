"""Cleaning operators for feed rows: deduplicate, trim, fill defaults, floor prices.

Each operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``.  All of them are column expressions or one grouped
aggregate, so Catalyst collapses them into a single projection after one
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import price_from_text
from shelfline.functions.text import blank_to_default, strip_unicode_space, trim_spaces
from shelfline.sources.tables import arrival_key

# Defaults of the cleaning job.
DEFAULT_VENDOR = "Unknown Vendor"
DEFAULT_PRODUCT_TYPE = "General"
DEFAULT_FEATURES = "High-quality product with excellent features"
TRIMMED_COLUMNS = ("title", "vendor", "product_type", "tags")
DEDUP_KEYS = ("title", "sku")

# Column order of the clean catalog.
CLEAN_COLUMNS = [
    "delivery_id", "line_no", "title", "sku", "vendor", "product_type", "tags", "price",
    "description", "features", "inventory_quantity", "weight", "requires_shipping", "taxable",
    "barcode", "images", "updated_at",
]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  last: bool = False) -> DataFrame:
    """Keep one row per ``keys``: the first (or last) by ``order``; null keys equal each other.

    Implemented as one grouped ``min``/``max`` over a struct whose leading
    fields are the order key.  The aggregate is combined map-side before the
    shuffle, so a key holding a large share of the rows never reaches a single
    task as raw rows.  Ties on the whole order key pick the smallest remaining
    payload, which keeps the result independent of storage order.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])
    pick = F.max(packed) if last else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("_pick"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_pick.{c}").alias(c) for c in payload]) \
        .select(*df.columns)


def dedupe_first_arrival(feed_with_arrival: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """First row of each key in arrival order; the ``arrived_at`` helper column is kept."""
    return first_per_key(feed_with_arrival, keys, arrival_key())


def trim_text(df: DataFrame, columns: Sequence[str] = TRIMMED_COLUMNS, whitespace: str = "spaces") -> DataFrame:
    """Remove leading and trailing U+0020 spaces from the given text columns.

    With ``whitespace="all"`` every kind of Unicode white space is removed
    (tabs, line breaks, no-break spaces) instead of spaces only.
    """
    present = [c for c in columns if c in df.columns]
    trim = strip_unicode_space if whitespace == "all" else trim_spaces
    return df.withColumns({c: trim(c) for c in present})


def fill_blank(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Null or empty values of each column become that column's default."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.withColumns({c: blank_to_default(c, v) for c, v in present.items()})


def floor_prices(df: DataFrame, column: str = "price") -> DataFrame:
    """Read price text as a number; missing, invalid, NaN or non-positive prices become 0.0."""
    if column not in df.columns:
        return df
    return df.withColumn(column, price_from_text(column))


def derive_features(df: DataFrame, default: str = DEFAULT_FEATURES) -> DataFrame:
    """``features`` is the description, or ``default`` when the description is null."""
    source = F.col("description") if "description" in df.columns else F.lit(None).cast("string")
    return df.withColumn("features", F.coalesce(source, F.lit(default)))


def normalise(df: DataFrame) -> DataFrame:
    """All per-row cleaning rules: trim, vendor and type defaults, price floor, features."""
    return (
        df.transform(trim_text)
        .transform(fill_blank, {"vendor": DEFAULT_VENDOR, "product_type": DEFAULT_PRODUCT_TYPE})
        .transform(floor_prices)
        .transform(derive_features)
    )


def clean_rows(df: DataFrame) -> DataFrame:
    """Per-row cleaning without deduplication: trim, defaults and price floor only."""
    return (
        df.transform(trim_text)
        .transform(fill_blank, {"vendor": DEFAULT_VENDOR, "product_type": DEFAULT_PRODUCT_TYPE})
        .transform(floor_prices)
    )


def clean_catalog(feed_with_arrival: DataFrame, keep: tuple[str, ...] = (),
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The clean catalog: first row per (title, sku) in arrival order, then normalised.

    Deduplication runs before trimming, so pairs that differ only in surrounding
    spaces both survive.  Output columns follow ``CLEAN_COLUMNS``, followed by
    any helper columns named in ``keep`` (such as ``arrived_at``).

    ``columns`` restricts the output to the clean columns a caller needs (the
    keys, delivery_id and line_no are always kept).  Only those feed columns
    then travel through the deduplication shuffle, which matters because the
    grouped aggregate hides the payload from Catalyst's column pruning.
    """
    feed = feed_with_arrival
    if columns is not None:
        wanted = {"delivery_id", "line_no", *DEDUP_KEYS, *columns}
        raw = wanted | ({"description"} if "features" in wanted else set())
        feed = feed.select(*[c for c in feed.columns if c in raw or c == "arrived_at"])
    keys = [k for k in DEDUP_KEYS if k in feed.columns]
    if "title" not in keys:
        raise ValueError("the feed needs a title column")
    kept = dedupe_first_arrival(feed, keys)
    if "raw_title" in keep:
        kept = kept.withColumn("raw_title", F.col("title"))
    cleaned = normalise(kept)
    out = [c for c in CLEAN_COLUMNS if c in cleaned.columns and (columns is None or c in wanted)]
    return cleaned.select(*out, *keep)
