"""Compare the clean catalog with the listings that exist in the storefront."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import decimal_text_to_double, price_text_two_decimals
from shelfline.functions.text import null_to_default
from shelfline.operators.clean import first_per_key
from shelfline.sources.tables import arrival_key

# Prices closer than this are the same price.
PRICE_TOLERANCE = 0.005


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Products (title, vendor) listed more than once, the earliest listing to keep.

    Listings per product are counted first; ids are gathered only for the
    products listed more than once.
    """
    keys = ["title", "vendor"]
    sizes = listings.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings")).where(F.col("listings") > 1)
    repeated = listings.join(sizes, [listings[k].eqNullSafe(sizes[k]) for k in keys], "left_semi")
    first = F.min(F.struct("created_at", "listing_id"))
    per_product = repeated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_list("listing_id")).alias("listing_ids"),
        first["listing_id"].alias("keep_listing_id"),
    )
    return per_product


def unpublished(clean: DataFrame, listings: DataFrame) -> DataFrame:
    """Clean rows with no listing of equal title and vendor; a null title matches nothing."""
    listed = listings.select("title", "vendor")
    return clean.join(listed, ["title", "vendor"], "left_anti") \
        .select("delivery_id", "line_no", "title", "sku", "vendor")


def current_products(clean_with_arrival: DataFrame) -> DataFrame:
    """The last clean row in arrival order of each (title, vendor) product."""
    return first_per_key(clean_with_arrival.select(
        "title", "vendor", "product_type", "tags", "price",
        "arrived_at", "delivery_id", "line_no"), ["title", "vendor"], arrival_key(), last=True)


def listing_price(listings: DataFrame) -> DataFrame:
    """Listings with the first variant's price text read as a number (null when absent)."""
    first_variant = F.get(F.col("variants"), 0)
    return listings.withColumn("listing_price", decimal_text_to_double(first_variant["price"]))


def stale_listings(clean_with_arrival: DataFrame, listings: DataFrame) -> DataFrame:
    current = current_products(clean_with_arrival).select(
        "title", "vendor", F.col("price").alias("catalog_price"))
    priced = listing_price(listings).select("listing_id", "title", "vendor", "listing_price")
    joined = priced.join(current, ["title", "vendor"], "inner")
    differs = F.coalesce(F.abs(F.col("listing_price") - F.col("catalog_price")) > F.lit(PRICE_TOLERANCE),
                         F.lit(True))
    return joined.where(differs).select("listing_id", "title", "vendor", "listing_price", "catalog_price")


def upsert_plan(clean_with_arrival: DataFrame, listings: DataFrame) -> DataFrame:
    """Per product: ``create`` without a listing, ``update`` when it drifted, else ``unchanged``.

    The existing listing is compared with the one that publishing would make
    of the product now, so a listing just published never counts as drifted.
    """
    current = current_products(clean_with_arrival.where(F.col("title").isNotNull()))
    latest = first_per_key(
        listing_price(listings).select("title", "vendor", "created_at", "listing_id",
                                       F.col("product_type").alias("l_type"),
                                       F.col("tags").alias("l_tags"), "listing_price"),
        ["title", "vendor"], [F.col("created_at"), F.col("listing_id")], last=True)
    j = current.join(latest, ["title", "vendor"], "left")
    price = decimal_text_to_double(price_text_two_decimals("price"))
    drifted = (
        ~F.col("product_type").eqNullSafe(F.col("l_type"))
        | ~null_to_default("tags", "").eqNullSafe(F.col("l_tags"))
        | F.coalesce(F.abs(F.col("listing_price") - price) > F.lit(PRICE_TOLERANCE),
                     F.col("listing_price").isNull() != price.isNull())
    )
    action = (F.when(F.col("listing_id").isNull(), F.lit("create"))
              .when(drifted, F.lit("update")).otherwise(F.lit("unchanged")))
    return j.select("title", "vendor", action.alias("action"), "listing_id")


def listing_coverage(clean: DataFrame, listings: DataFrame) -> DataFrame:
    """Per vendor: clean products with a title, how many have a listing, and the share listed."""
    listed = listings.select("title", "vendor").distinct().withColumn("_listed", F.lit(True))
    titled = clean.where(F.col("title").isNotNull()).select("title", "vendor")
    j = titled.join(listed, ["title", "vendor"], "left")
    out = j.groupBy("vendor").agg(F.count(F.lit(1)).alias("products"),
                                  F.count_if(F.coalesce("_listed", F.lit(False))).alias("listed"))
    return out.withColumn("coverage", F.col("listed") / F.col("products"))


def cleanup(clean: DataFrame, listings: DataFrame) -> DataFrame:
    """Whether each listing stays: one per catalog product does, the one that the upsert plan compares.

    The others are marked for removal: ``orphan`` when the catalog has no such
    product, ``duplicate`` when a later listing of the product stays.
    """
    product = ["title", "vendor"]
    newest = first_per_key(listings.select(*product, "created_at", "listing_id"), product,
                           [F.col("created_at"), F.col("listing_id")], last=True)
    kept = newest.join(clean.select(*product), product, "left_semi") \
        .select(*product, F.col("listing_id").alias("kept_listing_id"))
    reason = (F.when(F.col("kept_listing_id").isNull(), "orphan")
              .when(F.col("kept_listing_id") != F.col("listing_id"), "duplicate"))
    return listings.select("listing_id", *product).join(kept, product, "left") \
        .select("listing_id", *product, reason.isNotNull().alias("remove"), reason.alias("reason"), "kept_listing_id")


def apply_outcomes(listings: DataFrame, outcomes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The storefront's listings after a run of requests, without asking the storefront again.

    ``outcomes`` has title, vendor, status and listing_id per request, and
    ``wanted`` the listing sent for each product.
    """
    changed = ["product_type", "tags", "variants"]
    sent = outcomes.select("title", "vendor", "status", "listing_id").join(wanted, ["title", "vendor"])
    updates = sent.where(F.col("status") == "updated").select("listing_id", F.struct(*changed).alias("new"))
    kept = listings.join(updates, "listing_id", "left").withColumns(
        {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in changed})
    created = sent.where(F.col("status") == "created").withColumn("created_at", F.current_timestamp())
    columns = ["listing_id", "title", "vendor", *changed, "created_at"]
    return kept.select(*columns).unionByName(created.select(*columns))
