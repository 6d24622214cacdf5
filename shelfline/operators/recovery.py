"""Fill gaps of clean products from other feed rows of the same SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import is_missing, trim_spaces
from shelfline.operators import clean
from shelfline.sources.tables import arrival_key

RECOVERED_FIELDS = ("vendor", "product_type")
# SKU texts that vendors write when a product has none.
PLACEHOLDER_SKUS = ("N/A",)


def recover_blank_fields(feed_with_arrival: DataFrame) -> DataFrame:
    """Clean products whose blank vendor or type is taken from the SKU's latest row that has one.

    Each field is recovered on its own.  Rows whose SKU is null, blank or a
    placeholder identify no product, so they neither give nor receive values;
    what stays blank gets the clean catalog's default.
    """
    feed = feed_with_arrival.select("delivery_id", "line_no", "arrived_at", "title", "sku", *RECOVERED_FIELDS)
    identified = ~is_missing(trim_spaces("sku")) & ~F.col("sku").isin(*PLACEHOLDER_SKUS)
    latest = [F.max(F.when(~is_missing(trim_spaces(c)), F.struct(*arrival_key(), trim_spaces(c).alias("value"))))
              ["value"].alias(f"known_{c}") for c in RECOVERED_FIELDS]
    known = feed.where(identified).groupBy("sku").agg(*latest)
    products = clean.trim_text(clean.dedupe_first_arrival(feed))
    found = {c: is_missing(c) & F.col(f"known_{c}").isNotNull() for c in RECOVERED_FIELDS}
    filled = products.join(known, "sku", "left").withColumn(
        "recovered", F.filter(F.array(*[F.when(found[c], F.lit(c)) for c in RECOVERED_FIELDS]), lambda x: x.isNotNull()))
    filled = filled.withColumns({c: F.when(found[c], F.col(f"known_{c}")).otherwise(F.col(c)) for c in RECOVERED_FIELDS})
    return clean.fill_blank(filled, {"vendor": clean.DEFAULT_VENDOR, "product_type": clean.DEFAULT_PRODUCT_TYPE}) \
        .select("delivery_id", "line_no", "sku", "title", *RECOVERED_FIELDS, "recovered")
